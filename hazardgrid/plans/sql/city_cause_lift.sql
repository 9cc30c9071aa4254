-- uses: accidents
WITH known AS (SELECT * FROM accidents WHERE city IS NOT NULL AND cause IS NOT NULL),
margins AS (
    SELECT city, cause, in_city * of_cause / (SELECT count(*) FROM known) AS expected
    FROM (SELECT city, count(*) AS in_city FROM known GROUP BY city),
        (SELECT cause, count(*) AS of_cause FROM known GROUP BY cause)
)
SELECT
    city,
    cause,
    count(record_id) AS accidents,
    coalesce(sum(deaths), 0)::BIGINT AS deaths,
    expected,
    count(record_id) / expected AS lift
FROM margins LEFT JOIN known USING (city, cause)
GROUP BY city, cause, expected
