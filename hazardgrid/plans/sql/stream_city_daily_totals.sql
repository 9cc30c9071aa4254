-- uses: accidents
SELECT
    city,
    occurred_at::DATE AS day,
    count(*) FILTER (NOT late) AS accidents,
    coalesce(sum(deaths) FILTER (NOT late), 0)::BIGINT AS deaths,
    coalesce(sum(injuries) FILTER (NOT late), 0)::BIGINT AS injuries,
    count(*) FILTER (late) AS late_accidents
FROM (SELECT *, received_at > occurred_at + INTERVAL 7 DAY AS late FROM accidents)
WHERE city IS NOT NULL AND occurred_at IS NOT NULL
GROUP BY 1, 2
