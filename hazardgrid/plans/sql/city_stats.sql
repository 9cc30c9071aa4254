-- uses: accidents
SELECT
    city,
    count(*) AS total_accidents,
    sum(deaths)::BIGINT AS total_deaths,
    sum(injuries)::BIGINT AS total_injuries,
    avg(speed_limit) AS avg_speed_limit
FROM accidents
WHERE city IS NOT NULL
GROUP BY city
