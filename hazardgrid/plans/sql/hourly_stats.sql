-- uses: accidents
SELECT
    hour,
    count(*) AS accident_count,
    sum(deaths)::BIGINT AS deaths,
    sum(injuries)::BIGINT AS injuries
FROM accidents
GROUP BY hour
