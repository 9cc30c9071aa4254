-- uses: accidents
WITH posted AS (
    SELECT road_name, try_cast(road_km AS DECIMAL(13, 6)) AS km, deaths, harm
    FROM accidents
    WHERE road_name <> '' AND regexp_full_match(road_km, '[0-9]{1,6}([.][0-9]{1,6})?')
),
candidates AS (
    SELECT s.road_name, s.km, count(*) AS n, sum(deaths) AS dead, sum(harm) AS raw
    FROM (SELECT DISTINCT road_name, km FROM posted) s
    JOIN posted a ON a.road_name = s.road_name AND a.km >= s.km AND a.km < s.km + 0.5
    GROUP BY ALL
    HAVING n >= 3
)
SELECT
    road_name,
    km::DOUBLE AS start_km,
    n AS accidents,
    dead::BIGINT AS deaths,
    raw::BIGINT AS risk_score_raw
FROM candidates c
WHERE NOT EXISTS (
    SELECT 1 FROM candidates rival
    WHERE rival.road_name = c.road_name AND abs(rival.km - c.km) < 0.5
        AND (rival.raw > c.raw OR rival.raw = c.raw AND rival.km < c.km)
)
