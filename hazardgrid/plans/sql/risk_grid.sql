-- uses: accidents
SELECT
    grid_lat,
    grid_lng,
    count(*) AS total_accidents,
    sum(deaths)::BIGINT AS total_deaths,
    sum(injuries)::BIGINT AS total_injuries,
    count(*) FILTER (severity_class = 'A1') AS a1_fatal_count,
    count(*) FILTER (severity_class = 'A2') AS a2_injury_count,
    count(*) FILTER (daypart = 'morning') AS morning_count,
    count(*) FILTER (daypart = 'afternoon') AS afternoon_count,
    count(*) FILTER (daypart = 'evening') AS evening_count,
    count(*) FILTER (daypart = 'night') AS night_count,
    count(*) FILTER (weather = '雨') AS rainy_count,
    count(*) FILTER (road_type = '交岔路') AS intersection_count,
    min(cause) AS sample_cause,
    avg(speed_limit) AS avg_speed_limit,
    sum(harm)::BIGINT AS risk_score_raw,
    round(sum(harm) / max(sum(harm)) OVER () * 100, 1) AS risk_score,
    CASE WHEN risk_score >= 70 THEN 'HIGH' WHEN risk_score >= 40 THEN 'MEDIUM' ELSE 'LOW' END
        AS risk_level,
    coalesce(string_agg(DISTINCT month, ',' ORDER BY month), '') AS active_months_str
FROM accidents
GROUP BY grid_lat, grid_lng
