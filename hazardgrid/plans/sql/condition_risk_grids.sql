-- uses: accidents, risk_grid
WITH layered AS (
    SELECT daypart AS layer, * FROM accidents WHERE daypart IS NOT NULL
    UNION ALL SELECT 'rain', * FROM accidents WHERE weather = '雨'
    UNION ALL SELECT 'intersection', * FROM accidents WHERE road_type = '交岔路'
),
cells AS (SELECT grid_lat, grid_lng, total_accidents FROM risk_grid)
SELECT
    layer,
    grid_lat,
    grid_lng,
    count(*) AS accidents,
    sum(harm)::BIGINT AS risk_score_raw,
    round(sum(harm) / max(sum(harm)) OVER (PARTITION BY layer) * 100, 1) AS risk_score,
    CASE WHEN risk_score >= 70 THEN 'HIGH' WHEN risk_score >= 40 THEN 'MEDIUM' ELSE 'LOW' END
        AS risk_level,
    count(*) / any_value(total_accidents) * (SELECT count(*) FROM accidents)
        / sum(count(*)) OVER (PARTITION BY layer) AS lift
FROM layered JOIN cells USING (grid_lat, grid_lng)
GROUP BY 1, 2, 3
