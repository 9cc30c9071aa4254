-- uses: accidents
WITH grids AS (
    SELECT
        month,
        grid_lat,
        grid_lng,
        count(*) AS total_accidents,
        sum(harm)::BIGINT AS risk_score_raw,
        round(sum(harm) / max(sum(harm)) OVER (PARTITION BY month) * 100, 1) AS risk_score,
        CASE WHEN risk_score >= 70 THEN 'HIGH' WHEN risk_score >= 40 THEN 'MEDIUM' ELSE 'LOW' END
            AS risk_level
    FROM accidents
    WHERE month BETWEEN 1 AND 12
    GROUP BY 1, 2, 3
)
SELECT g.*, CASE WHEN g.month > 1 THEN coalesce(p.risk_level, 'NO_DATA') END AS previous_level
FROM grids g
LEFT JOIN grids p ON p.month = g.month - 1 AND p.grid_lat = g.grid_lat AND p.grid_lng = g.grid_lng
