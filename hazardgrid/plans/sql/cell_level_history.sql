-- uses: accidents
WITH snapshots AS (
    SELECT unnest(generate_series(
        date_trunc('month', min(received_at)) + INTERVAL 1 MONTH,
        date_trunc('month', max(received_at)) + INTERVAL 1 MONTH,
        INTERVAL 1 MONTH
    ))::DATE AS snapshot
    FROM accidents
),
grids AS (
    SELECT
        snapshot,
        grid_lat,
        grid_lng,
        round(sum(harm) / max(sum(harm)) OVER (PARTITION BY snapshot) * 100, 1) AS score,
        CASE WHEN score >= 70 THEN 'HIGH' WHEN score >= 40 THEN 'MEDIUM' ELSE 'LOW' END
            AS risk_level
    FROM snapshots JOIN accidents ON received_at < snapshot
    GROUP BY 1, 2, 3
),
changes AS (
    SELECT * FROM grids
    QUALIFY risk_level IS DISTINCT FROM
        lag(risk_level) OVER (PARTITION BY grid_lat, grid_lng ORDER BY snapshot)
)
SELECT
    grid_lat,
    grid_lng,
    snapshot AS valid_from,
    lead(snapshot) OVER (PARTITION BY grid_lat, grid_lng ORDER BY snapshot) AS valid_to,
    risk_level,
    score AS first_risk_score
FROM changes
