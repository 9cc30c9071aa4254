-- uses: fixes, risk_grid
WITH traffic AS (
    SELECT grid_lat, grid_lng, count(*) AS passes, count(DISTINCT vehicle_id) AS vehicles
    FROM fixes
    WHERE starts_trip OR grid_lat <> previous.grid_lat OR grid_lng <> previous.grid_lng
    GROUP BY ALL
),
cells AS (
    SELECT
        grid_lat,
        grid_lng,
        coalesce(passes, 0) AS passes,
        coalesce(vehicles, 0) AS vehicles,
        coalesce(risk_score_raw, 0) AS risk_score_raw
    FROM traffic FULL JOIN risk_grid USING (grid_lat, grid_lng)
)
SELECT
    *,
    risk_score_raw / nullif(passes, 0)
        / (SELECT nullif(sum(risk_score_raw), 0) / sum(passes) FROM cells WHERE passes > 0)
        AS relative_risk
FROM cells
