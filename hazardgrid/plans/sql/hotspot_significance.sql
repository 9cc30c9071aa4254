-- uses: touching_cells, risk_grid
WITH overall AS (
    SELECT count(*) AS n, avg(risk_score_raw) AS m, stddev_pop(risk_score_raw) AS s FROM risk_grid
),
sums AS (
    SELECT cell.grid_lat, cell.grid_lng, count(*) AS k, sum(other.risk_score_raw)::BIGINT AS l
    FROM touching_cells
    GROUP BY ALL
)
SELECT
    grid_lat,
    grid_lng,
    k AS neighbourhood_cells,
    l AS neighbourhood_raw,
    CASE WHEN s > 0 AND k < n THEN (l - m * k) / (s * sqrt((n * k - k * k) / (n - 1))) END AS z_score,
    CASE WHEN z_score >= 1.96 THEN 'hot' WHEN z_score <= -1.96 THEN 'cold' ELSE 'neither' END AS spot
FROM sums, overall
