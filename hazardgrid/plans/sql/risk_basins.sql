-- uses: touching_cells
WITH RECURSIVE pointers AS (
    SELECT
        [cell.grid_lat, cell.grid_lng] AS here,
        cell.risk_score_raw AS raw,
        first(
            [other.grid_lat, other.grid_lng]
            ORDER BY other.risk_score_raw DESC, other.grid_lat, other.grid_lng
        ) AS uphill
    FROM touching_cells
    GROUP BY ALL
),
basins AS (
    SELECT here, raw, here AS peak, 0 AS moves FROM pointers WHERE here = uphill
    UNION ALL
    SELECT p.here, p.raw, b.peak, b.moves + 1
    FROM basins b JOIN pointers p ON p.uphill = b.here AND p.here <> p.uphill
)
SELECT
    here[1] AS grid_lat,
    here[2] AS grid_lng,
    peak[1] AS peak_lat,
    peak[2] AS peak_lng,
    moves,
    count(*) OVER (PARTITION BY peak) AS basin_cells,
    (sum(raw) OVER (PARTITION BY peak))::BIGINT AS basin_raw_score
FROM basins
