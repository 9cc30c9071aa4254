-- uses: touching_cells, risk_grid
WITH RECURSIVE reached AS (
    SELECT grid_lat, grid_lng, g AS member FROM risk_grid g WHERE risk_score >= 40
    UNION
    SELECT grid_lat, grid_lng, other
    FROM reached JOIN touching_cells ON cell.grid_lat = member.grid_lat AND cell.grid_lng = member.grid_lng
    WHERE other.risk_score >= 40
),
regions AS (SELECT [grid_lat, grid_lng] AS origin, unnest(member) FROM reached)
SELECT DISTINCT
    first(grid_lat ORDER BY risk_score_raw DESC, grid_lat, grid_lng) AS peak_lat,
    first(grid_lng ORDER BY risk_score_raw DESC, grid_lat, grid_lng) AS peak_lng,
    count(*) AS cells,
    count(*) FILTER (risk_level = 'HIGH') AS high_cells,
    sum(total_accidents)::BIGINT AS total_accidents,
    sum(total_deaths)::BIGINT AS total_deaths,
    sum(risk_score_raw)::BIGINT AS risk_score_raw,
    min(grid_lat) AS min_lat,
    max(grid_lat) AS max_lat,
    min(grid_lng) AS min_lng,
    max(grid_lng) AS max_lng
FROM regions
GROUP BY origin
