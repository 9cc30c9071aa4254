-- uses: risk_grid
WITH distances AS (
    SELECT
        point_id, grid_lat, grid_lng, risk_score,
        2 * 6371 * asin(least(1, sqrt(
            sin(radians(grid_lat - lat) / 2) ^ 2
            + cos(radians(lat)) * cos(radians(grid_lat)) * sin(radians(grid_lng - lng) / 2) ^ 2
        ))) AS km
    FROM query_points, risk_grid
    WHERE abs(lat) <= 90 AND abs(lng) <= 180
)
SELECT
    point_id,
    (row_number() OVER nearest_first)::INTEGER AS nearness_rank,
    grid_lat,
    grid_lng,
    round(km, 3) AS distance_km,
    risk_score
FROM distances
WINDOW nearest_first AS (PARTITION BY point_id ORDER BY round(km, 6), grid_lat, grid_lng)
QUALIFY nearness_rank <= 3
