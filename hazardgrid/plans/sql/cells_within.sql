-- uses: cell_distances, risk_grid
SELECT
    (row_number() OVER (ORDER BY round(distance_km, 6), grid_lat, grid_lng))::INTEGER AS nearness_rank,
    grid_lat, grid_lng, distance_km, total_accidents, risk_score, risk_level
FROM cell_distances JOIN risk_grid USING (grid_lat, grid_lng, risk_score)
WHERE distance_km <= 1
