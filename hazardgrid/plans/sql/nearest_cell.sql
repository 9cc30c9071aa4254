-- uses: cells_in_radius
SELECT
    point_id,
    grid_lat AS nearest_grid_lat,
    grid_lng AS nearest_grid_lng,
    round(km, 3) AS nearest_distance_km,
    total_accidents AS nearest_accidents,
    risk_score AS nearest_risk_score
FROM cells_in_radius
QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY round(km, 6), grid_lat, grid_lng) = 1
