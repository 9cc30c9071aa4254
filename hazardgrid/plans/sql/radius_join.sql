-- uses: cells_in_radius
SELECT point_id, grid_lat, grid_lng, round(km, 3) AS distance_km, total_accidents, risk_score
FROM cells_in_radius
