-- uses: risk_grid
SELECT grid_lat, grid_lng, rainy_count, intersection_count FROM risk_grid
