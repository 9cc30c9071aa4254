-- uses: risk_grid
SELECT grid_lat, grid_lng, avg_speed_limit FROM risk_grid
