-- uses: risk_grid
SELECT grid_lat, grid_lng, active_months_str FROM risk_grid
