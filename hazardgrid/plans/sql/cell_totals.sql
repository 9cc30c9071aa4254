-- uses: risk_grid
SELECT grid_lat, grid_lng, total_accidents, total_deaths, total_injuries FROM risk_grid
