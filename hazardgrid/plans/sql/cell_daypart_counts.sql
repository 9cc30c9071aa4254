-- uses: risk_grid
SELECT grid_lat, grid_lng, morning_count, afternoon_count, evening_count, night_count FROM risk_grid
