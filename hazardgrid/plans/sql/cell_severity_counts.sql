-- uses: risk_grid
SELECT grid_lat, grid_lng, a1_fatal_count, a2_injury_count FROM risk_grid
