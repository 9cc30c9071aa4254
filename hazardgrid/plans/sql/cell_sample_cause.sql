-- uses: risk_grid
SELECT grid_lat, grid_lng, sample_cause FROM risk_grid
