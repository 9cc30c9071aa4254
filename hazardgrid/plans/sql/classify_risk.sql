-- uses: risk_grid
SELECT
    grid_lat, grid_lng, total_accidents, total_deaths, total_injuries,
    risk_score_raw, risk_score, risk_level
FROM risk_grid
