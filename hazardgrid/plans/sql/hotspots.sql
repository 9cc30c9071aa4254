-- uses: risk_grid
SELECT
    grid_lat, grid_lng, risk_score, risk_level, total_accidents, total_deaths, total_injuries,
    a1_fatal_count, a2_injury_count
FROM risk_grid
ORDER BY risk_score DESC, grid_lat, grid_lng
LIMIT 20
