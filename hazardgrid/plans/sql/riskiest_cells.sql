-- uses: risk_grid
SELECT
    (row_number() OVER (ORDER BY risk_score DESC, grid_lat, grid_lng))::INTEGER AS cell_rank,
    grid_lat, grid_lng, total_accidents, total_deaths, total_injuries, risk_score, risk_level
FROM risk_grid
QUALIFY cell_rank <= 10
