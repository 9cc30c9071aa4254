-- uses: risk_grid
SELECT
    grid_lat, grid_lng, total_accidents, total_deaths, total_injuries, a1_fatal_count,
    a2_injury_count, avg_speed_limit, risk_score_raw, risk_score, risk_level, active_months_str
FROM risk_grid
