-- uses: risk_grid
-- Every policy with the cells within one kilometre of it.
SELECT
    policy_id, grid_lat, grid_lng, risk_score,
    2 * 6371 * asin(least(1, sqrt(
        sin(radians(grid_lat - lat) / 2) ^ 2
        + cos(radians(lat)) * cos(radians(grid_lat)) * sin(radians(grid_lng - lng) / 2) ^ 2
    ))) AS km
FROM motor_policies JOIN risk_grid ON grid_lat BETWEEN lat - 0.02 AND lat + 0.02
WHERE abs(lng) <= 180 AND km <= 1
