-- uses: risk_grid
SELECT
    grid_lat,
    grid_lng,
    risk_score,
    2 * 6371 * asin(least(1, sqrt(
        sin(radians(grid_lat - 25.0478) / 2) ^ 2
        + cos(radians(25.0478)) * cos(radians(grid_lat)) * sin(radians(grid_lng - 121.517) / 2) ^ 2
    ))) AS distance_km
FROM risk_grid
