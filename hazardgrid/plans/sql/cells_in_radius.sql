-- uses: risk_grid
-- Every valid request with the cells in its radius.
SELECT
    point_id,
    g.*,
    2 * 6371 * asin(least(1, sqrt(
        sin(radians(grid_lat - lat) / 2) ^ 2
        + cos(radians(lat)) * cos(radians(grid_lat)) * sin(radians(grid_lng - lng) / 2) ^ 2
    ))) AS km
FROM query_points, risk_grid g
WHERE abs(lat) <= 90 AND abs(lng) <= 180
    AND km <= coalesce(radius_km, 1) AND radius_km IS DISTINCT FROM 'NaN'::DOUBLE
