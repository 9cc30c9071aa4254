-- uses: radius_summary, risk_grid
WITH demand AS (
    SELECT
        round(round(lat / 1e-2) * 1e-2, 6) AS grid_lat,
        round(round(lng / 1e-2) * 1e-2, 6) AS grid_lng,
        count(*) AS requests,
        count(*) FILTER (risk_level = 'NO_DATA') AS no_data_requests,
        count(*) FILTER (risk_level = 'HIGH') AS high_requests
    FROM query_points JOIN radius_summary USING (point_id)
    WHERE isfinite(lat + lng) AND lat BETWEEN 21.5 AND 26.5 AND lng BETWEEN 119 AND 122.5
    GROUP BY ALL
)
SELECT
    demand.*,
    no_data_requests / requests AS no_data_share,
    coalesce(total_accidents, 0) AS cell_accidents
FROM demand LEFT JOIN risk_grid USING (grid_lat, grid_lng)
