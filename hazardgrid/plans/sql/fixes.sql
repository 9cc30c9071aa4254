-- uses: risk_grid
-- Each usable ping once, with its cell's figures, the fix before it and the number of its trip.
WITH placed AS (
    SELECT DISTINCT
        *,
        round(round(lat / 1e-2) * 1e-2, 6) AS grid_lat,
        round(round(lng / 1e-2) * 1e-2, 6) AS grid_lng
    FROM fleet_pings
    -- Parquet statistics leave NaN out, and DuckDB skips range tests that they seem to settle.
    WHERE isfinite(lat + lng) AND lat BETWEEN 21.5 AND 26.5 AND lng BETWEEN 119 AND 122.5
),
scored AS (
    SELECT placed.*, coalesce(risk_score, 0) AS score, avg_speed_limit
    FROM placed LEFT JOIN risk_grid USING (grid_lat, grid_lng)
),
stepped AS (
    SELECT
        *,
        lag(scored) OVER (PARTITION BY vehicle_id ORDER BY pinged_at, ping_id) AS previous
    FROM scored
)
SELECT
    *,
    epoch(pinged_at - previous.pinged_at) AS seconds,
    coalesce(seconds > 600, true) AS starts_trip,
    count(*) FILTER (starts_trip) OVER (PARTITION BY vehicle_id ORDER BY pinged_at, ping_id) AS trip
FROM stepped
