-- uses: fixes, risk_grid
WITH starts AS (SELECT vehicle_id, pinged_at, lat, lng FROM fixes WHERE starts_trip),
best AS (
    SELECT
        a.vehicle_id,
        a.lat,
        a.lng,
        count(*) AS trips,
        count(*) FILTER (2 * 6371 * asin(sqrt(
            sin(radians(b.lat - a.lat) / 2) ^ 2
            + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lng - a.lng) / 2) ^ 2
        )) <= 2e-1) AS base_trips
    FROM starts a JOIN starts b ON a.vehicle_id = b.vehicle_id
    GROUP BY a.vehicle_id, a.pinged_at, a.lat, a.lng
    QUALIFY row_number() OVER (PARTITION BY a.vehicle_id ORDER BY base_trips DESC, a.pinged_at) = 1
),
scored AS (
    SELECT best.*, round(sum(round(risk_score * 10)) / count(risk_score)) / 10 AS mean
    FROM best
    LEFT JOIN risk_grid ON 2 * 6371 * asin(sqrt(
        sin(radians(grid_lat - lat) / 2) ^ 2
        + cos(radians(lat)) * cos(radians(grid_lat)) * sin(radians(grid_lng - lng) / 2) ^ 2
    )) <= 1
    GROUP BY ALL
)
SELECT
    vehicle_id,
    trips,
    base_trips,
    if(base_trips >= 3, lat, NULL) AS base_lat,
    if(base_trips >= 3, lng, NULL) AS base_lng,
    if(base_trips >= 3, coalesce(mean, 0), NULL) AS risk_score,
    CASE WHEN base_trips < 3 THEN NULL WHEN mean IS NULL THEN 'NO_DATA'
        WHEN mean >= 70 THEN 'HIGH' WHEN mean >= 40 THEN 'MEDIUM' ELSE 'LOW' END AS risk_level
FROM scored
