-- uses: fixes, accidents
SELECT
    ping_id,
    record_id,
    vehicle_id,
    floor(epoch(pinged_at - occurred_at))::BIGINT AS seconds_after,
    2 * 6371 * asin(least(1, sqrt(
        sin(radians(a.lat - f.lat) / 2) ^ 2
        + cos(radians(f.lat)) * cos(radians(a.lat)) * sin(radians(a.lng - f.lng) / 2) ^ 2
    ))) AS distance_km
FROM fixes f JOIN accidents a ON pinged_at BETWEEN occurred_at AND occurred_at + INTERVAL 1800 SECOND
WHERE distance_km <= 0.5
    AND f.received_at <= pinged_at + INTERVAL 7 DAY
    AND a.received_at <= occurred_at + INTERVAL 7 DAY
