-- uses: accidents
WITH pairs AS (
    SELECT
        b.record_id,
        a.record_id AS primary_record_id,
        epoch(b.occurred_at - a.occurred_at)::BIGINT AS gap_seconds,
        2 * 6371 * asin(least(1, sqrt(
            sin(radians(b.lat - a.lat) / 2) ^ 2
            + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lng - a.lng) / 2) ^ 2
        ))) AS distance_km
    FROM accidents a JOIN accidents b
        ON b.occurred_at > a.occurred_at + INTERVAL 300 SECOND
        AND b.occurred_at <= a.occurred_at + INTERVAL 3600 SECOND
    WHERE distance_km <= 0.5
)
SELECT record_id, count(*) OVER (PARTITION BY record_id) AS predecessors, * EXCLUDE (record_id)
FROM pairs
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY gap_seconds, primary_record_id) = 1
