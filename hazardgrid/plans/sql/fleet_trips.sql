-- uses: fixes
WITH legs AS (
    SELECT
        *,
        2 * 6371 * asin(least(1, sqrt(
            sin(radians(lat - previous.lat) / 2) ^ 2
            + cos(radians(previous.lat)) * cos(radians(lat)) * sin(radians(lng - previous.lng) / 2) ^ 2
        ))) AS km,
        NOT starts_trip AND seconds > 0 AND km / seconds * 3600 <= 200 AS counts
    FROM fixes
)
SELECT
    vehicle_id,
    min(pinged_at) AS started_at,
    max(pinged_at) AS ended_at,
    count(*) AS fixes,
    max(score) AS max_risk_score,
    coalesce(sum(km) FILTER (counts), 0) AS distance_km,
    coalesce(sum(km * previous.score / 100) FILTER (counts), 0) AS risk_km,
    coalesce(sum(seconds) FILTER (counts AND previous.score >= 40), 0) AS risky_seconds
FROM legs
GROUP BY vehicle_id, trip
