-- uses: fixes
WITH numbered AS (
    SELECT *, count(*) FILTER (score < 40) OVER track AS safe_fixes_so_far
    FROM fixes
    WINDOW track AS (PARTITION BY vehicle_id ORDER BY pinged_at, ping_id)
)
SELECT
    vehicle_id,
    first(ping_id ORDER BY pinged_at, ping_id) AS first_ping_id,
    min(pinged_at) AS entered_at,
    max(pinged_at) AS last_seen_at,
    count(*) AS fixes,
    max(score) AS max_risk_score
FROM numbered
WHERE score >= 40
GROUP BY vehicle_id, trip, safe_fixes_so_far
