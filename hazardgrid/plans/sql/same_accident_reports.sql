-- uses: accidents
WITH RECURSIVE links AS (
    SELECT
        a.record_id AS source,
        b.record_id AS target,
        2 * 6371 * asin(least(1, sqrt(
            sin(radians(b.lat - a.lat) / 2) ^ 2
            + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lng - a.lng) / 2) ^ 2
        ))) AS km
    FROM accidents a JOIN accidents b
        ON a.vehicle_type IS NOT DISTINCT FROM b.vehicle_type
        AND a.party_age IS NOT DISTINCT FROM b.party_age
    WHERE abs(epoch(a.occurred_at) - epoch(b.occurred_at)) <= 300 AND km <= 0.1
),
chains AS (
    SELECT source, target FROM links
    UNION
    SELECT chains.source, links.target FROM chains JOIN links ON links.source = chains.target
),
members AS (SELECT source AS record_id, min(target) AS group_id FROM chains GROUP BY source)
SELECT
    record_id,
    group_id,
    count(*) OVER (PARTITION BY group_id) AS group_size,
    min(occurred_at) OVER (PARTITION BY group_id) AS first_occurred_at
FROM members JOIN accidents USING (record_id)
QUALIFY group_size > 1
