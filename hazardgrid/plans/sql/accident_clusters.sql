-- uses: accidents
WITH RECURSIVE neighbours AS (
    SELECT
        a.record_id AS source,
        b.record_id AS target,
        2 * 6371 * asin(least(1, sqrt(
            sin(radians(b.lat - a.lat) / 2) ^ 2
            + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lng - a.lng) / 2) ^ 2
        ))) AS km
    FROM accidents a JOIN accidents b ON b.lat BETWEEN a.lat - 0.001 AND a.lat + 0.001
    WHERE km <= 0.05
),
cores AS (SELECT source AS id FROM neighbours GROUP BY source HAVING count(*) >= 4),
reached AS (
    SELECT id AS origin, id FROM cores
    UNION
    SELECT origin, target
    FROM reached JOIN cores USING (id) JOIN neighbours ON source = id
),
members AS (SELECT id, min(origin) AS cluster_id FROM reached GROUP BY id)
SELECT
    record_id,
    CASE WHEN record_id IN (SELECT id FROM cores) THEN 'core'
        WHEN cluster_id IS NOT NULL THEN 'border' ELSE 'noise' END AS role,
    cluster_id,
    nullif(count(cluster_id) OVER (PARTITION BY cluster_id), 0) AS cluster_size
FROM accidents LEFT JOIN members ON id = record_id
