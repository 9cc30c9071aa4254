-- uses: accidents
WITH rings AS (
    SELECT zone_id, [c FOR c IN boundary IF isfinite(c.lat) AND isfinite(c.lng)] AS ring
    FROM rating_zones
),
edges AS (
    SELECT zone_id, unnest(ring) AS p, unnest(ring[2:] || ring[:1]) AS q
    FROM rings
    WHERE len(ring) >= 3
),
inside AS (
    SELECT zone_id, record_id
    FROM accidents a JOIN edges ON a.lat >= least(p.lat, q.lat) AND a.lat < greatest(p.lat, q.lat)
    WHERE a.lng < p.lng + (a.lat - p.lat) * (q.lng - p.lng) / (q.lat - p.lat)
    GROUP BY ALL
    HAVING count(*) % 2 = 1
),
placed AS (SELECT * FROM accidents LEFT JOIN inside USING (record_id)),
zones AS (SELECT zone_id, zone_name, population FROM rating_zones UNION ALL SELECT NULL, NULL, NULL)
SELECT
    zones.zone_id,
    zone_name,
    count(record_id) AS accidents,
    coalesce(sum(deaths), 0)::BIGINT AS deaths,
    coalesce(sum(injuries), 0)::BIGINT AS injuries,
    coalesce(sum(harm), 0)::BIGINT AS risk_score_raw,
    CASE WHEN population > 0 THEN count(record_id) * 1e5 / population END AS accidents_per_100k
FROM zones LEFT JOIN placed ON placed.zone_id IS NOT DISTINCT FROM zones.zone_id
GROUP BY zones.zone_id, zone_name, population
