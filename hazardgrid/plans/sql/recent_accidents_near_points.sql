-- uses: accidents
WITH recent AS (
    SELECT
        point_id, deaths, injuries, occurred_at,
        2 * 6371 * asin(least(1, sqrt(
            sin(radians(a.lat - p.lat) / 2) ^ 2
            + cos(radians(p.lat)) * cos(radians(a.lat)) * sin(radians(a.lng - p.lng) / 2) ^ 2
        ))) AS km
    FROM query_points p JOIN accidents a ON a.lat BETWEEN p.lat - 0.01 AND p.lat + 0.01
    WHERE km <= 0.2 AND received_at <= asked_at
        AND epoch_us(asked_at) - epoch_us(occurred_at) BETWEEN 1 AND 30 * 86400e6
)
SELECT
    point_id,
    count(km) AS accidents,
    coalesce(sum(deaths), 0)::BIGINT AS deaths,
    coalesce(sum(injuries), 0)::BIGINT AS injuries,
    max(occurred_at) AS last_occurred_at
FROM query_points LEFT JOIN recent USING (point_id)
WHERE abs(lat) <= 90 AND abs(lng) <= 180
GROUP BY point_id
