-- uses: accidents
WITH entries AS (
    SELECT
        source_file,
        min(received_at) OVER (PARTITION BY source_file) AS arrival,
        unnest(['weather', 'road_type', 'cause', 'city', 'hour']) AS field_name,
        unnest([weather, road_type, cause, city, hour::VARCHAR]) AS value
    FROM accidents
),
-- Each file against itself and all earlier ones, value by value.
sides AS (
    SELECT
        f.source_file,
        field_name,
        count(*) FILTER (e.source_file = f.source_file) AS own,
        count(*) FILTER (e.arrival < f.arrival) AS earlier
    FROM (SELECT DISTINCT source_file, arrival FROM entries) f
    JOIN entries e ON e.source_file = f.source_file OR e.arrival < f.arrival
    GROUP BY f.source_file, field_name, value
),
shares AS (
    SELECT
        *,
        own / sum(own) OVER field - earlier / nullif(sum(earlier) OVER field, 0) AS difference
    FROM sides
    WINDOW field AS (PARTITION BY source_file, field_name)
)
SELECT
    source_file,
    field_name,
    sum(own)::BIGINT AS accidents,
    sum(earlier)::BIGINT AS baseline_accidents,
    coalesce(sum(own) FILTER (earlier = 0), 0)::BIGINT AS unseen_accidents,
    sum(abs(difference)) / 2 AS drift,
    sum(own) >= 500 AND sum(earlier) >= 500 AND round(drift, 6) > 15e-2 AS alarm
FROM shares
GROUP BY source_file, field_name
