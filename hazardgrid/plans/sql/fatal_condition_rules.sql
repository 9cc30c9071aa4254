-- uses: accidents
WITH sets AS (
    SELECT
        [
            'collision_type=' || collision_type, 'lighting=' || lighting,
            'protection=' || protection, 'road_surface=' || road_surface,
            'road_type=' || road_type, 'signal_type=' || signal_type,
            'vehicle_type=' || vehicle_type, 'weather=' || weather
        ] AS items,
        8 - bit_count(grouping(
            collision_type, lighting, protection, road_surface,
            road_type, signal_type, vehicle_type, weather
        )) AS size,
        count(*) AS n,
        count(*) FILTER (deaths > 0) AS fatal
    FROM accidents
    GROUP BY CUBE (
        collision_type, lighting, protection, road_surface,
        road_type, signal_type, vehicle_type, weather
    )
)
SELECT
    list_aggregate(s.items, 'string_agg', ' & ') AS conditions,
    s.size::INTEGER AS item_count,
    s.n AS accidents,
    s.fatal AS fatal_accidents,
    s.fatal / s.n / (overall.fatal / overall.n) AS lift
FROM sets s, sets overall
WHERE overall.size = 0 AND s.size > 0 AND list_count(s.items) = s.size
    AND s.n * 500 >= overall.n AND s.fatal >= 2 AND s.fatal * overall.n >= 2 * overall.fatal * s.n
