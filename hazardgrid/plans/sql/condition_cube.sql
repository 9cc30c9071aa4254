-- uses: accidents
SELECT
    grouping(city, daypart, weather, road_type)::INTEGER AS rolled_up,
    city,
    daypart,
    weather,
    road_type,
    count(*) AS accidents,
    sum(deaths)::BIGINT AS deaths,
    sum(injuries)::BIGINT AS injuries,
    avg(speed_limit) AS avg_speed_limit
FROM accidents
GROUP BY CUBE (city, daypart, weather, road_type)
HAVING count(*) > 0
