-- uses: accidents
SELECT
    first(record_id ORDER BY received_at, record_id) AS kept_record_id,
    count(*) AS copies,
    count(DISTINCT source_file) AS source_files,
    any_value(grid_lat) AS grid_lat,
    any_value(grid_lng) AS grid_lng,
    (count(*) - 1) * any_value(harm) AS excess_raw_score
FROM accidents
GROUP BY
    lat_text, lng_text, time_text, casualty_text, severity_class, weather, road_type, speed_text,
    age_text, month_text, cause, police_unit, date_text, place_text, road_name, road_km, lighting,
    road_surface, signal_type, collision_type, vehicle_type, party_sex, protection
HAVING count(*) > 1
