SELECT
    record_id, source_file, received_at,
    lat, lng, party_order, time_text, casualty_text, severity_class, weather, road_type,
    speed_limit, party_age, month_text, cause, police_unit,
    date_text, place_text, road_name, road_km, lighting, road_surface, signal_type,
    collision_type, vehicle_type, party_sex, protection
FROM party_records
WHERE party_order = '1'
