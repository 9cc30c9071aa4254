-- uses: delivered_fields
SELECT
    file_name,
    required[1] AS lat,
    required[2] AS lng,
    required[3] AS party_order,
    required[4] AS time_text,
    required[5] AS casualty_text,
    required[6] AS severity_class,
    required[7] AS weather,
    required[8] AS road_type,
    required[9] AS speed_limit,
    required[10] AS party_age,
    required[11] AS month_text,
    required[12] AS cause,
    required[13] AS police_unit
FROM delivered_fields
WHERE is_data AND status = 'read'
