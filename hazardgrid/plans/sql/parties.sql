-- Every party record with its values read from the text.
WITH numbers AS (
    SELECT
        * EXCLUDE (lat, lng, speed_limit, party_age),
        lat AS lat_text,
        lng AS lng_text,
        speed_limit AS speed_text,
        party_age AS age_text,
        [
            CASE WHEN regexp_full_match(v, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
                THEN try_cast(trim(v, ' ') AS DOUBLE) END
            FOR v IN [lat, lng]
        ] AS decimals,
        [
            try_cast(regexp_extract(v, '^ *([+-]?[0-9]+)([.][0-9]*)? *$', 1) AS INTEGER)
            FOR v IN [speed_limit, party_age, month_text, left(time_text, 2), party_order]
        ] AS wholes
    FROM party_records
)
SELECT
    * EXCLUDE (decimals, wholes),
    decimals[1] AS lat,
    decimals[2] AS lng,
    wholes[1] AS speed_limit,
    wholes[2] AS party_age,
    wholes[3] AS month,
    wholes[4] AS hour,
    wholes[5] AS party_number,
    coalesce(lat BETWEEN 21.5 AND 26.5 AND lng BETWEEN 119 AND 122.5, false) AS in_box,
    CASE WHEN in_box THEN round(round(lat / 1e-2) * 1e-2, 6) END AS grid_lat,
    CASE WHEN in_box THEN round(round(lng / 1e-2) * 1e-2, 6) END AS grid_lng,
    try_cast(regexp_extract(casualty_text, '死亡([0-9]+)', 1) AS INTEGER) AS stated_deaths,
    try_cast(regexp_extract(casualty_text, '受傷([0-9]+)', 1) AS INTEGER) AS stated_injuries,
    coalesce(stated_deaths, 0) AS deaths,
    coalesce(stated_injuries, 0) AS injuries,
    10 * deaths::BIGINT + 3 * injuries::BIGINT + 1 AS harm,
    CASE WHEN hour >= 0 THEN ['night', 'morning', 'afternoon', 'evening'][hour // 6 + 1] END AS daypart,
    nullif(regexp_extract(police_unit, '(?s)^.{2,3}[縣市]'), '') AS city,
    CASE WHEN regexp_full_match(date_text || ' ' || time_text, '[0-9]{8} [0-9]{6}')
            AND date_text >= '0001' AND time_text < '24'
        THEN try_strptime(date_text || ' ' || time_text, '%Y%m%d %H%M%S') END AS occurred_at
FROM numbers
