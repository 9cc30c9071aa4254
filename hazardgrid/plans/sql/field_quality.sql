-- uses: parties
WITH fields (source_file, field_name, text, is_plausible) AS (
    SELECT source_file, 'lat', lat_text, lat BETWEEN 21.5 AND 26.5 FROM parties
    UNION ALL SELECT source_file, 'lng', lng_text, lng BETWEEN 119 AND 122.5 FROM parties
    UNION ALL SELECT source_file, 'time_text', time_text, hour BETWEEN 0 AND 23 FROM parties
    UNION ALL SELECT source_file, 'month_text', month_text, month BETWEEN 1 AND 12 FROM parties
    UNION ALL SELECT source_file, 'speed_limit', speed_text, speed_limit BETWEEN 10 AND 120 FROM parties
    UNION ALL SELECT source_file, 'party_age', age_text, party_age BETWEEN 0 AND 120 FROM parties
)
SELECT
    source_file,
    field_name,
    count(*) FILTER (coalesce(trim(text, ' '), '') = '') AS missing,
    count(*) FILTER (trim(text, ' ') <> '' AND is_plausible IS NULL) AS unreadable,
    count(*) FILTER (NOT is_plausible) AS implausible,
    count(*) FILTER (is_plausible) AS good
FROM fields
GROUP BY ALL
