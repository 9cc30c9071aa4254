-- uses: parties
-- The parties in the service area, each with the lowest record id of its accident.
SELECT
    *,
    min(record_id) OVER same_accident AS case_id,
    bool_or(deaths > 0) OVER same_accident AS fatal
FROM parties
WHERE in_box
WINDOW same_accident AS (PARTITION BY date_text, time_text, police_unit, lat_text, lng_text)
