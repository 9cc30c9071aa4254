WITH versions AS (
    SELECT *, 'upsert' AS change_kind FROM party_records
    UNION ALL BY NAME
    SELECT * FROM record_amendments WHERE change_kind IN ('upsert', 'delete')
)
SELECT
    record_id,
    lat, lng, party_order, time_text, casualty_text, severity_class, weather, road_type,
    speed_limit, party_age, month_text, cause, police_unit,
    amendment_id
FROM versions
QUALIFY change_kind = 'upsert' AND 1 = row_number() OVER (
    PARTITION BY record_id ORDER BY issued_at DESC NULLS LAST, amendment_id DESC
)
