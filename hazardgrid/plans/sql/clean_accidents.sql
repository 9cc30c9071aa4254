-- uses: accidents
SELECT
    record_id, lat, lng, grid_lat, grid_lng, hour, month, speed_limit, party_age,
    deaths, injuries, city, occurred_at
FROM accidents
