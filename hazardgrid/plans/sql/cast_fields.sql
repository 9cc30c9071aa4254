-- uses: parties
SELECT record_id, lat, lng, speed_limit, party_age, month FROM parties
