-- uses: parties
SELECT record_id, police_unit, city FROM parties WHERE city IS NOT NULL
