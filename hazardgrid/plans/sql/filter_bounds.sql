-- uses: parties
SELECT record_id, lat, lng FROM parties WHERE in_box
