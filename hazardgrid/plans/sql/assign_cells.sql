-- uses: parties
SELECT record_id, lat, lng, grid_lat, grid_lng FROM parties WHERE in_box
