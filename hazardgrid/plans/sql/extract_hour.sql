-- uses: parties
SELECT record_id, time_text, hour FROM parties
