-- uses: parties
SELECT record_id, casualty_text, deaths, injuries FROM parties
