-- uses: parties
SELECT * FROM parties WHERE party_order = '1' AND in_box
