-- uses: parties
SELECT
    record_id,
    source_file,
    CASE
        WHEN coalesce(trim(lat_text, ' '), '') = '' OR coalesce(trim(lng_text, ' '), '') = ''
            THEN 'no_coordinates'
        WHEN lat IS NULL OR lng IS NULL THEN 'bad_coordinates'
        WHEN NOT in_box THEN 'outside_box'
        WHEN NOT regexp_full_match(coalesce(party_order, ''), '[1-9][0-9]*') THEN 'bad_party_order'
    END AS reason,
    party_order IS NOT DISTINCT FROM '1' AS first_party
FROM parties
WHERE reason IS NOT NULL
