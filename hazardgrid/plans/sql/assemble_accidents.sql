-- uses: cases
SELECT
    case_id,
    count(*) AS party_rows,
    count(DISTINCT party_number) AS parties,
    count(*) FILTER (party_order = '1') AS first_party_rows,
    coalesce(string_agg(DISTINCT vehicle_type, ',' ORDER BY vehicle_type), '') AS vehicle_types,
    min(party_age) FILTER (party_age BETWEEN 0 AND 120) AS youngest_age,
    max(party_age) FILTER (party_age BETWEEN 0 AND 120) AS oldest_age
FROM cases
GROUP BY case_id
