-- uses: cases
SELECT
    a.vehicle_type AS first_vehicle,
    b.vehicle_type AS other_vehicle,
    count(DISTINCT case_id) AS cases,
    count(DISTINCT case_id) FILTER (a.fatal) AS fatal_cases,
    fatal_cases / count(DISTINCT case_id) AS fatal_share
FROM cases a JOIN cases b USING (case_id)
WHERE a.party_order = '1' AND b.party_number >= 2
GROUP BY 1, 2
