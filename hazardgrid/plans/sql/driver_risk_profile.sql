-- uses: parties
SELECT
    vehicle_type,
    CASE WHEN party_age BETWEEN 0 AND 120 THEN party_age // 10 * 10 END AS age_band,
    party_sex,
    count(*) AS parties,
    count(*) FILTER (party_order = '1') AS first_parties,
    count(*) FILTER (deaths > 0) AS fatal_parties,
    first_parties / count(*) AS first_party_share,
    fatal_parties / count(*) AS fatal_share
FROM parties
WHERE in_box
GROUP BY 1, 2, 3
