-- uses: parties, accidents
WITH places AS (
    SELECT place_text, median(lat) AS place_lat, median(lng) AS place_lng
    FROM accidents
    WHERE place_text <> ''
    GROUP BY place_text
    HAVING max(lat) - min(lat) < 2e-2 AND max(lng) - min(lng) < 2e-2
)
SELECT
    record_id,
    CASE WHEN p.lng BETWEEN 21.5 AND 26.5 AND p.lat BETWEEN 119 AND 122.5 THEN 'swapped'
        WHEN place_lat IS NOT NULL THEN 'place' ELSE 'none' END AS method,
    CASE WHEN method = 'swapped' THEN p.lng ELSE place_lat END AS lat,
    CASE WHEN method = 'swapped' THEN p.lat ELSE place_lng END AS lng
FROM parties p LEFT JOIN places USING (place_text)
WHERE party_order = '1' AND NOT in_box
