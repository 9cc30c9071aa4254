-- uses: accidents
SELECT place_text, count(*) AS accidents
FROM accidents
WHERE place_text <> ''
GROUP BY place_text
QUALIFY count(*) * 2000 >= sum(count(*)) OVER ()
