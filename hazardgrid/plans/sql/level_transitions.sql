-- uses: monthly_risk_grids
SELECT
    coalesce(earlier.risk_level, 'NO_DATA') AS from_level,
    coalesce(later.risk_level, 'NO_DATA') AS to_level,
    count(*) AS moves,
    moves / sum(moves) OVER (PARTITION BY from_level) AS share
FROM (SELECT * REPLACE (month + 1 AS month) FROM monthly_risk_grids) earlier
FULL JOIN monthly_risk_grids later USING (month, grid_lat, grid_lng)
WHERE month BETWEEN 2 AND 12
GROUP BY from_level, to_level
