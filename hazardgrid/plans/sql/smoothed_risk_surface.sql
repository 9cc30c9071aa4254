-- uses: risk_grid
WITH spread AS (
    SELECT
        round(grid_lat + north / 100, 6) AS lat,
        round(grid_lng + east / 100, 6) AS lng,
        risk_score_raw AS raw,
        2 * 6371 * asin(least(1, sqrt(
            sin(radians(grid_lat - lat) / 2) ^ 2
            + cos(radians(lat)) * cos(radians(grid_lat)) * sin(radians(grid_lng - lng) / 2) ^ 2
        ))) AS km
    FROM risk_grid, range(-4, 5) n (north), range(-4, 5) e (east)
)
SELECT
    lat AS grid_lat,
    lng AS grid_lng,
    coalesce(max(raw) FILTER (km = 0), 0) AS risk_score_raw,
    count(*) AS source_cells,
    sum(raw * (1 - (km / 2.5) ^ 2) ^ 2) AS smoothed_raw,
    smoothed_raw / max(smoothed_raw) OVER () * 100 AS smoothed_score
FROM spread
WHERE km < 2.5
GROUP BY lat, lng
