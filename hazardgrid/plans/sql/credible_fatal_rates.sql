-- uses: accidents
WITH cells AS (
    SELECT
        grid_lat,
        grid_lng,
        count(*) AS n,
        count(*) FILTER (deaths > 0) AS fatal,
        (SELECT avg((deaths > 0)::INTEGER) FROM accidents) AS m
    FROM accidents
    GROUP BY grid_lat, grid_lng
),
between_cells AS (
    SELECT greatest(sum(n * (fatal / n - m) ^ 2) / sum(n) - max(m) / avg(n), 0) AS a FROM cells
)
SELECT
    grid_lat,
    grid_lng,
    n AS accidents,
    fatal AS fatal_accidents,
    CASE WHEN a > 0 THEN a / (a + m / n) ELSE 0 END AS credibility,
    m + credibility * (fatal / n - m) AS fatal_rate
FROM cells, between_cells
