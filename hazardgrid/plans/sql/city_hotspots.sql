-- uses: accidents, risk_grid
SELECT
    city,
    (row_number() OVER worst_first)::INTEGER AS cell_rank,
    grid_lat,
    grid_lng,
    count(*) AS accidents,
    sum(harm)::BIGINT AS risk_score_raw,
    round(sum(harm) / max(sum(harm)) OVER (PARTITION BY city) * 100, 1) AS city_score,
    any_value(risk_score) AS risk_score
FROM accidents JOIN risk_grid USING (grid_lat, grid_lng)
WHERE city IS NOT NULL
GROUP BY city, grid_lat, grid_lng
WINDOW worst_first AS (PARTITION BY city ORDER BY sum(harm) DESC, grid_lat, grid_lng)
QUALIFY cell_rank <= 10
