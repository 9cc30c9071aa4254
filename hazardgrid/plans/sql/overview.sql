-- uses: top_cities, grid_summary, risk_distribution
SELECT
    c.city_rank,
    c.city,
    c.total_accidents AS city_accidents,
    c.total_deaths AS city_deaths,
    c.total_injuries AS city_injuries,
    c.avg_speed_limit AS city_avg_speed_limit,
    s.*,
    d.*
FROM grid_summary s POSITIONAL JOIN risk_distribution d LEFT JOIN top_cities c ON true
