-- uses: city_stats
SELECT (row_number() OVER (ORDER BY total_accidents DESC, city))::INTEGER AS city_rank, *
FROM city_stats
QUALIFY city_rank <= 10
