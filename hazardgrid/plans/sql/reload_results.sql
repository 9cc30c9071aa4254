-- uses: risk_grid, city_stats, hourly_stats, top_causes
WITH stored (table_name, null_key, accident_count, deaths) AS (
    SELECT 'risk_grid', grid_lat IS NULL, total_accidents, total_deaths FROM risk_grid
    UNION ALL SELECT 'city_stats', city IS NULL, total_accidents, total_deaths FROM city_stats
    UNION ALL SELECT 'hourly_stats', hour IS NULL, accident_count, deaths FROM hourly_stats
    UNION ALL SELECT 'top_causes', cause IS NULL, count, deaths FROM top_causes
)
SELECT
    table_name,
    count(null_key) AS row_count,
    count(*) FILTER (null_key) AS null_keys,
    coalesce(sum(accident_count), 0)::BIGINT AS accidents,
    coalesce(sum(deaths), 0)::BIGINT AS deaths,
    (SELECT count(*) FROM accidents) - coalesce(sum(accident_count), 0)::BIGINT AS accidents_left_out
FROM unnest(['risk_grid', 'city_stats', 'hourly_stats', 'top_causes', 'missing']) t (table_name)
LEFT JOIN stored USING (table_name)
GROUP BY table_name
