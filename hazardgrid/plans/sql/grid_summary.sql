-- uses: accidents
SELECT
    count(DISTINCT (grid_lat, grid_lng)) AS total_grid_cells,
    count(*) AS total_accidents,
    coalesce(sum(deaths), 0)::BIGINT AS total_deaths,
    coalesce(sum(injuries), 0)::BIGINT AS total_injuries,
    count(*) FILTER (severity_class = 'A1') AS a1_fatal_accidents,
    count(*) FILTER (severity_class = 'A2') AS a2_injury_accidents
FROM accidents
