-- uses: grid_summary
SELECT
    (SELECT count(*) FROM party_records) AS raw_records,
    total_accidents AS run_accidents,
    total_deaths AS run_deaths,
    total_injuries AS run_injuries,
    total_grid_cells AS run_cells
FROM grid_summary
