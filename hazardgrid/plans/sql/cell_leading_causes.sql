-- uses: accidents
WITH causes AS (
    SELECT grid_lat, grid_lng, cause, count(*) AS n, sum(deaths)::BIGINT AS deaths
    FROM accidents
    WHERE cause IS NOT NULL
    GROUP BY ALL
)
SELECT
    grid_lat,
    grid_lng,
    (row_number() OVER (cell ORDER BY n DESC, deaths DESC, cause))::INTEGER AS cause_rank,
    cause,
    n AS accidents,
    deaths,
    n / sum(n) OVER cell AS share
FROM causes
WINDOW cell AS (PARTITION BY grid_lat, grid_lng)
QUALIFY cause_rank <= 3
