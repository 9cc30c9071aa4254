-- uses: accidents
WITH tests AS (SELECT m::INTEGER AS m, top_n FROM range(2, 13) a (m), unnest([10, 20, 100]) b (top_n)),
listed AS (
    SELECT m, top_n, grid_lat, grid_lng, true AS caught
    FROM tests JOIN accidents ON month >= 1 AND month < m
    GROUP BY m, top_n, grid_lat, grid_lng
    QUALIFY top_n >= row_number() OVER (
        PARTITION BY m, top_n ORDER BY sum(harm) DESC, grid_lat, grid_lng
    )
),
outcomes AS (
    SELECT tests.*, record_id, deaths, grid_lat, grid_lng FROM tests LEFT JOIN accidents ON month = m
)
SELECT
    m AS month,
    top_n,
    (SELECT count(*) FROM listed l WHERE l.m = o.m AND l.top_n = o.top_n) AS hotspot_cells,
    count(record_id) AS accidents,
    coalesce(sum(o.deaths), 0)::BIGINT AS deaths,
    count(caught) AS caught_accidents,
    coalesce(sum(o.deaths) FILTER (caught), 0)::BIGINT AS caught_deaths,
    count(caught) / nullif(count(record_id), 0) AS caught_share
FROM outcomes o LEFT JOIN listed USING (m, top_n, grid_lat, grid_lng)
GROUP BY o.m, o.top_n
