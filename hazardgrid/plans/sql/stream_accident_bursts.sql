-- uses: accidents
WITH paused AS (
    SELECT *, occurred_at > lag(occurred_at) OVER cell + INTERVAL 3600 SECOND AS after_pause
    FROM accidents
    WHERE occurred_at IS NOT NULL
    WINDOW cell AS (PARTITION BY grid_lat, grid_lng ORDER BY occurred_at)
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER cell AS burst
    FROM paused
    WINDOW cell AS (PARTITION BY grid_lat, grid_lng ORDER BY occurred_at)
)
SELECT
    grid_lat,
    grid_lng,
    min(occurred_at) AS started_at,
    max(occurred_at) AS ended_at,
    count(*) AS accidents,
    sum(deaths)::BIGINT AS deaths,
    sum(injuries)::BIGINT AS injuries
FROM numbered
GROUP BY grid_lat, grid_lng, burst
HAVING started_at < ended_at
