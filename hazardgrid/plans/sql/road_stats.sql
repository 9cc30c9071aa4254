-- uses: accidents
WITH gaps AS (
    SELECT
        *,
        epoch(occurred_at - lag(occurred_at) OVER (PARTITION BY road_name ORDER BY occurred_at)) AS gap
    FROM accidents
    WHERE road_name <> ''
)
SELECT
    road_name,
    count(*) AS accidents,
    sum(harm)::BIGINT AS risk_score_raw,
    count(DISTINCT (grid_lat, grid_lng)) AS cells,
    median(gap) AS median_gap_seconds,
    max(gap)::BIGINT AS longest_gap_seconds
FROM gaps
GROUP BY road_name
