-- uses: accidents
SELECT
    grid_lat,
    grid_lng,
    count(*) AS accidents,
    max(occurred_at)::DATE AS last_accident_date,
    sum(harm * 0.5 ^ ((DATE '2025-12-31' - occurred_at::DATE) / 90)) AS weighted_raw,
    coalesce(weighted_raw / nullif(max(weighted_raw) OVER (), 0) * 100, 0) AS weighted_score
FROM accidents
WHERE occurred_at::DATE <= DATE '2025-12-31'
GROUP BY grid_lat, grid_lng
