-- uses: accidents
SELECT
    resolution,
    round(round(lat / resolution) * resolution, 6) AS grid_lat,
    round(round(lng / resolution) * resolution, 6) AS grid_lng,
    count(*) AS total_accidents,
    sum(deaths)::BIGINT AS total_deaths,
    sum(injuries)::BIGINT AS total_injuries,
    sum(harm)::BIGINT AS risk_score_raw,
    round(sum(harm) / max(sum(harm)) OVER (PARTITION BY resolution) * 100, 1) AS risk_score,
    CASE WHEN risk_score >= 70 THEN 'HIGH' WHEN risk_score >= 40 THEN 'MEDIUM' ELSE 'LOW' END
        AS risk_level
FROM accidents, unnest([1e-3, 5e-3, 1e-2, 5e-2, 1e-1]) t (resolution)
GROUP BY 1, 2, 3
