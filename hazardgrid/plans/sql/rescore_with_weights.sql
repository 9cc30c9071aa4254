-- uses: cell_totals
WITH weighted AS (
    SELECT
        scheme, grid_lat, grid_lng,
        per_death * total_deaths + per_injury * total_injuries + per_accident * total_accidents AS raw,
        rank() OVER (PARTITION BY scheme ORDER BY raw DESC) AS risk_rank
    FROM cell_totals, (
        VALUES ('standard', 10, 3, 1), ('frequency', 0, 0, 1), ('casualties', 1, 1, 0), ('deaths', 1, 0, 0)
    ) t (scheme, per_death, per_injury, per_accident)
)
SELECT
    scheme,
    grid_lat,
    grid_lng,
    raw AS risk_score_raw,
    coalesce(round(raw / nullif(max(raw) OVER (PARTITION BY scheme), 0) * 100, 1), 0) AS risk_score,
    CASE WHEN risk_score >= 70 THEN 'HIGH' WHEN risk_score >= 40 THEN 'MEDIUM' ELSE 'LOW' END
        AS risk_level,
    risk_rank,
    max(risk_rank) FILTER (scheme = 'standard') OVER (PARTITION BY grid_lat, grid_lng) - risk_rank
        AS rank_gain
FROM weighted
