-- uses: risk_grid
SELECT
    count(*) FILTER (risk_level = 'HIGH') AS high_risk_cells,
    count(*) FILTER (risk_level = 'MEDIUM') AS medium_risk_cells,
    count(*) FILTER (risk_level = 'LOW') AS low_risk_cells,
    round(sum(round(risk_score * 100)) / count(*)) / 100 AS avg_risk_score,
    max(risk_score) AS max_risk_score
FROM risk_grid
