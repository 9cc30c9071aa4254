-- uses: cells_in_radius
WITH circles AS (
    SELECT
        point_id,
        coalesce(abs(lat) <= 90 AND abs(lng) <= 180, false) AS valid,
        round(sum(round(risk_score * 10)) / count(km)) / 10 AS mean,
        max(risk_score) AS max_risk_score,
        coalesce(sum(total_accidents), 0)::BIGINT AS total_accidents,
        coalesce(sum(total_deaths), 0)::BIGINT AS total_deaths,
        coalesce(sum(total_injuries), 0)::BIGINT AS total_injuries,
        count(km) AS cells
    FROM query_points LEFT JOIN cells_in_radius USING (point_id)
    GROUP BY ALL
)
SELECT
    point_id,
    CASE WHEN valid THEN coalesce(mean, 0) END AS risk_score,
    max_risk_score,
    CASE WHEN NOT valid THEN 'INVALID' WHEN cells = 0 THEN 'NO_DATA'
        WHEN mean >= 70 THEN 'HIGH' WHEN mean >= 40 THEN 'MEDIUM' ELSE 'LOW' END AS risk_level,
    total_accidents,
    total_deaths,
    total_injuries,
    cells AS cells_in_radius
FROM circles
