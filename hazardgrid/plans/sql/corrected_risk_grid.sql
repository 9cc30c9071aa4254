-- uses: parties, accidents, risk_grid, same_accident_reports, recover_coordinates
WITH counted AS (
    SELECT grid_lat, grid_lng, harm
    FROM accidents
    WHERE record_id NOT IN (SELECT record_id FROM same_accident_reports WHERE record_id <> group_id)
    UNION ALL
    SELECT round(round(r.lat / 1e-2) * 1e-2, 6), round(round(r.lng / 1e-2) * 1e-2, 6), harm
    FROM recover_coordinates r JOIN parties USING (record_id)
    WHERE method <> 'none'
),
corrected AS (
    SELECT
        grid_lat,
        grid_lng,
        count(*) AS accidents,
        sum(harm)::BIGINT AS raw,
        round(sum(harm) / max(sum(harm)) OVER () * 100, 1) AS score
    FROM counted
    GROUP BY grid_lat, grid_lng
)
SELECT
    grid_lat,
    grid_lng,
    coalesce(total_accidents, 0) AS old_accidents,
    coalesce(accidents, 0) AS new_accidents,
    coalesce(risk_score_raw, 0) AS old_raw_score,
    coalesce(raw, 0) AS new_raw_score,
    coalesce(risk_score, 0) AS old_risk_score,
    coalesce(score, 0) AS new_risk_score,
    coalesce(risk_level, 'NO_DATA') AS old_level,
    CASE WHEN score >= 70 THEN 'HIGH' WHEN score >= 40 THEN 'MEDIUM' WHEN score >= 0 THEN 'LOW'
        ELSE 'NO_DATA' END AS new_level,
    CASE WHEN old_accidents = 0 THEN 'added' WHEN new_accidents = 0 THEN 'removed'
        WHEN old_accidents <> new_accidents OR old_raw_score <> new_raw_score THEN 'changed'
        WHEN old_risk_score <> new_risk_score THEN 'rescaled' ELSE 'same' END AS change
FROM risk_grid FULL JOIN corrected USING (grid_lat, grid_lng)
