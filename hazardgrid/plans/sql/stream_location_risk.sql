-- uses: location_risk
SELECT point_id, asked_at, answer.* EXCLUDE (point_id, nearest_accidents, nearest_risk_score)
FROM query_points JOIN location_risk answer USING (point_id)
