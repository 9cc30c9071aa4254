-- uses: policy_cells
WITH means AS (
    SELECT policy_id, round(sum(round(risk_score * 10)) / count(*)) / 10 AS mean
    FROM policy_cells
    GROUP BY policy_id
),
days AS (
    SELECT *, unnest(range(start_date, end_date, INTERVAL 1 DAY)) AS day
    FROM motor_policies LEFT JOIN means USING (policy_id)
)
SELECT
    insurer,
    date_trunc('month', day)::DATE AS month_start,
    CASE WHEN NOT coalesce(abs(lat) <= 90 AND abs(lng) <= 180, false) THEN 'INVALID'
        WHEN mean IS NULL THEN 'NO_DATA'
        WHEN mean >= 70 THEN 'HIGH' WHEN mean >= 40 THEN 'MEDIUM' ELSE 'LOW' END AS risk_level,
    count(DISTINCT policy_id) AS policies,
    count(*) AS covered_days,
    sum(coalesce(premium, 0) / (end_date - start_date)) AS earned_premium
FROM days
GROUP BY ALL
