-- uses: policy_cells, accidents
WITH nearby AS (
    SELECT policy_id, count(*) AS n, sum(harm)::BIGINT AS raw
    FROM motor_policies JOIN policy_cells USING (policy_id) JOIN accidents USING (grid_lat, grid_lng)
    WHERE start_date - occurred_at::DATE BETWEEN 1 AND 90
    GROUP BY policy_id
),
located AS (
    SELECT
        policy_id,
        coalesce(n, 0) AS prior_accidents,
        coalesce(raw, 0) AS prior_raw_score,
        100 * (rank() OVER (PARTITION BY insurer ORDER BY prior_raw_score) - 1)
            / count(*) OVER (PARTITION BY insurer) AS insurer_percentile
    FROM motor_policies LEFT JOIN nearby USING (policy_id)
    WHERE lat BETWEEN 21.5 AND 26.5 AND lng BETWEEN 119 AND 122.5
)
SELECT policy_id, insurer, prior_accidents, prior_raw_score, insurer_percentile
FROM motor_policies LEFT JOIN located USING (policy_id)
