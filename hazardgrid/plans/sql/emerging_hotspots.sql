-- uses: accidents
WITH series AS (
    SELECT grid_lat, grid_lng, m, count(*) FILTER (month = m) AS n
    FROM accidents, range(1, 13) t (m)
    WHERE month BETWEEN 1 AND 12
    GROUP BY ALL
),
ties AS (SELECT grid_lat, grid_lng, n, count(*) AS t FROM series GROUP BY ALL),
variances AS (
    SELECT grid_lat, grid_lng, sum(n * t) AS total, (3828 - sum(t * (t - 1) * (2 * t + 5))) / 18 AS v
    FROM ties
    GROUP BY ALL
),
signs AS (
    SELECT grid_lat, grid_lng, sum(sign(later.n - earlier.n))::INTEGER AS trend_s
    FROM series earlier JOIN series later USING (grid_lat, grid_lng)
    WHERE earlier.m < later.m
    GROUP BY ALL
)
SELECT
    grid_lat,
    grid_lng,
    total::BIGINT AS accidents,
    trend_s,
    CASE WHEN v > 0 THEN (trend_s - sign(trend_s)) / sqrt(v) ELSE 0 END AS z_score,
    CASE WHEN z_score >= 1.96 THEN 'rising' WHEN z_score <= -1.96 THEN 'falling' ELSE 'steady' END
        AS trend
FROM signs JOIN variances USING (grid_lat, grid_lng)
