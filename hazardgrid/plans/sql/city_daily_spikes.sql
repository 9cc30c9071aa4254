-- uses: accidents
WITH daily AS (
    SELECT city, occurred_at::DATE AS day, count(*) AS n
    FROM accidents
    WHERE city IS NOT NULL AND occurred_at IS NOT NULL
    GROUP BY ALL
),
calendar AS (
    SELECT city, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM daily
    GROUP BY city
),
series AS (SELECT city, day, coalesce(n, 0) AS n FROM calendar LEFT JOIN daily USING (city, day))
SELECT
    city,
    day,
    n AS accidents,
    (sum(n) OVER (PARTITION BY city ORDER BY day ROWS 6 PRECEDING))::BIGINT AS week_total,
    CASE WHEN count(*) OVER weeks = 28 THEN avg(n) OVER weeks END AS baseline,
    (n - baseline) / nullif(stddev_pop(n) OVER weeks, 0) AS z_score,
    coalesce(n >= 5 AND round(z_score, 6) > 3, false) AS spike
FROM series
WINDOW weeks AS (PARTITION BY city ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
