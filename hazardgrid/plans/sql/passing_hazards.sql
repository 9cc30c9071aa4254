-- uses: accidents
WITH placed AS (
    SELECT round(lat / 1e-3)::INT AS y, round(lng / 1e-3)::INT AS x, occurred_at::DATE AS day
    FROM accidents
    WHERE occurred_at IS NOT NULL
),
site_days AS (
    SELECT s.y, s.x, day, count(*) AS n
    FROM (SELECT DISTINCT y, x FROM placed) s
    JOIN placed a ON a.y BETWEEN s.y - 1 AND s.y + 1 AND a.x BETWEEN s.x - 1 AND s.x + 1
    GROUP BY ALL
),
periods AS (
    SELECT
        y,
        x,
        a.day AS first_day,
        b.day AS last_day,
        sum(d.n) FILTER (d.day BETWEEN a.day AND b.day)::BIGINT AS c,
        sum(d.n) AS total
    FROM site_days a JOIN site_days b USING (y, x) JOIN site_days d USING (y, x)
    WHERE b.day - a.day BETWEEN 0 AND 27
    GROUP BY ALL
    HAVING c >= 5
),
weighed AS (
    SELECT
        *,
        total * (SELECT count(*) FROM placed WHERE day BETWEEN first_day AND last_day)
            / (SELECT count(*) FROM placed) AS expected
    FROM periods
),
candidates AS (
    SELECT *, c * ln(c / expected) - c + expected AS strength
    FROM weighed
    WHERE c > expected AND strength >= 8
)
SELECT
    round(y * 1e-3, 6) AS grid_lat,
    round(x * 1e-3, 6) AS grid_lng,
    first_day,
    last_day,
    c AS accidents,
    expected,
    strength
FROM candidates own
WHERE NOT EXISTS (
    SELECT 1 FROM candidates rival
    WHERE abs(rival.y - own.y) <= 2 AND abs(rival.x - own.x) <= 2
        AND rival.first_day <= own.last_day AND own.first_day <= rival.last_day
        AND (-round(rival.strength, 6), rival.first_day, rival.last_day, rival.y, rival.x)
            < (-round(own.strength, 6), own.first_day, own.last_day, own.y, own.x)
)
