-- uses: accidents
WITH known AS (
    SELECT
        city,
        date_trunc('month', occurred_at)::DATE AS month_start,
        DATE '2025-12-31' - occurred_at::DATE AS age,
        greatest(received_at::DATE - occurred_at::DATE, 0) AS delay
    FROM accidents
    WHERE occurred_at < DATE '2026-01-01' AND received_at < DATE '2026-01-01'
),
-- By how much the known accidents grow on each day after they happened.
growth AS (
    SELECT days, count(*) FILTER (delay <= days) / nullif(count(*) FILTER (delay < days), 0) AS factor
    FROM (SELECT DISTINCT delay AS days FROM known) JOIN known ON age >= days
    GROUP BY days
),
calendar AS (
    SELECT
        date_trunc('month', DATE '2025-12-31' - age::INT)::DATE AS month_start,
        1 / coalesce(product(factor), 1) AS completeness
    FROM (SELECT unnest(range(0, max(age) + 1)) AS age FROM known) LEFT JOIN growth ON days > age
    GROUP BY age
),
known_days AS (
    SELECT sum(completeness) AS known_days
    FROM calendar
    WHERE month_start IN (SELECT month_start FROM known)
        OR month_start > (SELECT max(month_start) FROM known)
),
rates AS (SELECT city, count(*) / any_value(known_days) AS rate FROM known, known_days GROUP BY city),
months AS (SELECT month_start, sum(1 - completeness) AS missing_days FROM calendar GROUP BY month_start)
SELECT
    rates.city,
    months.month_start,
    count(age) AS reported,
    any_value(rate * missing_days) AS still_expected
FROM rates CROSS JOIN months
LEFT JOIN known ON known.city IS NOT DISTINCT FROM rates.city AND known.month_start = months.month_start
GROUP BY rates.city, months.month_start
