-- uses: risk_grid
SELECT
    grid_lat,
    grid_lng,
    risk_score_raw,
    rank() OVER worst_first AS risk_rank,
    100 * cume_dist() OVER (ORDER BY risk_score_raw) AS percentile,
    sum(risk_score_raw) OVER worst_first / sum(risk_score_raw) OVER () AS cumulative_raw_share,
    sum(total_deaths) OVER worst_first / nullif(sum(total_deaths) OVER (), 0)
        AS cumulative_death_share
FROM risk_grid
WINDOW worst_first AS (ORDER BY risk_score_raw DESC)
