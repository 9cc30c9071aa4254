-- uses: accidents
SELECT cause, count(*) AS count, sum(deaths)::BIGINT AS deaths FROM accidents GROUP BY cause
