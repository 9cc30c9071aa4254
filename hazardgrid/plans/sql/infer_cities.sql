-- uses: accidents
WITH votes AS (
    SELECT lost.record_id, other.city, count(*) AS votes
    FROM accidents lost
    JOIN accidents other
        ON abs(other.grid_lat - lost.grid_lat) < 0.015
        AND abs(other.grid_lng - lost.grid_lng) < 0.015
    WHERE lost.city IS NULL AND other.city IS NOT NULL
    GROUP BY ALL
),
leaders AS (
    SELECT record_id, first(city ORDER BY votes DESC, city) AS city, max(votes) / sum(votes) AS share
    FROM votes
    GROUP BY record_id
)
SELECT record_id, leaders.city, share
FROM accidents LEFT JOIN leaders USING (record_id)
WHERE accidents.city IS NULL
