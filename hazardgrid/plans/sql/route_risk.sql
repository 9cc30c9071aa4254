-- uses: risk_grid
WITH usable AS (
    SELECT * FROM (SELECT route_id, unnest(waypoints, recursive := true) FROM planned_routes)
    WHERE lat BETWEEN 21.5 AND 26.5 AND lng BETWEEN 119 AND 122.5
),
distances AS (
    SELECT
        route_id, grid_lat, grid_lng, risk_score_raw, risk_score,
        2 * 6371 * asin(least(1, sqrt(
            sin(radians(grid_lat - lat) / 2) ^ 2
            + cos(radians(lat)) * cos(radians(grid_lat)) * sin(radians(grid_lng - lng) / 2) ^ 2
        ))) AS km
    FROM usable JOIN risk_grid ON grid_lat BETWEEN lat - 0.02 AND lat + 0.02
),
corridors AS (SELECT DISTINCT * EXCLUDE (km) FROM distances WHERE km <= 1),
scored AS (
    SELECT
        route_id,
        journey_id,
        (SELECT count(*) FROM usable WHERE usable.route_id = r.route_id) AS usable_waypoints,
        count(risk_score) AS corridor_cells,
        count(*) FILTER (risk_score >= 70) AS high_cells,
        coalesce(sum(risk_score_raw), 0)::BIGINT AS corridor_raw_score,
        max(risk_score) AS max_risk_score
    FROM planned_routes r LEFT JOIN corridors USING (route_id)
    GROUP BY r.route_id, journey_id
)
SELECT
    *,
    usable_waypoints >= 2 AND 1 = row_number() OVER (
        PARTITION BY journey_id, usable_waypoints >= 2 ORDER BY corridor_raw_score, route_id
    ) AS recommended
FROM scored
