-- uses: accidents
WITH posted AS (
    SELECT *, try_cast(road_km AS DECIMAL(13, 6)) AS km
    FROM accidents
    WHERE road_name <> '' AND regexp_full_match(road_km, '[0-9]{1,6}([.][0-9]{1,6})?')
),
sections AS (
    SELECT
        road_name,
        floor(km * 2) / 2 AS start_km,
        count(*) AS n,
        sum(harm)::BIGINT AS raw,
        round(sum(harm) / max(sum(harm)) OVER () * 100, 1) AS score,
        first(lat ORDER BY km, record_id) AS a_lat,
        first(lng ORDER BY km, record_id) AS a_lng,
        last(lat ORDER BY km, record_id) AS b_lat,
        last(lng ORDER BY km, record_id) AS b_lng
    FROM posted
    GROUP BY 1, 2
),
asked AS (
    SELECT * FROM query_points
    WHERE isfinite(lat + lng) AND lat BETWEEN 21.5 AND 26.5 AND lng BETWEEN 119 AND 122.5
),
-- Every request against every line, in degrees of latitude from the request.
seen AS (
    SELECT
        point_id,
        sections.*,
        (a_lng - lng) * cos(radians(lat)) AS x,
        a_lat - lat AS y,
        (b_lng - a_lng) * cos(radians(lat)) AS dx,
        b_lat - a_lat AS dy
    FROM asked, sections
    WHERE 2 * 6371 * asin(sqrt(
        sin(radians(b_lat - a_lat) / 2) ^ 2
        + cos(radians(a_lat)) * cos(radians(b_lat)) * sin(radians(b_lng - a_lng) / 2) ^ 2
    )) <= 1
),
nearest AS (
    SELECT
        *,
        radians(6371) * CASE
            WHEN x * dx + y * dy >= 0 THEN sqrt(x * x + y * y)
            WHEN (x + dx) * dx + (y + dy) * dy <= 0 THEN sqrt((x + dx) ^ 2 + (y + dy) ^ 2)
            ELSE abs(x * dy - y * dx) / sqrt(dx * dx + dy * dy)
        END AS distance
    FROM seen
    WHERE distance <= 2e-1
    QUALIFY row_number() OVER (
        PARTITION BY point_id ORDER BY round(distance, 6), road_name, start_km
    ) = 1
)
SELECT
    point_id,
    road_name,
    start_km::DOUBLE AS start_km,
    round(distance, 3) AS distance_km,
    n AS accidents,
    raw AS risk_score_raw,
    score AS risk_score
FROM asked LEFT JOIN nearest USING (point_id)
