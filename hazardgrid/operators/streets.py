"""Build scored road sections from accident reports and match locations to the nearest section."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardgrid.functions import double, geo, measures
from hazardgrid.joins import broadcast_if_small, materialize_lookup
from hazardgrid.operators.cleaning import filter_bounds
from hazardgrid.operators.grid import normalize_score, weighted_score
from hazardgrid.operators.ranking import with_row_number
from hazardgrid.operators.roads import MILLIMETRES_PER_KM, with_kilometre_post
from hazardgrid.runtime import materialize_with_metrics

_FROM = geo.position("from_")
_TO = geo.position("to_")
_METRIC_COLUMNS = ["accidents", "risk_score_raw", "risk_score"]


def build_road_sections(
    accidents: DataFrame, length_km: float = 0.5, max_line_km: float = 1.0
) -> DataFrame:
    """Split roads into sections by kilometre post and score them relative to the riskiest section.

    Each section is a line segment from its first accident (``from_``) to its last (``to_``),
    ordered by post, then record id. Endpoints more than ``max_line_km`` apart cannot both be
    correct, so they are set to null.
    """
    length_mm = round(length_km * MILLIMETRES_PER_KM)
    start_km = (
        F.floor(F.col("post") / length_mm) * length_mm / MILLIMETRES_PER_KM
    ).alias("start_km")
    location = F.struct("post", "record_id", *geo.ROW_POSITION)
    sections = (
        with_kilometre_post(accidents)
        .groupBy("road_name", start_km)
        .agg(
            *measures.casualty_totals("total_"),
            F.min(location).alias("head"),
            F.max(location).alias("tail"),
        )
    )
    start = geo.position("head.")
    end = geo.position("tail.")
    is_valid_line = geo.distance_km(start, end) <= max_line_km
    endpoints = (
        F.when(is_valid_line, F.col(coord)).alias(name)
        for coord, name in zip(start + end, _FROM + _TO)
    )
    scored = normalize_score(weighted_score(sections))
    renamed = scored.withColumnRenamed("total_accidents", "accidents")
    return renamed.select("road_name", "start_km", *_METRIC_COLUMNS, *endpoints)


def street_risk(
    points: DataFrame, sections: DataFrame, radius_km: float = 0.2
) -> DataFrame:
    """Match each request in the service area to the nearest section within ``radius_km``, if any.

    ``sections`` comes from ``build_road_sections``. Distances use a planar projection centred on
    the request, and ties at millimetre precision are broken by road name, then start. Lines are
    indexed by every small tile they pass near, so each request probes a single tile and is reduced
    to one row before any shuffle.
    """
    with_geometry = sections.dropna(subset=list(_FROM))
    numbered = with_row_number(
        with_geometry, ["road_name", "start_km"], F.left("road_name", F.lit(2)), "line"
    )
    lines, metrics = materialize_with_metrics(numbered, lines="count(*)")

    line_index = lines.select("line", *_FROM, *_TO)
    requests = filter_bounds(points)
    for tile_column, coord, start, end, radius_deg in zip(
        ("row", "column"), geo.ROW_POSITION, _FROM, _TO, geo.reach_in_degrees(radius_km)
    ):
        min_tile, max_tile = (
            F.floor(bound_fn(start, end) / radius_deg)
            for bound_fn in (F.least, F.greatest)
        )
        line_index = line_index.withColumn(
            tile_column, F.explode(F.sequence(min_tile - 1, max_tile + 1))
        )
        requests = requests.withColumn(tile_column, F.floor(F.col(coord) / radius_deg))

    in_radius = F.col("distance_km") <= radius_km
    sort_key = F.when(
        in_radius, F.shiftleft(geo.to_millimetres("distance_km"), 32) + F.col("line")
    )
    return (
        _with_distance_to_line(
            requests.join(materialize_lookup(line_index), ["row", "column"], "left")
        )
        .withColumn("nearness", sort_key)
        .groupBy("point_id")
        .agg(
            *(
                F.min_by(name, "nearness").alias(name)
                for name in ("line", "distance_km")
            )
        )
        .join(broadcast_if_small(lines, metrics["lines"]), "line", "left")
        .withColumn("distance_km", geo.round_to("distance_km", 3))
        .select("point_id", "road_name", "start_km", "distance_km", *_METRIC_COLUMNS)
    )


def _with_distance_to_line(pairs: DataFrame) -> DataFrame:
    """Add the point-to-segment ``distance_km``, using a planar projection centred on the point."""
    km_per_degree = double(geo.KM_PER_DEGREE)
    segment_fraction = "coalesce(try_divide(-(x * dx + y * dy), dx * dx + dy * dy), 0)"
    return (
        pairs.selectExpr("*", f"{km_per_degree} * cos(radians(lat)) AS east")
        .selectExpr(
            "*",
            "(from_lng - lng) * east AS x",
            f"(from_lat - lat) * {km_per_degree} AS y",
            "(to_lng - from_lng) * east AS dx",
            f"(to_lat - from_lat) * {km_per_degree} AS dy",
        )
        .selectExpr("*", f"least(greatest({segment_fraction}, 0), 1) AS along")
        .selectExpr(
            "*", "sqrt(pow(x + along * dx, 2) + pow(y + along * dy, 2)) AS distance_km"
        )
    )
