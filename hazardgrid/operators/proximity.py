"""Radius queries for the risk around a single location or a DataFrame of requests.

A cell is included in full if its centre is within the radius, and excluded otherwise. Requests are
rows with a unique ``point_id``, ``lat``, ``lng`` and ``radius_km``.
"""

import dataclasses
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazardgrid.config import DEFAULT_RADIUS_KM
from hazardgrid.functions import double, geo, measures, scoring
from hazardgrid.joins import join_large, spread
from hazardgrid.operators.cell_index import CellIndex, distance_sort_key
from hazardgrid.operators.cleaning import assign_cells, filter_bounds
from hazardgrid.operators.grid import TOTAL_COLUMNS, with_cell_values
from hazardgrid.operators.ranking import with_row_number
from hazardgrid.schemas import CELL_KEYS, RISK_RESPONSE

SUMMARY_COLUMNS = [
    "risk_score",
    "max_risk_score",
    "risk_level",
    *TOTAL_COLUMNS,
    "cells_in_radius",
]
NEAREST_COLUMNS = {
    "nearest_grid_lat": "grid_lat",
    "nearest_grid_lng": "grid_lng",
    "nearest_distance_km": "distance_km",
    "nearest_accidents": "total_accidents",
    "nearest_risk_score": "risk_score",
}

_CIRCLE_COLUMNS = ["lat", "lng", "radius_km"]

# A radius of at least this size covers so many cells that it is searched by block.
_LARGE_RADIUS_KM = 15.0
_BLOCK_SIDE = 9

# Identical large-radius requests share a search, salted into this many buckets to avoid skew.
_SALT_BUCKETS = 1024


def with_distance_to(cells: DataFrame, lat: float, lng: float) -> DataFrame:
    """Add each cell's ``distance_km`` from one location.

    Raises:
        ValueError: if a coordinate is missing, unparseable or out of range.
    """
    location = geo.Position(*map(double, geo.validate_location(lat, lng)))
    return cells.withColumn("distance_km", geo.distance_km(location, geo.GRID_POSITION))


def cells_within(
    grid: DataFrame, lat: float, lng: float, radius_km: float | None = None
) -> DataFrame:
    """Return the cells within the radius of a location, nearest first, with a ``nearness_rank``.

    Raises:
        ValueError: if a coordinate is missing, unparseable or out of range.
    """
    lat, lng = geo.validate_location(lat, lng)
    radius_km = DEFAULT_RADIUS_KM if radius_km is None else radius_km
    if math.isnan(radius_km):
        grid = grid.limit(0)
    # The range filter can be pushed down to the scan of a stored grid; the distance filter cannot.
    radius_degrees = radius_km / geo.KM_PER_DEGREE + 1e-9
    lat_band = grid.filter(
        F.col("grid_lat").between(lat - radius_degrees, lat + radius_degrees)
    )
    nearby = with_distance_to(lat_band, lat, lng).filter(
        F.col("distance_km") <= radius_km
    )
    distance_mm = geo.to_millimetres("distance_km")
    ranked = with_row_number(
        nearby, [distance_mm, *CELL_KEYS], F.floor(distance_mm / 1e6), "nearness_rank"
    )
    return ranked.orderBy("nearness_rank")


def radius_join(points: DataFrame, index: CellIndex) -> DataFrame:
    """Join each request to the cells within its radius, adding the unrounded ``distance_km``.

    A null radius uses the default. Invalid points and negative or NaN radii match nothing. A
    large-radius request scans only non-empty blocks instead of every possible cell position.
    """
    points = spread(_with_default_radius(points), "point_id")
    radius = F.col("radius_km")
    blocks = index.blocks(
        _BLOCK_SIDE, F.collect_list(F.struct(*index.cells.columns)).alias("held")
    )
    large_radius_matches = (
        blocks.within(
            points.filter(_is_large_radius()), radius + blocks.half_diagonal_km
        )
        .select(*points.columns, F.inline("held"))
        .withColumn("distance_km", geo.distance_km(geo.ROW_POSITION, geo.GRID_POSITION))
        .filter(F.col("distance_km") <= radius)
    )
    return index.within(points.filter(~_is_large_radius()), radius).unionByName(
        large_radius_matches
    )


def location_risk(points: DataFrame, index: CellIndex) -> DataFrame:
    """Add the ``RISK_RESPONSE`` columns to each request: the risk and nearest cell in its radius.

    The score is the unweighted mean of the cell scores. A request with no cells is ``NO_DATA``
    with score 0, and one with invalid coordinates is ``INVALID`` with a null score.

    Requests are shuffled once. Their cells are matched and aggregated in the same task.
    """
    points = _with_default_radius(points)
    partials = _to_partial_aggregates(index)
    small_radius_totals = _search_cell_by_cell(
        points.filter(~_is_large_radius()), partials, F.col("radius_km")
    )
    large_radius_totals = _search_by_blocks(points.filter(_is_large_radius()), partials)
    return _format_responses(
        small_radius_totals.unionByName(large_radius_totals)
    ).select(*points.columns, *RISK_RESPONSE.names)


def with_risk_level(rows: DataFrame, key: str, index: CellIndex) -> DataFrame:
    """Add the ``risk_level`` within the default radius of each row's position."""
    radius = F.lit(DEFAULT_RADIUS_KM)
    responses = _format_responses(
        _search_cell_by_cell(rows, _to_partial_aggregates(index), radius, key)
    )
    return responses.select(*rows.columns, "risk_level")


def summarise_within_radius(points: DataFrame, index: CellIndex) -> DataFrame:
    """Return the score, level and totals within each request's radius, without nearest-cell columns."""
    return location_risk(points, index).select("point_id", *SUMMARY_COLUMNS)


def nearest_cell(points: DataFrame, index: CellIndex) -> DataFrame:
    """Return the nearest cell within the radius for each request that has one."""
    responses = location_risk(points, index).filter("cells_in_radius > 0")
    return responses.select("point_id", *NEAREST_COLUMNS)


def find_changed_responses(
    points: DataFrame, old_index: CellIndex, new_index: CellIndex
) -> DataFrame:
    """Return the requests whose responses differ between two grids, with the type of ``change``.

    The order of precedence is ``level``, ``totals``, then ``score``. A new maximum raw score
    rescales all other cells, so scores can also change far from any corrected accident.
    """
    compared_columns = {"risk_score": "risk_score", "level": "risk_level"}
    compared_columns |= {name.removeprefix("total_"): name for name in TOTAL_COLUMNS}

    def compute_responses(index: CellIndex, prefix: str) -> DataFrame:
        select_exprs = (
            f"{source} AS {prefix}_{name}" for name, source in compared_columns.items()
        )
        return location_risk(points.filter(geo.is_valid_position()), index).selectExpr(
            "point_id", *select_exprs
        )

    def any_changed(*names: str) -> Column:
        return F.expr(" OR ".join(f"old_{name} != new_{name}" for name in names))

    change_type = (
        F.when(any_changed("level"), "level")
        .when(any_changed("accidents", "deaths", "injuries"), "totals")
        .when(any_changed("risk_score"), "score")
    )
    return (
        join_large(
            compute_responses(old_index, "old"),
            compute_responses(new_index, "new"),
            ["point_id"],
        )
        .select(
            "point_id",
            *(
                f"{prefix}_{name}"
                for name in compared_columns
                for prefix in ("old", "new")
            ),
        )
        .withColumn("change", change_type)
        .dropna(subset="change")
    )


def compute_request_coverage(points: DataFrame, index: CellIndex) -> DataFrame:
    """Count total, NO_DATA and HIGH requests per cell of the service area."""
    responses = location_risk(
        filter_bounds(points.select("point_id", *_CIRCLE_COLUMNS)), index
    )
    level_counts = measures.conditional_counts(
        no_data_requests=f"risk_level = '{scoring.NO_DATA}'",
        high_requests=f"risk_level = '{scoring.HIGH}'",
    )
    return (
        assign_cells(responses, index.resolution)
        .groupBy(*CELL_KEYS)
        .agg(F.count("*").alias("requests"), *level_counts)
        .withColumn("no_data_share", F.expr("no_data_requests / requests"))
        .transform(with_cell_values, index.cells, "total_accidents")
        .withColumnRenamed("total_accidents", "cell_accidents")
        .fillna(0, ["cell_accidents"])
    )


def _with_default_radius(points: DataFrame) -> DataFrame:
    return points.withColumn(
        "radius_km", F.coalesce("radius_km", F.lit(DEFAULT_RADIUS_KM))
    )


def _is_large_radius() -> Column:
    return F.col("radius_km").between(_LARGE_RADIUS_KM, math.inf)


def _to_partial_aggregates(index: CellIndex) -> CellIndex:
    """Convert the cells to partial aggregates: mergeable rows that can represent one cell or many."""
    score_tenths = scoring.score_to_tenths("risk_score").alias("tenths")
    cell_count = F.expr("1L AS cells")
    partials = index.cells.select(
        *CELL_KEYS, "slot", *TOTAL_COLUMNS, "risk_score", score_tenths, cell_count
    )
    return dataclasses.replace(index, cells=partials)


def _search_cell_by_cell(
    points: DataFrame, partials: CellIndex, radius_km: Column, key: str = "point_id"
) -> DataFrame:
    return _merge_partial_aggregates(
        partials.within(spread(points, key), radius_km, "left"), points.columns
    )


def _search_by_blocks(points: DataFrame, partials: CellIndex) -> DataFrame:
    """Aggregate by block, expanding those that may cross the circle's edge or hold the nearest cell."""
    # A pre-aggregated block uses its first cell's position, which is in the circle if the block is.
    agg_exprs = {name: f"min_by({name}, slot)" for name in (*CELL_KEYS, "slot")}
    agg_exprs |= {name: f"sum({name})" for name in (*TOTAL_COLUMNS, "tenths", "cells")}
    agg_exprs["risk_score"] = "max(risk_score)"
    block_fields = ", ".join(f"{expr} AS {name}" for name, expr in agg_exprs.items())
    blocks = partials.blocks(
        _BLOCK_SIDE,
        F.expr(f"array(struct({block_fields})) AS whole"),
        F.expr(f"collect_list(struct({', '.join(agg_exprs)})) AS one_by_one"),
    )

    salted_key = F.concat_ws(
        ",", *_CIRCLE_COLUMNS, F.expr(f"pmod(hash(point_id), {_SALT_BUCKETS})")
    )
    points = spread(points.withColumn("search", salted_key), "search")
    block_radius = double(blocks.half_diagonal_km)
    use_block_totals = f"distance_km + {block_radius} <= radius_km AND distance_km - {block_radius} > closest + {block_radius}"
    matches = (
        blocks.within(
            points.select("search", *_CIRCLE_COLUMNS).distinct(),
            F.expr(f"radius_km + {block_radius}"),
        )
        .withColumn("closest", F.min("distance_km").over(Window.partitionBy("search")))
        .selectExpr(
            "search",
            *_CIRCLE_COLUMNS,
            f"inline(if({use_block_totals}, whole, one_by_one))",
        )
        .withColumn("distance_km", geo.distance_km(geo.ROW_POSITION, geo.GRID_POSITION))
        .filter("distance_km <= radius_km")
    )
    responses = join_large(
        points, _merge_partial_aggregates(matches, ["search"]), ["search"], "left"
    ).drop("search")
    return responses.fillna(0, [*TOTAL_COLUMNS, "cells_in_radius"])


def _merge_partial_aggregates(
    matches: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Merge the matched partial aggregates into one row per search."""
    nearest_exprs = (
        f"min_by({source}, nearness) AS {name}"
        for name, source in NEAREST_COLUMNS.items()
    )
    return (
        matches.withColumn("nearness", distance_sort_key())
        .groupBy(*group_keys)
        .agg(
            measures.mean_score("tenths", "cells", decimals=1).alias("risk_score"),
            F.max("risk_score").alias("max_risk_score"),
            *measures.sum_columns(*TOTAL_COLUMNS),
            measures.sum_or_zero("cells").alias("cells_in_radius"),
            *map(F.expr, nearest_exprs),
        )
    )


def _format_responses(totals: DataFrame) -> DataFrame:
    is_valid = geo.is_valid_position()
    level = scoring.risk_level("risk_score")
    return totals.withColumns(
        {
            "risk_score": F.when(is_valid, F.expr("coalesce(risk_score, 0)")),
            "risk_level": F.when(is_valid, level).otherwise(scoring.INVALID),
            "nearest_distance_km": geo.round_to("nearest_distance_km", 3),
        }
    )
