"""Build insurance rating territories by merging adjacent regions of similar risk.

Only regions that share a side are merged, so each territory is contiguous. The territories cover
the service area without gaps, so any future address in it maps to exactly one.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hazardgrid.config import RESOLUTION, SERVICE_AREA
from hazardgrid.functions import double, geo, measures
from hazardgrid.joins import broadcast_if_small, materialize_lookup
from hazardgrid.operators.cleaning import assign_cells, filter_bounds
from hazardgrid.operators.components import connected_components, relabel
from hazardgrid.operators.grid import with_cell_values
from hazardgrid.operators.ranking import with_row_number
from hazardgrid.operators.surfaces import smoothed_risk_surface
from hazardgrid.runtime import materialize, materialize_with_metrics
from hazardgrid.schemas import CELL_KEYS

# Regions start as square blocks with these side lengths. Each cell uses the largest block whose
# policy count is at most the territory minimum divided by _BLOCKS_PER_TERRITORY.
_BLOCK_SIDES = (2, 4, 8, 16, 32)
_BLOCKS_PER_TERRITORY = 16

# Weight of an empty cell, in policies, so that a region with no policies still has a centroid.
_EMPTY_CELL_WEIGHT = 1e-4


def build_rating_territories(
    policies: DataFrame,
    cells: DataFrame,
    min_policies: int = 50,
    max_territories: int | None = None,
    compactness_km: float = 20.0,
) -> DataFrame:
    """Return one row per service area cell, with its ``territory_id`` and territory statistics.

    ``location_risk`` is a cell's smoothed score, ``territory_risk`` its mean over the territory's
    policies, and ``relativity`` that mean divided by the portfolio mean. ``territory_spread_km``
    measures compactness: the root mean square distance of the policies from their centroid.

    Each territory has at least ``min_policies`` policies, unless the portfolio is smaller. If
    ``max_territories`` is given, the minimum is raised to at least the portfolio size divided by it.

    An undersized region merges with its most similar neighbour, where a distance of
    ``compactness_km`` is equivalent to one standard deviation of risk. All undersized regions merge
    in parallel, so each iteration at least halves their number.
    """
    portfolio, metrics = materialize_with_metrics(
        _build_cell_portfolio(policies, cells),
        policies="sum(policies)",
        risk="sum(policies * location_risk) / greatest(sum(policies), 1)",
        squared_risk="sum(policies * pow(location_risk, 2)) / greatest(sum(policies), 1)",
    )
    min_policies = max(1, min_policies)
    if max_territories is not None:
        min_policies = max(
            min_policies, math.ceil(metrics["policies"] / max_territories)
        )
    risk_stddev = math.sqrt(max(metrics["squared_risk"] - metrics["risk"] ** 2, 1e-12))
    compactness_cells = compactness_km / (RESOLUTION * geo.KM_PER_DEGREE)
    scales = {
        "location_risk": risk_stddev,
        "row": compactness_cells,
        "column": compactness_cells,
    }

    portfolio = materialize(
        _with_block(portfolio, min_policies / _BLOCKS_PER_TERRITORY)
    )
    regions = _merge_small_regions(portfolio, min_policies, scales)
    cells_with_region = portfolio.join(broadcast_if_small(regions), "block")
    territories = cells_with_region.groupBy("region").agg(
        F.expr("min(block) AS first_block"),
        F.expr("sum(policies) AS territory_policies"),
        F.expr(
            "try_divide(sum(policies * location_risk), sum(policies)) AS territory_risk"
        ),
        _rms_distance_km().alias("territory_spread_km"),
    )
    # Territories are numbered from south to north.
    first_row = F.shiftright("first_block", 32)
    numbered = with_row_number(
        materialize(territories), ["first_block"], first_row, "territory_id"
    )
    return cells_with_region.join(materialize_lookup(numbered), "region").selectExpr(
        *CELL_KEYS,
        "policies",
        "location_risk",
        "territory_id",
        "territory_policies",
        "territory_risk",
        f"try_divide(territory_risk, {double(metrics['risk'])}) AS relativity",
        "territory_spread_km",
    )


def with_territory(policies: DataFrame, territories: DataFrame) -> DataFrame:
    """Add each policy's ``territory_id`` and ``relativity``; null outside the service area."""
    territory_columns = ["territory_id", "relativity"]
    return (
        with_cell_values(assign_cells(policies), territories, *territory_columns)
        .withColumns(
            {name: F.when(geo.in_box(), F.col(name)) for name in territory_columns}
        )
        .drop(*CELL_KEYS)
    )


def _rms_distance_km() -> Column:
    """Return the RMS distance of a group's policies from their centroid, using cell coordinates."""

    def weighted_mean(expr: str) -> str:
        return f"try_divide(sum(policies * {expr}), sum(policies))"

    def weighted_variance(axis: str) -> str:
        return (
            f"abs({weighted_mean(f'{axis} * {axis}')} - pow({weighted_mean(axis)}, 2))"
        )

    lng_scale_squared = f"pow(cos(radians({weighted_mean('grid_lat')})), 2)"
    rms_cells = F.expr(
        f"sqrt({weighted_variance('row')} + {lng_scale_squared} * {weighted_variance('column')})"
    )
    return rms_cells * RESOLUTION * geo.KM_PER_DEGREE


def _build_cell_portfolio(policies: DataFrame, cells: DataFrame) -> DataFrame:
    """Return every service area cell with its ``policies`` count and ``location_risk``."""
    policy_counts = (
        assign_cells(filter_bounds(policies))
        .groupBy(*CELL_KEYS)
        .agg(F.count("*").alias("policies"))
    )
    risk = smoothed_risk_surface(cells).selectExpr(
        *CELL_KEYS, "smoothed_score AS location_risk"
    )
    area_cells = _generate_service_area_cells(policies.sparkSession)
    return (
        area_cells.join(policy_counts, CELL_KEYS, "left")
        .join(risk, CELL_KEYS, "left")
        .fillna(0)
    )


def _generate_service_area_cells(spark: SparkSession) -> DataFrame:
    """Generate the area's cell centres, with ``row`` and ``column`` indexed from the south-west."""
    area = SERVICE_AREA
    south = round(area.south / RESOLUTION)
    north = round(area.north / RESOLUTION)
    west = round(area.west / RESOLUTION)
    east = round(area.east / RESOLUTION)
    return (
        spark.range(north - south + 1)
        .selectExpr("id AS row", f"explode(sequence(0L, {east - west})) AS column")
        .withColumn("grid_lat", geo.cell_centre(f"(row + {south})"))
        .withColumn("grid_lng", geo.cell_centre(f"(column + {west})"))
    )


def _with_block(portfolio: DataFrame, max_policies: float) -> DataFrame:
    """Add each cell's largest enclosing ``block`` within ``max_policies``, or a single-cell block."""

    def block_key(side: int) -> str:
        return f"shiftleft(row - row % {side}, 32) + column - column % {side}"

    block = F.expr(block_key(1))
    for side in _BLOCK_SIDES:
        policy_count = F.sum("policies").over(
            Window.partitionBy("square", F.expr(block_key(side)))
        )
        block = F.when(policy_count <= max_policies, F.expr(block_key(side))).otherwise(
            block
        )
    return portfolio.withColumn(
        "square", F.expr(block_key(_BLOCK_SIDES[-1]))
    ).withColumn("block", block)


def _build_adjacency_edges(portfolio: DataFrame) -> DataFrame:
    """Return (``src``, ``dst``) edges in both directions between blocks that share a side."""
    north_east_neighbours = (
        "stack(2, row + 1, column, row, column + 1) AS (row, column)"
    )
    return (
        portfolio.selectExpr("block AS other", north_east_neighbours)
        .join(portfolio, ["row", "column"])
        .filter("block != other")
        .selectExpr("stack(2, block, other, other, block) AS (src, dst)")
        .distinct()
    )


def _merge_small_regions(
    portfolio: DataFrame, min_policies: int, scales: dict[str, float]
) -> DataFrame:
    """Return each ``block``'s final ``region``, merging by distance normalised by ``scales``."""
    weight = f"(policies + {double(_EMPTY_CELL_WEIGHT)})"
    blocks = portfolio.groupBy("block").agg(
        F.expr("block AS region"),
        F.expr(f"sum({weight}) AS weight"),
        *measures.sum_columns("policies"),
        *(
            F.expr(f"sum({weight} * {name}) / {double(scales[name])} AS {name}")
            for name in scales
        ),
    )
    edges = materialize(_build_adjacency_edges(portfolio))
    centroid = ", ".join(f"sum({name}) / sum(weight) AS {name}" for name in scales)
    # Single precision masks rounding differences from summation order, so ties break reproducibly.
    squared_distance = (
        f"float({' + '.join(f'pow(own.{name} - other.{name}, 2)' for name in scales)})"
    )
    while True:
        blocks, metrics = materialize_with_metrics(blocks, blocks="count(*)")
        labels = broadcast_if_small(blocks.select("block", "region"), metrics["blocks"])
        regions = blocks.groupBy("region").agg(
            F.expr(f"struct(sum(policies) AS size, {centroid})")
        )
        regions = broadcast_if_small(regions, metrics["blocks"])
        merges = connected_components(
            relabel(relabel(edges, "src", labels), "dst", labels)
            .join(regions.toDF("src", "own"), "src")
            .join(regions.toDF("dst", "other"), "dst")
            .filter(f"src != dst AND own.size < {min_policies}")
            .groupBy("src")
            .agg(F.expr(f"min_by(dst, struct({squared_distance}, dst)) AS dst"))
        )
        if merges.isEmpty():
            return blocks.select("block", "region")
        blocks = relabel(blocks, "region", merges)
