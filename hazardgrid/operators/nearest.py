"""K-nearest-neighbour search over grid cells, with no distance limit."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazardgrid.functions import double, geo
from hazardgrid.joins import materialize_lookup, spread
from hazardgrid.operators.cell_index import CellIndex, distance_sort_key
from hazardgrid.runtime import with_costly_columns
from hazardgrid.schemas import CELL_KEYS

# A point's origin (``home``) is the cell it snaps to, whether or not that cell is in the grid.
_ORIGIN_POSITION = geo.position("home_")

# Each block of cells splits into this many child blocks along each axis.
_BRANCHING_FACTOR = 3

# Keeps cells that tie at millimetre precision, allowing for rounding in near-antipodal distances.
_TIE_MARGIN_KM = 1e-3


def nearest_cells(points: DataFrame, index: CellIndex, k: int = 3) -> DataFrame:
    """Return the ``k`` nearest cells to each valid point, ranked by ``nearness_rank``.

    The search runs once per distinct origin cell, not once per point. It yields candidates that are
    guaranteed to include the result for any point in that cell, so each point ranks only those.
    """
    origin_columns = {
        name: geo.snap_to_grid(source, index.resolution)
        for name, source in zip(_ORIGIN_POSITION, geo.ROW_POSITION)
    }
    origin_columns["home"] = geo.cell_id(geo.ROW_POSITION, index.resolution)
    snapped_points = (
        points.filter(geo.is_valid_position())
        .select("point_id", *geo.ROW_POSITION)
        .withColumns(origin_columns)
    )
    candidates = _find_candidate_slots(
        snapped_points.select("home", *_ORIGIN_POSITION).distinct(), index, k
    )
    # Triangle inequality: the k cells nearest the origin's centre are at most this far from the point.
    distance_bound = (
        F.col("enough_km")
        + geo.distance_km(geo.ROW_POSITION, _ORIGIN_POSITION)
        + _TIE_MARGIN_KM
    )
    rank = F.row_number().over(
        Window.partitionBy("point_id").orderBy(distance_sort_key())
    )
    return (
        spread(snapped_points, "point_id")
        .join(
            materialize_lookup(candidates, size="sum(1 + size(slots) DIV 20)"), "home"
        )
        .withColumn("enough_km", distance_bound)
        .withColumn("slot", F.explode("slots"))
        .join(index.lookup(), "slot")
        .transform(
            with_costly_columns,
            {"distance_km": geo.distance_km(geo.ROW_POSITION, geo.GRID_POSITION)},
        )
        .filter("distance_km <= enough_km")
        .withColumn("nearness_rank", rank)
        .filter(F.col("nearness_rank") <= k)
        .withColumn("distance_km", geo.round_to("distance_km", 3))
        .select("point_id", "nearness_rank", *CELL_KEYS, "distance_km", "risk_score")
    )


def _find_candidate_slots(origins: DataFrame, index: CellIndex, k: int) -> DataFrame:
    """Find the candidate ``slots`` for each origin by a top-down search of the block hierarchy.

    At each level, the nearest blocks that together contain ``k`` cells lie within ``enough_km``,
    and blocks entirely beyond that bound are pruned. All levels reuse the same partitioning.
    """
    block_sizes = [1]
    while block_sizes[0] * _BRANCHING_FACTOR * 2 < max(
        len(index.rows), len(index.columns)
    ):
        block_sizes.insert(0, block_sizes[0] * _BRANCHING_FACTOR)
    blocks = materialize_lookup(_build_occupied_blocks(index, block_sizes))

    origin_window = Window.partitionBy("home")
    distance = geo.distance_km(_ORIGIN_POSITION, geo.position("block_"))
    cumulative_cells = F.sum("cells").over(
        origin_window.orderBy(F.expr("distance + reach"))
    )
    distance_bound = F.expr(
        f"min(if(cells_so_far >= {k}, distance + reach, double('inf')))"
    )
    root_block_ids = _list_covering_block_ids(index, block_sizes[0] * _BRANCHING_FACTOR)
    candidates = spread(origins, "home").withColumn(
        "block", F.explode(F.lit(root_block_ids))
    )
    for _ in block_sizes:
        candidates = (
            candidates.selectExpr("home", *_ORIGIN_POSITION, "block AS parent")
            .join(blocks, "parent")
            .withColumn("distance", distance)
            .withColumn("cells_so_far", cumulative_cells)
            .withColumn("enough_km", distance_bound.over(origin_window))
            .filter(
                f"distance - reach <= enough_km + {double(2 * index.half_diagonal_km)}"
            )
        )
    return candidates.groupBy("home").agg(
        F.max("enough_km").alias("enough_km"), F.collect_list("block").alias("slots")
    )


def _list_covering_block_ids(index: CellIndex, block_size: int) -> list[int]:
    """List the ids of all blocks with the given side length, including empty ones."""
    width = len(index.columns)
    return [
        ((block_size - 1) << 32) + row * width + column
        for row in range(0, len(index.rows), block_size)
        for column in range(0, width, block_size)
    ]


def _build_occupied_blocks(index: CellIndex, block_sizes: list[int]) -> DataFrame:
    """Build the non-empty blocks of each side length, with a bounding circle around their cells.

    A block id encodes its side length and south-west slot, so a single cell's id equals its slot.
    """
    width = len(index.columns)

    def block_id_sql(side: str) -> str:
        south_west_slot = (
            f"slot - (slot DIV {width}) % {side} * {width} - slot % {width} % {side}"
        )
        return f"shiftleft({side} - 1L, 32) + {south_west_slot}"

    diagonal = "hypot(max(grid_lat) - min(grid_lat), max(grid_lng) - min(grid_lng))"
    return (
        index.cells.withColumn("side", F.explode(F.lit(block_sizes)))
        .withColumn("parent_side", F.col("side") * _BRANCHING_FACTOR)
        .selectExpr(
            *CELL_KEYS,
            f"{block_id_sql('parent_side')} AS parent",
            f"{block_id_sql('side')} AS block",
        )
        .groupBy("parent", "block")
        .agg(
            F.expr("count(*) AS cells"),
            F.expr("(min(grid_lat) + max(grid_lat)) / 2 AS block_lat"),
            F.expr("(min(grid_lng) + max(grid_lng)) / 2 AS block_lng"),
            F.expr(f"{diagonal} / 2 * {double(geo.KM_PER_DEGREE)} AS reach"),
        )
    )
