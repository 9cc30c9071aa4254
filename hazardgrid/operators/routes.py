"""Risk scores for planned routes, and least-risk paths between their endpoints."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazardgrid.config import RESOLUTION, SERVICE_AREA, BoundingBox
from hazardgrid.functions import geo, measures, scoring
from hazardgrid.joins import join_summary, spread
from hazardgrid.operators.cell_index import CellIndex
from hazardgrid.operators.kernels import compute_shortest_path_costs
from hazardgrid.runtime import materialize
from hazardgrid.schemas import CELL_KEYS

_ENDPOINT_COLUMNS = {
    "from_lat": "from_row",
    "from_lng": "from_column",
    "to_lat": "to_row",
    "to_lng": "to_column",
}

# Bounding boxes are padded to multiples of this side length, so that boxes of the same shape can be
# searched together in batches limited by cell count.
_PADDED_SIDE = 8
_CELLS_PER_BATCH = 1_000_000

# Base cost of entering a cell (1, expressed in tenths), added to its score.
_STEP_COST_TENTHS = 10


def route_risk(
    routes: DataFrame, index: CellIndex, corridor_km: float = 1.0
) -> DataFrame:
    """Compute the risk in each route's corridor and flag the safest route per journey.

    The corridor is the set of distinct cells near any valid waypoint. A route needs at least two
    valid waypoints to be ``recommended``.
    """
    route_columns = ["route_id", "journey_id", "usable_waypoints"]
    waypoints = (
        spread(routes, "route_id")
        .withColumn("waypoints", _valid_waypoints())
        .withColumn("usable_waypoints", F.size("waypoints").cast("long"))
        .select(*route_columns, F.inline_outer("waypoints"))
    )
    scored = materialize(
        index.within(waypoints, F.lit(corridor_km), "left")
        .withColumn("is_high", F.col("risk_level") == scoring.HIGH)
        .select(*route_columns, "slot", "risk_score_raw", "risk_score", "is_high")
        .distinct()
        .groupBy(*route_columns)
        .agg(
            F.count("slot").alias("corridor_cells"),
            F.count_if("is_high").alias("high_cells"),
            measures.sum_or_zero("risk_score_raw").alias("corridor_raw_score"),
            F.max("risk_score").alias("max_risk_score"),
        )
    )
    safest_routes = (
        scored.filter(F.col("usable_waypoints") >= 2)
        .groupBy("journey_id")
        .agg(
            F.min(F.struct("corridor_raw_score", "route_id"))["route_id"].alias(
                "safest"
            )
        )
    )
    is_recommended = F.col("route_id").eqNullSafe(F.col("safest")).alias("recommended")
    return join_summary(scored, safest_routes, ["journey_id"], "left").select(
        *scored.columns, is_recommended
    )


def least_risk_paths(routes: DataFrame, grid: DataFrame, margin: int = 5) -> DataFrame:
    """Find the least-cost path across the grid for each distinct pair of route endpoints.

    Entering a cell costs 1 plus its score, and a path may extend ``margin`` cells beyond the
    bounding box of its endpoints. ``moves`` is the length of the shortest path with that cost.

    The score raster is bounded by the service area (350 KB by default) and broadcast once to each
    executor. Pairs carry only their endpoints and are solved in vectorised batches.
    """
    first_prefix = "try_element_at(waypoints, 1)."
    last_prefix = "try_element_at(waypoints, -1)."
    coordinates = [*geo.position(first_prefix), *geo.position(last_prefix)]
    endpoints = [
        geo.cell_number(coord).alias(name)
        for coord, name in zip(coordinates, _ENDPOINT_COLUMNS.values())
    ]
    pairs = (
        routes.withColumn("waypoints", _valid_waypoints())
        .filter(F.size("waypoints") >= 2)
        .groupBy(*endpoints)
        .agg(F.count("*").alias("routes"))
    )
    return _with_path_costs(
        spread(pairs, *_ENDPOINT_COLUMNS.values()), grid, margin
    ).select(
        *(
            geo.cell_centre(index_column).alias(name)
            for name, index_column in _ENDPOINT_COLUMNS.items()
        ),
        "routes",
        (F.col("tenths") / 10).alias("path_cost"),
        F.col("moves").cast("int"),
    )


def _valid_waypoints(area: BoundingBox = SERVICE_AREA) -> Column:
    def is_in_bounds(point: Column) -> Column:
        return point["lat"].between(area.south, area.north) & point["lng"].between(
            area.west, area.east
        )

    return F.coalesce(F.filter("waypoints", is_in_bounds), F.array())


def _build_score_raster(grid: DataFrame, padding: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-padded raster of service area scores in tenths, and its origin row and column."""
    area = SERVICE_AREA
    corners = np.rint(
        np.array([[area.south, area.west], [area.north, area.east]]) / RESOLUTION
    )
    min_cell, max_cell = corners.astype(int) + [[-padding], [padding]]
    cells = grid.filter(geo.in_box(geo.GRID_POSITION)).select(
        *map(geo.cell_number, CELL_KEYS), scoring.score_to_tenths("risk_score")
    )
    rows, columns, tenths = (column.to_numpy() for column in cells.toArrow().columns)
    raster = np.zeros(max_cell - min_cell + 1, np.int16)
    raster[rows - min_cell[0], columns - min_cell[1]] = tenths
    return raster, min_cell[:, None]


def _with_path_costs(pairs: DataFrame, grid: DataFrame, margin: int) -> DataFrame:
    """Add the cost (``tenths``) and length (``moves``) of each pair's least-cost path."""
    raster, origin = _build_score_raster(grid, margin + _PADDED_SIDE)
    broadcast_raster = pairs.sparkSession.sparkContext.broadcast(raster)
    endpoint_columns = list(_ENDPOINT_COLUMNS.values())

    def solve_paths(
        starts: np.ndarray, ends: np.ndarray, height: int, width: int
    ) -> np.ndarray:
        corners = np.minimum(starts, ends) - margin
        box_sizes = abs(starts - ends) + 2 * margin + 1
        rows = np.arange(height)[:, None, None]
        columns = np.arange(width)[:, None]
        tenths = broadcast_raster.value[corners[0] + rows, corners[1] + columns].astype(
            np.int64
        )
        # A path has fewer moves than there are cells, so one integer can order by cost, then moves.
        costs = (tenths + _STEP_COST_TENTHS) * height * width + 1
        # Make padding cost more than all real cells combined, so that no path crosses it.
        costs[(rows >= box_sizes[0]) | (columns >= box_sizes[1])] = (
            costs.max() * height * width
        )
        return np.divmod(
            compute_shortest_path_costs(costs, starts - corners, ends - corners),
            height * width,
        )

    def solve_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell_indices = np.stack(
                [batch[name].to_numpy() for name in endpoint_columns]
            )
            starts = cell_indices[:2] - origin
            ends = cell_indices[2:] - origin
            padded_sizes = (
                (abs(starts - ends) + 2 * margin) // _PADDED_SIDE + 1
            ) * _PADDED_SIDE
            shapes, shape_ids = np.unique(padded_sizes, axis=1, return_inverse=True)
            results = np.empty((2, len(batch)), np.int64)
            for shape_id, shape in enumerate(shapes.T):
                pair_indices = np.flatnonzero(shape_ids == shape_id)
                chunk_size = max(1, _CELLS_PER_BATCH // shape.prod())
                for chunk in np.split(
                    pair_indices, range(chunk_size, len(pair_indices), chunk_size)
                ):
                    results[:, chunk] = solve_paths(
                        starts[:, chunk], ends[:, chunk], *shape
                    )
            yield batch.append_column("tenths", results[0]).append_column(
                "moves", results[1]
            )

    shape_sort_keys = (
        F.expr(f"(abs(from_{axis} - to_{axis}) + {2 * margin}) DIV {_PADDED_SIDE}")
        for axis in ("row", "column")
    )
    sorted_pairs = pairs.sortWithinPartitions(*shape_sort_keys)
    schema = sorted_pairs.selectExpr(
        "*", "0L AS tenths", "0L AS moves"
    ).schema.simpleString()
    return sorted_pairs.mapInArrow(solve_batches, schema)
