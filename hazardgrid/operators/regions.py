"""Regional analyses of the grid: hotspot regions, risk basins and response site selection."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from hazardgrid.config import RESOLUTION, STANDARD_THRESHOLDS
from hazardgrid.functions import geo, measures, scoring
from hazardgrid.joins import broadcast_if_small
from hazardgrid.operators.components import connected_components, relabel
from hazardgrid.operators.grid import (
    NEIGHBOUR_POSITION,
    is_own_cell,
    neighbour_cell_key,
    surroundings,
    explode_neighbours_within,
    score_desc_order,
)
from hazardgrid.runtime import materialize_with_metrics, create_small_table
from hazardgrid.schemas import CELL_KEYS, DOUBLE, INT, LONG, build_schema

_PEAK_COLUMNS = ["peak_lat", "peak_lng"]
_HOPS_PER_PASS = 3
_RESPONSE_SITE_SCHEMA = build_schema(
    site_rank=INT,
    grid_lat=DOUBLE,
    grid_lng=DOUBLE,
    new_cells=LONG,
    new_raw_score=LONG,
    covered_share=DOUBLE,
)


def hotspot_regions(
    grid: DataFrame, min_score: float = STANDARD_THRESHOLDS.medium
) -> DataFrame:
    """Return one row per 8-connected region of cells scoring at least ``min_score``, keyed by its peak."""
    hotspot_cells = grid.filter(F.col("risk_score") >= min_score).withColumn(
        "src", geo.cell_id(geo.GRID_POSITION)
    )
    edges = (
        surroundings(hotspot_cells)
        .select("src", geo.cell_id(NEIGHBOUR_POSITION).alias("dst"))
        .filter(F.col("src") < F.col("dst"))
        .join(hotspot_cells.select(F.col("src").alias("dst")), "dst", "left_semi")
    )
    agg_exprs = [
        F.count("*").alias("cells"),
        F.count_if(F.col("risk_level") == scoring.HIGH).alias("high_cells"),
        *measures.sum_columns("total_accidents", "total_deaths", "risk_score_raw"),
        F.min("grid_lat").alias("min_lat"),
        F.max("grid_lat").alias("max_lat"),
        F.min("grid_lng").alias("min_lng"),
        F.max("grid_lng").alias("max_lng"),
    ]
    regions = relabel(hotspot_cells, "src", connected_components(edges)).groupBy("src")
    return regions.agg(*_peak_cell_aggregates(), *agg_exprs).drop("src")


def assign_risk_basins(cells: DataFrame) -> DataFrame:
    """Assign each cell to a peak and its basin by hill climbing to the highest-scoring neighbour.

    Uses pointer jumping through repeated self-joins, so the path length multiplies with each pass.
    """
    paths = (
        surroundings(cells)
        .groupBy(*neighbour_cell_key())
        .agg(
            F.max(F.when(is_own_cell(), F.col("risk_score_raw"))).alias("raw"),
            *_peak_cell_aggregates(),
        )
        .filter("raw IS NOT NULL")
        .withColumn("arrived", F.expr("grid_lat = peak_lat AND grid_lng = peak_lng"))
        .withColumn("moves", F.expr("if(arrived, 0, 1)"))
    )
    while True:
        paths, metrics = materialize_with_metrics(
            paths, cells="count(*)", going="count_if(NOT arrived)"
        )
        if not metrics["going"]:
            break
        next_hops = paths.select(
            *CELL_KEYS, F.struct(*_PEAK_COLUMNS, "arrived", "moves")
        ).toDF(*_PEAK_COLUMNS, "onward")
        for _ in range(_HOPS_PER_PASS):
            paths = paths.join(
                broadcast_if_small(next_hops, metrics["cells"]), _PEAK_COLUMNS
            ).selectExpr(
                *CELL_KEYS,
                "raw",
                *(f"onward.{name}" for name in (*_PEAK_COLUMNS, "arrived")),
                "moves + onward.moves AS moves",
            )
    basins = paths.groupBy(*_PEAK_COLUMNS).agg(
        F.count("*").alias("basin_cells"), F.sum("raw").alias("basin_raw_score")
    )
    return paths.join(
        broadcast_if_small(basins, metrics["cells"]), _PEAK_COLUMNS
    ).select(*CELL_KEYS, *_PEAK_COLUMNS, "moves", "basin_cells", "basin_raw_score")


def select_response_sites(
    grid: DataFrame, max_sites: int = 20, radius_km: float = 2.5
) -> DataFrame:
    """Select sites by greedy maximum coverage, each time picking the cell that adds the most risk coverage.

    Spark computes each cell's coverage, and only the top candidates are collected to the driver.
    Selecting a site reduces the marginal gain of a bounded number of cells, so collecting that many
    per site always leaves an unaffected candidate that outranks every excluded cell. The result
    therefore matches a greedy search over the whole grid, while the candidate limit depends only on
    the parameters (1,620 by default).
    """
    row_radius, column_radius = (
        int(degrees / RESOLUTION) for degrees in geo.reach_in_degrees(radius_km)
    )
    affected_per_site = (4 * row_radius + 1) * (4 * column_radius + 1)
    cell_entry = F.struct(geo.cell_id(geo.GRID_POSITION), "risk_score_raw")
    candidates = (
        explode_neighbours_within(grid, radius_km)
        .groupBy(*neighbour_cell_key())
        .agg(
            F.sum("risk_score_raw").alias("value"),
            F.map_from_entries(F.collect_list(cell_entry)).alias("covered"),
            F.bool_or(is_own_cell()).alias("has_accidents"),
        )
        .filter("has_accidents")
        .orderBy(*score_desc_order("value"))
        .take(max_sites * affected_per_site)
    )
    total_score = grid.agg(F.sum("risk_score_raw")).first()[0]
    return create_small_table(
        grid.sparkSession,
        _select_sites_greedily(candidates, max_sites, total_score),
        _RESPONSE_SITE_SCHEMA,
    )


def _select_sites_greedily(
    candidates: list[Row], max_sites: int, total_score: int
) -> Iterator[tuple]:
    uncovered = {(row.grid_lat, row.grid_lng): row.covered for row in candidates}
    covered_score = 0
    for rank in range(1, max_sites + 1):
        if not any(uncovered.values()):
            return
        site = min(
            uncovered, key=lambda centre: (-sum(uncovered[centre].values()), centre)
        )
        newly_covered = uncovered[site]
        covered_score += sum(newly_covered.values())
        yield rank, *site, len(newly_covered), sum(
            newly_covered.values()
        ), covered_score / total_score
        uncovered = {
            centre: {
                cell_id: score
                for cell_id, score in cells.items()
                if cell_id not in newly_covered
            }
            for centre, cells in uncovered.items()
        }


def _peak_cell_aggregates() -> list[Column]:
    """Return aggregates for the cell centre with the highest raw score, breaking ties south, then west."""
    peak = F.min(F.struct(-F.col("risk_score_raw"), *CELL_KEYS))
    return [peak[source].alias(name) for name, source in zip(_PEAK_COLUMNS, CELL_KEYS)]
