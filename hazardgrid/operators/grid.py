"""Build the risk grid: accident totals per cell, with scores normalised by the maximum.

Map-side partial aggregation prevents hot cells from skewing the shuffle. The output size is
bounded by the service area (175,851 cells by default), regardless of input size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazardgrid.config import (
    RESOLUTION,
    STANDARD_THRESHOLDS,
    STANDARD_WEIGHTS,
    RiskThresholds,
    RiskWeights,
)
from hazardgrid.functions import double, geo, measures, scoring
from hazardgrid.joins import broadcast_if_small
from hazardgrid.runtime import materialize, materialize_with_metrics
from hazardgrid.schemas import CELL_KEYS, RISK_GRID

TOTAL_COLUMNS = ["total_accidents", "total_deaths", "total_injuries"]
SCORE_COLUMNS = ["risk_score_raw", "risk_score", "risk_level"]

NEIGHBOUR_POSITION = geo.position("near_")


def cell_totals(
    accidents: DataFrame, *extra_aggs: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate accidents, deaths, injuries and any ``extra_aggs`` per ``by`` group and cell."""
    return accidents.groupBy(*by, *CELL_KEYS).agg(
        *measures.casualty_totals("total_"), *extra_aggs
    )


def weighted_score(
    cells: DataFrame, weights: RiskWeights = STANDARD_WEIGHTS
) -> DataFrame:
    """Add ``risk_score_raw``, the weighted sum of a cell's totals."""
    return cells.withColumn("risk_score_raw", scoring.raw_score(weights))


def with_max_value(
    cells: DataFrame, value_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``largest``, the maximum of ``value_col`` overall or per ``by`` group.

    The cells are materialised first, so the upstream accidents are scanned only once.
    """
    if by:
        cells = materialize(cells)
        return cells.join(
            cells.groupBy(*by).agg(F.max(value_col).alias("largest")), list(by)
        )
    cells, metrics = materialize_with_metrics(cells, largest=f"max({value_col})")
    return cells.withColumn("largest", F.lit(metrics["largest"] or 0))


def normalize_score(cells: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``risk_score``, scaled so that the maximum overall or per ``by`` group is 100."""
    score = scoring.relative_score("risk_score_raw", "largest")
    return (
        with_max_value(cells, "risk_score_raw", by)
        .withColumn("risk_score", score)
        .drop("largest")
    )


def classify_risk(
    rows: DataFrame, levels: RiskThresholds = STANDARD_THRESHOLDS
) -> DataFrame:
    """Add ``risk_level`` based on each row's ``risk_score``."""
    return rows.withColumn("risk_level", scoring.risk_level("risk_score", levels))


def score_cells(
    cells: DataFrame,
    by: Sequence[str] = (),
    weights: RiskWeights = STANDARD_WEIGHTS,
    levels: RiskThresholds = STANDARD_THRESHOLDS,
) -> DataFrame:
    """Add the raw score, normalised score and risk level to cell totals."""
    return (
        cells.transform(weighted_score, weights)
        .transform(normalize_score, by)
        .transform(classify_risk, levels)
    )


def build_cell_profiles(accidents: DataFrame) -> DataFrame:
    """Aggregate all per-cell measures of the published grid, without scoring."""
    return cell_totals(accidents, *measures.cell_profile())


def risk_grid(
    accidents: DataFrame,
    weights: RiskWeights = STANDARD_WEIGHTS,
    levels: RiskThresholds = STANDARD_THRESHOLDS,
) -> DataFrame:
    """Build the published 19-column grid, with one row per cell that has accidents."""
    cells = score_cells(build_cell_profiles(accidents), weights=weights, levels=levels)
    return cells.select(*RISK_GRID.names)


def with_cell_values(rows: DataFrame, grid: DataFrame, *columns: str) -> DataFrame:
    """Left join grid ``columns`` on the cell key. Values are null for cells with no accidents."""
    return rows.join(
        broadcast_if_small(grid.select(*CELL_KEYS, *columns)), CELL_KEYS, "left"
    )


def surroundings(cells: DataFrame, resolution: float = RESOLUTION) -> DataFrame:
    """Explode each cell into the centres of its 3x3 neighbourhood (``near_lat``, ``near_lng``).

    Grouping by these columns aggregates each neighbourhood without a self-join.
    """
    return _explode_nearby_centres(
        cells, geo.GRID_POSITION, (1.5 * resolution, 1.5 * resolution), resolution
    )


def explode_neighbours_within(
    rows: DataFrame,
    radius_km: float,
    position: geo.Position = geo.GRID_POSITION,
    resolution: float = RESOLUTION,
) -> DataFrame:
    """Explode rows into cell centres within ``radius_km`` of ``position``, adding ``distance_km``."""
    return (
        _explode_nearby_centres(
            rows, position, geo.reach_in_degrees(radius_km), resolution
        )
        .filter(geo.within_km(position, NEIGHBOUR_POSITION, radius_km))
        .withColumn("distance_km", geo.distance_km(position, NEIGHBOUR_POSITION))
    )


def neighbour_cell_key() -> list[Column]:
    """Return the neighbour coordinates from ``surroundings``, aliased as the cell key columns."""
    return [F.expr("near_lat AS grid_lat"), F.expr("near_lng AS grid_lng")]


def is_own_cell() -> Column:
    """Return a predicate matching ``surroundings`` rows that pair a cell with itself."""
    return F.expr("near_lat = grid_lat AND near_lng = grid_lng")


def score_desc_order(score_col: str) -> list[Column]:
    """Return sort keys for descending score, with ties broken by ascending latitude, then longitude."""
    return [F.desc(score_col), *(F.asc(name) for name in CELL_KEYS)]


def _explode_nearby_centres(
    rows: DataFrame,
    position: geo.Position,
    radius_degrees: tuple[float, float],
    resolution: float,
) -> DataFrame:
    """Explode rows into cell centres within ``radius_degrees`` (lat, lng) of ``position``."""
    cell_size = double(resolution)
    for near_col, coord, radius in zip(
        NEIGHBOUR_POSITION, position, map(double, radius_degrees)
    ):
        indices = f"sequence(ceil(({coord} - {radius}) / {cell_size}), floor(({coord} + {radius}) / {cell_size}))"
        rows = rows.selectExpr("*", f"explode({indices}) AS {near_col}")
    return rows.withColumns(
        {
            near_col: geo.cell_centre(near_col, resolution)
            for near_col in NEIGHBOUR_POSITION
        }
    )
