"""Derived views of the risk grid by resolution, condition, city, cause and weighting scheme."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazardgrid.config import INTERSECTION, RAIN, STANDARD_WEIGHTS, RiskWeights
from hazardgrid.functions import measures, scoring
from hazardgrid.operators.cleaning import assign_cells
from hazardgrid.operators.grid import (
    SCORE_COLUMNS,
    cell_totals,
    classify_risk,
    normalize_score,
    score_cells,
    with_cell_values,
    score_desc_order,
)
from hazardgrid.operators.ranking import log_bucket, with_rank_stats
from hazardgrid.runtime import materialize
from hazardgrid.schemas import CELL_KEYS

PYRAMID_RESOLUTIONS = (0.001, 0.005, 0.01, 0.05, 0.1)

STANDARD_SCHEME = "standard"
ALTERNATIVE_SCHEMES = {
    "frequency": RiskWeights(deaths=0, injuries=0, accidents=1),
    "casualties": RiskWeights(deaths=1, injuries=1, accidents=0),
    "deaths": RiskWeights(deaths=1, injuries=0, accidents=0),
}

_ALL_ACCIDENTS_LAYER = "all"


def risk_pyramid(
    accidents: DataFrame, resolutions: Sequence[float] = PYRAMID_RESOLUTIONS
) -> DataFrame:
    """Build an independently scored grid per resolution in a single pass over the accidents.

    Cells of different sizes do not nest, so each level is aggregated from the accident coordinates.
    """
    exploded = accidents.withColumn("resolution", F.explode(F.lit(list(resolutions))))
    cells = cell_totals(assign_cells(exploded, "resolution"), by=["resolution"])
    return score_cells(cells, by=["resolution"])


def condition_risk_grids(accidents: DataFrame) -> DataFrame:
    """Build an independently scored ``layer`` for each daypart, for rain and for intersections.

    ``lift`` is the condition's share of accidents in the cell divided by its overall share.
    """
    layer_labels = F.array(
        F.lit(_ALL_ACCIDENTS_LAYER),
        scoring.daypart("hour"),
        F.when(F.col("weather") == RAIN, "rain"),
        F.when(F.col("road_type") == INTERSECTION, "intersection"),
    )
    layer, count = F.col("layer"), F.col("accidents")
    cells = materialize(
        accidents.withColumn("layer", F.explode(layer_labels))
        .filter(layer.isNotNull())
        .groupBy("layer", *CELL_KEYS)
        .agg(F.count("*").alias("accidents"), measures.total_raw_score())
    )
    cell_totals = cells.filter(layer == _ALL_ACCIDENTS_LAYER).withColumn(
        "in_cell", count
    )
    grand_total = cell_totals.agg(F.sum("in_cell")).scalar()
    layer_stats = cells.groupBy("layer").agg(
        F.sum(count).alias("in_layer"), F.max("risk_score_raw").alias("largest")
    )
    return (
        with_cell_values(
            cells.filter(layer != _ALL_ACCIDENTS_LAYER), cell_totals, "in_cell"
        )
        .join(layer_stats, "layer")
        .withColumn("risk_score", scoring.relative_score("risk_score_raw", "largest"))
        .transform(classify_risk)
        .withColumn(
            "lift", (count / F.col("in_cell")) / (F.col("in_layer") / grand_total)
        )
        .select("layer", *CELL_KEYS, "accidents", *SCORE_COLUMNS, "lift")
    )


def city_hotspots(accidents: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each city's ``top_n`` highest-risk cells, with scores normalised per city and globally.

    A cell that spans a city boundary appears once per city, with only that city's accidents.
    """
    city_cells = materialize(
        accidents.groupBy("city", *CELL_KEYS).agg(
            F.count("*").alias("accidents"), measures.total_raw_score()
        )
    )
    grid = normalize_score(
        city_cells.groupBy(*CELL_KEYS).agg(*measures.sum_columns("risk_score_raw"))
    )
    raw_score = F.col("risk_score_raw")
    city_window = Window.partitionBy("city").orderBy(
        *score_desc_order("risk_score_raw")
    )
    hotspots = (
        city_cells.filter(F.col("city").isNotNull())
        .withColumn("cell_rank", F.row_number().over(city_window))
        .filter(F.col("cell_rank") <= top_n)
        .withColumn("largest", F.first(raw_score).over(city_window))
        .withColumn("city_score", scoring.relative_score("risk_score_raw", "largest"))
    )
    return with_cell_values(hotspots, grid, "risk_score").select(
        "city",
        "cell_rank",
        *CELL_KEYS,
        "accidents",
        raw_score,
        "city_score",
        "risk_score",
    )


def cell_leading_causes(accidents: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each cell's most frequent causes and their ``share`` of its known-cause accidents."""
    cell_window = Window.partitionBy(*CELL_KEYS)
    rank = F.row_number().over(
        cell_window.orderBy(F.desc("accidents"), F.desc("deaths"), "cause")
    )
    share = F.col("accidents") / F.sum("accidents").over(cell_window)
    return (
        accidents.filter(F.col("cause").isNotNull())
        .groupBy(*CELL_KEYS, "cause")
        .agg(*measures.casualty_totals())
        .withColumns({"cause_rank": rank, "share": share})
        .filter(F.col("cause_rank") <= top_n)
        .select(*CELL_KEYS, "cause_rank", "cause", "accidents", "deaths", "share")
    )


def cell_percentiles(grid: DataFrame) -> DataFrame:
    """Compute each cell's rank, percentile and cumulative shares of raw score and deaths.

    Cumulative shares cover all cells with an equal or higher raw score.
    """
    raw_score = F.col("risk_score_raw")
    weights = {"raw": raw_score, "death": F.col("total_deaths")}
    shares = {
        f"cumulative_{name}_share": F.try_divide(
            F.col(name) + F.col(f"{name}_above"), F.col(f"{name}_total")
        )
        for name in weights
    }
    percentile = 100 * (F.col("rows_below") + F.col("rows")) / F.col("rows_total")
    return (
        with_rank_stats(
            grid, "risk_score_raw", log_bucket("risk_score_raw"), weights=weights
        )
        .withColumns(
            {"risk_rank": F.col("rows_above") + 1, "percentile": percentile, **shares}
        )
        .select(*CELL_KEYS, raw_score, "risk_rank", "percentile", *shares)
    )


def rescore_with_weights(
    cells: DataFrame, schemes: Mapping[str, RiskWeights] = ALTERNATIVE_SCHEMES
) -> DataFrame:
    """Score and rank the cells under the standard weights and each alternative ``scheme``.

    ``rank_gain`` is positive when a cell ranks as riskier than it does under the standard weights.
    """
    schemes = {**schemes, STANDARD_SCHEME: STANDARD_WEIGHTS}
    weighted = cells.select(
        *CELL_KEYS,
        *(scoring.raw_score(weights).alias(name) for name, weights in schemes.items()),
    )
    rank = F.col("risk_rank")
    scored = normalize_score(
        weighted.unpivot(CELL_KEYS, list(schemes), "scheme", "risk_score_raw"),
        by=["scheme"],
    )
    standard_rank = F.max(F.when(F.col("scheme") == STANDARD_SCHEME, rank))
    return (
        with_rank_stats(
            scored, "risk_score_raw", log_bucket("risk_score_raw"), by=["scheme"]
        )
        .transform(classify_risk)
        .withColumn("risk_rank", F.col("rows_above") + 1)
        .withColumn(
            "rank_gain", standard_rank.over(Window.partitionBy(*CELL_KEYS)) - rank
        )
        .select("scheme", *CELL_KEYS, *SCORE_COLUMNS, rank, "rank_gain")
    )
