"""Spatial statistics over cell neighbourhoods: kernel smoothing and hotspot significance."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazardgrid.functions import measures, scoring
from hazardgrid.operators.grid import (
    is_own_cell,
    neighbour_cell_key,
    surroundings,
    explode_neighbours_within,
    with_max_value,
)
from hazardgrid.runtime import materialize_with_metrics

# Two-sided critical value of the standard normal distribution at the 5% significance level.
CRITICAL_Z = 1.96


def classify_z_score(
    z_score: Column, high_label: str, low_label: str, default_label: str
) -> Column:
    """Label a z-score as significantly high, significantly low, or neither."""
    return (
        F.when(z_score >= CRITICAL_Z, high_label)
        .when(z_score <= -CRITICAL_Z, low_label)
        .otherwise(default_label)
    )


def smoothed_risk_surface(cells: DataFrame, bandwidth_km: float = 2.5) -> DataFrame:
    """Compute a quartic kernel density of the raw scores, also covering cells without accidents."""
    raw_score = F.col("risk_score_raw")
    distance = F.col("distance_km")
    kernel = F.pow(1 - F.pow(distance / bandwidth_km, 2), 2)
    surface = (
        explode_neighbours_within(cells, bandwidth_km)
        .filter(distance < bandwidth_km)
        .groupBy(*neighbour_cell_key())
        .agg(
            measures.sum_or_zero(F.when(is_own_cell(), raw_score)).alias(
                "risk_score_raw"
            ),
            F.count("*").alias("source_cells"),
            F.sum(raw_score * kernel).alias("smoothed_raw"),
        )
    )
    score = scoring.percent_of("smoothed_raw", "largest")
    return (
        with_max_value(surface, "smoothed_raw")
        .withColumn("smoothed_score", score)
        .drop("largest")
    )


def hotspot_significance(cells: DataFrame) -> DataFrame:
    """Compute the Getis-Ord Gi* statistic over each cell and its adjacent grid cells."""
    cells, global_stats = materialize_with_metrics(
        cells,
        cells="count(*)",
        mean="avg(risk_score_raw)",
        deviation="if(min(risk_score_raw) < max(risk_score_raw), stddev_pop(risk_score_raw), 0)",
    )
    scale_factor = "sqrt(try_divide(neighbourhood_cells * (cells - neighbourhood_cells), cells - 1))"
    z_score = f"try_divide(neighbourhood_raw - mean * neighbourhood_cells, deviation * {scale_factor})"
    return (
        surroundings(cells)
        .groupBy(*neighbour_cell_key())
        .agg(
            F.count("*").alias("neighbourhood_cells"),
            F.sum("risk_score_raw").alias("neighbourhood_raw"),
            F.bool_or(is_own_cell()).alias("has_accidents"),
        )
        .filter("has_accidents")
        .withColumns({name: F.lit(value) for name, value in global_stats.items()})
        .withColumn("z_score", F.expr(z_score))
        .withColumn(
            "spot", classify_z_score(F.col("z_score"), "hot", "cold", "neither")
        )
        .drop("has_accidents", *global_stats)
    )
