"""Queries that train and evaluate models on historical accidents."""

from pyspark.sql import DataFrame, SparkSession

from hazardgrid.functions import measures
from hazardgrid.models import (
    causes,
    evaluation,
    fatality,
    forecast,
    reporting,
    segments,
)
from hazardgrid.operators.grid import cell_totals
from hazardgrid.plans import inputs


def fatality_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the fatality probability of each last-quarter accident from its circumstances."""
    return fatality.predict_fatality(inputs.accidents(spark, data_dir))


def fatality_calibration(
    spark: SparkSession, data_dir: str, bands: int = 10
) -> DataFrame:
    """Compare predicted and actual fatal accidents to monitor the fatality model's calibration."""
    predictions = fatality_model(spark, data_dir)
    return evaluation.compute_calibration(
        predictions, "fatal_probability", "fatal", bands
    )


def fatality_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate fatality odds ratios for night, rain, speed, age and other factors."""
    return fatality.estimate_fatality_odds_ratios(inputs.accidents(spark, data_dir))


def cause_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the primary cause of accidents that are unlabelled or held out from training."""
    return causes.cause_prediction(inputs.accidents(spark, data_dir))


def cell_accident_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each cell's monthly accident counts for the last quarter from prior months."""
    return forecast.forecast_cell_accidents(inputs.accidents(spark, data_dir))


def unreported_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of accidents per city and month not yet reported at year end."""
    return reporting.estimate_unreported_accidents(inputs.accidents(spark, data_dir))


def cell_profile_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster cells into five segments by the time of day and conditions of their accidents."""
    counts = [*measures.daypart_counts(), *measures.condition_counts()]
    return segments.segment_cell_profiles(
        cell_totals(inputs.accidents(spark, data_dir), *counts)
    )
