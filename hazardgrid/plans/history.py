"""Queries for risk history and trends."""

from pyspark.sql import DataFrame, SparkSession

from hazardgrid.jobs.monthly import MonthlyGrids
from hazardgrid.operators import hazards, spacetime, trends
from hazardgrid.plans import inputs
from hazardgrid.runtime import resolve_output_folder
from hazardgrid.sources.results import write_parquet


def monthly_risk_grids(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the records into the monthly grid store in ``out_dir`` and return its grids."""
    store = MonthlyGrids(spark, resolve_output_folder(spark, out_dir))
    store.load(inputs.records(spark, data_dir))
    return store.grids()


def cell_level_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return each cell's risk level history, used to audit past quotes."""
    history = trends.cell_level_history(inputs.accidents(spark, data_dir))
    return write_parquet(
        history, f"{resolve_output_folder(spark, out_dir)}/cell_level_history.parquet"
    )


def level_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count month-over-month risk level transitions, including unchanged levels."""
    return trends.count_level_transitions(inputs.accidents(spark, data_dir))


def emerging_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each cell's monthly accident trend as rising, falling or steady."""
    return trends.emerging_hotspots(inputs.accidents(spark, data_dir))


def hotspot_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest hotspots identified from prior months against each month's accidents and deaths."""
    return trends.hotspot_backtest(inputs.accidents(spark, data_dir))


def recency_weighted_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score cells with time decay, giving recent accidents more weight."""
    return trends.recency_weighted_risk(inputs.accidents(spark, data_dir))


def city_daily_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily accidents per city and flag spikes."""
    return trends.city_daily_spikes(inputs.accidents(spark, data_dir))


def secondary_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accidents that occurred shortly after another accident nearby."""
    return spacetime.secondary_accidents(inputs.accidents(spark, data_dir))


def passing_hazards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect temporary hazards, such as road works, that raised local risk for days or weeks."""
    return hazards.passing_hazards(inputs.accidents(spark, data_dir))
