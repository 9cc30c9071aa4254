"""Query plans for accident breakdowns, estimates and samples."""

from pyspark.sql import DataFrame, SparkSession

from hazardgrid.operators import breakdowns, estimates, parties
from hazardgrid.plans import inputs


def condition_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of totals and subtotals by city, daypart, weather and road type."""
    return breakdowns.condition_cube(inputs.accidents(spark, data_dir))


def city_cause_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lift to show which causes are over- or under-represented in each city."""
    return breakdowns.city_cause_lift(inputs.accidents(spark, data_dir))


def fatal_condition_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find combinations of conditions with at least twice the overall fatal accident rate."""
    return breakdowns.fatal_condition_rules(inputs.accidents(spark, data_dir))


def driver_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute involvement, first-party share and fatal share by vehicle type, age band and sex."""
    return parties.driver_risk_profile(inputs.records(spark, data_dir))


def vehicle_collision_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count collisions between each pair of road user types and how often they are fatal."""
    return parties.vehicle_collision_matrix(inputs.records(spark, data_dir))


def approx_report_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate reporting delays per city, which indicate when a month's data is complete."""
    return estimates.estimate_report_delays(inputs.accidents(spark, data_dir))


def approx_distinct_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct accident location counts per city and month, per city, and overall."""
    return estimates.estimate_distinct_places(inputs.accidents(spark, data_dir))


def frequent_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent junctions and addresses."""
    return estimates.find_frequent_places(inputs.accidents(spark, data_dir))


def audit_sample(
    spark: SparkSession, data_dir: str, size: int = 100, seed: int = 0
) -> DataFrame:
    """Draw a reproducible weighted sample of accidents per city and outcome for manual review."""
    return estimates.draw_audit_sample(inputs.accidents(spark, data_dir), size, seed)


def cell_score_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a 90% interval for each cell's raw score, to avoid pricing noise as risk."""
    return estimates.bootstrap_cell_score_intervals(inputs.accidents(spark, data_dir))


def credible_fatal_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate fatal accident rates per cell, shrunk towards the overall rate for small samples."""
    return estimates.estimate_smoothed_fatal_rates(inputs.accidents(spark, data_dir))
