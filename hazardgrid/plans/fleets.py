"""Risk queries for fleet operators, covering recorded trips and planned routes."""

from pyspark.sql import DataFrame, SparkSession

from hazardgrid.functions.measures import avg_speed_limit
from hazardgrid.operators import bases, fleet, routes
from hazardgrid.plans import inputs
from hazardgrid.sources.tables import read_table


def fleet_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize GPS fixes into trips and compute each trip's risk exposure."""
    return fleet.fleet_trips(
        inputs.load_fixes_with_duplicates(spark, data_dir), inputs.grid(spark, data_dir)
    )


def vehicle_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each fleet's vehicles by how often they speed through dangerous cells."""
    grid = inputs.grid(spark, data_dir, avg_speed_limit())
    return fleet.vehicle_scorecard(inputs.load_fixes(spark, data_dir), grid)


def vehicle_bases(
    spark: SparkSession, data_dir: str, results_dir: str | None = None
) -> DataFrame:
    """Infer each vehicle's base location from its trips and look up the risk there."""
    index = inputs.index(spark, data_dir, results_dir)
    return bases.vehicle_bases(
        inputs.load_fixes_with_duplicates(spark, data_dir), index
    )


def exposure_adjusted_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize risk by fleet traffic to distinguish dangerous cells from high-traffic ones."""
    cells = inputs.load_raw_score_cells(spark, data_dir)
    return fleet.exposure_adjusted_risk(
        inputs.load_fixes_with_duplicates(spark, data_dir), cells
    )


def approx_cell_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate typical driving speeds per cell, with its mean speed limit and risk score."""
    grid = inputs.grid(spark, data_dir, avg_speed_limit())
    return fleet.estimate_cell_speeds(inputs.load_fixes(spark, data_dir), grid)


def route_risk(
    spark: SparkSession, data_dir: str, results_dir: str | None = None
) -> DataFrame:
    """Compute the risk along each planned route and identify the safest option per journey."""
    planned_routes = read_table(spark, data_dir, "planned_routes")
    return routes.route_risk(planned_routes, inputs.index(spark, data_dir, results_dir))


def least_risk_paths(
    spark: SparkSession, data_dir: str, results_dir: str | None = None
) -> DataFrame:
    """Find the lowest-risk paths between planned route endpoints, as a baseline for comparison."""
    planned_routes = read_table(spark, data_dir, "planned_routes")
    return routes.least_risk_paths(
        planned_routes, inputs.grid(spark, data_dir, results_dir=results_dir)
    )
