"""Input loaders shared across queries."""

from pyspark.sql import Column, DataFrame, SparkSession

from hazardgrid.operators.cell_index import CellIndex
from hazardgrid.operators.cleaning import clean_accidents
from hazardgrid.operators.fleet import extract_gps_fixes
from hazardgrid.operators.grid import cell_totals, score_cells, weighted_score
from hazardgrid.sources.results import read_grid
from hazardgrid.sources.tables import read_table


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw party records."""
    return read_table(spark, data_dir, "party_records")


def accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the party records and return the cleaned accidents."""
    return clean_accidents(records(spark, data_dir))


def load_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the location risk requests."""
    return read_table(spark, data_dir, "query_points")


def load_search_circles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the location risk requests without their ``asked_at`` timestamp."""
    return load_points(spark, data_dir).drop("asked_at")


def policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the motor policies."""
    return read_table(spark, data_dir, "motor_policies")


def load_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid GPS fixes of fleet vehicles."""
    return extract_gps_fixes(read_table(spark, data_dir, "fleet_pings"))


def load_fixes_with_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load GPS fixes without deduplicating, for operators that scan each vehicle in time order."""
    return extract_gps_fixes(
        read_table(spark, data_dir, "fleet_pings"), keep_copies=True
    )


def load_raw_score_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cell totals with raw scores, for queries that do not need normalized scores."""
    return weighted_score(cell_totals(accidents(spark, data_dir)))


def grid(
    spark: SparkSession,
    data_dir: str,
    *extra_aggs: Column,
    results_dir: str | None = None
) -> DataFrame:
    """Read the published grid from ``results_dir`` if given, or compute it with ``extra_aggs``."""
    if results_dir is not None:
        return read_grid(spark, results_dir)
    return score_cells(cell_totals(accidents(spark, data_dir), *extra_aggs))


def index(
    spark: SparkSession, data_dir: str, results_dir: str | None = None
) -> CellIndex:
    """Build a spatial index over the risk grid."""
    return CellIndex.of(grid(spark, data_dir, results_dir=results_dir))
