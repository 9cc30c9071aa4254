"""Streaming jobs that process all available input in a data directory and then stop.

Rerunning a job with the same ``out_dir`` processes only the files added since the previous run.
"""

from pyspark.sql import DataFrame, SparkSession

from hazardgrid.operators.grid import SCORE_COLUMNS, TOTAL_COLUMNS
from hazardgrid.plans import inputs
from hazardgrid.runtime import resolve_output_folder
from hazardgrid.schemas import CELL_KEYS, REQUIRED_FIELDS
from hazardgrid.sources.tables import stream_table
from hazardgrid.streaming.ingest import RecordDeduplicator
from hazardgrid.streaming.risk import LiveRiskGrid, LocationRiskLookup
from hazardgrid.streaming.timelines import AccidentBursts, CityDailyTotals
from hazardgrid.streaming.vehicles import RiskyAreaVisits, VehiclesNearAccidents


def stream_risk_grid(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update the risk grid as party records arrive."""
    records = stream_table(spark, data_dir, "party_records")
    grid = LiveRiskGrid(records, resolve_output_folder(spark, out_dir)).catch_up()
    detail_cols = ["a1_fatal_count", "a2_injury_count", "avg_speed_limit"]
    return grid.select(
        *CELL_KEYS, *TOTAL_COLUMNS, *detail_cols, *SCORE_COLUMNS, "active_months_str"
    )


def stream_city_daily_totals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate the record stream into daily totals per city, tracking late reports separately."""
    records = stream_table(spark, data_dir, "party_records")
    return CityDailyTotals(records, resolve_output_folder(spark, out_dir)).catch_up()


def stream_dedupe_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate the party record stream so that each record is stored once."""
    records = stream_table(spark, data_dir, "party_records")
    deduped_df = RecordDeduplicator(
        records, resolve_output_folder(spark, out_dir)
    ).catch_up()
    return deduped_df.select("record_id", "date_text", *REQUIRED_FIELDS)


def stream_accident_bursts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Detect bursts of accidents within a cell as reports arrive."""
    records = stream_table(spark, data_dir, "party_records")
    return AccidentBursts(records, resolve_output_folder(spark, out_dir)).catch_up()


def stream_location_risk(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    results_dir: str | None = None,
) -> DataFrame:
    """Look up the risk for a stream of query points against a static grid."""
    points = stream_table(spark, data_dir, "query_points")
    index = inputs.index(spark, data_dir, results_dir)
    responses = LocationRiskLookup(
        points, index, resolve_output_folder(spark, out_dir)
    ).catch_up()
    return responses.drop(
        "lat", "lng", "radius_km", "nearest_accidents", "nearest_risk_score"
    )


def stream_risky_area_visits(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    results_dir: str | None = None,
) -> DataFrame:
    """Track when fleet vehicles enter and leave medium- and high-risk areas."""
    pings = stream_table(spark, data_dir, "fleet_pings")
    grid = inputs.grid(spark, data_dir, results_dir=results_dir)
    return RiskyAreaVisits(
        pings, grid, resolve_output_folder(spark, out_dir)
    ).catch_up()


def stream_vehicles_near_accidents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join the ping and record streams to find vehicles that passed a recent accident."""
    pings = stream_table(spark, data_dir, "fleet_pings")
    records = stream_table(spark, data_dir, "party_records")
    return VehiclesNearAccidents(
        pings, records, resolve_output_folder(spark, out_dir)
    ).catch_up()
