"""Individual pipeline stages from raw records to scored cells, for debugging unexpected results."""

from pyspark.sql import DataFrame, GroupedData, SparkSession

from hazardgrid.functions import measures
from hazardgrid.operators import cleaning, grid
from hazardgrid.plans import inputs
from hazardgrid.schemas import CELL_KEYS


def cast_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the numeric fields of each record."""
    typed_df = cleaning.cast_fields(inputs.records(spark, data_dir))
    return typed_df.select(
        "record_id", "lat", "lng", "speed_limit", "party_age", "month"
    )


def filter_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the records of all parties to the service area."""
    return cleaning.filter_bounds(cast_fields(spark, data_dir)).select(
        "record_id", "lat", "lng"
    )


def extract_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the hour from each record's time string."""
    records = cleaning.extract_hour(inputs.records(spark, data_dir))
    return records.select("record_id", "time_text", "hour")


def parse_casualties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse death and injury counts from each record, leaving missing counts null."""
    records = cleaning.parse_casualties(inputs.records(spark, data_dir))
    return records.select("record_id", "casualty_text", "deaths", "injuries")


def fill_casualties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's death and injury counts with missing values filled."""
    return cleaning.fill_casualties(parse_casualties(spark, data_dir))


def assign_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a grid cell to each record in the service area."""
    return cleaning.assign_cells(filter_bounds(spark, data_dir))


def first_party(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw first-party records, each of which represents an accident."""
    return cleaning.first_party(inputs.records(spark, data_dir))


def extract_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the city from the police unit, dropping records without one."""
    records = cleaning.extract_city(inputs.records(spark, data_dir))
    return records.select("record_id", "police_unit", "city").dropna(subset="city")


def clean_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned, typed accidents used by all downstream queries."""
    return cleaning.extract_time(inputs.accidents(spark, data_dir)).select(
        "record_id",
        "lat",
        "lng",
        *CELL_KEYS,
        "hour",
        "month",
        "speed_limit",
        "party_age",
        "deaths",
        "injuries",
        "city",
        "occurred_at",
    )


def cell_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate accidents, deaths and injuries per cell."""
    return grid.cell_totals(inputs.accidents(spark, data_dir))


def cell_severity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accidents per cell by reported severity (fatal or injury)."""
    return _group_accidents_by_cell(spark, data_dir).agg(*measures.severity_counts())


def cell_daypart_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accidents per cell by daypart."""
    return _group_accidents_by_cell(spark, data_dir).agg(*measures.daypart_counts())


def cell_condition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accidents in rain and at intersections per cell."""
    return _group_accidents_by_cell(spark, data_dir).agg(*measures.condition_counts())


def cell_sample_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select one example cause per cell."""
    return _group_accidents_by_cell(spark, data_dir).agg(measures.sample_cause())


def cell_avg_speed_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean speed limit per cell."""
    return _group_accidents_by_cell(spark, data_dir).agg(measures.avg_speed_limit())


def cell_active_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the months in which each cell had accidents."""
    return _group_accidents_by_cell(spark, data_dir).agg(measures.active_months())


def weighted_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cell totals with the raw weighted score."""
    return grid.weighted_score(cell_totals(spark, data_dir))


def normalize_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cell totals with the raw score and the normalized 0-100 score."""
    return grid.normalize_score(weighted_score(spark, data_dir))


def classify_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cell totals with the raw score, normalized score and risk level."""
    return grid.classify_risk(normalize_score(spark, data_dir))


def _group_accidents_by_cell(spark: SparkSession, data_dir: str) -> GroupedData:
    return inputs.accidents(spark, data_dir).groupBy(*CELL_KEYS)
