"""Data quality checks on police files and on records that cleaning would silently drop or double-count."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazardgrid.config import VALID_RANGES, SERVICE_AREA
from hazardgrid.functions import geo, measures, scoring, text
from hazardgrid.joins import broadcast_if_small
from hazardgrid.operators.cleaning import cast_fields, clean_accidents, is_first_party
from hazardgrid.runtime import materialize_with_metrics, with_costly_columns
from hazardgrid.schemas import CELL_KEYS, TEXT_FIELDS
from hazardgrid.sources import deliveries

# Maps each numeric field to its (parser, minimum valid value, maximum valid value).
_NUMERIC_FIELDS = {
    "lat": (text.decimal_number, SERVICE_AREA.south, SERVICE_AREA.north),
    "lng": (text.decimal_number, SERVICE_AREA.west, SERVICE_AREA.east),
    "time_text": (text.hour_of, *VALID_RANGES["hour"]),
    "month_text": (text.whole_number, *VALID_RANGES["month"]),
    "speed_limit": (text.whole_number, *VALID_RANGES["speed_limit"]),
    "party_age": (text.whole_number, *VALID_RANGES["party_age"]),
}
_QUALITY_STATUSES = ["missing", "unreadable", "implausible", "good"]


def delivery_audit(
    lines: DataFrame, file_format: deliveries.DeliveryFormat = deliveries.POLICE_FORMAT
) -> DataFrame:
    """Report the read status, malformed line counts and accident count of each delivered file."""
    layouts, metrics = materialize_with_metrics(
        deliveries.detect_file_layouts(lines, file_format), files="count(*)"
    )
    layout_lookup = broadcast_if_small(layouts, metrics["files"])
    field_count_diff = F.col("line_fields") - F.col("header_fields")
    is_valid_accident = (
        (F.col("status") == deliveries.STATUS_READ) & is_first_party() & geo.in_box()
    )
    counts = (
        cast_fields(deliveries.split_lines(lines, layout_lookup, file_format))
        .groupBy("file_name")
        .agg(
            F.count_if(field_count_diff < 0).alias("short_lines"),
            F.count_if(field_count_diff > 0).alias("long_lines"),
            F.count_if(is_valid_accident).alias("accidents"),
        )
    )
    files = layouts.select("file_name", "status", "header_fields", "data_lines")
    return files.join(counts, "file_name", "left").fillna(0)


def with_defect_reason(records: DataFrame) -> DataFrame:
    """Add ``reason``: the first validation check that a raw record fails, or null if it is valid."""
    is_valid_party_order = F.coalesce(
        F.col("party_order").rlike(r"^[1-9][0-9]*\z"), F.lit(False)
    )
    reason = (
        F.when(text.is_blank("lat") | text.is_blank("lng"), "no_coordinates")
        .when(F.expr("_lat IS NULL OR _lng IS NULL"), "bad_coordinates")
        .when(~geo.in_box(geo.position("_")), "outside_box")
        .when(~is_valid_party_order, "bad_party_order")
    )
    parsed_columns = {
        f"_{name}": text.decimal_number(name) for name in geo.ROW_POSITION
    }
    return (
        with_costly_columns(records, parsed_columns)
        .withColumn("reason", reason)
        .drop(*parsed_columns)
    )


def profile_field_quality(records: DataFrame) -> DataFrame:
    """Count missing, unreadable, implausible and good values per source file and numeric field."""
    parsed_columns = {
        f"_{name}": parse(name) for name, (parse, _, _) in _NUMERIC_FIELDS.items()
    }
    status_columns = [
        _quality_status_index(name, low, high)
        for name, (_, low, high) in _NUMERIC_FIELDS.items()
    ]
    return (
        records.withColumns(parsed_columns)
        .groupBy("source_file", *status_columns)
        .count()
        .unpivot(
            ["source_file", "count"], list(_NUMERIC_FIELDS), "field_name", "verdict"
        )
        .groupBy("source_file", "field_name")
        .agg(
            *(
                measures.sum_or_zero(
                    F.when(F.col("verdict") == code, F.col("count"))
                ).alias(status)
                for code, status in enumerate(_QUALITY_STATUSES)
            )
        )
    )


def find_duplicate_accidents(records: DataFrame) -> DataFrame:
    """Return one row per duplicated accident, with the excess raw score that its duplicates add.

    Duplicates match on all raw text fields. The record received first is the one to keep.
    """
    accidents = clean_accidents(
        records.withColumn("report", text.fingerprint(TEXT_FIELDS))
    )
    dedup_keys = ["report", *CELL_KEYS, "harm"]
    first_arrival = F.min(F.struct("received_at", "record_id"))
    return (
        accidents.withColumn("harm", scoring.accident_raw_score())
        .groupBy(*dedup_keys, "source_file")
        .agg(F.count("*").alias("copies"), first_arrival.alias("arrival"))
        .groupBy(*dedup_keys)
        .agg(
            F.min("arrival")["record_id"].alias("kept_record_id"),
            F.sum("copies").alias("copies"),
            F.count("*").alias("source_files"),
        )
        .filter(F.col("copies") > 1)
        .withColumn("excess_raw_score", (F.col("copies") - 1) * F.col("harm"))
        .select(
            "kept_record_id", "copies", "source_files", *CELL_KEYS, "excess_raw_score"
        )
    )


def _quality_status_index(name: str, low: float, high: float) -> Column:
    """Return a field's index into ``_QUALITY_STATUSES``, based on its raw text and parsed value."""
    parsed_value = F.col(f"_{name}")
    return (
        F.when(text.is_blank(name), 0)
        .when(parsed_value.isNull(), 1)
        .when(~parsed_value.between(low, high), 2)
        .otherwise(3)
        .alias(name)
    )
