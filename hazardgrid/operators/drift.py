"""Detect data drift between a delivered file and earlier deliveries.

A new spelling of "rain" passes validation but silently zeroes the rain counts. It does show up as
a shift in the field's value distribution.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardgrid.functions import clock, double, measures
from hazardgrid.joins import join_summary, materialize_lookup
from hazardgrid.operators.ranking import compute_distribution
from hazardgrid.runtime import materialize

MONITORED_FIELDS = ("weather", "road_type", "cause", "city", "hour")


def delivery_drift(
    accidents: DataFrame,
    fields: Sequence[str] = MONITORED_FIELDS,
    min_accidents: int = 500,
    max_drift: float = 0.15,
) -> DataFrame:
    """Compute drift per source file and field against a baseline of all earlier files.

    A file's arrival time is its earliest ``received_at``; files with the same arrival time are
    excluded from each other's baseline. ``drift`` is the total variation distance between the file
    and baseline distributions, with null as its own category. ``alarm`` is set when it exceeds
    ``max_drift`` and both sides have at least ``min_accidents``.

    The distance equals the total excess share of the values overrepresented in the file, so only
    values present in the file are looked up in the running totals by arrival time.
    """
    entries = (
        F.struct(
            F.lit(name).alias("field_name"), F.col(name).cast("string").alias("value")
        )
        for name in fields
    )
    value_counts = materialize(
        accidents.select(
            "source_file", "received_at", F.explode(F.array(*entries)).alias("entry")
        )
        .groupBy("source_file", "entry")
        .agg(F.count("*").alias("own"), F.min("received_at").alias("arrival"))
    )
    files = materialize(
        value_counts.filter(F.col("entry.field_name") == fields[0])
        .groupBy("source_file")
        .agg(F.min("arrival").alias("arrival"), *measures.sum_columns("own"))
    )
    file_totals = _with_prior_total(files).selectExpr(
        "source_file", "arrival", "own AS accidents", "earlier AS baseline_accidents"
    )
    is_overrepresented = "own / accidents > try_divide(earlier, baseline_accidents)"
    file_sum, baseline_sum = (
        f"sum(if({is_overrepresented}, {column}, 0))" for column in ("own", "earlier")
    )
    has_min_accidents = f"least(accidents, baseline_accidents) >= {min_accidents}"
    return (
        _with_prior_total(
            value_counts.drop("arrival").join(
                materialize_lookup(file_totals), "source_file"
            ),
            "entry",
        )
        .groupBy("source_file", "entry.field_name", "accidents", "baseline_accidents")
        .agg(
            F.expr("sum(if(earlier = 0, own, 0)) AS unseen_accidents"),
            F.expr(
                f"{file_sum} / accidents - try_divide({baseline_sum}, baseline_accidents) AS drift"
            ),
        )
        .selectExpr(
            "*",
            f"({has_min_accidents} AND round(drift, 6) > {double(max_drift)}) IS TRUE AS alarm",
        )
    )


def _with_prior_total(counts: DataFrame, *group_keys: str) -> DataFrame:
    """Add ``earlier``, the sum of ``own`` over the group's rows that arrived strictly earlier."""
    totals = compute_distribution(
        counts, "arrival", clock.to_date("arrival"), group_keys, {"own": F.col("own")}
    )
    join_keys = [*group_keys, "arrival"]
    return join_summary(
        counts, totals.selectExpr(*join_keys, "own_below AS earlier"), join_keys
    )
