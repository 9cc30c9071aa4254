"""Order and sessionise vehicle tracks without sorting a whole track in one task.

Each track is partitioned into time slices. A slice includes a copy of the last minutes of the
previous slice, which is enough to find each GPS fix's predecessor. Runs that cross a slice boundary
are merged afterwards from their partial aggregates. A slice that is still skewed, such as when a
device's clock is frozen, is split further at randomly sampled fixes, and each part includes a copy
of the previous part's last fix.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hazardgrid.functions import clock
from hazardgrid.joins import broadcast_if_small
from hazardgrid.runtime import materialize_with_metrics

# A gap between fixes longer than this ends a trip.
TRIP_GAP_SECONDS = 600

_SLICE_SECONDS = 2 * clock.HOUR

# Target number of fixes per part when splitting a skewed slice.
FIXES_PER_PART = 200_000
_MIN_SPLITS = 3


class Measure(NamedTuple):
    """An aggregate that can merge its own partial results, such as ``sum``, and its SQL argument."""

    combine: str
    value: str


def with_previous_fix(fixes: DataFrame, *columns: str) -> DataFrame:
    """Add ``continues_trip``, and ``previous_<column>`` for the timestamp and each of ``columns``.

    The previous values are only meaningful where the fix continues a trip. Duplicate pings sort
    next to each other, so they are deduplicated here without an extra shuffle.
    """
    max_gap = clock.interval_sql(TRIP_GAP_SECONDS)
    lag_columns = ("ping_id", "pinged_at", *columns)
    return (
        _assign_time_slices(fixes)
        .withColumns(
            {
                f"previous_{name}": F.lag(name).over(_slice_window())
                for name in lag_columns
            }
        )
        .filter("NOT is_borrowed AND NOT ping_id <=> previous_ping_id")
        .withColumn(
            "continues_trip",
            F.expr(f"(pinged_at <= previous_pinged_at + {max_gap}) IS TRUE"),
        )
    )


def summarise_runs(
    steps: DataFrame, starts: str, measures: Mapping[str, Measure]
) -> DataFrame:
    """Return ``vehicle_id`` and the measures for each run of rows beginning where ``starts`` is true.

    ``steps`` must come from ``with_previous_fix``, and every trip's first fix must start a run.
    """
    cumulative_window = _slice_window().rowsBetween(Window.unboundedPreceding, 0)
    partial_runs = (
        steps.withColumn("piece", F.count_if(F.expr(starts)).over(cumulative_window))
        .groupBy("vehicle_id", "slice", "piece")
        .agg(
            *(
                F.expr(f"{agg_func}({value}) AS {name}")
                for name, (agg_func, value) in measures.items()
            )
        )
    )
    # Piece 0 continues a run from the previous slice, and the last piece may continue into the next.
    # Only those two go to the vehicle's null ``lane``; the rest are complete and partitioned by slice.
    merge_window = Window.partitionBy("vehicle_id", "lane").orderBy("slice", "piece")
    return (
        partial_runs.withColumn(
            "last", F.max("piece").over(Window.partitionBy("vehicle_id", "slice"))
        )
        .withColumn("lane", F.expr("if(piece > 0 AND piece < last, slice, NULL)"))
        .withColumn("run", F.expr("count_if(piece > 0)").over(merge_window))
        .groupBy("vehicle_id", "lane", "run")
        .agg(
            *(
                F.expr(f"{agg_func}({name}) AS {name}")
                for name, (agg_func, _) in measures.items()
            )
        )
        .drop("lane", "run")
    )


def _assign_time_slices(fixes: DataFrame) -> DataFrame:
    """Assign each fix a ``slice``, replicating boundary fixes into the next with ``is_borrowed`` set."""
    own_slice = clock.period_index("pinged_at", _SLICE_SECONDS)
    overlap_slice = clock.period_index(
        f"pinged_at + {clock.interval_sql(TRIP_GAP_SECONDS)}", _SLICE_SECONDS
    )
    sort_key = F.struct("pinged_at", "ping_id")

    def explode_slices(df: DataFrame) -> DataFrame:
        df = df.withColumn("slice", F.explode(F.sequence(own_slice, overlap_slice)))
        return df.withColumn("is_borrowed", F.col("slice") != own_slice)

    skewed_slices, metrics = materialize_with_metrics(
        fixes.sample(1 / FIXES_PER_PART, seed=0)
        .groupBy("vehicle_id", own_slice.alias("slice"))
        .agg(F.sort_array(F.collect_list(sort_key)).alias("cuts"))
        .filter(F.size("cuts") >= _MIN_SPLITS)
        .withColumn("cuts", F.array_distinct("cuts")),
        cuts="coalesce(sum(size(cuts)), 0)",
    )
    if not metrics["cuts"]:
        return explode_slices(fixes)

    def binary_search_step(offset: Column, step: Column) -> Column:
        return F.when(
            F.get("cuts", offset + step - 1) < sort_key, offset + step
        ).otherwise(offset)

    step_sizes = F.lit(
        [1 << bit for bit in reversed(range(metrics["cuts"].bit_length()))]
    )
    own_part = F.col("own_part")
    is_split_point = F.get("cuts", own_part).eqNullSafe(sort_key)
    # Deduplicate first: the skew may come from duplicates of one ping, which no split can separate.
    return (
        explode_slices(fixes.dropDuplicates(["ping_id"]))
        .join(
            broadcast_if_small(skewed_slices, metrics["cuts"]),
            ["vehicle_id", "slice"],
            "left",
        )
        .withColumn("own_part", F.aggregate(step_sizes, F.lit(0), binary_search_step))
        .withColumn(
            "part",
            F.explode(F.sequence(own_part, own_part + is_split_point.cast("int"))),
        )
        .withColumn("slice", F.struct("slice", "part"))
        .withColumn("is_borrowed", F.expr("is_borrowed OR part != own_part"))
        .drop("cuts", "own_part", "part")
    )


def _slice_window() -> WindowSpec:
    return Window.partitionBy("vehicle_id", "slice").orderBy("pinged_at", "ping_id")
