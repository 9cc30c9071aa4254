"""Persisted stream state, partitioned by event week and queried by day.

A batch reads only the days that its own rows cover. A row that is months late adds just its own day
to the scan, not the days in between.
"""

from collections.abc import Collection
from itertools import accumulate, groupby
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hazardgrid.functions import clock
from hazardgrid.joins import broadcast_if_small, join_large, materialize_lookup
from hazardgrid.runtime import materialize, create_small_table
from hazardgrid.schemas import INT, LONG, build_schema
from hazardgrid.sources.partitions import PartitionedTable

_DAYS_PER_PARTITION = 7

# Shared partition for the few rows that end later than the day after they start.
_LONG_INTERVAL_PARTITION = -(2**31)

# Target number of new rows each task sorts and writes, regardless of batch size.
_ROWS_PER_TASK = 200_000

# Sample one row in this many to detect hot keys, whose duplicates would fill a tenth of a task.
_SAMPLED_ONE_IN = 1_000


def to_epoch_days(start: str, end: str | None = None, margin: int = 0) -> Column:
    """Return an array of the epoch days within ``margin`` seconds of a timestamp or interval."""
    margin_sql = clock.interval_sql(margin)
    return F.sequence(
        _day(f"{start} - {margin_sql}"), _day(f"{end or start} + {margin_sql}")
    )


def collect_epoch_days(
    rows: DataFrame, start: str, end: str | None = None, margin: int = 0
) -> set[int]:
    """Collect the distinct ``to_epoch_days`` of all rows. The date range bounds the result size."""
    days = rows.select(F.explode(to_epoch_days(start, end, margin))).distinct()
    return {day for (day,) in days.collect()}


class HistoryTable:
    """An append-only table of rows with an event time, or an interval from ``start`` to ``end``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        start: str,
        end: str | None = None,
    ) -> None:
        self._start, self._end = start, end or start
        is_short = _day(self._end) - _day(start) <= 1
        partition_expr = F.when(
            is_short, F.floor(_day(start) / _DAYS_PER_PARTITION)
        ).otherwise(_LONG_INTERVAL_PARTITION)
        self.table = PartitionedTable(
            spark, path, schema, partition_expr, self._arrange, [start]
        )

    def rows(
        self, days: Collection[int] | None = None, before: int | None = None
    ) -> DataFrame:
        """Read rows overlapping ``days`` (default: all), optionally as of ``before`` a batch."""
        if days is None:
            return self.table.read(before=before)
        start_days = {
            day - lookback
            for day in days
            for lookback in range(1 + (self._start != self._end))
        }
        partitions = {
            _LONG_INTERVAL_PARTITION,
            *(day // _DAYS_PER_PARTITION for day in start_days),
        }
        return self.table.read(partitions, before).filter(self._touches(days))

    def unseen(
        self, rows: DataFrame, key: str, batch_id: int, timed_key: bool = False
    ) -> DataFrame:
        """Deduplicate rows by ``key``, both within the batch and against earlier batches.

        Duplicates must have the same event time. The result is already ``arranged`` for ``append``:
        partitioned by day into tasks of bounded size. Set ``timed_key`` if the key is derived in
        part from the event time. That partitioning is then guaranteed to co-locate duplicates, so
        no additional shuffle is needed.
        """
        day = F.coalesce(_day(self._start), F.lit(_LONG_INTERVAL_PARTITION)).alias(
            "_day"
        )
        sizes, hot_keys = _get_day_counts_and_hot_keys(rows, day, key)
        if self.table.last_batch(batch_id) is not None:
            existing = self.rows(
                sizes.keys() - {_LONG_INTERVAL_PARTITION}, before=batch_id
            )
            duplicate_keys = join_large(
                existing.select(key), rows.select(key).distinct(), [key], "left_semi"
            )
            rows = rows.join(materialize_lookup(duplicate_keys), key, "left_anti")
        if not timed_key:
            return _in_tasks(rows.dropDuplicates([key]), day, key, sizes).drop("_task")

        hot_keys = materialize_lookup(hot_keys)
        if not hot_keys.isEmpty():
            deduped_hot_rows = rows.join(hot_keys, key, "left_semi").dropDuplicates(
                [key]
            )
            rows = rows.join(hot_keys, key, "left_anti").union(deduped_hot_rows)
        row_number = F.row_number().over(
            Window.partitionBy("_task", key).orderBy(self._start)
        )
        numbered = _in_tasks(rows, day, key, sizes).withColumn("_copy", row_number)
        return numbered.filter("_copy = 1").drop("_task", "_copy")

    def append(self, rows: DataFrame, batch_id: int, arranged: bool = False) -> None:
        """Append a batch. Set ``arranged`` to skip the shuffle if already partitioned by day."""
        self.table.append(rows, batch_id, arranged)

    def _arrange(self, rows: DataFrame) -> DataFrame:
        return rows.hint("rebalance", "part")

    def _touches(self, days: Collection[int]) -> str:
        """Build a SQL predicate with one constant range for each run of consecutive days."""
        predicates = ["false"]
        for _, run in groupby(
            enumerate(sorted(days)), lambda entry: entry[1] - entry[0]
        ):
            run_days = [day for _, day in run]
            lower = _build_midnight_sql(run_days[0])
            upper = _build_midnight_sql(run_days[-1] + 1)
            predicates.append(f"({self._end} >= {lower} AND {self._start} < {upper})")
        return " OR ".join(predicates)


class ChangelogHistoryTable(HistoryTable):
    """An updatable history table, stored as a changelog of each batch's inserts and retractions."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, start: str, end: str
    ) -> None:
        super().__init__(
            spark, path, StructType(list(schema)).add("change", INT), start, end
        )
        self._columns = schema.names

    def rows(
        self, days: Collection[int] | None = None, before: int | None = None
    ) -> DataFrame:
        return _compute_net_changes(super().rows(days, before)).drop("change")

    def replace(self, old_rows: DataFrame, new_rows: DataFrame, batch_id: int) -> None:
        """Retract ``old_rows`` and insert ``new_rows`` in a single write."""
        retractions, inserts = (
            rows.select(*self._columns, F.lit(change).alias("change"))
            for rows, change in ((old_rows, -1), (new_rows, 1))
        )
        self.append(retractions.union(inserts), batch_id)

    def _arrange(self, rows: DataFrame) -> DataFrame:
        return super()._arrange(_compute_net_changes(rows))


def _get_day_counts_and_hot_keys(
    rows: DataFrame, day: Column, key: str
) -> tuple[dict[int, int], DataFrame]:
    """Return the row count per day, sorted by day, and the hot keys, computed in one pass."""
    sampled_key = F.when(F.rand(0) * _SAMPLED_ONE_IN < 1, F.col(key)).alias(key)
    counts = materialize(rows.select(day, sampled_key).groupBy("_day", key).count())
    sizes = dict(sorted(counts.groupBy("_day").sum("count").collect()))
    is_hot_key = F.col("count") * _SAMPLED_ONE_IN > _ROWS_PER_TASK / 10
    return sizes, counts.filter(F.col(key).isNotNull() & is_hot_key).select(key)


def _in_tasks(
    rows: DataFrame, day: Column, key: str, sizes: dict[int, int]
) -> DataFrame:
    """Range-partition rows by day, then key hash, into evenly sized ``_task`` partitions."""
    spark = rows.sparkSession
    total_rows = max(sum(sizes.values()), 1)
    num_tasks = ceil(total_rows / _ROWS_PER_TASK)
    day_offsets = zip(sizes, accumulate(sizes.values(), initial=0), sizes.values())
    offsets_df = create_small_table(
        spark, day_offsets, build_schema(_day=INT, _first=LONG, _size=LONG)
    )
    task_id = F.expr(
        f"int((_first + pmod(xxhash64({key}), _size)) * {num_tasks} div {total_rows}) AS _task"
    )
    return (
        rows.select("*", day)
        .join(broadcast_if_small(offsets_df, len(sizes)), "_day", "left")
        .select(*rows.columns, task_id)
        .repartitionById(num_tasks, "_task")
    )


def _compute_net_changes(changes: DataFrame) -> DataFrame:
    grouped = changes.groupBy(*changes.drop("change").columns)
    return grouped.agg(F.sum("change").cast(INT).alias("change")).filter("change != 0")


def _day(timestamp: str) -> Column:
    return F.unix_date(clock.to_date(timestamp))


def _build_midnight_sql(day: int) -> str:
    return f"CAST(date_from_unix_date({day}) AS TIMESTAMP_NTZ)"
