"""Test that stream history stores each new row once, using bounded tasks. Data is synthetic."""

import re

import pyarrow.parquet as pq

from hazardgrid.plans import streams
from hazardgrid.sources.partitions import PartitionedTable
from hazardgrid.streaming import history
from tests.support import (
    add_file,
    timestamp_at,
    assign_ids,
    record,
    table,
    collect_tuples,
)


def test_skewed_day_is_shuffled_once_into_small_tasks(spark, tmp_path, monkeypatch):
    shuffle_counts = []
    original_write = PartitionedTable._write

    def spy_write(self, df, *args):
        plan = df._jdf.queryExecution().executedPlan().toString()
        shuffle_counts.append(len(re.findall(r"\bExchange\b", plan)))
        original_write(self, df, *args)

    monkeypatch.setattr(PartitionedTable, "_write", spy_write)
    monkeypatch.setattr(history, "_ROWS_PER_TASK", 200, raising=False)
    monkeypatch.setattr(history, "_SAMPLED_ONE_IN", 1, raising=False)
    for causes in ([*range(800), *range(200)], range(600, 1_500)):
        add_file(
            tmp_path,
            "party_records",
            assign_ids(record(cause=str(cause)) for cause in causes),
        )
        stored_df = streams.stream_dedupe_records(
            spark, str(tmp_path), f"{tmp_path}/job"
        )
    assert sorted(int(row.cause) for row in stored_df.collect()) == list(range(1_500))
    file_row_counts = [
        pq.read_metadata(path).num_rows for path in tmp_path.glob("job/**/*.parquet")
    ]
    assert max(file_row_counts) < 250 and shuffle_counts == [1, 1]


def test_hot_key_is_deduplicated_before_repartitioning(spark, tmp_path, monkeypatch):
    input_counts = []
    original_in_tasks = history._in_tasks

    def spy_in_tasks(df, *args):
        input_counts.append(df.count())
        return original_in_tasks(df, *args)

    monkeypatch.setattr(history, "_in_tasks", spy_in_tasks)
    df = spark.range(100_000).selectExpr(
        "least(id, 9) AS key", "TIMESTAMP_NTZ'2025-03-09' AS at"
    )
    history_table = history.HistoryTable(spark, str(tmp_path), df.schema, "at")
    new_df = history_table.unseen(df, "key", 0, timed_key=True)
    assert sorted(row.key for row in new_df.collect()) == list(
        range(10)
    ) and input_counts == [10]


def test_deduplicates_key_within_batch_regardless_of_timestamp(spark, tmp_path):
    timestamps = [None, *(timestamp_at(86400 * day) for day in range(20))]
    pings_df = table(
        spark, "fleet_pings", [{"ping_id": 1, "pinged_at": ts} for ts in timestamps]
    )
    history_table = history.HistoryTable(
        spark, str(tmp_path), pings_df.schema, "pinged_at"
    )
    assert collect_tuples(
        history_table.unseen(pings_df, "ping_id", 0).select("ping_id")
    ) == [(1,)]
