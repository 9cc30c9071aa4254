"""Test that incremental updates give the same rows regardless of batching, replays or interruptions."""

import random

import pytest

from hazardgrid.jobs.corrections import RecordStore
from hazardgrid.jobs.monthly import MonthlyGrids
from hazardgrid.jobs.quarantine import quarantine_records
from hazardgrid.plans import inputs
from hazardgrid.plans import records as record_queries
from hazardgrid.plans.catalog import QUERIES
from hazardgrid.sources import results
from tests.support import (
    timestamp_at,
    assert_matches_sql,
    assert_same_rows,
    create_data_dir,
    assign_ids,
    record,
    records,
    settings,
    fetch_sql_rows,
    table,
    collect_tuples,
    write_files,
)


def make_amendment(record_id, kind, issued_offset=0, **fields):
    return {
        **fields,
        "record_id": record_id,
        "change_kind": kind,
        "issued_at": timestamp_at(issued_offset),
    }


def test_merge_handles_out_of_order_and_replayed_batches(
    spark, awkward_rows, awkward_dir, tmp_path
):
    sampled = random.Random(10).sample(awkward_rows["record_amendments"], k=100)
    remaining = [row for row in awkward_rows["record_amendments"] if row not in sampled]
    for batch in (sampled, remaining, sampled):
        store = RecordStore(inputs.records(spark, awkward_dir), str(tmp_path / "store"))
        store.merge(table(spark, "record_amendments", batch))
        grid_df = store.grid()
    assert store.version() == 2
    assert_matches_sql(store.table(), "merge_amendments", awkward_dir)

    merged_dir = create_data_dir(
        tmp_path, party_records=fetch_sql_rows(awkward_dir, "merge_amendments")
    )
    expected = [
        tuple(row[name] for name in grid_df.columns)
        for row in fetch_sql_rows(merged_dir, "risk_grid")
    ]
    assert_same_rows(collect_tuples(grid_df), expected)
    assert sorted(row.amendment_id for row in store.set_aside().collect()) == sorted(
        {
            row["amendment_id"]
            for row in sampled + remaining
            if row["change_kind"] in ("DELETE", "review")
        }
    )


def test_interrupted_merge_preserves_table_and_retry_succeeds(spark, tmp_path):
    store = RecordStore(records(spark, [record(), record()]), str(tmp_path))
    for subdir in ("applied", "records"):
        write_files(
            tmp_path / subdir / "batch=1", {"part-0.parquet": ["cut off while writing"]}
        )
    assert store.table().count() == 2
    store.merge(
        table(
            spark, "record_amendments", [make_amendment(1, "delete", 5, amendment_id=2)]
        )
    )
    store.merge(
        table(
            spark, "record_amendments", [make_amendment(1, "upsert", 4, amendment_id=3)]
        )
    )
    assert [row.record_id for row in store.table().collect()] == [2]


def test_merge_rewrites_only_affected_buckets(spark, tmp_path):
    records_df = records(spark, [record()] * 200)
    files_before = set(
        RecordStore(records_df, str(tmp_path), buckets=5).table().inputFiles()
    )
    store = RecordStore(records_df, str(tmp_path))
    store.merge(
        table(spark, "record_amendments", [make_amendment(7, "delete", amendment_id=1)])
    )
    merged_df = store.table()
    assert (
        len(files_before) == 5 and len(files_before & set(merged_df.inputFiles())) == 4
    )
    assert {row.record_id for row in merged_df.collect()} == set(range(1, 201)) - {7}


@pytest.fixture(scope="module")
def amended(spark, awkward_rows, awkward_dir, tmp_path_factory):
    """Return a results directory with amendments applied and a data directory of merged records."""
    results_dir = tmp_path_factory.mktemp("amended")
    RecordStore(inputs.records(spark, awkward_dir), str(results_dir)).publish()
    record_queries.amend_risk_grid(spark, awkward_dir, str(results_dir))
    merged_dir = create_data_dir(
        tmp_path_factory.mktemp("merged"),
        party_records=fetch_sql_rows(awkward_dir, "merge_amendments"),
        query_points=awkward_rows["query_points"],
    )
    return results_dir, merged_dir


def test_amendments_propagate_to_published_tables_and_queries(
    spark, awkward_dir, amended
):
    results_dir, merged_dir = amended
    query_names = ["risk_grid", "risk_grid", "city_stats", "hourly_stats", "top_causes"]
    for output, name in zip(results.OUTPUTS, query_names):
        assert_matches_sql(output.read(spark, str(results_dir)), name, merged_dir)
    for name in ("hotspots", "overview", "location_risk"):
        assert_matches_sql(
            QUERIES[name](spark, awkward_dir, results_dir=str(results_dir)),
            name,
            merged_dir,
        )


def test_replayed_amendments_do_not_rewrite_published_files(
    spark, awkward_dir, amended
):
    results_dir, _ = amended

    def list_published_files():
        return {
            path
            for output in results.OUTPUTS
            for path in (results_dir / output.name).iterdir()
        }

    files_before = list_published_files()
    record_queries.amend_risk_grid(spark, awkward_dir, str(results_dir))
    assert list_published_files() == files_before


def test_amend_risk_grid_reports_each_change_type(spark, tmp_path):
    def make_record(lat, injuries):
        return record((lat, 121.0), casualty_text=f"受傷{injuries}")

    rows = [
        make_record(22.0, 3333),
        make_record(22.0, 3333),
        make_record(23.0, 333),
        make_record(24.0, 0),
        make_record(25.0, 0),
    ]
    amendments = [
        make_amendment(1, "delete"),
        make_amendment(5, "upsert", **make_record(26.0, 0)),
    ]
    data_dir = create_data_dir(
        tmp_path,
        party_records=assign_ids(rows),
        record_amendments=assign_ids(amendments, "amendment_id"),
    )
    for _ in range(2):
        changes_df = record_queries.amend_risk_grid(
            spark, data_dir, str(tmp_path / "store")
        )
        assert sorted(collect_tuples(changes_df.drop("grid_lng"))) == [
            (22.0, 2, 1, 20000, 10000, 100.0, 100.0, "HIGH", "HIGH", "changed"),
            (23.0, 1, 1, 1000, 1000, 5.0, 10.0, "LOW", "LOW", "rescaled"),
            (24.0, 1, 1, 1, 1, 0.0, 0.0, "LOW", "LOW", "same"),
            (25.0, 1, 0, 1, 0, 0.0, 0.0, "LOW", "NO_DATA", "removed"),
            (26.0, 0, 1, 0, 1, 0.0, 0.0, "NO_DATA", "LOW", "added"),
        ]


def test_monthly_grids_handle_incremental_and_replayed_batches(
    spark, awkward_dir, tmp_path
):
    records_df = inputs.records(spark, awkward_dir)
    in_first_batch = records_df.source_file.isin("week_1.csv", "again.csv")
    for batch_df in (
        records_df.filter(in_first_batch),
        records_df.filter(~in_first_batch),
        records_df.filter(in_first_batch),
    ):
        MonthlyGrids(spark, str(tmp_path)).load(batch_df)
    grids_df = MonthlyGrids(spark, str(tmp_path)).grids()
    assert_matches_sql(grids_df, "monthly_risk_grids", awkward_dir)


def test_late_record_rewrites_only_its_month_and_next_month_partitions(spark, tmp_path):
    store = MonthlyGrids(spark, str(tmp_path))
    store.load(
        records(spark, [record(month_text=str(month)) for month in range(1, 13)])
    )
    files_before = set(tmp_path.glob("grids/*/*.parquet"))
    late_record = record(
        (23.0, 121.0), month_text="5", source_file="late.csv", casualty_text="死亡9"
    )
    store.load(records(spark, [late_record]))
    replaced_files = files_before - set(tmp_path.glob("grids/*/*.parquet"))
    assert {path.parent.name for path in replaced_files} == {"month=5", "month=6"}
    assert store.grids().filter("month = 6").first().previous_level == "LOW"


def test_quarantine_preserves_all_records(spark, awkward_dir, tmp_path):
    record_queries.quarantine_records(spark, awkward_dir, str(tmp_path))
    accepted_df = spark.read.parquet(f"{tmp_path}/checked/status=accepted").drop(
        "reason"
    )
    quarantined_df = spark.read.parquet(f"{tmp_path}/checked/status=quarantine").drop(
        "reason"
    )
    assert_same_rows(
        collect_tuples(accepted_df.union(quarantined_df)),
        collect_tuples(inputs.records(spark, awkward_dir)),
    )
    assert accepted_df.filter("party_order = '1'").count() == len(
        fetch_sql_rows(awkward_dir, "accidents")
    )


def test_valid_delivery_clears_quarantine(spark, tmp_path):
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        assert (
            quarantine_records(records(spark, [record(lat="")]), str(tmp_path)).count()
            == 1
        )
        assert (
            quarantine_records(records(spark, [record()]), str(tmp_path)).count() == 0
        )
