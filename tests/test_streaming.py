"""Test that streaming jobs match batch results regardless of batching, arrival order or restarts."""

import os
import random
import re
from concurrent.futures import ThreadPoolExecutor
from itertools import accumulate

import pytest
from pyspark.errors import StreamingQueryException

from hazardgrid.operators.fleet import find_risky_area_visits
from hazardgrid.plans import inputs, publishing, streams
from hazardgrid.schemas import TEXT_FIELDS
from hazardgrid.sources.partitions import PartitionedTable
from hazardgrid.sources.tables import stream_table
from hazardgrid.streaming.base import AppendLog
from hazardgrid.streaming.ingest import FileIngest, RecordDeduplicator
from hazardgrid.streaming.timelines import AccidentBursts, CityDailyTotals
from hazardgrid.streaming.vehicles import RiskyAreaVisits
from tests.awkward import to_delivery_rows, to_csv_lines, generate_delivery_files
from tests.support import (
    add_file,
    timestamp_at,
    assert_matches_sql,
    assert_same_rows,
    create_data_dir,
    make_grid,
    assign_ids,
    record,
    fetch_sql_rows,
    collect_tuples,
    write_files,
)

JOBS_REQUIRING_GRID = ["stream_location_risk", "stream_risky_area_visits"]
JOBS = [
    *JOBS_REQUIRING_GRID,
    "stream_risk_grid",
    "stream_city_daily_totals",
    "stream_accident_bursts",
    "stream_vehicles_near_accidents",
]


def inject_commit_failures(monkeypatch):
    """Make each table fail once just after committing batch 1 and once just before committing batch 2."""
    original_commit = PartitionedTable._commit
    failed_batches = set()

    def commit_with_failure(table, batch, manifest):
        should_fail = batch in (1, 2) and (table.path, batch) not in failed_batches
        if not should_fail or batch == 1:
            original_commit(table, batch, manifest)
        if should_fail:
            failed_batches.add((table.path, batch))
            raise ConnectionError("made-up failure")

    monkeypatch.setattr(PartitionedTable, "_commit", commit_with_failure)


def retry_until_success(run_job):
    while True:
        try:
            return run_job()
        except StreamingQueryException as error:
            assert "made-up failure" in str(error)


@pytest.fixture(scope="module")
def interrupted_runs(spark, awkward_rows, awkward_dir, tmp_path_factory):
    """Return a future of each job's output after three out-of-order batches, with failures in the last two."""
    grid_dir = str(tmp_path_factory.mktemp("grid"))
    publishing.risk_grid(spark, awkward_dir, grid_dir)

    def run_job(name, data_dir):
        job_kwargs = {"results_dir": grid_dir} if name in JOBS_REQUIRING_GRID else {}
        job = getattr(streams, name)
        for batch in range(3):
            for table_name in ("party_records", "query_points", "fleet_pings"):
                add_file(data_dir, table_name, awkward_rows[table_name][batch::3])
            result_df = retry_until_success(
                lambda: job(spark, str(data_dir), f"{data_dir}/job", **job_kwargs)
            )
        return result_df

    with pytest.MonkeyPatch.context() as monkeypatch, ThreadPoolExecutor() as pool:
        inject_commit_failures(monkeypatch)
        return {
            name: pool.submit(run_job, name, tmp_path_factory.mktemp(name))
            for name in JOBS
        }


@pytest.mark.parametrize("name", JOBS)
def test_interrupted_job_matches_sql(interrupted_runs, awkward_dir, name):
    assert_matches_sql(interrupted_runs[name].result(), name, awkward_dir)


def test_deduplicates_records_across_restarts(spark, awkward_rows, tmp_path):
    rows = awkward_rows["party_records"]
    for batch in range(3):
        add_file(tmp_path, "party_records", rows[batch::3])
        job = RecordDeduplicator(
            stream_table(spark, str(tmp_path), "party_records"), f"{tmp_path}/job"
        )
        deduplicated_df = job.catch_up()
    fields_by_id = {
        row["record_id"]: tuple(row.get(name) for name in TEXT_FIELDS) for row in rows
    }
    actual = collect_tuples(deduplicated_df.select("record_id", *TEXT_FIELDS))
    assert all(fields_by_id[row[0]] == row[1:] for row in actual)
    assert_same_rows([row[1:] for row in actual], set(fields_by_id.values()))
    assert not list(tmp_path.glob("job/progress/*/state"))


def test_each_file_is_ingested_exactly_once(spark, tmp_path, monkeypatch):
    files = generate_delivery_files(random.Random(11))
    inject_commit_failures(monkeypatch)
    for names in (list(files)[:1], list(files)[1:], []):
        inbox = write_files(tmp_path / "inbox", {name: files[name] for name in names})
        job = FileIngest(spark, inbox, f"{tmp_path}/job", maxFilesPerTrigger="2")
        ingested_df = retry_until_success(job.catch_up)
    audit = fetch_sql_rows(
        create_data_dir(tmp_path, delivery_lines=to_delivery_rows(files)),
        "delivery_audit",
    )
    expected = {row["file_name"]: row["accidents"] for row in audit if row["accidents"]}
    assert dict(collect_tuples(ingested_df.groupBy("file_name").count())) == expected


def test_ingest_summary_aggregates_by_file_and_cell(spark, tmp_path):
    injury_record = record((25.0, 121.0))
    fatal_record = record((24.0, 121.0), casualty_text="死亡2;受傷0")
    files = {
        "114年度a.csv": to_csv_lines([injury_record, injury_record, fatal_record]),
        "114年度b.csv": to_csv_lines([injury_record]),
    }
    job = FileIngest(spark, write_files(tmp_path / "inbox", files), f"{tmp_path}/job")
    job.catch_up()
    assert sorted(collect_tuples(job.summary())) == [
        ("114年度a.csv", 24.0, 121.0, 1, 2, 0),
        ("114年度a.csv", 25.0, 121.0, 2, 0, 2),
        ("114年度b.csv", 25.0, 121.0, 1, 0, 1),
    ]


def test_ingests_file_with_old_modification_time(spark, tmp_path):
    inbox = write_files(
        tmp_path / "inbox", {"114年度new.csv": to_csv_lines([record()])}
    )
    job = FileIngest(spark, inbox, f"{tmp_path}/job")
    job.catch_up()
    write_files(inbox, {"114年度old.csv": to_csv_lines([record()])})
    os.utime(f"{inbox}/114年度old.csv", (10**9, 10**9))
    assert job.catch_up().count() == 2


def test_late_records_are_routed_to_side_table(spark, tmp_path):
    week_seconds = 7 * 86400
    rows = [
        record(when=timestamp_at(0), received_at=timestamp_at(delay))
        for delay in (0, week_seconds, week_seconds + 1e-6)
    ]
    data_dir = create_data_dir(tmp_path, party_records=assign_ids(rows))
    job = CityDailyTotals(
        stream_table(spark, data_dir, "party_records"), f"{tmp_path}/job"
    )
    assert collect_tuples(job.catch_up()) == [
        ("青嵐市", timestamp_at(0).date(), 2, 0, 2, 1)
    ]
    assert [row.record_id for row in job.late_accidents().collect()] == [3]


def test_late_record_merges_two_bursts(spark, tmp_path):
    def ingest_and_get_bursts(*offsets):
        add_file(
            tmp_path,
            "party_records",
            assign_ids(record(when=timestamp_at(offset)) for offset in offsets),
        )
        bursts_df = streams.stream_accident_bursts(
            spark, str(tmp_path), f"{tmp_path}/job"
        )
        return sorted(collect_tuples(bursts_df.select("started_at", "accidents")))

    assert ingest_and_get_bursts(0, 60, 7260, 7300) == [
        (timestamp_at(0), 2),
        (timestamp_at(7260), 2),
    ]
    assert ingest_and_get_bursts(3660) == [(timestamp_at(0), 5)]


def test_late_record_reads_only_its_week_partition(spark, tmp_path, monkeypatch):
    day_seconds, num_batches = 86400, 32
    for batch in range(num_batches):
        offsets = [3 * batch * day_seconds + 40_000, 3 * batch * day_seconds + 40_060]
        if batch == num_batches - 1:
            offsets.append(offsets[0] - 90 * day_seconds + 120)
        add_file(
            tmp_path,
            "party_records",
            assign_ids(record(when=timestamp_at(offset)) for offset in offsets),
        )
        os.utime(
            tmp_path / "party_records.parquet" / f"{batch}.parquet",
            (10**9 + batch,) * 2,
        )

    partitions_read = {}
    original_read = PartitionedTable.read

    def read_and_track_partitions(table, parts=None, before=None):
        df = original_read(table, parts, before)
        partitions_read[before] = {
            int(re.search(r"part=(\d+)", path)[1]) for path in df.inputFiles()
        }
        return df

    monkeypatch.setattr(PartitionedTable, "read", read_and_track_partitions)
    stream_df = stream_table(
        spark, str(tmp_path), "party_records", maxFilesPerTrigger="1"
    )
    bursts_df = AccidentBursts(stream_df, f"{tmp_path}/job").catch_up()
    assert [row.accidents for row in bursts_df.orderBy("started_at").collect()] == [
        2,
        3,
        *[2] * 30,
    ]
    weeks = partitions_read[None]
    assert len(weeks) == 14 and partitions_read[num_batches - 1] == {
        min(weeks),
        max(weeks),
    }


def test_append_log_compacts_small_batches(spark, tmp_path):
    log = AppendLog(spark, str(tmp_path), spark.range(1).schema)
    for batch in range(30):
        log.append(spark.range(batch, batch + 1, numPartitions=1), batch)
        assert len(list(tmp_path.glob("batch=*"))) <= 8
    assert sorted(collect_tuples(log.rows())) == [(batch,) for batch in range(30)]


def test_late_record_updates_multi_day_burst(spark, tmp_path):
    for offsets in (range(0, 20 * 86400, 3000), [15 * 86400 + 1]):
        add_file(
            tmp_path,
            "party_records",
            assign_ids(record(when=timestamp_at(offset)) for offset in offsets),
        )
        bursts_df = streams.stream_accident_bursts(
            spark, str(tmp_path), f"{tmp_path}/job"
        )
    assert collect_tuples(bursts_df.select("started_at", "accidents")) == [
        (timestamp_at(0), 577)
    ]


def test_late_pings_merge_and_split_visits(spark, tmp_path):
    grid_df = make_grid(spark, {(2500, 12100): 1})
    inside_lat = 25.0
    outside_lat = 24.0

    def ingest_and_get_visits(lat, *offsets):
        base_ping = {"vehicle_id": 1, "lat": lat, "lng": 121.0}
        pings = [
            {**base_ping, "ping_id": offset, "pinged_at": timestamp_at(offset)}
            for offset in offsets
        ]
        add_file(tmp_path, "fleet_pings", pings)
        stream_df = stream_table(spark, str(tmp_path), "fleet_pings")
        visits_df = RiskyAreaVisits(stream_df, grid_df, f"{tmp_path}/job").catch_up()
        return sorted(collect_tuples(visits_df.select("first_ping_id", "fixes")))

    initial_offsets = [offset for offset in range(0, 30_000, 600) if offset != 15_000]
    assert ingest_and_get_visits(inside_lat, *initial_offsets) == [
        (0, 25),
        (15_600, 24),
    ]
    assert ingest_and_get_visits(inside_lat, 15_000, 600) == [(0, 50)]
    assert ingest_and_get_visits(outside_lat, 6001) == [(0, 11), (6600, 39)]


def test_out_of_order_pings_match_batch_visits_across_day_and_week_boundaries(
    spark, tmp_path
):
    rng = random.Random(6)
    grid_df = make_grid(spark, {(2500, 12100): 1})
    offsets = accumulate(
        rng.choices([0, 300, 600, 601, 90_000], [9, 50, 200, 1, 0.5], k=3_000)
    )
    pings = [
        {
            "vehicle_id": 1,
            "pinged_at": timestamp_at(offset),
            "lat": 25.0 - (rng.random() < 0.004),
            "lng": 121,
        }
        for offset in offsets
    ]
    pings = rng.sample(assign_ids(pings, "ping_id"), k=len(pings))
    for batch in (pings[40:], pings[3:50], pings[:5]):
        add_file(tmp_path, "fleet_pings", batch)
        stream_df = stream_table(spark, str(tmp_path), "fleet_pings")
        visits_df = RiskyAreaVisits(stream_df, grid_df, f"{tmp_path}/job").catch_up()
    expected_df = find_risky_area_visits(
        inputs.load_fixes(spark, str(tmp_path)), grid_df
    )
    assert_same_rows(
        collect_tuples(visits_df), collect_tuples(expected_df.select(visits_df.columns))
    )
