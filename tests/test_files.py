"""Tests for reading deliveries and writing result tables. All file contents are synthetic."""

import csv
import io
import random
from pathlib import Path

import hypothesis
import pytest
from hypothesis import strategies as st

from hazardgrid.functions.csv import split_csv_line, unquote_sql
from hazardgrid.operators import summaries
from hazardgrid.runtime import create_small_table
from hazardgrid.schemas import CAUSE_STATS, HOURLY_STATS, RISK_GRID, TEXT, build_schema
from hazardgrid.sources import results
from hazardgrid.sources.batches import BatchTable
from hazardgrid.sources.deliveries import DeliveryFormat, read_delivery
from tests.awkward import to_delivery_rows, to_csv_lines, generate_delivery_files
from tests.support import (
    assert_matches_sql,
    create_data_dir,
    record,
    settings,
    collect_tuples,
    write_files,
)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("split_bytes", ["2000", "128m"])
def test_directory_read_matches_archive(spark, tmp_path, caplog, line_end, split_bytes):
    files = generate_delivery_files(random.Random(2))
    inbox = write_files(tmp_path / "inbox", files, line_end)
    write_files(tmp_path / "inbox" / "superseded", files)
    archive = create_data_dir(
        tmp_path / "archive", delivery_lines=to_delivery_rows(files)
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        delivery = read_delivery(spark, inbox)
        assert_matches_sql(delivery.records, "read_party_records", archive)
        assert delivery.record_count == delivery.records.count()
    assert "114年度incomplete.csv" in caplog.text


def test_no_lines_lost_when_parallelism_changes_between_passes(spark, tmp_path):
    files = {f"114年度{i}.csv": to_csv_lines([record()] * 3) for i in range(6)}
    with settings(spark, {"spark.sql.leafNodeDefaultParallelism": "6"}):
        delivery = read_delivery(spark, write_files(tmp_path, files))
    with settings(spark, {"spark.sql.leafNodeDefaultParallelism": "1"}):
        assert collect_tuples(delivery.records.groupBy("party_order").count()) == [
            ("1", 18)
        ]


def test_parses_quoted_fields(spark, tmp_path):
    file_format = DeliveryFormat(prefix="", headers={"first": "a", "second": 'b,"c"'})
    lines = [
        '"b,""c""",a,a',
        '" x,y ","say ""hi""",ignored',
        '"", ',
        "only",
        '"unclosed,x',
    ]
    delivery = read_delivery(
        spark, write_files(tmp_path, {"notes.csv": lines}), file_format
    )
    rows = collect_tuples(delivery.records.drop("file_name"))
    assert rows[:3] == [('say "hi"', " x,y "), (" ", None), (None, "only")]
    assert len(rows) == 4


NON_NEWLINE_CHARACTERS = st.characters(codec="utf-8", exclude_characters="\r\n")
CHARACTERS = st.sampled_from(',"\uffff \\$\x85') | NON_NEWLINE_CHARACTERS
ROWS = st.lists(st.lists(CHARACTERS, max_size=5).map("".join), min_size=1, max_size=5)


@hypothesis.settings(max_examples=25, deadline=None, database=None)
@hypothesis.example([["a\uffffb", "x,y", "25.0478"], ['"' * 20_000 + "z" * 50_000]])
@hypothesis.given(st.lists(ROWS, min_size=10, max_size=20))
def test_python_csv_writer_output_round_trips(spark, rows):
    def serialize_row(row, quoting):
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting, lineterminator="").writerow(row)
        return (buffer.getvalue(),)

    lines = [
        serialize_row(row, style)
        for style in (csv.QUOTE_MINIMAL, csv.QUOTE_ALL)
        for row in rows
    ]
    split_df = create_small_table(spark, lines, build_schema(line=TEXT)).withColumn(
        "fields", split_csv_line("line")
    )
    unquoted_df = split_df.selectExpr(
        f"transform(fields, field -> {unquote_sql('field')})"
    )
    assert [fields for (fields,) in unquoted_df.collect()] == rows * 2


def test_logs_every_skipped_file(spark, tmp_path, caplog):
    files = {f"114年度{i:02}.csv": ["no,such,headers", "1,2,3"] for i in range(60)}
    assert read_delivery(spark, write_files(tmp_path, files)).record_count == 0
    assert all(name in caplog.text for name in files)


@pytest.mark.parametrize("name", ["113年度.csv", "114年度.CSV", "114年度.csv.bak"])
def test_raises_when_no_file_matches(spark, tmp_path, name):
    with pytest.raises(FileNotFoundError):
        read_delivery(spark, write_files(tmp_path, {name: to_csv_lines([record()])}))


def test_text_round_trips_through_csv(spark, tmp_path):
    texts = [
        None,
        "",
        " ",
        " a ",
        "a,b",
        '"',
        '""',
        'a"b',
        "a\\",
        '\\"',
        "#a",
        "null",
        "cause",
    ]
    texts += ["a\nb", "a\r\nb", "a\rb", "\t", "𠮷\u3000", "\ufeffa"]
    rows = [(text, i, None) for i, text in enumerate(texts)]
    results.CAUSES_CSV.write(
        create_small_table(spark, rows, CAUSE_STATS).repartition(3), str(tmp_path)
    )
    assert (
        collect_tuples(results.CAUSES_CSV.read(spark, str(tmp_path)).orderBy("count"))
        == rows
    )


def test_write_preserves_sort_order_across_part_files(spark, tmp_path):
    hours = [None, *range(40)]
    hourly_df = create_small_table(
        spark, [(hour, 1, 0, 0) for hour in hours[::-1]], HOURLY_STATS
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        results.HOURS_CSV.write(hourly_df.orderBy("hour"), str(tmp_path))
    parts = sorted((tmp_path / results.HOURS_CSV.name).glob("part-*"))
    stored_hours = [
        line.split(",")[0]
        for part in parts
        for line in part.read_text().splitlines()[1:]
    ]
    assert len(parts) > 1
    assert stored_hours == ["", *map(str, range(40))]
    assert results.HOURS_CSV.read(spark, str(tmp_path)).schema == HOURLY_STATS


def test_writes_single_file_when_requested(spark, tmp_path):
    causes_df = create_small_table(
        spark, [(None, 2, 0), ("b", 2, 0), ("a", 1, 0), ("c", 3, 0)], CAUSE_STATS
    )
    results.CAUSES_CSV.write(causes_df, str(tmp_path), single_file=True)
    (part,) = (tmp_path / results.CAUSES_CSV.name).glob("part-*")
    assert part.read_text().split() == [
        "cause,count,deaths",
        "c,3,0",
        "b,2,0",
        ",2,0",
        "a,1,0",
    ]


def test_reads_all_part_files_and_skips_marker_files(spark, tmp_path):
    header = "肇因研判子類別名稱-主要,count,deaths"
    files = {
        "a.csv": [header, "x,1,0"],
        "b.csv": [header, "y,2,1"],
        "_log": ["?"],
        ".tmp": ["?"],
    }
    write_files(tmp_path / results.CAUSES_CSV.name, files)
    loaded_df = results.CAUSES_CSV.read(spark, str(tmp_path))
    assert sorted(collect_tuples(loaded_df)) == [("x", 1, 0), ("y", 2, 1)]


def test_reads_grid_without_level_and_severity_columns(spark, tmp_path):
    lines = ["risk_score,grid_lat,grid_lng,total_accidents,total_deaths,total_injuries"]
    write_files(
        tmp_path / results.GRID_CSV.name, {"a.csv": [*lines, "100,25.05,121.5,3,1,2"]}
    )
    hotspots_df = summaries.hotspots(results.read_grid(spark, str(tmp_path)))
    assert collect_tuples(hotspots_df) == [(25.05, 121.5, 100.0, "N/A", 3, 1, 2, 0, 0)]


def test_missing_table_reads_as_empty(spark, tmp_path, caplog):
    grid_df = results.read_grid(spark, str(tmp_path))
    assert grid_df.isEmpty() and grid_df.schema == RISK_GRID
    assert "does not exist" in caplog.text


def test_batch_writes_are_atomic_and_idempotent(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), CAUSE_STATS)
    for batch_id in (0, 1, 1, 10):
        table.write(
            create_small_table(spark, [("x", batch_id, 0)], CAUSE_STATS), batch_id
        )
    write_files(
        Path(table.path) / "batch=11", {"part-0.parquet": ["cut off while writing"]}
    )
    assert table.numbers() == [0, 1, 10]
    assert sorted(row["count"] for row in table.read(first=1).collect()) == [1, 10]
    assert collect_tuples(table.batch(10)) == [("x", 10, 0)]
