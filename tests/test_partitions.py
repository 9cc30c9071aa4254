"""Tests for partition pruning, partition overwrites and version retention in partitioned tables."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from hazardgrid.runtime import create_small_table
from hazardgrid.schemas import LONG, build_schema
from hazardgrid.sources.partitions import PartitionedTable
from tests.support import collect_tuples, write_files

ENTRY_SCHEMA = build_schema(shelf=LONG, value=LONG)


@pytest.fixture
def open_table(spark, tmp_path):
    return lambda: PartitionedTable(spark, str(tmp_path), ENTRY_SCHEMA, F.col("shelf"))


@pytest.fixture
def entries(spark):
    return lambda *rows: create_small_table(spark, rows, ENTRY_SCHEMA)


def test_append_is_atomic_and_idempotent(open_table, entries, tmp_path):
    open_table().append(entries((1, 10), (-2, 20)), 0)
    write_files(
        tmp_path / "batch=1-stopped" / "part=1", {"part-0.parquet": ["cut off"]}
    )
    assert open_table().read().count() == 2
    for _ in range(2):
        open_table().append(entries((1, 11)), 1)
    assert sorted(collect_tuples(open_table().read([1, 7]))) == [(1, 10), (1, 11)]
    assert collect_tuples(open_table().read([1], before=1)) == [(1, 10)]
    assert open_table().read(before=0).isEmpty()


def test_replace_overwrites_only_selected_partitions(open_table, entries):
    table = open_table()
    table.replace(entries((1, 10), (2, 20), (3, 30)), 0)
    original_files = table.read([3]).inputFiles()
    table.replace(entries((1, 11)), 5, parts=[1, 2])
    assert sorted(collect_tuples(table.read())) == [(1, 11), (3, 30)]
    assert table.read([3]).inputFiles() == original_files


def test_run_deletes_own_old_versions_and_lists_others_as_obsolete(
    open_table, entries, tmp_path
):
    open_table().replace(entries((0, 0)), 0)
    table = open_table()
    for batch_id in range(1, 6):
        table.replace(entries((0, batch_id)), batch_id)
    remaining_dirs = sorted(path.name for path in tmp_path.glob("batch=*"))
    assert [name.split("-")[0] for name in remaining_dirs] == [
        "batch=0",
        "batch=4",
        "batch=5",
    ]
    assert [Path(path).name for path in table.obsolete()] == [
        remaining_dirs[0],
        "0.json",
    ]
    assert collect_tuples(table.read(before=5)) == [(0, 4)]
