"""Helpers for building small test tables and comparing results. All data here is synthetic."""

import contextlib
import datetime
import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from hazardgrid.operators.cleaning import clean_accidents
from hazardgrid.operators.grid import score_cells
from hazardgrid.plans import sql
from hazardgrid.runtime import create_small_table
from hazardgrid.schemas import INPUT_TABLES, RISK_GRID, select_fields

START = datetime.datetime(2025, 3, 9)

DEFAULT_RECORD = {
    "source_file": "week_01.csv",
    "received_at": datetime.datetime(2025, 3, 10),
    "date_text": "20250309",
    "month_text": "3",
    "time_text": "083000",
    "lat": "25.0478",
    "lng": "121.5170",
    "party_order": "1",
    "casualty_text": "死亡0;受傷1",
    "severity_class": "A2",
    "weather": "晴",
    "road_type": "一般路段",
    "speed_limit": "50",
    "party_age": "30",
    "cause": "speeding",
    "police_unit": "青嵐市政府警察局",
    "vehicle_type": "機車",
}


def timestamp_at(seconds):
    """Return START plus `seconds`. START is the day daylight saving time begins in New York."""
    return START + datetime.timedelta(seconds=seconds)


def record(at=None, when=None, **fields):
    """Build a default first-party record with optional position, time and field overrides."""
    row = dict(DEFAULT_RECORD)
    if at is not None:
        row.update(lat=repr(at[0]), lng=repr(at[1]))
    if when is not None:
        row.update(date_text=f"{when:%Y%m%d}", time_text=f"{when:%H%M%S}")
        row.update(
            month_text=str(when.month), received_at=when + datetime.timedelta(hours=1)
        )
    return {**row, **fields}


def assign_ids(rows, id_column="record_id"):
    """Assign the 1-based row number as the ID of each row that lacks `id_column`."""
    return [{id_column: row_number, **row} for row_number, row in enumerate(rows, 1)]


def to_arrow_table(table_name, rows):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(INPUT_TABLES[table_name]))


def table(spark, table_name, rows):
    """Create an input DataFrame from dictionaries, filling missing columns with null."""
    return spark.createDataFrame(
        to_arrow_table(table_name, rows), INPUT_TABLES[table_name]
    )


def records(spark, rows):
    return table(spark, "party_records", assign_ids(rows))


def accidents(spark, rows):
    return clean_accidents(records(spark, rows))


def make_grid(spark, raw_scores):
    """Build a scored grid from raw scores keyed by (row, column) index."""
    totals = [
        (row / 100, column / 100, score, 0, 0)
        for (row, column), score in raw_scores.items()
    ]
    return score_cells(
        create_small_table(
            spark, totals, select_fields(RISK_GRID, *RISK_GRID.names[:5])
        )
    )


def add_file(data_dir, table_name, rows):
    """Append one Parquet file to a table in the data directory."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        to_arrow_table(table_name, rows),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )


def create_data_dir(path, **tables):
    """Create a data directory with the given tables, leaving all other input tables empty."""
    for table_name in INPUT_TABLES:
        add_file(path, table_name, tables.get(table_name, []))
    return str(path)


def run_sql(data_dir, statement):
    with duckdb.connect() as connection:
        for table_name in INPUT_TABLES:
            path = Path(data_dir) / f"{table_name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(table_name)
        return connection.sql(statement).to_arrow_table()


def fetch_sql_rows(data_dir, query_name):
    """Run the named SQL query and return its rows as dictionaries."""
    return run_sql(data_dir, sql.build_statement(query_name)).to_pylist()


def write_files(directory, files, line_ending="\n"):
    """Write text files to a directory from a mapping of file name to lines."""
    Path(directory).mkdir(parents=True, exist_ok=True)
    for name, lines in files.items():
        (Path(directory) / name).write_bytes(
            "".join(line + line_ending for line in lines).encode()
        )
    return str(directory)


@contextlib.contextmanager
def settings(spark, values):
    """Temporarily override the Spark session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key)
            if value is not None:
                spark.conf.set(key, value)


def reference_components(nodes, edges):
    """Map each node to the smallest node in its connected component using label propagation."""
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[labels[a]], labels[labels[b]])
    return labels


def collect_tuples(df):
    return [tuple(row) for row in df.collect()]


def assert_same_rows(actual, expected):
    """Assert that the rows are equal within floating-point tolerance, ignoring order."""

    def sort_key(row):
        exact_values = [repr(value) for value in row if not isinstance(value, float)]
        return exact_values, [
            round(value, 6) for value in row if isinstance(value, float)
        ]

    def is_close(left, right):
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
        return left == right

    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(df, query_name, data_dir):
    """Assert that a DataFrame has the same columns, types and rows as the named SQL query."""
    actual = df.toArrow()
    expected = run_sql(data_dir, sql.build_statement(query_name))
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(
        *(list(zip(*result.to_pydict().values())) for result in (actual, expected))
    )


def great_circle_km(start, end):
    """Compute great-circle distance from the angle between vectors, independently of haversine."""

    def to_unit_vector(point):
        lat, lng = map(math.radians, point)
        return (
            math.cos(lat) * math.cos(lng),
            math.cos(lat) * math.sin(lng),
            math.sin(lat),
        )

    start_vec = to_unit_vector(start)
    end_vec = to_unit_vector(end)
    antipode = [-coordinate for coordinate in end_vec]
    return (
        2
        * 6371.0
        * math.atan2(math.dist(start_vec, end_vec), math.dist(start_vec, antipode))
    )
