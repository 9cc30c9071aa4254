"""End-to-end tests from synthetic CSV files to published tables and query responses."""

import json
import random
from unittest.mock import Mock

import pytest

from hazardgrid.cli import main
from hazardgrid.jobs import reconcile, refresh
from hazardgrid.jobs.serving import PublishedResults
from hazardgrid.operators.cell_index import CellIndex
from hazardgrid.plans import locations, publishing
from hazardgrid.plans.catalog import QUERIES
from hazardgrid.sources import results
from tests.awkward import to_delivery_rows, to_csv_lines, generate_delivery_files
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    create_data_dir,
    assign_ids,
    record,
    fetch_sql_rows,
    collect_tuples,
    write_files,
)

FILES = generate_delivery_files(random.Random(3))
OUTPUT_QUERIES = ["risk_grid", "risk_grid", "city_stats", "hourly_stats", "top_causes"]


def read_json_lines(directory):
    parts = directory.glob("part-*")
    return [
        json.loads(line)
        for part in parts
        for line in part.read_text("utf-8").splitlines()
    ]


@pytest.fixture(scope="module")
def inbox(tmp_path_factory):
    return write_files(tmp_path_factory.mktemp("inbox"), FILES)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory, awkward_rows):
    """Create a data directory with the delivery's raw lines and party records, plus query points."""
    lines = to_delivery_rows(FILES)
    archive_dir = create_data_dir(
        tmp_path_factory.mktemp("archive"), delivery_lines=lines
    )
    return create_data_dir(
        tmp_path_factory.mktemp("tables"),
        delivery_lines=lines,
        party_records=assign_ids(fetch_sql_rows(archive_dir, "read_party_records")),
        query_points=awkward_rows["query_points"],
    )


@pytest.fixture(scope="module")
def published(spark, inbox, tmp_path_factory):
    results_dir = str(tmp_path_factory.mktemp("published"))
    refresh.refresh(spark, inbox, results_dir)
    return results_dir


@pytest.fixture
def ask(spark, capsys):
    def run_cli(*args):
        assert main(list(map(str, args))) == 0
        return json.loads(capsys.readouterr().out)

    return run_cli


@pytest.mark.parametrize(("output", "name"), list(zip(results.OUTPUTS, OUTPUT_QUERIES)))
def test_published_tables_match_sql(spark, published, data_dir, output, name):
    assert_matches_sql(output.read(spark, published), name, data_dir)


def test_published_row_listing_matches_sql(spark, published, data_dir):
    def get_totals(row):
        return row["total_accidents"], row["total_deaths"], row["total_injuries"]

    expected = []
    for row in fetch_sql_rows(data_dir, "risk_grid"):
        cell = (
            f"{row['grid_lat']:.2f},{row['grid_lng']:.2f}",
            *get_totals(row),
            row["risk_score"],
        )
        expected += [("risk_grid.parquet", *cell), ("risk_grid_csv", *cell)]
    for row in fetch_sql_rows(data_dir, "city_stats"):
        expected.append(("city_stats_csv", row["city"], *get_totals(row), None))
    for hour, *metrics in map(dict.values, fetch_sql_rows(data_dir, "hourly_stats")):
        expected.append(
            ("hourly_stats_csv", "" if hour is None else str(hour), *metrics, None)
        )
    for cause, *metrics in map(dict.values, fetch_sql_rows(data_dir, "top_causes")):
        expected.append(("cause_stats_csv", cause or "", *metrics, None, None))
    assert_same_rows(
        collect_tuples(reconcile.read_published_rows(spark, published)), expected
    )
    assert_same_rows(
        collect_tuples(publishing.publish_results(spark, data_dir)), expected
    )


@pytest.mark.parametrize(
    "name", ["hotspots", "overview", "location_risk", "cells_within"]
)
def test_queries_accept_published_tables(spark, published, data_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, data_dir, results_dir=published), name, data_dir
    )


def test_exported_answers_match_location_risk(spark, published, data_dir, tmp_path):
    write_files(tmp_path / "risk_answers", {"part-0.txt": ['{"point_id":-1}']})
    returned_rows = locations.export_risk_answers(
        spark, data_dir, str(tmp_path), published
    ).collect()
    lines = read_json_lines(tmp_path / "risk_answers")
    answers = {line["point_id"]: line["answer"] for line in lines}
    assert {row.point_id: json.loads(row.answer) for row in returned_rows} == answers

    expected = fetch_sql_rows(data_dir, "location_risk")
    assert len(lines) == len(expected)
    for row in expected:
        answer = answers[row.pop("point_id")]
        if row["risk_level"] == "INVALID":
            assert list(answer) == ["error"]
        elif row["risk_level"] == "NO_DATA":
            assert answer["result"]["nearby_cells"] == 0
        else:
            nearest = answer["result"].pop("nearest_cell")
            assert (
                answer["result"] | {f"nearest_{key}": nearest[key] for key in nearest}
                == row
            )


def test_geojson_exports_each_cell_as_square_polygon(
    spark, published, data_dir, tmp_path
):
    publishing.export_grid_geojson(spark, data_dir, str(tmp_path), published)
    features = read_json_lines(tmp_path / "risk_grid_geojson")
    assert_same_rows(
        [tuple(feature["properties"].values()) for feature in features],
        [tuple(cell.values()) for cell in fetch_sql_rows(data_dir, "risk_grid")],
    )
    west = 121.515
    east = 121.525
    south = 25.035
    north = 25.045
    ring = [[west, south], [east, south], [east, north], [west, north], [west, south]]
    geometries = {
        tuple(feature["properties"].values())[:2]: feature["geometry"]
        for feature in features
    }
    assert geometries[25.04, 121.52] == {"type": "Polygon", "coordinates": [ring]}


def test_refresh_overwrites_existing_output(spark, ask, tmp_path):
    for output in results.OUTPUTS:
        write_files(
            tmp_path / "out" / output.name,
            {"part-9": ["left by a run that was stopped"]},
        )
    lines = [*to_csv_lines([record(), record(party_order="2")]), "footer"]
    totals = ask(
        "refresh",
        write_files(tmp_path / "in", {"114年度.csv": lines}),
        tmp_path / "out",
    )
    assert totals == {
        "raw_records": 3,
        "accidents": 1,
        "deaths": 0,
        "injuries": 1,
        "cells": 1,
    }
    assert reconcile.read_published_rows(spark, str(tmp_path / "out")).count() == 5
    assert collect_tuples(
        results.RUN_TOTALS_CSV.read(spark, str(tmp_path / "out"))
    ) == [(3, 1, 0, 1, 1)]


def test_run_report_writes_totals_and_top_25_cities(spark, tmp_path):
    rows = [
        record(police_unit=f"{city:02}市警局")
        for city in range(1, 31)
        for _ in range(city)
    ]
    input_dir = create_data_dir(
        tmp_path, party_records=assign_ids([*rows, record(party_order="2")])
    )
    publishing.run_report(spark, input_dir, report_dir := f"{tmp_path}/report")
    cities_df = results.BUSIEST_CITIES_CSV.read(spark, report_dir).select(
        "city", "total_accidents"
    )
    assert collect_tuples(cities_df) == [
        (f"{city:02}市", city) for city in range(30, 5, -1)
    ]
    assert collect_tuples(results.RUN_TOTALS_CSV.read(spark, report_dir)) == [
        (466, 465, 0, 465, 1)
    ]


def test_cell_index_is_reused_across_requests(spark, published, monkeypatch):
    monkeypatch.setattr(CellIndex, "of", Mock(wraps=CellIndex.of))
    published_results = PublishedResults(spark, published)
    assert published_results.risk(25.04, 121.52) != published_results.risk(22.0, 119.5)
    assert CellIndex.of.call_count == 1


def test_failed_refresh_preserves_published_tables(spark, published, tmp_path):
    assert (
        main(["refresh", write_files(tmp_path, {"notes.txt": ["nothing"]}), published])
        == 1
    )
    assert not results.read_grid(spark, published).isEmpty()


def test_cli_query_commands(ask, published, data_dir):
    hotspots = ask("hotspots", published, "--top", 2)["hotspots"]
    assert len(hotspots) == 2 and hotspots[0]["risk_score"] == 100.0

    location_args = "--lat", hotspots[0]["grid_lat"], "--lng", hotspots[0]["grid_lng"]
    risk = ask("risk", published, *location_args, "--radius", 0)["result"]
    assert (risk["risk_score"], risk["nearest_cell"]["distance_km"]) == (100.0, 0.0)

    overview = ask("stats", published)
    expected = fetch_sql_rows(data_dir, "overview")
    assert (overview["summary"] | overview["risk_distribution"]).items() <= expected[
        0
    ].items()
    assert overview["top_cities"] == ask("stats", published, "cities")["cities"][:10]

    hours = ask("stats", published, "hourly")["hourly_distribution"]
    assert (
        sum(hour["accident_count"] for hour in hours) == expected[0]["total_accidents"]
    )
    counts = [
        cause["count"] for cause in ask("stats", published, "causes")["top_causes"]
    ]
    assert counts == sorted(counts, reverse=True)


def test_invalid_cli_queries_exit_with_error(spark, published, tmp_path):
    assert main(["hotspots", str(tmp_path)]) == 1
    assert main(["risk", published, "--lat", "nan", "--lng", "121"]) == 1
    assert main(["run", "hotspots", str(tmp_path), "colour=red"]) == 1


def test_cli_runs_named_query_with_parameter(spark, data_dir, tmp_path):
    assert (
        main(["run", "hotspots", data_dir, "top=3", "--save", f"{tmp_path}/worst"]) == 0
    )
    assert spark.read.parquet(f"{tmp_path}/worst").count() == 3


def test_cli_list_and_audit_commands(spark, inbox, capsys):
    assert main(["list"]) == 0
    assert main(["audit", inbox]) == 0
    stdout = capsys.readouterr().out
    assert all(name in stdout for name in [*QUERIES, *FILES, "missing_fields"])
