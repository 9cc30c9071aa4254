"""Test the grid, summaries and location risk against hand-computed values for 13 synthetic records."""

import csv
import json
import math

import pytest

from hazardgrid.config import RiskThresholds, RiskWeights
from hazardgrid.operators import proximity, summaries
from hazardgrid.operators.cell_index import CellIndex
from hazardgrid.operators.cleaning import clean_accidents
from hazardgrid.operators.documents import build_risk_documents
from hazardgrid.operators.grid import risk_grid
from hazardgrid.schemas import REQUIRED_FIELDS, RISK_RESPONSE
from tests.support import make_grid, assign_ids, records, table, collect_tuples

LINES = """\
25.0478,121.5170,1,060000,死亡1;受傷0,A1,雨,交岔路,50,34,10,speeding,青嵐市政府警察局
25.0478,121.5170,2,060000,死亡1;受傷0,A1,雨,交岔路,50,61,10,speeding,青嵐市政府警察局
25.0460,121.5210,1,115959,死亡0;受傷2,A2,晴,一般路段,40,22,2,distracted,青嵐市政府警察局
25.0510,121.5190,1,120000,不明,A2,暴雨,交岔路,abc,-1,2,speeding,青嵐市政府警察局
25.0520,121.5230,1,240000,,A3,晴,一般路段,,,,,港區巡警隊
25.0500,121.5100,1,180000,死亡1;受傷1,A1,晴,交岔路,60,45,7,speeding,青嵐市政府警察局
21.5,119.0,1,055959,死亡0;受傷1,A2,雨,一般路段,30,19,1,distracted,白露縣政府警察局
21.5,119.0,1,055959,死亡0;受傷1,A2,雨,一般路段,30,19,1,distracted,白露縣政府警察局
26.5,122.5,1,,,A2,晴,一般路段,,50,,speeding,
23.5,119.195,1,83000,死亡0;受傷1,A2,晴,一般路段,50.0,28,12,distracted,蘆岬縣政府警察局
24.43,118.32,1,090000,死亡1;受傷0,A1,晴,交岔路,50,40,3,speeding,硯丘縣警察局
N/A,121.5170,1,090000,死亡0;受傷1,A2,晴,交岔路,50,40,3,speeding,青嵐市政府警察局
25.0478,121.5170,01,090000,死亡0;受傷1,A2,晴,交岔路,50,40,3,speeding,青嵐市政府警察局
"""
STATION = {"lat": 25.0478, "lng": 121.5170}


@pytest.fixture(scope="module")
def raw(spark):
    rows = csv.DictReader(LINES.splitlines(), REQUIRED_FIELDS)
    return records(
        spark, [{name: text or None for name, text in row.items()} for row in rows]
    )


@pytest.fixture(scope="module")
def accidents(raw):
    return clean_accidents(raw)


@pytest.fixture(scope="module")
def grid(accidents):
    return risk_grid(accidents)


def answer(grid, requests, resolution=0.01):
    points_df = table(
        grid.sparkSession, "query_points", assign_ids(requests, "point_id")
    )
    return proximity.location_risk(points_df, CellIndex.of(grid, resolution)).orderBy(
        "point_id"
    )


def test_build_risk_grid(grid):
    cells = collect_tuples(grid.orderBy(grid.risk_score.desc()))
    assert [cell[:13] for cell in cells] == [
        (25.05, 121.52, 4, 1, 2, 1, 2, 2, 1, 0, 0, 1, 2),
        (25.05, 121.51, 1, 1, 1, 1, 0, 0, 0, 1, 0, 0, 1),
        (21.5, 119.0, 2, 0, 2, 0, 2, 0, 0, 0, 2, 2, 0),
        (23.5, 119.19, 1, 0, 1, 0, 1, 0, 0, 0, 0, 0, 0),
        (26.5, 122.5, 1, 0, 0, 0, 1, 0, 0, 0, 0, 0, 0),
    ]
    assert [cell[13:] for cell in cells] == [
        ("distracted", 45.0, 20, 100.0, "HIGH", "2,10"),
        ("speeding", 60.0, 14, 70.0, "HIGH", "7"),
        ("distracted", 30.0, 8, 40.0, "MEDIUM", "1"),
        ("distracted", 50.0, 4, 20.0, "LOW", "12"),
        ("speeding", None, 1, 5.0, "LOW", ""),
    ]


def test_scores_are_divided_before_scaling_and_classified_after_rounding(spark):
    assert {
        row.risk_score for row in make_grid(spark, {(0, 0): 80, (0, 1): 23}).collect()
    } == {
        100.0,
        28.7,
    }
    near_threshold_df = make_grid(
        spark, {(0, 0): 10000, (0, 1): 6996, (0, 2): 6994}
    ).orderBy("grid_lng")
    assert [row.risk_level for row in near_threshold_df.collect()] == [
        "HIGH",
        "HIGH",
        "MEDIUM",
    ]


def test_custom_weights_and_thresholds(accidents):
    count_only_df = risk_grid(
        accidents,
        RiskWeights(deaths=0, injuries=0, accidents=1),
        RiskThresholds(90, 50),
    )
    assert sorted(collect_tuples(count_only_df.select("risk_score", "risk_level")))[
        2:
    ] == [
        (25.0, "LOW"),
        (50.0, "MEDIUM"),
        (100.0, "HIGH"),
    ]
    zero_weight_df = risk_grid(
        accidents, RiskWeights(deaths=0, injuries=0, accidents=0)
    )
    assert {row.risk_score for row in zero_weight_df.collect()} == {0.0}


def test_summary_table_values_and_sort_order(accidents):
    assert collect_tuples(summaries.city_stats(accidents)) == [
        ("青嵐市", 4, 2, 3, 50.0),
        ("白露縣", 2, 0, 2, 30.0),
        ("蘆岬縣", 1, 0, 1, 50.0),
    ]
    hours = collect_tuples(summaries.hourly_stats(accidents))
    assert [hour for hour, *_ in hours] == [None, 5, 6, 11, 12, 18, 24, 83]
    assert hours[1] == (5, 2, 0, 2)
    causes_df = summaries.top_causes(summaries.compute_cause_stats(accidents))
    assert collect_tuples(causes_df) == [
        ("distracted", 4, 0),
        ("speeding", 4, 2),
        (None, 1, 0),
    ]


def test_grid_level_aggregates(grid):
    assert collect_tuples(summaries.summarise_grid(grid)) == [(5, 9, 2, 6, 2, 6)]
    assert collect_tuples(summaries.risk_distribution(grid)) == [(2, 1, 2, 47.0, 100.0)]
    assert collect_tuples(summaries.compute_run_totals(grid, raw_records=13)) == [
        (13, 9, 2, 6, 5)
    ]


@pytest.mark.parametrize(("top", "cells"), [(-3, 0), (0, 0), (2, 2), (1000, 100)])
def test_hotspot_limit_is_clamped(spark, top, cells):
    tied_df = make_grid(spark, {(2500, 12100 + column): 7 for column in range(120)})
    assert [row.grid_lng for row in summaries.hotspots(tied_df, top).collect()] == [
        (12100 + column) / 100 for column in range(cells)
    ]


def test_hotspots_use_defaults_for_missing_level_and_severity_columns(grid):
    hotspots_df = summaries.hotspots(
        grid.drop("risk_level", "a1_fatal_count", "a2_injury_count"), 1
    )
    assert collect_tuples(hotspots_df) == [(25.05, 121.52, 100.0, "N/A", 4, 1, 2, 0, 0)]


def test_location_risk(grid):
    radii = [None, 0.5, math.inf, 0.3, -1.0, math.nan]
    requests = [
        *({**STATION, "radius_km": radius} for radius in radii),
        {"lat": 91.0, "lng": 0.0},
    ]
    nearest = (25.05, 121.52, 0.389, 4, 100.0)
    empty_metrics = (0, 0, 0, 0, *[None] * 5)
    assert collect_tuples(answer(grid, requests).select(*RISK_RESPONSE.names)) == [
        (85.0, 100.0, "HIGH", 5, 2, 3, 2, *nearest),
        (100.0, 100.0, "HIGH", 4, 1, 2, 1, *nearest),
        (47.0, 100.0, "MEDIUM", 9, 2, 6, 5, *nearest),
        *[(0.0, None, "NO_DATA", *empty_metrics)] * 3,
        (None, None, "INVALID", *empty_metrics),
    ]


def test_mean_risk_score_rounds_half_up(spark):
    grid_df = make_grid(
        spark, {(2300, 12000): 1000, (2505, 12151): 399, (2505, 12152): 400}
    )
    assert collect_tuples(
        answer(grid_df, [STATION]).select("risk_score", "risk_level")
    ) == [(40.0, "MEDIUM")]


def test_location_risk_with_custom_resolution(raw, grid):
    coarse_df = risk_grid(clean_accidents(raw, resolution=0.05))
    actual = answer(coarse_df, [{**STATION, "radius_km": 2.0}], resolution=0.05).first()
    assert (
        actual.nearest_grid_lng,
        actual.total_accidents,
        actual.cells_in_radius,
    ) == (121.5, 5, 1)
    with pytest.raises(ValueError, match="resolution"):
        CellIndex.of(grid, resolution=0.05)


def test_build_risk_documents(grid):
    requests = [
        STATION,
        {**STATION, "radius_km": math.nan},
        {"lat": math.nan, "lng": 121.0},
    ]
    documents = build_risk_documents(answer(grid, requests)).collect()
    valid_doc, no_data_doc, invalid_doc = (json.loads(row.answer) for row in documents)
    assert valid_doc == {
        "query": {**STATION, "radius_km": 1.0},
        "result": {
            "risk_score": 85.0,
            "max_risk_score": 100.0,
            "risk_level": "HIGH",
            "total_accidents": 5,
            "total_deaths": 2,
            "total_injuries": 3,
            "cells_in_radius": 2,
            "nearest_cell": {
                "grid_lat": 25.05,
                "grid_lng": 121.52,
                "distance_km": 0.389,
                "accidents": 4,
                "risk_score": 100.0,
            },
        },
    }
    assert no_data_doc["result"].pop("message")
    assert no_data_doc == {
        "query": {**STATION, "radius_km": None},
        "result": {"risk_score": 0, "risk_level": "NO_DATA", "nearby_cells": 0},
    }
    assert list(invalid_doc) == ["error"]


def test_find_cells_within_radius(grid):
    nearby = proximity.cells_within(grid, **STATION).collect()
    assert [(row.nearness_rank, round(row.distance_km, 3)) for row in nearby] == [
        (1, 0.389),
        (2, 0.746),
    ]
    assert proximity.cells_within(grid, **STATION, radius_km=math.inf).count() == 5
    assert proximity.cells_within(grid, **STATION, radius_km=math.nan).isEmpty()


@pytest.mark.parametrize("lat", [None, "north", math.nan, 90.1])
def test_find_cells_within_rejects_invalid_latitude(grid, lat):
    with pytest.raises(ValueError):
        proximity.cells_within(grid, lat, 121.5)
