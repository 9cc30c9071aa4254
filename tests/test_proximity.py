"""Test spatial index searches against brute-force point-to-cell distances."""

import math
import random

import pytest

from hazardgrid.operators.cell_index import CellIndex
from hazardgrid.operators.nearest import nearest_cells
from hazardgrid.operators.proximity import location_risk, radius_join
from tests.support import make_grid, great_circle_km, assign_ids, table, collect_tuples

# The south-west corner of each test grid, as (row, column) cell indices.
GRID_ORIGINS = {
    "island": (2400, 12050),
    "date line": (-1050, 17880),
    "arctic": (8875, -60),
}


@pytest.fixture(scope="module", params=GRID_ORIGINS)
def world(request, spark):
    """Return an index, query points, and queries with (distance, cell) pairs, nearest first."""
    rng, (south, west) = random.Random(1), GRID_ORIGINS[request.param]
    sparse_cells = {(rng.randrange(120), rng.randrange(120)) for _ in range(700)}
    dense_cells = {(40 + row, 50 + column) for row in range(15) for column in range(15)}
    raw_scores = {
        (south + row, west + column): rng.randrange(1, 50)
        for row, column in sparse_cells | dense_cells
    }
    grid_df = make_grid(spark, raw_scores)

    def sample_point(spread):
        lat, lng = (
            origin / 100 + 0.5 + rng.uniform(-spread, spread)
            for origin in (south, west)
        )
        return max(-90, min(lat, 90)), (lng + 180) % 360 - 180

    points = [sample_point(rng.choice([0.1, 0.7, 3, 180])) for _ in range(150)]
    points += [(90, 0), (-south / 100 - 0.5, (west / 100 + 0.5) % 360 - 180)]
    queries, cells = [], grid_df.collect()
    for point in points + points[:20]:
        grid_distance_km = great_circle_km(point, sample_point(0.5))
        radius = rng.choice(
            [1.0, 6.0, 15.0, 40.0, grid_distance_km, grid_distance_km, math.inf]
        )
        cell_distances = [(great_circle_km(point, cell[:2]), cell) for cell in cells]
        cell_distances.sort(key=lambda pair: (round(pair[0], 6), pair[1][:2]))
        queries.append(
            {
                "lat": point[0],
                "lng": point[1],
                "radius_km": radius,
                "cells": cell_distances,
            }
        )
    queries = assign_ids(queries, "point_id")
    return CellIndex.of(grid_df), table(spark, "query_points", queries), queries


def find_cells_in_radius(request):
    return [
        cell for distance, cell in request["cells"] if distance <= request["radius_km"]
    ]


def test_radius_join_finds_each_pair_once(world):
    index, points_df, queries = world
    pairs_df = radius_join(points_df, index).select("point_id", "grid_lat", "grid_lng")
    expected = [
        (query["point_id"], *cell[:2])
        for query in queries
        for cell in find_cells_in_radius(query)
    ]
    assert sorted(collect_tuples(pairs_df)) == sorted(expected)


def test_location_risk_aggregates_match_brute_force_for_any_radius(world):
    index, points_df, queries = world
    results = sorted(location_risk(points_df, index).collect())
    for query, result in zip(queries, results, strict=True):
        cells = find_cells_in_radius(query)
        scores = [cell.risk_score for cell in cells]
        assert result.cells_in_radius == len(cells)
        assert result.total_accidents == sum(cell.total_accidents for cell in cells)
        assert result.max_risk_score == max(scores, default=None)
        if cells:
            assert result.risk_score == pytest.approx(
                sum(scores) / len(scores), abs=0.0500001
            )
            assert (result.nearest_grid_lat, result.nearest_grid_lng) == cells[0][:2]
            assert result.nearest_accidents == cells[0].total_accidents


@pytest.mark.parametrize("count", [1, 7])
def test_finds_nearest_cells_at_any_distance(world, count):
    index, points_df, queries = world
    actual = [row[:4] for row in nearest_cells(points_df, index, count).collect()]
    assert sorted(actual) == [
        (query["point_id"], rank, *cell[:2])
        for query in queries
        for rank, (_, cell) in enumerate(query["cells"][:count], 1)
    ]


def test_returns_all_cells_when_grid_has_fewer_than_k(spark):
    index = CellIndex.of(make_grid(spark, {(2200, 12000): 1, (2600, 12200): 2}))
    points_df = table(
        spark, "query_points", [{"point_id": 1, "lat": 25.0, "lng": 121.5}]
    )
    assert sorted(row[1:3] for row in nearest_cells(points_df, index).collect()) == [
        (1, 26),
        (2, 22),
    ]
