"""Test least-risk paths and response sites against reference Dijkstra and greedy searches."""

import heapq
import random
from collections import Counter

import pytest

from hazardgrid.operators.regions import select_response_sites
from hazardgrid.operators.routes import least_risk_paths
from tests.support import (
    assert_same_rows,
    make_grid,
    great_circle_km,
    table,
    collect_tuples,
)


def centre(cell):
    return cell[0] / 100, cell[1] / 100


def dijkstra(risk_tenths, start, end, margin=5):
    rows, columns = (
        range(min(coords) - margin, max(coords) + margin + 1)
        for coords in zip(start, end)
    )
    heap, visited = [(0, 0, start)], set()
    while True:
        cost, moves, cell = heapq.heappop(heap)
        if cell == end:
            return cost / 10, moves
        if cell not in visited and cell[0] in rows and cell[1] in columns:
            visited.add(cell)
            for north, east in ((0, 1), (1, 0), (0, -1), (-1, 0)):
                neighbour = cell[0] + north, cell[1] + east
                heapq.heappush(
                    heap,
                    (cost + 10 + risk_tenths.get(neighbour, 0), moves + 1, neighbour),
                )


def test_least_risk_paths_match_dijkstra(spark):
    rng = random.Random(7)
    # The grid starts at the corner of the service area, so the optimal path may leave the area.
    cells = [(2150 + row, 11900 + column) for row in range(30) for column in range(30)]
    risk_tenths = {
        cell: rng.choice([1, 10, 20, 1000, 1000]) for cell in rng.sample(cells, 750)
    }
    endpoints = [(rng.choice(cells), rng.choice(cells)) for _ in range(40)]
    endpoints += [*endpoints[:3], (cells[5], cells[5]), (cells[0], cells[29])]

    def make_waypoints(start, end):
        valid_points = [
            dict(zip(("lat", "lng"), centre(cell))) for cell in (start, cells[77], end)
        ]
        return [
            None,
            {"lat": 0.0, "lng": 0.0},
            *valid_points,
            {"lat": None, "lng": 121.0},
        ]

    routes = [
        *(make_waypoints(*pair) for pair in endpoints),
        None,
        [],
        make_waypoints(*endpoints[0])[:3],
    ]
    routes_df = table(
        spark, "planned_routes", [{"waypoints": route} for route in routes]
    )
    assert sorted(
        collect_tuples(least_risk_paths(routes_df, make_grid(spark, risk_tenths)))
    ) == sorted(
        (*centre(start), *centre(end), count, *dijkstra(risk_tenths, start, end))
        for (start, end), count in Counter(endpoints).items()
    )


@pytest.mark.parametrize(("side", "sites"), [(6, 20), (32, 4)])
def test_response_sites_match_greedy_search_over_all_cells(spark, side, sites):
    rng = random.Random(8)
    cells = {
        (2400 + rng.randrange(side), 12100 + rng.randrange(side))
        for _ in range(side**2)
    }
    uncovered = {cell: rng.choice([1, 1, 1, 2]) for cell in sorted(cells)}
    result_df = select_response_sites(make_grid(spark, uncovered), sites)

    coverage = {
        a: [b for b in cells if great_circle_km(centre(a), centre(b)) <= 2.5]
        for a in cells
    }
    expected, total = [], sum(uncovered.values())
    while uncovered and len(expected) < sites:
        site = min(
            cells, key=lambda a: (-sum(uncovered.get(b, 0) for b in coverage[a]), a)
        )
        gains = [uncovered.pop(cell) for cell in coverage[site] if cell in uncovered]
        covered_share = 1 - sum(uncovered.values()) / total
        expected.append(
            (len(expected) + 1, *centre(site), len(gains), sum(gains), covered_share)
        )
    assert_same_rows(collect_tuples(result_df), expected)
