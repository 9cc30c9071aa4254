"""Test connected components, linkage and clustering against brute-force pairwise comparison."""

import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from hazardgrid.operators import clusters, regions
from hazardgrid.operators.components import connected_components
from hazardgrid.operators.linkage import Linkage
from hazardgrid.runtime import create_small_table
from hazardgrid.schemas import DOUBLE, LONG, TEXT, build_schema
from tests.support import (
    accidents,
    timestamp_at,
    make_grid,
    reference_components,
    great_circle_km,
    record,
    collect_tuples,
)

EDGE_SCHEMA = build_schema(src=LONG, dst=LONG)
EVENT_SCHEMA = build_schema(
    event_id=LONG, lat=DOUBLE, lng=DOUBLE, second=LONG, kind=TEXT
)


def relabel_by_min_member(labels):
    """Relabel each group with its smallest node ID."""
    min_node_by_label = {
        label: node for node, label in sorted(labels.items(), reverse=True)
    }
    return {node: min_node_by_label[label] for node, label in labels.items()}


def generate_clusters(rng, count):
    """Generate tight clusters about one 50 m radius apart, so merges depend on few pairs."""
    centres = [
        (25 + 0.00056 * row, lng) for row in range(4) for lng in (121.5, 121.50062)
    ]
    return [
        tuple(
            round(coord + rng.uniform(-0.00006, 0.00006), 6)
            for coord in rng.choice(centres)
        )
        for _ in range(count)
    ]


@pytest.mark.parametrize("edges_per_task", [120, 10_000])
def test_connected_components_handles_chains_stars_and_cycles(spark, edges_per_task):
    rng = random.Random(4)
    nodes = [-(2**63), 2**63 - 1, *rng.sample(range(-5000, 5000), 500)]
    chain = nodes[:200]
    star = nodes[200:350]
    rest = nodes[350:]
    edges = [
        *itertools.pairwise(chain),
        *((star[0], node) for node in star),
        (chain[1], chain[0]),
    ]
    edges += [tuple(rng.sample(rest, 2)) for _ in range(60)]
    result_df = connected_components(
        create_small_table(spark, edges, EDGE_SCHEMA), edges_per_task=edges_per_task
    )
    labels = collect_tuples(result_df)
    assert len(labels) == len(dict(labels))
    assert relabel_by_min_member(dict(labels)) == reference_components(
        set(itertools.chain(*edges)), edges
    )


@pytest.mark.parametrize("max_comparisons", [20, 10**6])
@pytest.mark.parametrize("reach_seconds", [None, 60])
def test_linkage_is_exact_for_any_comparison_limit(
    spark, reach_seconds, max_comparisons
):
    rng = random.Random(5)
    events = [
        (
            event_id,
            *point,
            rng.choice([0, 75, 150]) + rng.randrange(17),
            rng.choice([None, "a"]),
        )
        for event_id, point in enumerate(generate_clusters(rng, 700))
    ]
    edges = [
        (a[0], b[0])
        for a, b in itertools.combinations(events, 2)
        if a[4] == b[4]
        and (reach_seconds is None or abs(a[3] - b[3]) <= reach_seconds)
        and great_circle_km(a[1:3], b[1:3]) <= 0.05
    ]
    expected = reference_components(range(len(events)), edges)
    assert 2 < len(set(expected.values())) < 48

    linkage = Linkage(0.05, reach_seconds, ["kind"], max_comparisons)
    events_df = create_small_table(spark, events, EVENT_SCHEMA)
    result_df = events_df.withColumn("bin", linkage.bin()).join(
        linkage.group_bins(events_df), "bin"
    )
    assert (
        relabel_by_min_member(
            dict(collect_tuples(result_df.select("event_id", "component")))
        )
        == expected
    )


@pytest.mark.parametrize("min_accidents", [4, 9])
def test_clusters_match_dbscan(spark, min_accidents):
    rng = random.Random(6)
    points = [
        (25 + rng.uniform(-0.005, 0.005), 121.5 + rng.uniform(0, 0.01))
        for _ in range(500)
    ]
    points += generate_clusters(rng, 100) + points[:40] + points[:5] * 3
    ids = range(1, len(points) + 1)
    neighbours = {
        a: [b for b in ids if great_circle_km(points[a - 1], points[b - 1]) <= 0.05]
        for a in ids
    }
    cores = {a for a in ids if len(neighbours[a]) >= min_accidents}
    core_labels = reference_components(
        cores, [(a, b) for a in cores for b in neighbours[a] if b in cores]
    )
    labels = {
        a: min((core_labels[b] for b in neighbours[a] if b in cores), default=None)
        for a in ids
    }
    sizes = Counter(filter(None, labels.values()))
    roles = {
        a: "core" if a in cores else "border" if labels[a] else "noise" for a in ids
    }
    assert set(roles.values()) == {"core", "border", "noise"}

    result_df = clusters.accident_clusters(
        accidents(spark, map(record, points)), 0.05, min_accidents
    )
    assert sorted(collect_tuples(result_df)) == [
        (a, roles[a], labels[a], sizes.get(labels[a])) for a in ids
    ]


def test_duplicate_report_chain_splits_when_gap_exceeds_limit_by_one_second(spark):
    offsets = [300 * step + (step >= 30) for step in range(32)]
    rows = [
        record((25 + 0.0008 * step, 121.5), timestamp_at(offset))
        for step, offset in enumerate(offsets)
    ]
    result_df = clusters.find_duplicate_reports(
        accidents(spark, [*rows, record(party_age=None)])
    )
    assert Counter(row[1:] for row in result_df.collect()) == {
        (1, 30, timestamp_at(0)): 30,
        (31, 2, timestamp_at(9001)): 2,
    }


def test_groups_dense_cluster_without_materialising_billions_of_pairs(spark):
    size = 90_000
    dense_df = (
        accidents(spark, [record()])
        .withColumn("record_id", F.expr(f"explode(sequence(1L, {size}))"))
        .withColumn("lat", F.expr("lat + record_id % 300 * 1e-6"))
        .withColumn("lng", F.expr("lng + record_id DIV 300 * 1e-6"))
    )
    grouped = clusters.find_duplicate_reports(dense_df).groupBy(
        "group_id", "group_size"
    )
    assert collect_tuples(grouped.count()) == [(1, size, size)]
    clustered = clusters.accident_clusters(dense_df).groupBy(
        "role", "cluster_id", "cluster_size"
    )
    assert collect_tuples(clustered.count()) == [("core", 1, size, size)]


def test_long_risk_gradient_forms_single_basin(spark):
    grid_df = make_grid(spark, {(2200 + step, 12100): step + 1 for step in range(300)})
    rows = regions.assign_risk_basins(grid_df).collect()
    assert sorted(row.moves for row in rows) == list(range(300))
    assert {(row.peak_lat, row.basin_cells) for row in rows} == {(24.99, 300)}
