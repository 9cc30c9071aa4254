"""Test time window boundaries for secondary and recent accidents on sparse and dense synthetic data."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from hazardgrid.operators import nearby, spacetime
from hazardgrid.plans.catalog import QUERIES
from tests.support import (
    accidents,
    timestamp_at,
    assert_matches_sql,
    create_data_dir,
    assign_ids,
    record,
    table,
    collect_tuples,
)

JUNCTION = {"lat": 25.0478, "lng": 121.5170}


@pytest.mark.parametrize("ids", [(1, 2, 3, 4, 5), (-(2**63), -1, 0, 1, 2**63 - 1)])
def test_selects_latest_predecessor_and_breaks_ties_by_lowest_id(spark, ids):
    rows = [
        record(
            (25.0 + index / 10_000, 121.5), timestamp_at(second), record_id=record_id
        )
        for index, (record_id, second) in enumerate(zip(ids, (0, 1, 1, 301, 3601)))
    ]
    result_df = spacetime.secondary_accidents(accidents(spark, rows)).drop(
        "distance_km"
    )
    assert sorted(collect_tuples(result_df)) == [
        (ids[3], 1, ids[0], 301),
        (ids[4], 3, ids[3], 3300),
    ]
    tied_df = spacetime.secondary_accidents(accidents(spark, rows[:3] + rows[4:]))
    assert collect_tuples(tied_df.drop("distance_km")) == [(ids[4], 2, ids[1], 3600)]


@pytest.mark.parametrize("leaf", [512, 1])
def test_predecessors_with_duplicate_and_null_ids(spark, monkeypatch, leaf):
    monkeypatch.setattr(nearby, "EVENTS_PER_LEAF", leaf)
    earlier = [
        record(when=timestamp_at(0), record_id=record_id)
        for record_id in (None, 7, 7, 5, 6)
    ]
    later = [
        record(when=timestamp_at(600), record_id=record_id)
        for record_id in (None, 8, 9, 9)
    ]
    invalid = [earlier[1] | {"time_text": None}, earlier[1] | {"lng": ""}]
    result_df = spacetime.secondary_accidents(
        accidents(spark, earlier + later + invalid)
    )
    expected = [(None, 5, 5, 600, 0), (8, 5, 5, 600, 0), (9, 10, 5, 600, 0)]
    assert Counter(collect_tuples(result_df)) == Counter(expected)
    assert spacetime.secondary_accidents(accidents(spark, invalid)).isEmpty()


def test_box_size_decreases_with_accident_density(spark):
    points_df = spark.range(40_000).selectExpr(
        "25 + id % 200 / 1e3 lat", "121 + id DIV 200 / 1e3 lng"
    )
    box_sizes = [
        nearby.choose_box_size(points_df, 0.5, 7200, periods)
        for periods in (5_000, 150, 20, 1)
    ]
    assert box_sizes == [(24, 28_800), (12, 14_400), (6, 7_200), (3, 7_200)]


def test_accident_is_recent_from_receipt_until_thirty_days_old(spark):
    lookback, epsilon = 30 * 86400, 1e-6
    rows = [
        record(when=timestamp_at(0), received_at=timestamp_at(delay))
        for delay in (-5, 60, lookback + 1)
    ]
    offsets = [0, epsilon, 60 - epsilon, 60, lookback, lookback + epsilon, lookback + 1]
    requests = assign_ids(
        [{**JUNCTION, "asked_at": timestamp_at(offset)} for offset in offsets],
        "point_id",
    )
    result_df = spacetime.recent_accidents_near_points(
        table(spark, "query_points", requests), accidents(spark, rows)
    )
    assert [row.accidents for row in sorted(result_df.collect())] == [
        0,
        1,
        1,
        2,
        2,
        0,
        0,
    ]


@pytest.mark.parametrize("leaf", [512, 1])
def test_requests_with_duplicate_ids_and_null_fields(spark, monkeypatch, leaf):
    monkeypatch.setattr(nearby, "EVENTS_PER_LEAF", leaf)
    lat, lng = JUNCTION.values()
    positions = [(lat + step * 0.0004, lng) for step in range(6)] * 3
    rows = [
        record(position, timestamp_at(0), received_at=timestamp_at(0))
        for position in positions
    ]
    rows += [rows[0] | {"time_text": None}, rows[0] | {"lat": None}]
    base_request = {**JUNCTION, "asked_at": timestamp_at(60)}
    requests = [
        base_request | {"point_id": 1},
        *[base_request | {"point_id": 2}] * 2,
        base_request | {"point_id": None},
        base_request | {"point_id": 3, "asked_at": None},
        base_request | {"point_id": 4, "lat": None},
    ]
    result_df = spacetime.recent_accidents_near_points(
        table(spark, "query_points", requests), accidents(spark, rows)
    )
    row_counts = Counter(collect_tuples(result_df.select("point_id", "accidents")))
    assert row_counts == {(1, 15): 1, (2, 30): 2, (None, 0): 1, (3, 0): 1}


@pytest.mark.parametrize("leaf", [12, 3])
@pytest.mark.parametrize(
    ("name", "side", "seconds"),
    [
        ("secondary_accidents", 0.012, 15_000),
        ("recent_accidents_near_points", 0.005, 6_000_000),
    ],
)
def test_box_aggregates_match_pairwise_sql(
    spark, tmp_path, monkeypatch, name, side, seconds, leaf
):
    rng = random.Random(5)

    def sample_position():
        if rng.random() < 0.2:
            return tuple(JUNCTION.values())
        return tuple(
            round(centre + rng.gauss(0, side / 3), 6) for centre in JUNCTION.values()
        )

    def sample_timestamp():
        return timestamp_at(rng.randrange(0, seconds, rng.choice([1, 300, 3600])))

    rows = [
        record(sample_position(), sample_timestamp(), received_at=sample_timestamp())
        for _ in range(900)
    ]
    points = [
        dict(zip(JUNCTION, sample_position()), asked_at=sample_timestamp())
        for _ in range(300)
    ]
    requests = assign_ids(points, "point_id")
    data_dir = create_data_dir(
        tmp_path, party_records=assign_ids(rows + rows[:50]), query_points=requests
    )
    monkeypatch.setattr(nearby, "EVENTS_PER_LEAF", leaf)
    assert_matches_sql(QUERIES[name](spark, data_dir), name, data_dir)


def test_counts_billions_of_nearby_pairs_without_materialising_them(spark):
    """Each accident has a distinct position; half occur at 08:00 and half ten minutes later."""
    num_rows = 90_000
    id_col = F.expr(f"explode(sequence(1L, {num_rows}))")

    def replicate_with_offsets(df, key):
        offsets = {
            "lat": f"lat + {key} % 300 * 1e-6",
            "lng": f"lng + {key} DIV 300 * 1e-6",
        }
        shifted_cols = {name: F.expr(offset) for name, offset in offsets.items()}
        return df.withColumn(key, id_col).withColumns(shifted_cols)

    dense_df = replicate_with_offsets(accidents(spark, [record()]), "record_id")
    dense_df = dense_df.withColumn(
        "time_text", F.expr("if(record_id % 2 = 1, '080000', '081000')")
    )
    result = spacetime.secondary_accidents(dense_df).groupBy(
        "predecessors", "primary_record_id"
    )
    assert collect_tuples(result.count()) == [(num_rows // 2, 1, num_rows // 2)]

    request_df = table(
        spark, "query_points", [{**JUNCTION, "asked_at": timestamp_at(5 * 86400)}]
    )
    result = spacetime.recent_accidents_near_points(
        replicate_with_offsets(request_df, "point_id"), dense_df
    )
    assert collect_tuples(result.groupBy("accidents").count()) == [(num_rows, num_rows)]
