"""Tests for job execution: file scans, join strategies and checkpointing."""

import re
import time
from fractions import Fraction
from functools import partial
from types import SimpleNamespace
from unittest.mock import Mock, call

import pytest
from pyspark import TaskContext
from pyspark.sql import Observation, SparkSession
from pyspark.sql import functions as F

from hazardgrid import joins, runtime
from hazardgrid.jobs import refresh
from hazardgrid.operators import (
    components,
    estimates,
    linkage,
    nearby,
    proximity,
    tracks,
)
from hazardgrid.plans import inputs, publishing
from hazardgrid.plans.catalog import QUERIES
from hazardgrid.sources.results import read_grid
from tests.awkward import to_csv_lines
from tests.support import (
    timestamp_at,
    assert_matches_sql,
    create_data_dir,
    assign_ids,
    record,
    settings,
    collect_tuples,
    write_files,
)

SPATIAL_QUERIES = [
    "location_risk",
    "radius_join",
    "nearest_cells",
    "route_risk",
    "zone_risk",
    "secondary_accidents",
    "recent_accidents_near_points",
    "accident_clusters",
]
NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def plan_of(spark, capsys):
    def get_physical_plan(df):
        df.explain()
        return capsys.readouterr().out

    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield get_physical_plan


@pytest.mark.parametrize("name", SPATIAL_QUERIES)
def test_spatial_queries_use_equi_joins_without_python_udfs(
    spark, awkward_dir, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, awkward_dir))
    assert "Join" in plan
    assert not re.search("CartesianProduct|NestedLoop|EvalPython", plan)


@pytest.mark.parametrize(
    "name", [*SPATIAL_QUERIES, "read_party_records", "fleet_trips"]
)
def test_disabling_broadcast_joins_preserves_results(
    spark, awkward_dir, monkeypatch, plan_of, name
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    with settings(spark, NO_BROADCASTS):
        result_df = QUERIES[name](spark, awkward_dir)
        assert "Broadcast" not in plan_of(result_df)
        assert_matches_sql(result_df, name, awkward_dir)


@pytest.mark.parametrize(
    "name", ["secondary_accidents", "recent_accidents_near_points"]
)
def test_salting_hot_keys_preserves_results(
    spark, awkward_dir, monkeypatch, plan_of, name
):
    monkeypatch.setattr(joins, "MIN_ROWS_PER_SALT", 5)
    result_df = QUERIES[name](spark, awkward_dir)
    assert "_salt" in plan_of(result_df)
    assert_matches_sql(result_df, name, awkward_dir)


@pytest.mark.parametrize("name", ["fleet_trips", "exposure_adjusted_risk"])
def test_splits_track_with_identical_timestamps(
    spark, awkward_rows, tmp_path, monkeypatch, name
):
    pings = awkward_rows["fleet_pings"]
    overrides = {"vehicle_id": -1, "pinged_at": pings[0]["pinged_at"]}
    pings = [
        *pings,
        *(row | overrides | {"ping_id": -row["ping_id"] - 1} for row in pings),
    ]
    data_dir = create_data_dir(
        tmp_path, party_records=awkward_rows["party_records"], fleet_pings=pings
    )
    monkeypatch.setattr(tracks, "FIXES_PER_PART", 10)
    steps_df = tracks.with_previous_fix(
        inputs.load_fixes_with_duplicates(spark, data_dir)
    ).filter("vehicle_id = -1")
    assert steps_df.select("slice").distinct().count() > 10
    assert_matches_sql(QUERIES[name](spark, data_dir), name, data_dir)


def test_clusters_match_sql_when_edges_span_multiple_partitions(
    spark, awkward_dir, monkeypatch
):
    small_task_components = partial(components.connected_components, edges_per_task=12)
    merge_spy = Mock(wraps=components._merge_in_tasks)
    monkeypatch.setattr(linkage, "connected_components", small_task_components)
    monkeypatch.setattr(components, "_merge_in_tasks", merge_spy)
    name = "accident_clusters"
    assert_matches_sql(QUERIES[name](spark, awkward_dir), name, awkward_dir)
    assert merge_spy.call_args_list[0].args[0].rdd.getNumPartitions() > 1


@pytest.mark.parametrize(
    ("name", "needless"),
    [
        ("fleet_trips", r"hashpartitioning\(ping_id"),
        ("cause_prediction", r"Exchange hash"),
        ("least_risk_paths", r"Join|collect_list"),
        ("recover_coordinates", r"Exchange hash"),
    ],
)
def test_plan_omits_unnecessary_operators(spark, awkward_dir, plan_of, name, needless):
    with settings(spark, NO_BROADCASTS):
        assert not re.search(needless, plan_of(QUERIES[name](spark, awkward_dir)))


@pytest.fixture
def stored(spark, monkeypatch, plan_of):
    """Record the physical plan and row count of every checkpointed DataFrame."""
    df_class, checkpoints = type(spark.range(0)), []
    original_checkpoint = df_class.checkpoint

    def record_checkpoint(df):
        checkpointed_df = original_checkpoint(df)
        checkpoints.append(
            SimpleNamespace(plan=plan_of(df.select("*")), rows=checkpointed_df.count())
        )
        return checkpointed_df

    monkeypatch.setattr(df_class, "checkpoint", record_checkpoint)
    return checkpoints


def test_recovery_checkpoints_only_records_missing_coordinates_and_their_matches(
    spark, tmp_path, stored
):
    rows = [record(place_text=f"place {i}") for i in range(300)]
    data_dir = create_data_dir(
        tmp_path, party_records=assign_ids([*rows, rows[0] | {"lat": None}])
    )
    assert QUERIES["recover_coordinates"](spark, data_dir).first().method == "place"
    assert max(checkpoint.rows for checkpoint in stored) <= 2


def generate_dense_accidents(count):
    """Generate simultaneous synthetic accidents spread evenly over a roughly 300-metre square."""
    positions = [
        (25.0466 + i * 0.7549 % 1 * 0.003, 121.5155 + i / count * 0.003)
        for i in range(count)
    ]
    return [
        record(
            (round(lat, 6), round(lng, 6)), timestamp_at(0), received_at=timestamp_at(0)
        )
        for lat, lng in positions
    ]


def test_checkpointed_rows_grow_at_most_linearly_with_density(
    spark, tmp_path_factory, stored
):
    def count_checkpointed_rows(num_accidents):
        stored.clear()
        query_points = [
            {"lat": 25.0466, "lng": 121.517, "asked_at": timestamp_at(60)}
        ] * (num_accidents // 4)
        tables = {"party_records": assign_ids(generate_dense_accidents(num_accidents))}
        tables["query_points"] = assign_ids(query_points, "point_id")
        data_dir = create_data_dir(tmp_path_factory.mktemp("district"), **tables)
        name = "recent_accidents_near_points"
        assert_matches_sql(QUERIES[name](spark, data_dir), name, data_dir)
        return sum(checkpoint.rows for checkpoint in stored)

    assert count_checkpointed_rows(2_000) <= 10 * count_checkpointed_rows(200)


def test_dense_area_without_query_points_is_not_split_or_aggregated(
    spark, tmp_path, monkeypatch, stored
):
    monkeypatch.setattr(nearby, "EVENTS_PER_LEAF", 2)
    positions = [(24.0 + step * 0.0004, 121.0) for step in range(6)]
    nearby_rows = [
        record(position, timestamp_at(i), received_at=timestamp_at(0))
        for position in positions
        for i in range(10)
    ]
    query_points = assign_ids(
        [{"lat": 24.0, "lng": 121.0, "asked_at": timestamp_at(60)}], "point_id"
    )
    data_dir = create_data_dir(
        tmp_path,
        party_records=assign_ids(nearby_rows + generate_dense_accidents(900)),
        query_points=query_points,
    )
    assert (
        QUERIES["recent_accidents_near_points"](spark, data_dir).first().accidents == 50
    )
    # The unqueried area is checkpointed twice: with all events, then with the dense-area events.
    assert sum(checkpoint.rows > 300 for checkpoint in stored) == 2


def test_sparse_accident_join_inputs_have_low_replication_and_few_columns(
    spark, sample_dir, monkeypatch, stored
):
    join_spy = Mock(wraps=joins.join_salted)
    monkeypatch.setattr(nearby, "join_salted", join_spy)
    QUERIES["secondary_accidents"](spark, sample_dir)
    searches_df, events_df, _ = join_spy.call_args.args
    assert (
        searches_df.count() + events_df.count()
        < 2.5 * inputs.accidents(spark, sample_dir).count()
    )
    assert len(events_df.columns) <= 8
    assert not any(
        re.search(r"hashpartitioning\(occurred_at", checkpoint.plan)
        for checkpoint in stored
    )


def test_corrected_grid_scans_records_once(spark, awkward_dir, plan_of, stored):
    result_df = QUERIES["corrected_risk_grid"](spark, awkward_dir)
    assert (
        "".join(
            [plan_of(result_df), *(checkpoint.plan for checkpoint in stored)]
        ).count("FileScan")
        == 1
    )


def test_infrequent_places_are_not_checkpointed_or_shuffled(spark, plan_of, stored):
    place_expr = (
        "if(id % 50 = 0, 'busy', if(id % 101 = 0, 'nearly', string(id))) AS place_text"
    )
    places_df = spark.range(40_000, numPartitions=3).selectExpr(place_expr)
    frequent_df = estimates.find_frequent_places(places_df, Fraction(1, 100))
    assert re.search(
        "(?s)Exchange hash.*BroadcastHashJoin.*LeftSemi", plan_of(frequent_df)
    )
    assert collect_tuples(frequent_df) == [("busy", 800)]
    assert max(checkpoint.rows for checkpoint in stored) <= 201


def test_cell_totals_prune_columns_parse_once_and_shuffle_once(
    spark, sample_dir, plan_of
):
    plan = plan_of(QUERIES["cell_totals"](spark, sample_dir))
    assert (
        "struct<lat:string,lng:string,party_order:string,casualty_text:string>" in plan
    )
    assert "EqualNullSafe(party_order,1)" in plan
    assert plan.count("RLIKE(lat") == 1
    assert plan.count("Exchange") == 1


def test_radius_search_filter_is_pushed_down_to_scan(
    spark, awkward_dir, tmp_path, plan_of
):
    publishing.risk_grid(spark, awkward_dir, str(tmp_path))
    nearby_df = proximity.cells_within(read_grid(spark, str(tmp_path)), 25.0, 121.5)
    assert "GreaterThanOrEqual(grid_lat,24.99" in plan_of(nearby_df)


def test_join_summary_uses_skew_join_for_hot_key(spark, plan_of):
    skewed_df = spark.range(60_000, numPartitions=8).withColumn(
        "key", F.expr("if(id % 3 = 0, 0, id)")
    )
    skew_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.shuffle.partitions": "64",
    }
    with settings(spark, NO_BROADCASTS | skew_conf):
        joined_df = joins.join_summary(
            skewed_df, skewed_df.groupBy("key").count(), ["key"]
        )
        assert joined_df.toArrow().num_rows == 60_000
        assert "skew=true" in plan_of(joined_df)


def test_intermediate_results_are_written_to_checkpoint_dir(spark, checkpoint_dir):
    files_before = set(checkpoint_dir.rglob("part-*"))
    df, metrics = runtime.materialize_with_metrics(
        spark.range(5), rows="count(*)", largest="max(id)"
    )
    assert metrics == {"rows": 5, "largest": 4}
    assert set(checkpoint_dir.rglob("part-*")) - files_before
    assert df.count() == 5


def test_metrics_are_not_double_counted_on_task_retry(spark):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("made-up failure")

    flaky_df = spark.range(100, numPartitions=2).mapInArrow(
        fail_first_attempt, "id long"
    )
    df, metrics = runtime.materialize_with_metrics(flaky_df, rows="count(*)")
    assert metrics["rows"] == df.count() == 100


def test_metrics_do_not_depend_on_listener_event_queue(spark, monkeypatch):
    monkeypatch.setattr(
        Observation, "get", property(lambda observation: time.sleep(60))
    )
    assert runtime.materialize_with_metrics(spark.range(5), largest="max(id)")[1] == {
        "largest": 4
    }


def test_checkpoint_dir_is_required_on_cluster():
    context = Mock(master="yarn", **{"getCheckpointDir.return_value": None})
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize(
    ("current", "is_replaced"),
    [(None, True), ("file:/scratch/1", True), ("hdfs://cluster/work/1", False)],
)
def test_uses_checkpoint_dir_from_session_config(current, is_replaced):
    context = Mock(master="yarn", **{"getCheckpointDir.return_value": current})
    conf = {"spark.checkpoint.dir": "hdfs:///work/"}
    runtime.get_shared_folder(SimpleNamespace(sparkContext=context, conf=conf))
    assert (
        context.setCheckpointDir.call_args_list == [call("hdfs:///work/")] * is_replaced
    )


def test_jobs_leave_session_config_unchanged(spark, tmp_path):
    original_conf = spark.conf.getAll
    inbox = write_files(tmp_path / "inbox", {"114年度.csv": to_csv_lines([record()])})
    refresh.refresh(spark, inbox, f"{tmp_path}/results")
    assert (
        spark.conf.getAll
        == SparkSession.getActiveSession().conf.getAll
        == original_conf
    )
    assert (
        int(original_conf["spark.sql.objectHashAggregate.sortBased.fallbackThreshold"])
        > 501 * 351
    )


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert runtime.run_concurrently(
        spark, [spark.range(3).count, spark.range(1).count]
    ) == [3, 1]
    with pytest.raises(ZeroDivisionError):
        runtime.run_concurrently(spark, [spark.range(3).count, lambda: 1 / 0])
