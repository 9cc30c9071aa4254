"""Tests that shards match the published jump consistent hash and slots are contiguous."""

import random
from collections import defaultdict
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from hazardgrid.llm import queries, sharding
from tests.llm.corpus import (
    assert_native_plan,
    make_documents_df,
    make_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, settings, collect_tuples


def reference_jump_hash(key, num_shards):
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@pytest.mark.parametrize("shards", [1, 2, 9, 1_000, 2**31 - 1])
def test_jump_hash_matches_reference(spark, shards):
    rng = random.Random(shards)
    keys = [0, -1, 2**32 - 1, -(2**63), 2**63 - 1]
    keys += [rng.getrandbits(64) - 2**63 for _ in range(300)]
    keys_df = make_df(spark, zip(keys), "key long")
    actual = collect_tuples(keys_df.select(sharding.jump_hash(F.col("key"), shards)))
    assert actual == [(reference_jump_hash(key, shards),) for key in keys]


def test_adding_shard_rebalances_by_moving_keys_only_to_new_shard(spark):
    old_shard, new_shard = (
        sharding.jump_hash(F.col("id"), num_shards) for num_shards in (9, 10)
    )
    moves = (
        spark.range(20_000)
        .groupBy(old_shard.alias("old"), new_shard.alias("new"))
        .count()
        .toPandas()
    )
    assert ((moves.old == moves.new) | (moves.new == 9)).all()
    assert moves.groupby("new")["count"].sum().tolist() == pytest.approx(
        [2_000] * 10, rel=0.08
    )


def test_assign_shards_handles_hot_key_nulls_and_duplicates(spark):
    rows = [
        (doc_id, None, None, "hot" if doc_id % 2 else f"s{doc_id}")
        for doc_id in range(500)
    ]
    rows += [(None, None, None, None)] * 3 + rows[:5]
    documents_df = with_conflicting_columns(
        make_df(spark, rows), "slot", "_shard", "count"
    )
    sharded_df = sharding.assign_shards(documents_df, 4, key="source")
    assert sharded_df.columns == [*documents_df.columns, "shard"]
    actual = sharded_df.collect()
    assert (
        len(actual) == len(rows)
        and len({row.shard for row in actual if row.source == "hot"}) == 1
    )
    assert_contiguous_slots(actual)
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        rerun_df = sharding.assign_shards(documents_df.repartition(5), 4, key="source")
        assert_same_rows(collect_tuples(rerun_df), actual)


def test_accepts_empty_input_and_rejects_zero_shards(spark):
    assert sharding.assign_shards(make_documents_df(spark, []), 8).count() == 0
    with pytest.raises(ValueError, match="positive"):
        sharding.assign_shards(make_documents_df(spark, []), 0)


def test_stable_shards_query_matches_reference(spark, corpus_dir, corpus_rows):
    result_df = queries.stable_shards(spark, corpus_dir)
    assert_native_plan(result_df)
    assert_contiguous_slots(result_df.collect())
    contents = [(row["doc_id"], row["text"].encode()) for row in corpus_rows]
    expected = [
        (
            doc_id,
            len(content) + 1,
            crc32(content),
            "key",
            reference_jump_hash(doc_id, 8),
            reference_jump_hash(doc_id, 9),
        )
        for doc_id, content in contents
    ]
    assert_same_rows(collect_tuples(result_df.drop("slot")), expected)
