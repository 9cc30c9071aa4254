"""Tests that source mixing meets its targets and that sharding is unbiased and deterministic."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from hazardgrid import joins
from hazardgrid.llm import mixing, queries
from tests.llm.corpus import make_df, with_conflicting_columns, split_words
from tests.support import assert_same_rows, collect_tuples

SIZED_DOC_SCHEMA = "doc_id long, source string, words long"


def generate_sized_docs():
    rng = random.Random(1)
    sources = rng.choices(["hot", "b", "c", None], [6, 2, 1, 1], k=1_500)
    return [
        (doc_id, source, rng.randrange(40)) for doc_id, source in enumerate(sources)
    ]


def test_redistributes_excess_budget_from_capped_sources():
    sizes = {"a": 10, "b": 30, "c": 1000, "d": 5}
    weights = {"a": 5, "b": 2, "c": 1}
    assert mixing.allocate_budget(sizes, weights, 200, 2) == {
        "a": 20,
        "b": 60,
        "c": 120,
        "d": 0,
    }
    assert mixing.allocate_budget(sizes, weights, 16, 2) == {
        "a": 10,
        "b": 4,
        "c": 2,
        "d": 0,
    }
    assert mixing.allocate_budget({"a": 0, "b": 3}, weights, 99, 2) == {"a": 0, "b": 6}


@pytest.mark.parametrize("shards", [1, 2, 7, 64, 500])
def test_shard_counts_sum_to_quotas(shards):
    quotas = np.array([300, 0, 1, 57, 20])
    samples = [
        mixing.sample_shard_counts(quotas, shards, shard, seed=3)
        for shard in range(shards)
    ]
    offsets, counts = map(np.array, zip(*samples))
    assert (counts.sum(axis=0) == quotas).all() and (
        offsets == counts.cumsum(axis=0) - counts
    ).all()
    assert np.ptp(counts.sum(axis=1)) <= 1


def test_shard_counts_follow_hypergeometric_distribution():
    counts = [
        mixing.sample_shard_counts(np.array([300, 500]), 8, 5, seed)[1][0]
        for seed in range(1_500)
    ]
    assert np.mean(counts) == pytest.approx(37.5, abs=0.4)
    assert np.var(counts) == pytest.approx(100 * 3 / 8 * 5 / 8 * 700 / 799, rel=0.12)


def test_block_permutation_is_bijective():
    for size in range(1, 60):
        assert sorted(mixing.permuted(np.arange(size), size, "seed")) == list(
            range(size)
        )


def test_mix_meets_targets_with_contiguous_shard_positions(spark, monkeypatch):
    monkeypatch.setattr(mixing, "_SUMS_PER_STEP", 32)
    documents_df = with_conflicting_columns(
        make_df(spark, generate_sized_docs(), SIZED_DOC_SCHEMA),
        "shard",
        "_block",
        "key",
    )
    targets = {"hot": 5_000.5, "b": 14_000, None: 3_500}
    plan = mixing.plan_mix(
        mixing.measure_documents(documents_df, F.col("words")), targets
    )
    mixed_df = mixing.mix_sources(
        documents_df, plan, shard_size=3_000, blocks_per_shard=32
    )
    assert mixed_df.columns == [*documents_df.columns, "epoch", "position"]
    mixed_pdf = mixed_df.toPandas().fillna({"source": "none"})

    words_by_source = mixed_pdf.groupby("source").words.sum().to_dict()
    assert words_by_source == pytest.approx(
        {"hot": 5_000.5, "b": 14_000, "none": 3_500}, abs=20
    )
    copy_counts = mixed_pdf.groupby(["source", "doc_id"]).size().groupby("source")
    assert (copy_counts.max() - copy_counts.min()).max() == 1
    assert not mixed_pdf.duplicated(["doc_id", "epoch"]).any()
    assert sorted(set(mixed_pdf.shard)) == list(range(8))
    for _, shard in mixed_pdf.groupby("shard"):
        assert sorted(shard.position) == list(range(len(shard)))
        assert shard.words.sum() == pytest.approx(22_500 / 8, rel=0.35)
        ordered_sources = shard.sort_values("position").source.to_numpy()
        assert (ordered_sources[1:] != ordered_sources[:-1]).mean() > 0.25

    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    rerun_df = mixing.mix_sources(
        documents_df.repartition(5), plan, shard_size=3000, blocks_per_shard=32
    )
    assert_same_rows(collect_tuples(rerun_df), collect_tuples(mixed_df))


def test_handles_nulls_duplicates_and_zero_size_sources(spark):
    rows = [(1, "a", 5), (1, "a", 5), (None, "a", 7), (2, "a", None), (3, "empty", 0)]
    documents_df = make_df(spark, rows, SIZED_DOC_SCHEMA)
    plan = mixing.plan_mix(
        mixing.measure_documents(documents_df, F.col("words")), {"a": 34, "empty": 9}
    )
    mixed_df = mixing.mix_sources(documents_df, plan).select(documents_df.columns)
    assert Counter(collect_tuples(mixed_df)) == Counter(2 * rows[:4])


def test_handles_empty_input(spark):
    documents_df = make_df(spark, [], SIZED_DOC_SCHEMA)
    plan = queries.plan_standard_mix(
        mixing.measure_documents(documents_df, F.col("words"))
    )
    assert mixing.mix_sources(documents_df, plan).count() == 0


def test_source_mix_query(spark, corpus_dir, corpus_rows):
    mixed_pdf = queries.source_mix(spark, corpus_dir).toPandas().set_index("doc_id")
    word_counts = {row["doc_id"]: len(split_words(row["text"])) for row in corpus_rows}
    assert mixed_pdf["size"].to_dict() == word_counts
    assert (mixed_pdf.taken <= 2 * mixed_pdf["size"]).all()
    by_source = mixed_pdf.groupby("source")
    targets = by_source.target.max()
    sizes = by_source["size"].sum()
    assert (by_source.source_size.max() == sizes).all() and (targets <= 2 * sizes).all()
    assert targets.sum() == pytest.approx(1.5 * sizes.sum())
    target_per_weight = (targets / np.resize([5, 2, 1], len(targets)))[
        targets < 2 * sizes
    ]
    assert target_per_weight.min() == pytest.approx(target_per_weight.max())
    assert (
        (by_source.taken.sum() - targets).abs() <= by_source["size"].max() / 2
    ).all()
