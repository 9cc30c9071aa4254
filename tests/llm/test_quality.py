"""Tests that text statistics match a Python reference and learned rules generalise."""

import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq

from hazardgrid.llm import quality, queries
from hazardgrid.llm.decision_lists import Condition, Rule, learn_rules
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_native_plan,
    collect_by_id,
    make_documents_df,
    prose,
    make_df,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, collect_tuples

BASE_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def counted(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, gram in enumerate(trigrams)
        if trigram_counts[gram] > 1
        for offset in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
        base_failed,
    )


def random_examples(seed, size):
    values = np.random.default_rng(seed).random((3, size))
    return np.rec.fromarrays(values, names="x,y,z")


def matches_any_rule(rules, examples):
    return np.any([rule.holds(examples) for rule in rules], axis=0)


def test_statistics_match_reference_for_edge_case_random_and_long_texts(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices("aab#  \n\r", k=size)) for size in range(150)]
    distinct_words = [f"w{i}" for i in range(50)]
    texts += [" ".join(distinct_words[:size] + ["x"] * 25) for size in (24, 25, 26)]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        prose(1, words=40_000),
        "same " * 40_000,
    ]
    documents_df = with_conflicting_columns(
        make_documents_df(spark, texts), "n_words", "kept"
    )
    verdicts_df = quality.evaluate_quality(documents_df, [])
    assert collect_tuples(verdicts_df.orderBy("doc_id").select(BASE_COLUMNS)) == list(
        map(counted, texts)
    )
    assert verdicts_df.filter("kept = base_failed OR `odd.name` != 'extra'").isEmpty()


def test_rules_recover_target_function_from_noisy_labels():
    def true_labels(rows):
        return (rows.x > 0.9) | ((rows.y <= 0.3) & (rows.z > 0.6))

    train_set = random_examples(1, 4_000)
    test_set = random_examples(2, 4_000)
    is_flipped = np.random.default_rng(3).random(4_000) < 0.03
    rules = learn_rules(train_set, true_labels(train_set) ^ is_flipped)
    assert len(rules) <= 4
    assert (matches_any_rule(rules, test_set) == true_labels(test_set)).mean() > 0.98


def test_learns_no_rules_from_noise_ties_or_single_class():
    examples = random_examples(1, 2_000)
    assert learn_rules(examples, np.random.default_rng(4).random(2_000) < 0.2) == []
    assert learn_rules(examples[[0] * 50], np.arange(50) % 2 == 0) == []
    assert learn_rules(examples, np.ones(2_000, bool)) == []
    assert learn_rules(examples[:0], np.ones(0, bool)) == []


def test_reports_first_matching_rule(spark):
    over_60_words, over_80_words = (
        Condition("n_words", True, threshold) for threshold in (60.0, 80.0)
    )
    documents_df = make_documents_df(
        spark, [prose(1, words=size) for size in (60, 61, 81)]
    )
    verdicts_df = quality.evaluate_quality(
        documents_df, [Rule((over_80_words,)), Rule((over_60_words,))]
    )
    expected = [(True, None), (False, "n_words > 60.0"), (False, "n_words > 80.0")]
    assert collect_tuples(verdicts_df.select("kept", "failed_rule")) == expected


def test_handles_dirty_labels_and_empty_tables(spark):
    # Synthetic text, deliberately corrupted.
    texts = [
        prose(doc_id).replace(" ", "## " if doc_id % 2 else " ") for doc_id in range(40)
    ]
    documents_df = make_documents_df(spark, texts)
    label_rows = [
        *((doc_id, 1 - doc_id % 2) for doc_id in range(30)),
        (1, 1),
        (None, 0),
        (2, None),
        (99, 0),
    ]
    rules = quality.learn_quality_rules(
        documents_df, make_df(spark, label_rows * 2, queries.LABELS_SCHEMA)
    )
    verdicts = collect_by_id(quality.evaluate_quality(documents_df, rules))
    assert [verdicts[doc_id].kept for doc_id in range(40)] == [True, False] * 20
    assert (
        quality.learn_quality_rules(
            documents_df, make_df(spark, [], queries.LABELS_SCHEMA)
        )
        == []
    )
    assert quality.evaluate_quality(make_documents_df(spark, []), rules).count() == 0


def test_accuracy_on_held_out_labels(spark, sample_dir):
    labels_table = pq.read_table(
        f"{sample_dir}/labels.parquet", columns=["doc_id", "quality"]
    )
    labels = list(zip(*labels_table.to_pydict().values()))
    documents_df = queries.read_documents(spark, sample_dir)
    rules = quality.learn_quality_rules(
        documents_df, make_df(spark, labels[::2], queries.LABELS_SCHEMA)
    )
    verdicts = collect_by_id(quality.evaluate_quality(documents_df, rules).drop("text"))
    held_out = [
        (verdicts[doc_id], label)
        for doc_id, label in labels[1::2]
        if not verdicts[doc_id].base_failed
    ]
    assert np.mean([verdict.kept == label for verdict, label in held_out]) >= 0.98


def test_quality_verdicts_query_matches_reference(spark, corpus_dir, corpus_rows):
    result_df = queries.quality_verdicts(spark, corpus_dir)
    assert_native_plan(result_df)
    expected = [(row["doc_id"], *counted(row["text"])) for row in corpus_rows]
    assert_same_rows(
        collect_tuples(result_df.select("doc_id", *BASE_COLUMNS)), expected
    )
