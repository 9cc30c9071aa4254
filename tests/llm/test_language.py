"""Tests for Kneser-Ney character models and language identification on unseen texts."""

import math
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from hazardgrid.llm import kneser_ney, language, queries
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_by_id,
    make_documents_df,
    prose,
    make_df,
    with_conflicting_columns,
)
from tests.support import collect_tuples


def as_matrix(ngrams):
    return np.array([list(map(ord, ngram)) for ngram in ngrams], np.uint32).T


def trigrams(text):
    padded = "  " + re.sub(r"[\W\d_]+", " ", text.lower()).lstrip()
    return [padded[end - 3 : end] for end in range(3, len(padded) + 1)]


def reference_probability(counts, ngram):
    if not ngram:
        return 1 / kneser_ney.CODE_POINTS
    backoff_prob = reference_probability(
        Counter(seen[1:] for seen in counts), ngram[1:]
    )
    context_counts = [
        count for seen, count in counts.items() if seen[:-1] == ngram[:-1]
    ]
    n1, n2 = (list(counts.values()).count(frequency) for frequency in (1, 2))
    discount = n1 / (n1 + 2 * n2) if n1 and n2 else 0.75
    if not context_counts:
        return backoff_prob
    return (
        max(counts[ngram] - discount, 0) + discount * len(context_counts) * backoff_prob
    ) / sum(context_counts)


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [
        (doc_id, prose(doc_id, 20 + doc_id, lang), lang)
        for lang in SYLLABLES
        for doc_id in range(100)
    ]
    rows += [
        (None, None, "aa"),
        (1, "123", "digits"),
        (2, prose(2, 50, "cc"), None),
        *rows[:9],
    ]
    labelled_df = with_conflicting_columns(make_df(spark, rows), "count", "rank", "key")
    return language.train_identifier(labelled_df, examples_per_language=80)


def test_probabilities_match_reference_and_sum_to_one():
    counts = Counter(trigrams(prose(1)))
    model = kneser_ney.fit_character_model(
        as_matrix(counts), np.array(list(counts.values()))
    )
    query_ngrams = trigrams(f"{prose(2, 20)} {prose(3, 5, 'bb')}")
    expected = [reference_probability(counts, ngram) for ngram in query_ngrams]
    assert model.probabilities(as_matrix(query_ngrams)) == pytest.approx(
        expected, rel=1e-5
    )
    continuations = as_matrix(["ka "]).repeat(kneser_ney.CODE_POINTS, axis=1)
    continuations[2] = np.arange(kneser_ney.CODE_POINTS)
    assert model.probabilities(continuations).sum() == pytest.approx(1, rel=1e-5)


def test_ngrams_are_independent_of_slice_boundaries_and_adjacent_texts(monkeypatch):
    monkeypatch.setattr(kneser_ney, "SLICE_SIZE", 7)
    texts = ["", "ab", "?!", " 1 Cd, ef.", prose(1, 20), "", "g"]
    actual = [[] for _ in texts]
    for ngrams, ngram_indices, text_indices in kneser_ney.iter_char_ngrams(
        pa.array(texts), 3
    ):
        for ngram_idx, text_idx in zip(ngram_indices, text_indices):
            actual[text_idx].append("".join(map(chr, ngrams[:, ngram_idx])))
    assert actual == list(map(trigrams, texts))


def test_identifies_known_languages_and_rejects_unknown(spark, identifier):
    assert identifier.languages == sorted(SYLLABLES)
    sizes = (4, 10, 50, 300)
    known = [
        (prose(500 + size, size, lang), lang) for lang in SYLLABLES for size in sizes
    ]
    known.append((prose(7, 2_000) * 200, "aa"))
    known.append((f"{prose(8, 300)} {prose(9, 20, 'bb')}", "aa"))
    texts = [
        *(text for text, _ in known),
        "the quick brown fox jumps over the lazy dog",
        "漢字かな",
    ]
    predictions_df = language.identify_languages(
        make_documents_df(spark, texts), identifier
    )
    rows = predictions_df.drop("text").collect()
    assert [row.lang_pred for row in rows[:-2]] == [lang for _, lang in known]
    assert [row.rejected for row in rows] == [False] * len(known) + [True, True]
    assert all(row.score > 0.99 for row in rows[:-2])


@pytest.mark.parametrize("n_common, n_rare", [(60, 49), (60, 1), (3, 3), (0, 12)])
def test_rejects_outliers_for_low_resource_language(spark, n_common, n_rare):
    sizes = {"aa": n_common, "cc": n_rare}
    rows = [
        (doc_id, prose(doc_id, 120, lang), lang)
        for lang in sizes
        for doc_id in range(sizes[lang])
    ]
    identifier = language.train_identifier(make_df(spark, rows))
    clean_texts = [
        prose(seed, size, "cc") for seed in range(500, 520) for size in (5, 40, 400)
    ]
    # Synthetic gibberish in the same script as the low-resource language.
    gibberish = "жщюц дъфх пэяб чйго нжзщ " * 20
    predictions_df = language.identify_languages(
        make_documents_df(spark, [*clean_texts, gibberish]), identifier
    )
    expected = [("cc", False)] * len(clean_texts) + [("cc", True)]
    assert collect_tuples(predictions_df.select("lang_pred", "rejected")) == expected


def test_trains_on_single_character_example(spark):
    labelled_df = make_df(spark, [(1, "a", "aa")])
    predictions_df = language.identify_languages(
        labelled_df, language.train_identifier(labelled_df)
    )
    assert collect_tuples(predictions_df.select("lang_pred", "rejected")) == [
        ("aa", False)
    ]


def test_handles_edge_case_texts(spark, identifier):
    documents_df = with_conflicting_columns(
        make_documents_df(spark, EDGE_CASE_TEXTS * 2), "score", "rejected"
    )
    rows = (
        language.identify_languages(documents_df, identifier).drop("doc_id").collect()
    )
    assert rows[: len(EDGE_CASE_TEXTS)] == rows[len(EDGE_CASE_TEXTS) :]
    for row in rows:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in SYLLABLES and 0 < row.score <= 1
            assert math.isfinite(row.cross_entropy)
        else:
            assert (row.lang_pred, row.score, row.cross_entropy) == ("und", 0, None)
            assert row.rejected


def test_breaks_ties_alphabetically(spark):
    tied_df = make_df(spark, [(1, "same text", "zz"), (2, "same text", "yy")])
    predictions_df = language.identify_languages(
        tied_df, language.train_identifier(tied_df)
    )
    assert (
        collect_tuples(predictions_df.select("lang_pred", "score")) == [("yy", 0.5)] * 2
    )


def test_predicts_undetermined_without_training_data(spark):
    empty_identifier = language.train_identifier(make_documents_df(spark, []))
    predictions_df = language.identify_languages(
        make_documents_df(spark, ["text", None]), empty_identifier
    )
    assert (
        collect_tuples(predictions_df.select("lang_pred", "score", "rejected"))
        == [("und", 0, True)] * 2
    )
    assert (
        language.identify_languages(
            make_documents_df(spark, []), empty_identifier
        ).collect()
        == []
    )


def test_predicted_languages_query_is_accurate_without_label_leakage(
    spark, corpus_rows, tmp_path
):
    held_out_ids = {
        row["doc_id"] for row in corpus_rows if crc32(b"%d" % row["doc_id"]) % 4 == 2
    }
    masked_rows = [
        row | {"lang": "xx"} if row["doc_id"] in held_out_ids else row
        for row in corpus_rows
    ]
    pq.write_table(pa.Table.from_pylist(masked_rows), tmp_path / "documents.parquet")
    predictions = collect_by_id(queries.predicted_languages(spark, str(tmp_path)))
    assert {
        doc_id for doc_id, row in predictions.items() if row.held_out
    } == held_out_ids
    labels = {row["doc_id"]: row["lang"] for row in corpus_rows}
    assert (
        np.mean(
            [predictions[doc_id].lang_pred == labels[doc_id] for doc_id in held_out_ids]
        )
        >= 0.95
    )
    assert np.mean([predictions[doc_id].rejected for doc_id in held_out_ids]) <= 0.05
