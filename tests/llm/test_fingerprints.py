"""Tests that fingerprints identify paragraph multisets and support incremental updates."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from hazardgrid.llm import fingerprints
from hazardgrid.llm.fingerprints import fingerprint
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_native_plan,
    make_documents_df,
    make_df,
    with_conflicting_columns,
)
from tests.support import collect_tuples

PAIR_SCHEMA = "one string, other string"


def test_fingerprints_match_iff_paragraph_multisets_match(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a\nb\nc",
        "c\n\na\nb\n",
        "a\nb",
        "a\nb\nb",
        "a\na\nb",
        "ab",
    ]
    texts.append("a\n" * 65_536)
    documents_df = with_conflicting_columns(
        make_documents_df(spark, texts), "paragraph", "lane"
    )
    fingerprints_df = documents_df.select(
        "text", fingerprints.to_hex(fingerprint("text"))
    )
    assert_native_plan(fingerprints_df)
    rows = collect_tuples(fingerprints_df)
    multisets = [
        tuple(sorted(filter(None, (text or "").split("\n")))) for text, _ in rows
    ]
    digests = [value for _, value in rows]
    assert len(set(zip(multisets, digests))) == len(set(multisets)) == len(set(digests))
    assert digests[0] == "0" * 8 * fingerprints.LANES


def test_insert_delete_and_merge_match_full_recomputation(spark):
    pairs_df = make_df(
        spark, list(zip(EDGE_CASE_TEXTS, reversed(EDGE_CASE_TEXTS))), PAIR_SCHEMA
    )
    left = fingerprint("one")
    right = fingerprint("other")
    combined = fingerprint(F.concat_ws("\n", "one", "other"))
    checks_df = pairs_df.select(
        fingerprints.insert(left, "other") == combined,
        fingerprints.delete(combined, "other") == left,
        fingerprints.insert(fingerprints.delete(left, "other"), "other") == left,
        fingerprints.merge_fingerprints(left, right) == combined,
        fingerprints.insert(fingerprints.from_hex(fingerprints.to_hex(left)), "other")
        == combined,
    )
    assert all(map(all, collect_tuples(checks_df)))


def test_similarity_estimates_fraction_of_shared_paragraphs(spark):
    def make_paragraphs(start):
        return "\n".join(f"paragraph {number}" for number in range(start, start + 20))

    rows = [
        (make_paragraphs(0), make_paragraphs(shift)) for shift in (0, 5, 10, 15, 20)
    ]
    pairs_df = make_df(spark, [*rows, (None, ""), ("", "a")], PAIR_SCHEMA)
    similarity = fingerprints.estimate_similarity(
        fingerprint("one", 1024), fingerprint("other", 1024)
    )
    actual = np.ravel(collect_tuples(pairs_df.select(similarity)))
    assert actual == pytest.approx([1, 0.75, 0.5, 0.25, 0, 1, 0], abs=0.08)
    assert actual[0] == 1 and actual.min() >= 0


def test_handles_null_fingerprint_and_empty_input(spark):
    null_fp = F.lit(None).cast("array<long>")
    text_fp = fingerprint("text")
    results = fingerprints.estimate_similarity(null_fp, text_fp), fingerprints.insert(
        null_fp, "text"
    )
    assert collect_tuples(make_documents_df(spark, ["a"]).select(*results)) == [
        (None, None)
    ]
    assert collect_tuples(make_documents_df(spark, []).select(text_fp)) == []
