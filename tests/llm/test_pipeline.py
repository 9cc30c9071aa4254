"""Tests that each pipeline stage affects the output. All personal data here is synthetic."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from hazardgrid.llm import queries
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    make_df,
    with_conflicting_columns,
    split_words,
)


def run(spark, documents_df, data_dir):
    documents_df.write.parquet(f"{data_dir}/documents.parquet")
    corpus_pipeline.run_pipeline(spark, str(data_dir), f"{data_dir}/stages")
    return [
        pq.read_table(stage).to_pylist()
        for stage in sorted((data_dir / "stages").iterdir())
    ]


def test_pipeline_end_to_end(spark, tmp_path):
    texts = [
        prose(doc_id, language="aa" if doc_id % 3 else "bb") for doc_id in range(180)
    ]
    pii_text = f"{prose(200)} write to kalo.12@mail.example.com {prose(201)}"
    extra_texts = [
        None,
        "12 34",
        "the quick brown fox jumps " * 9,
        texts[1],
        f"{texts[2]} lo",
        pii_text,
    ]
    rows = [
        (doc_id, text, "aa" if doc_id % 3 else "bb", f"s{doc_id % 4}")
        for doc_id, text in enumerate(texts)
    ]
    rows += [
        (doc_id, text, None, "s0") for doc_id, text in enumerate(extra_texts, start=180)
    ]
    identified, deduplicated, redacted, mixed, encoded = run(
        spark, make_df(spark, rows), tmp_path
    )

    assert {row["doc_id"] for row in identified} == {*range(180), 183, 184, 185}
    assert {row["lang"] for row in identified if row["doc_id"] >= 180} == {"aa"}
    assert sorted(row["doc_id"] for row in deduplicated) == [*range(180), 185]
    redacted_text = pii_text.replace("kalo.12@mail.example.com", "[EMAIL]")
    changed = [
        (row["text"], row["n_chars"]) for row in redacted if row not in deduplicated
    ]
    assert changed == [(redacted_text, len(redacted_text))] and len(redacted) == len(
        deduplicated
    )

    words_before, words_after = (
        sum(len(split_words(row["text"])) for row in output)
        for output in (redacted, mixed)
    )
    assert words_after == pytest.approx(1.5 * words_before, rel=0.02)
    assert max(Counter(row["doc_id"] for row in mixed).values()) == 2
    assert all(row in redacted for row in mixed)
    processor = SentencePieceProcessor(
        model_file=queries.tokenizer_path(queries.PIECE_MODEL)
    )
    expected = sorted(
        (row["doc_id"], processor.encode(row["text"]), True) for row in mixed
    )
    assert (
        sorted((row["doc_id"], row["ids"], row["lossless"]) for row in encoded)
        == expected
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert run(spark, make_documents_df(spark, []), tmp_path) == [[]] * 5


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.PIPELINE_STAGES)
def test_stage_handles_nulls_duplicates_and_conflicting_columns(spark, name, stage):
    rows = [
        (doc_id, text, "aa", "s")
        for doc_id, text in enumerate([*EDGE_CASE_TEXTS, prose(1, 30_000)])
    ]
    rows += [*rows[:7], (None, None, None, None), (None, prose(2), None, None)]
    conflicting_columns = (
        "score",
        "rejected",
        "lang_pred",
        "length_before",
        "shard",
        "position",
        "ids",
    )
    result_df = stage(
        spark, with_conflicting_columns(make_df(spark, rows), *conflicting_columns), ""
    )
    assert name == "sentencepiece" or result_df.columns == corpus_pipeline.COLUMNS
    counts_by_id = Counter(row.doc_id for row in result_df.select("doc_id").collect())
    expected = {"language_id": (0, 2, 1), "near_dedup": (1, 1, 2)}.get(name, (2, 2, 2))
    if name == "mix_sources":
        assert counts_by_id[6] in (2, 4) and counts_by_id[None] == 4
    else:
        assert (counts_by_id[0], counts_by_id[6], counts_by_id[None]) == expected
