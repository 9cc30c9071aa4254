"""Tests that token counts match the reference tokenizer libraries."""

import json
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from hazardgrid.llm import queries
from hazardgrid.llm.pre_tokens import load_splitter_factory
from hazardgrid.llm.token_counts import count_tokens
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    make_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_tuples

TOKENIZERS = [queries.WORD_TOKENIZER, "byte_bpe_50k.json", queries.PIECE_MODEL]
FRAGMENTS = st.sampled_from([*"aZ1 '\n.Σİ\u0301\xa0\x1f", "'s", "'LL", "<|endoftext|>"])


def load_reference_token_counter(name):
    path = queries.tokenizer_path(name)
    if name.endswith(".model"):
        processor = SentencePieceProcessor(model_file=path)
        return lambda text: len(processor.encode(text))
    tokenizer = Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


@pytest.mark.parametrize("name", TOKENIZERS)
def test_pre_token_counts_sum_to_reference_count(name):
    splitter = load_splitter_factory(queries.tokenizer_path(name))()
    reference_count = load_reference_token_counter(name)

    @settings(max_examples=300, deadline=None, database=None)
    @given(st.lists(FRAGMENTS | st.text(max_size=3), max_size=12).map("".join))
    def assert_counts_match(text):
        pre_tokens = splitter.pre_tokens(pa.array([text]))[0].as_py()
        assert sum(map(splitter.piece_count, pre_tokens)) == reference_count(text)

    assert_counts_match()


@pytest.mark.parametrize(("name", "common"), list(zip(TOKENIZERS, (30, 0, 10_000))))
def test_counts_every_row_regardless_of_join_strategy(spark, name, common):
    texts = [*EDGE_CASE_TEXTS, prose(1), prose(2, words=30_000), "x" * 50_000]
    rows = [
        *enumerate(texts),
        (0, None),
        (20, "one"),
        (20, "one"),
        (20, "two b"),
        (None, "no id"),
    ]
    documents_df = with_conflicting_columns(
        make_df(spark, rows), "n_tokens", "pre_token", "key"
    )
    counts_df = count_tokens(
        documents_df, queries.tokenizer_path(name), common_pre_tokens=common
    )
    reference_count = load_reference_token_counter(name)
    expected = [
        (doc_id, len((text or "").encode()), reference_count(text or ""))
        for doc_id, text in rows
    ]
    assert_same_rows(collect_tuples(counts_df), expected)


def test_handles_empty_input(spark):
    path = queries.tokenizer_path(queries.WORD_TOKENIZER)
    assert count_tokens(make_documents_df(spark, []), path).count() == 0


def test_rejects_tokenizer_with_unsupported_normaliser(tmp_path):
    tokenizer_config = json.loads(
        Path(queries.tokenizer_path(queries.WORD_TOKENIZER)).read_bytes()
    )
    (tmp_path / "other.json").write_text(
        json.dumps(tokenizer_config | {"normalizer": {"type": "NFKD"}})
    )
    with pytest.raises(ValueError, match="normaliser"):
        load_splitter_factory(str(tmp_path / "other.json"))


def test_token_counts_query_matches_reference(spark, corpus_dir, corpus_rows):
    reference_count = load_reference_token_counter(queries.WORD_TOKENIZER)
    counts = [
        (row["doc_id"], len(row["text"].encode()), reference_count(row["text"]))
        for row in corpus_rows
    ]
    expected = [(*row, row[2] > 2048) for row in counts]
    assert_same_rows(collect_tuples(queries.token_counts(spark, corpus_dir)), expected)
