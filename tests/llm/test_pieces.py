"""Tests that encoding and decoding match the sentencepiece library."""

from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from hazardgrid.llm import pieces, queries
from hazardgrid.llm.columns import with_struct_fields
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    get_executed_plan,
    prose,
    make_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_tuples


@pytest.fixture(scope="module")
def model():
    return pieces.load_model(queries.tokenizer_path(queries.PIECE_MODEL))


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=queries.tokenizer_path(queries.PIECE_MODEL)
    )


def test_encoder_matches_sentencepiece(model, library):
    encoder = pieces.Encoder(model)
    fragments = (
        st.sampled_from(list(model.ids))
        | st.sampled_from([*" ▁\naein"])
        | st.text(max_size=2)
    )

    @settings(max_examples=300, deadline=None, database=None)
    @given(
        st.lists(st.lists(fragments, max_size=10).map("".join), min_size=1, max_size=4)
    )
    def check_encoding(texts):
        assert encoder(pa.array(texts)).to_pylist() == [
            library.encode(text) for text in texts
        ]

    check_encoding()


def test_encodes_full_vocabulary_and_runs_of_tied_pieces(model, library):
    texts = [*model.ids, *(char * size + "a" for char in " -a" for size in range(100))]
    assert pieces.Encoder(model)(pa.array(texts)).to_pylist() == library.encode(texts)


def test_decoder_matches_sentencepiece(model, library):
    decoder = pieces.Decoder(model)
    id_strategy = (
        st.integers(0, 3)
        | st.integers(0, 300)
        | st.integers(0, 31_999)
        | st.just(model.ids[" "])
    )

    @settings(max_examples=300, deadline=None, database=None)
    @given(st.lists(st.lists(id_strategy, max_size=6), min_size=1, max_size=4))
    def check_decoding(id_lists):
        decoded = decoder(pa.array(id_lists, pa.list_(pa.int32()))).to_pylist()
        assert decoded == [library.decode(ids) if ids else "" for ids in id_lists]

    check_decoding()


def test_round_trips_edge_case_and_very_long_texts_in_dataframe(spark, model, library):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        prose(1, words=2_000) * 100,
        "ab" * 20_000,
        "last",
    ]
    documents_df = with_conflicting_columns(
        make_documents_df(spark, texts), "ids", "decoded"
    )
    result_df = with_struct_fields(documents_df, pieces.round_trip("text", model))
    assert (
        get_executed_plan(result_df.filter("size(ids) > 0")).count("ArrowEvalPython")
        == 1
    )
    actual = result_df.orderBy("doc_id").toArrow().to_pydict()
    assert actual["ids"] == [library.encode(text or "") for text in texts]
    assert actual["decoded"] == [(text or "").replace("▁", " ") for text in texts]
    assert set(actual["odd.name"]) == set(actual["_values"]) == {"extra"}


def test_standalone_encode_and_decode(spark, model, library):
    ids = library.encode("made up")
    ids_df = make_df(spark, [(None,), ([],), ([1, None, *ids, 2],)], "ids array<long>")
    assert collect_tuples(ids_df.select(pieces.decode("ids", model))) == [
        ("",),
        ("",),
        ("made up",),
    ]
    assert collect_tuples(
        make_documents_df(spark, ["made up"]).select(pieces.encode("text", model))
    ) == [(ids,)]
    assert (
        collect_tuples(
            make_documents_df(spark, []).select(pieces.encode("text", model))
        )
        == []
    )


def test_piece_round_trip_query(spark, corpus_dir, corpus_rows, library):
    def compute_count_and_digests(ids):
        texts = ",".join(map(str, ids)), library.decode(ids)
        return len(ids), *(sha256(text.encode()).hexdigest() for text in texts)

    expected = [
        (row["doc_id"], *compute_count_and_digests(library.encode(row["text"])))
        for row in corpus_rows
    ]
    assert_same_rows(
        collect_tuples(queries.piece_round_trip(spark, corpus_dir)), expected
    )
