"""Tests for the PII patterns, tagger and decoder. All addresses, numbers and keys are synthetic."""

import random
import re
import string
from hashlib import sha256
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hazardgrid.llm import decoding, personal_data, queries, tagger
from hazardgrid.llm.span_patterns import find_pattern_spans
from hazardgrid.llm.weak_labels import inject_synthetic_pii, generate_synthetic_examples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    prose,
    make_df,
    with_conflicting_columns,
)
from tests.support import collect_tuples

LABELLED_SCHEMA = "text string, spans array<struct<kind string, start long, end long>>"
FRAGMENTS = [
    *"a1.@+- _(٣",
    "25",
    "256",
    "000",
    "b.c",
    "1.2.3",
    "4111 1111",
    "11111111",
    "+12",
]


def find_spans_by_regex(text):
    def extract_digits(match):
        return [int(digit) for digit in re.sub("[^0-9]", "", match)]

    def passes_luhn(match):
        weighted = (
            digit * (1 + idx % 2)
            for idx, digit in enumerate(extract_digits(match)[::-1])
        )
        return sum(value - 9 * (value > 9) for value in weighted) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda s: max(map(int, s.split("."))) <= 255),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda s: 16 <= len(extract_digits(s)) <= 19 and passes_luhn(s),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda s: 8 <= len(extract_digits(s)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def compute_viterbi_score(scores, transitions):
    best = transitions[0] + scores[0]
    for score in scores[1:]:
        best = (best[:, None] + transitions).max(axis=0) + score
    return best.max()


@pytest.fixture(scope="module")
def model(spark):
    background_df = make_documents_df(
        spark, [*EDGE_CASE_TEXTS, *map(prose, range(200))]
    )
    return personal_data.train_span_tagger(
        generate_synthetic_examples(with_conflicting_columns(background_df, "spans"))
    )


@settings(max_examples=1_000, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_pattern_spans_match_reference_regexes(text):
    assert find_pattern_spans(text) == find_spans_by_regex(text)


def test_patterns_handle_adjacent_matches_and_very_long_runs():
    text = "a@b.c_d@e.f 1.2.3.4.5.6.7.8 300.1.1.1.1, 4111-1111-1111-1111 +1 (555) 010-9999."
    assert len(find_pattern_spans(text)) == 6 and find_pattern_spans(
        text
    ) == find_spans_by_regex(text)
    assert find_pattern_spans(f"{'a' * 500_000}@ {'1' * 500_000}.1.1.1") == []


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = tagger.Network(
        *(param.astype(float) for param in tagger.init_network(3, 4, rng))
    )
    symbols = rng.integers(40, 70, (9, 5))
    tags = rng.integers(3, size=(9, 5))
    _, gradients = tagger.loss_and_gradient(network, symbols, tags)
    for name, weights, gradient in zip(network._fields, network, gradients):
        step = 1e-7 * rng.normal(size=weights.shape)
        loss_plus, loss_minus = (
            tagger.loss_and_gradient(
                network._replace(**{name: perturbed}), symbols, tags
            )[0]
            for perturbed in (weights + step, weights - step)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-4
        )


@pytest.mark.parametrize("stickiness", [0, 3, 40])
def test_windowed_decoding_matches_full_viterbi_score(monkeypatch, stickiness):
    monkeypatch.setattr(decoding, "_WINDOWS_AT_ONCE", 7)
    rng = np.random.default_rng(stickiness)
    scores = rng.integers(-4, 5, (6, 4, 30))
    transitions = rng.integers(-2, 3, (4, 4)) + stickiness * np.eye(4)
    is_continuation = ~np.isin(np.arange(30), [0, 1, 14, 18])
    tags = decoding.decode_best_paths(
        lambda indices: scores[:, :, indices], transitions, is_continuation
    )
    for windows in np.split(np.arange(30), [1, 14, 18]):
        emissions = scores.transpose(2, 0, 1)[windows].reshape(-1, 4)
        path = tags[windows].ravel()
        path_score = (
            emissions[np.arange(len(path)), path].sum()
            + transitions[[0, *path[:-1]], path].sum()
        )
        assert path_score == compute_viterbi_score(emissions, transitions)


@pytest.mark.parametrize("n_tags", [2, 4])
def test_window_pruning_preserves_decoded_paths(monkeypatch, n_tags):
    """Cover ties (integer scores) and spans that only win across several windows (weak evidence)."""
    monkeypatch.setattr(decoding, "_WINDOWS_AT_ONCE", 50)
    forward_spy = Mock(wraps=decoding._forward)
    monkeypatch.setattr(decoding, "_forward", forward_spy)

    def decode_paths(seed):
        rng = np.random.default_rng(seed)
        scores = rng.integers(-2, 3, (12, n_tags, 200))
        scores[:, 0] += rng.choice([0, 1, 3, 5, 7, 9], (3, 200)).repeat(4, axis=0)
        scores[:, 0] -= 9 * (rng.random((12, 200)) < 0.03)
        transitions = rng.integers(-2, 3, (n_tags, n_tags)) + seed % 6 * np.eye(n_tags)
        is_continuation = np.append(False, rng.random(199) < 0.85)
        return decoding.decode_best_paths(
            lambda indices: scores[:, :, indices], transitions, is_continuation
        )

    actual = [decode_paths(seed) for seed in range(120)]
    assert min(len(call.args[2]) for call in forward_spy.call_args_list) < 40
    monkeypatch.setattr(
        decoding, "_doubtful_windows", lambda scores, _: np.arange(scores.shape[2])
    )
    assert np.array_equal(actual, [decode_paths(seed) for seed in range(120)])


def test_margin_trims_context_without_changing_scores():
    rng = np.random.default_rng(0)
    network = tagger.init_network(3, 4, rng)
    symbols = rng.integers(130, size=(9, 5))
    full_scores = tagger.tag_scores(network, symbols)
    assert np.array_equal(
        tagger.tag_scores(network, symbols, margin=2), full_scores[2:-2]
    )


def test_decodes_only_windows_near_candidate_spans(monkeypatch, model):
    forward_spy = Mock(wraps=decoding._forward)
    monkeypatch.setattr(decoding, "_forward", forward_spy)
    secret = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"
    filler = prose(1, 2_000) * 3
    text = f'{filler} key = "{secret}" {filler}'
    actual = personal_data.detect_spans(pa.array([text, "", text]), model)
    expected = [("secret", *re.search(secret, text).span(), True)]
    assert actual == [expected, [], expected]
    n_decoded_windows = sum(len(call.args[2]) for call in forward_spy.call_args_list)
    assert n_decoded_windows * decoding.WINDOW < len(text) / 2


def test_training_data_is_evaluated_only_once(spark):
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(batch.num_rows)
            yield batch

    rows = [*[("ask Eve", [("name", 4, 7)])] * 2, (None, [("name", 0, 1)]), ("", None)]
    labelled_df = make_df(spark, rows, LABELLED_SCHEMA).mapInArrow(
        count_rows, LABELLED_SCHEMA
    )
    assert personal_data.train_span_tagger(labelled_df, steps=1).shortest == {"name": 3}
    assert row_counter.value == len(rows)


def test_accuracy_on_held_out_texts(spark, model):
    examples = [inject_synthetic_pii(prose(seed)) for seed in range(1_000, 1_040)]
    rows = personal_data.find_personal_data(
        make_documents_df(spark, dict(examples)), model
    ).collect()

    def get_char_positions(span_lists):
        spans = [
            (doc_idx, span)
            for doc_idx, doc_spans in enumerate(span_lists)
            for span in doc_spans
        ]
        return {
            (doc_idx, offset)
            for doc_idx, span in spans
            for offset in range(span.start, span.end)
        }

    expected = get_char_positions(spans for _, spans in examples)
    predicted = get_char_positions(row.personal_data for row in rows)
    regex_matched = get_char_positions(
        [span for span in row.personal_data if not span.learned] for row in rows
    )
    assert len(expected & predicted) >= 0.95 * max(len(expected), len(predicted))
    assert len(expected & regex_matched) < 0.5 * len(expected)


def test_fully_redacts_secret_across_window_boundaries(spark, model):
    secret = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"
    filler = "kalo " * 200
    prefixes = [*(filler[:size] for size in range(260, 330, 3)), prose(1, 2_000) * 100]
    documents_df = make_documents_df(
        spark, [f'{prefix} key = "{secret}" mine' for prefix in prefixes]
    )
    redacted_df = personal_data.redact_personal_data(documents_df, model)
    assert collect_tuples(redacted_df.select("text")) == [
        (f'{prefix} key = "[SECRET]" mine',) for prefix in prefixes
    ]


def test_distinguishes_letter_only_access_keys_from_uppercase_words(spark, model):
    rng = random.Random(0)
    keys = [
        "AKIA" + "".join(rng.choices(string.ascii_uppercase, k=16)) for _ in range(200)
    ]
    texts = [
        f"{prose(seed, 9)} {key} {prose(-seed, 9)}" for seed, key in enumerate(keys)
    ]
    uppercase_text = prose(998).upper()
    redacted_df = personal_data.redact_personal_data(
        make_documents_df(spark, [*texts, uppercase_text]), model
    )
    actual = [row.text for row in redacted_df.collect()]
    expected = [text.replace(key, "[SECRET]") for text, key in zip(texts, keys)]
    assert (
        len(set(actual) & set(expected)) >= 0.95 * len(keys)
        and actual[-1] == uppercase_text
    )


def test_redacts_spans_as_short_as_training_spans(spark):
    rng, rows, expected = random.Random(0), [], []
    for seed in range(340):
        name = rng.choice(["Al", "Eve", "Jude"])
        postcode = rng.randrange(10_000, 100_000)
        prefix = prose(seed, 6).lower()
        filler = prose(-seed, 4).lower()
        text = f"{prefix} {name} {filler} {postcode} mine"
        entities = [("name", name), ("postcode", str(postcode))]
        rows.append(
            (text, [(kind, *re.search(value, text).span()) for kind, value in entities])
        )
        expected.append((f"{prefix} [NAME] {filler} [POSTCODE] mine",))
    model = personal_data.train_span_tagger(make_df(spark, rows[:300], LABELLED_SCHEMA))
    redacted_df = personal_data.redact_personal_data(
        make_df(spark, rows[300:], LABELLED_SCHEMA), model
    )
    assert collect_tuples(redacted_df.select("text")) == expected[300:]
    assert model.shortest == {"name": 2, "postcode": 5}


def test_edge_case_and_pii_free_texts_are_unchanged(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        prose(999),
        "Version 2.0. Since 1999, 12 of them cost $4.50.",
    ]
    documents_df = with_conflicting_columns(
        make_documents_df(spark, texts), "personal_data"
    )
    result_df = personal_data.find_personal_data(documents_df, model)
    assert collect_tuples(result_df.select("text", "personal_data")) == [
        (text, []) for text in texts
    ]
    assert collect_tuples(
        personal_data.redact_personal_data(documents_df, model)
    ) == collect_tuples(documents_df)
    assert (
        personal_data.find_personal_data(make_documents_df(spark, []), model).collect()
        == []
    )


def test_redacts_pattern_matches_without_labelled_spans(spark):
    rows = [
        (None, [("name", 0, 1)]),
        ("text", None),
        ("", []),
        ("text", [None, (None, 0, 2)]),
    ]
    empty_model = personal_data.train_span_tagger(make_df(spark, rows, LABELLED_SCHEMA))
    documents_df = make_documents_df(spark, ["😀 to 10.0.0.1@example.com or 10.0.0.2"])
    redacted_df = personal_data.redact_personal_data(documents_df, empty_model)
    assert redacted_df.first().text == "😀 to [EMAIL] or [IP]"


def test_personal_data_spans_query(spark, sample_dir):
    results_by_id = collect_by_id(queries.personal_data_spans(spark, sample_dir))
    for document in queries.read_documents(spark, sample_dir).collect():
        row, regex_spans = results_by_id[document.doc_id], find_spans_by_regex(
            document.text
        )
        serialized_spans = [f"{kind}:{start}:{end}" for kind, start, end in regex_spans]
        assert (
            row.base_sha256 == sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(regex_spans)
        spans = [span.split(":") for span in row.spans.split(",") if span]
        assert set(serialized_spans) <= set(map(":".join, spans))
        covered_offsets = {
            offset for _, start, end in spans for offset in range(int(start), int(end))
        }
        for hex_match in re.finditer(r"\b(?=\w*[0-9])[0-9a-f]{16,}\b", document.text):
            assert covered_offsets.issuperset(range(*hex_match.span()))
        assert not spans or re.search("[0-9]{3}|@|([0-9]+[.]){3}", document.text)
