"""Detect and redact personal data (PII) using strict patterns and a character-level tagger."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardgrid.llm import tagger
from hazardgrid.llm.batches import (
    to_code_points,
    map_texts,
    sanitize_text,
    to_object_array,
)
from hazardgrid.llm.decoding import MAX_TAGS, predict_spans
from hazardgrid.llm.span_patterns import PATTERN_KINDS, find_pattern_spans
from hazardgrid.runtime import materialize

# Training window size in characters. Consecutive windows overlap by half.
_TRAINING_WINDOW = 64

# Predicted spans this long are kept regardless of labelled lengths: they may be part of a secret.
_DISTINCTIVE_SPAN_LENGTH = 6

_SPAN_FIELDS = {
    "kind": pa.string(),
    "start": pa.int64(),
    "end": pa.int64(),
    "learned": pa.bool_(),
}


@dataclass(frozen=True)
class SpanTagger:
    """A tagging model whose tags, starting at 1, map to ``kinds``.

    ``network`` is None if there are no kinds. ``shortest`` maps each kind to its minimum labelled
    span length.
    """

    kinds: Sequence[str] = ()
    network: tagger.Network | None = None
    shortest: Mapping[str, int] = field(default_factory=dict)


def train_span_tagger(
    labelled: DataFrame, *, max_windows: int = 10_000, **train_kwargs
) -> SpanTagger:
    """Train a tagger on ``text`` and ``spans``, an array of ``kind``, ``start`` and ``end``.

    Texts are split into windows in Spark, and the network is fitted on at most ``max_windows``
    distinct windows, sampled by hash. Null texts and spans are skipped. ``train_kwargs`` are passed
    to ``tagger.train``. Minimum span lengths are computed over all rows, not just the sample.
    """
    # Materialize the examples: they are read twice, and computing them may scan an entire corpus.
    labelled = materialize(labelled.select("text", "spans"))
    size = _TRAINING_WINDOW
    stride = _TRAINING_WINDOW // 2
    padding = F.lit(chr(tagger.PADDING) * stride)
    padded = F.concat(padding, sanitize_text("text"), padding, padding)
    rows = (
        labelled.filter("text IS NOT NULL")
        .select(
            "spans",
            F.regexp_extract_all(padded, F.lit(f"(?s).{{{stride}}}"), 0).alias("half"),
        )
        .selectExpr(
            "spans",
            "posexplode(zip_with(half, slice(half, 2, size(half)), (one, next) -> one || next))",
        )
        .filter("col IS NOT NULL")
        .selectExpr("col AS text", "spans", f"(pos - 1) * {stride} AS at")
        .selectExpr(
            "text",
            f"""transform(
                filter(spans, it -> it.kind IS NOT NULL AND it.end > at AND it.start < at + {size}),
                it -> (it.kind, greatest(it.start - at, 0), it.end - at)
            ) AS spans""",
        )
        .distinct()
        .orderBy(F.xxhash64("text", "spans"))
        .take(max_windows)
    )
    kinds = sorted(
        {kind for row in rows for kind, _, _ in row.spans or ()}, key=_kind_sort_key
    )
    if len(kinds) >= MAX_TAGS:
        raise ValueError(f"a tagger can learn {MAX_TAGS - 1} kinds of span")
    if not kinds:
        return SpanTagger()
    code_points, _ = to_code_points(pa.array([row.text for row in rows]))
    symbols = tagger.encode_symbols(code_points).reshape(len(rows), size).T
    tags = np.zeros_like(symbols)
    for window_index, row in enumerate(rows):
        for kind, start, end in row.spans or ():
            tags[start:end, window_index] = kinds.index(kind) + 1
    network = tagger.train(symbols, tags, len(kinds) + 1, **train_kwargs)
    return SpanTagger(kinds, network, _min_span_lengths(labelled, kinds))


def find_personal_data(
    documents: DataFrame, model: SpanTagger, *, text: str = "text"
) -> DataFrame:
    """Add or overwrite a ``personal_data`` column with the spans detected in each full text.

    The column is an array of ``kind``, ``start``, ``end`` and ``learned`` structs, sorted by kind
    and then start, with offsets in code points. It includes all pattern matches, plus any tagger
    predictions they do not already cover, marked ``learned``. A prediction is dropped as noise only
    if it is both under six characters and shorter than every labelled span of its kind. Null or
    empty texts have no spans. The result depends only on the text, so duplicate rows get the same
    spans.
    """

    def detect(texts: pa.Array) -> pa.Array:
        return pa.array(detect_spans(texts, model), pa.list_(pa.struct(_SPAN_FIELDS)))

    return_type = "array<struct<kind string, start long, end long, learned boolean>>"
    return documents.withColumn(
        "personal_data", map_texts(lambda: detect, text, return_type)
    )


def redact_personal_data(
    documents: DataFrame, model: SpanTagger, *, text: str = "text"
) -> DataFrame:
    """Replace the spans that ``find_personal_data`` detects with placeholders such as ``[EMAIL]``.

    Overlapping spans are merged into one placeholder with the first span's kind. All other text,
    including nulls, is unchanged, and all rows and other columns are preserved.
    """

    def redact(texts: pa.Array) -> pa.Array:
        pairs = zip(to_object_array(texts), detect_spans(texts, model))
        return pa.array(
            [_redact_spans(*pair) if pair[1] else None for pair in pairs], pa.string()
        )

    redacted = map_texts(lambda: redact, text, "string")
    return documents.withColumn(text, F.coalesce(redacted, text))


def detect_spans(
    texts: pa.Array, model: SpanTagger
) -> list[list[tuple[str, int, int, bool]]]:
    """Return the spans of each text in a slice, flagging those predicted by the tagger."""
    predictions = [[]] * len(texts)
    if model.network is not None:
        code_points, offsets = to_code_points(texts)
        predictions = predict_spans(
            model.network, tagger.encode_symbols(code_points), offsets
        )
    results = []
    for text, predicted_spans in zip(to_object_array(texts), predictions):
        spans = [(*span, False) for span in find_pattern_spans(text)]
        is_matched = np.zeros(len(text) if predicted_spans else 0, bool)
        for _, start, end, _ in spans:
            is_matched[start:end] = True
        for tag, start, end in predicted_spans:
            end = start + len(text[start:end].rstrip())
            start = end - len(text[start:end].lstrip())
            kind = model.kinds[tag - 1]
            min_length = min(model.shortest.get(kind, 1), _DISTINCTIVE_SPAN_LENGTH)
            if end - start >= min_length and not is_matched[start:end].all():
                spans.append((kind, start, end, True))
        results.append(
            sorted(spans, key=lambda span: (_kind_sort_key(span[0]), span[1:]))
        )
    return results


def _min_span_lengths(labelled: DataFrame, kinds: list[str]) -> dict[str, int]:
    """Return the minimum span length for each kind, excluding surrounding whitespace."""
    span_text = F.substring(
        sanitize_text("text"), F.col("start") + 1, F.col("end") - F.col("start")
    )
    length = F.length(F.regexp_replace(span_text, r"(?U)^\s+|\s+$", ""))
    return dict(
        labelled.select("text", F.inline("spans"))
        .filter(F.col("kind").isin(kinds) & (length > 0))
        .groupBy("kind")
        .agg(F.min(length))
        .collect()
    )


def _kind_sort_key(kind: str) -> tuple[int, str]:
    """Sort ``PATTERN_KINDS`` first, in declaration order, followed by other kinds by name."""
    return (*PATTERN_KINDS, kind).index(kind), kind


def _redact_spans(text: str, spans: list[tuple[str, int, int, bool]]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            parts += text[cursor:start], f"[{kind.upper()}]"
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
