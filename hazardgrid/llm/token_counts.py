"""Exact token counts without materializing token ids.

A tokenizer splits text into pre-tokens (roughly words) and then encodes each one independently.
Each distinct pre-token in the corpus is therefore encoded once, and a document's token count is
the sum of its pre-tokens' piece counts, weighted by frequency.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazardgrid.joins import broadcast_if_small, join_large
from hazardgrid.llm.batches import map_texts, to_object_array
from hazardgrid.llm.columns import null_to_empty
from hazardgrid.llm.pre_tokens import Splitter, load_splitter_factory
from hazardgrid.runtime import resolve_output_folder

# Limits on the number and byte length of broadcast pre-tokens, totalling at most 16 MB of text.
COMMON_PRE_TOKENS = 500_000
_MAX_COMMON_TOKEN_BYTES = 32


def count_tokens(
    documents: DataFrame,
    tokenizer_path: str,
    *,
    key: str = "doc_id",
    text: str = "text",
    common_pre_tokens: int = COMMON_PRE_TOKENS,
) -> DataFrame:
    """Return ``key``, ``n_bytes`` and ``n_tokens`` for each row, reading only ``key`` and ``text``.

    The tokenizer is a byte-level ``.json`` file or a SentencePiece ``.model`` file. No special
    tokens are added and texts are never truncated. Null text is treated as empty and counts as 0.
    Keys may be null or duplicated: there is one output row per input row, and none for empty input.

    Up to ``common_pre_tokens`` pre-tokens with the highest document frequency use a broadcast join,
    so hot keys are never shuffled. The rest use a shuffle join; the result is the same either way.
    """
    splitter_factory = load_splitter_factory(tokenizer_path)
    document_cols = ["key", "digest", "n_bytes"]
    frequencies = documents.select(
        F.col(key).alias("key"),
        F.xxhash64(null_to_empty(text)).alias("digest"),
        F.octet_length(null_to_empty(text)).cast("long").alias("n_bytes"),
        _pre_token_frequencies(text, splitter_factory).alias("entries"),
    ).select(
        *document_cols,
        F.posexplode_outer("entries").alias("entry", "pre_token", "frequency"),
    )

    vocab = _stored(
        frequencies.filter("pre_token IS NOT NULL")
        .groupBy("pre_token")
        .count()
        .withColumn("pieces", _piece_count("pre_token", splitter_factory))
    )
    common_vocab = (
        vocab.filter(F.octet_length("pre_token") <= _MAX_COMMON_TOKEN_BYTES)
        .filter(F.col("count") > _count_at_rank(vocab, common_pre_tokens))
        .select("pre_token", "pieces")
    )

    # Pre-aggregate each document to one row for all common pre-tokens and one per rare pre-token.
    partial_counts = (
        frequencies.join(
            broadcast_if_small(common_vocab, common_pre_tokens), "pre_token", "left"
        )
        .groupBy(
            *document_cols, F.expr("if(pieces IS NULL, pre_token, NULL) AS pre_token")
        )
        .agg(
            F.expr("sum(frequency * coalesce(pieces, 1)) AS units"),
            F.expr("count_if(coalesce(entry, 0) = 0) AS copies"),
        )
        .withColumn(
            "salt", F.expr("if(pre_token IS NULL, digest, xxhash64(pre_token))")
        )
    )
    salted_vocab = vocab.select(
        "pre_token", "pieces", F.xxhash64("pre_token").alias("salt")
    )
    return (
        join_large(partial_counts, salted_vocab, ["pre_token", "salt"], "left")
        .groupBy(*document_cols)
        .agg(
            F.expr(
                "coalesce(sum(units * coalesce(pieces, 1)), 0) div sum(copies) AS n_tokens"
            ),
            F.sum("copies").alias("copies"),
        )
        .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
        .select(F.col("key").alias(key), "n_bytes", "n_tokens")
    )


def _stored(df: DataFrame) -> DataFrame:
    """Materialize narrow rows to shared storage as Parquet, which is far smaller than a checkpoint."""
    output_dir = resolve_output_folder(df.sparkSession, None)
    df.write.parquet(output_dir)
    return df.sparkSession.read.schema(df.schema).parquet(output_dir)


def _count_at_rank(vocab: DataFrame, rank: int) -> int:
    """Return a ``count`` cutoff that at most ``rank`` entries exceed, using up to 64 log2 bins."""
    histogram = vocab.groupBy(F.length(F.bin("count"))).agg(
        F.max("count"), F.count("*")
    )
    n_entries = 0
    for _, max_count, bin_size in sorted(histogram.collect(), reverse=True):
        n_entries += bin_size
        if n_entries > rank:
            return max_count
    return 0


def _pre_token_frequencies(
    text_col: str, splitter_factory: Callable[[], Splitter]
) -> Column:
    """Return a map column from each distinct pre-token in a text to its frequency."""

    def count_batch(splitter: Splitter, texts: pa.Array) -> pa.Array:
        pre_tokens = splitter.pre_tokens(texts)
        encoded = pre_tokens.flatten().dictionary_encode()
        row_indices = pre_tokens.value_parent_indices().to_numpy()
        pairs, counts = np.unique(
            row_indices << 32 | encoded.indices.to_numpy(), return_counts=True
        )
        offsets = pairs.searchsorted(np.arange(len(texts) + 1) << 32)
        map_keys = encoded.dictionary.take(pairs & 0xFFFFFFFF)
        return pa.MapArray.from_arrays(offsets, map_keys, counts)

    return map_texts(
        lambda: partial(count_batch, splitter_factory()), text_col, "map<string, long>"
    )


def _piece_count(
    pre_token_col: str, splitter_factory: Callable[[], Splitter]
) -> Column:
    def count_batch(splitter: Splitter, pre_tokens: pa.Array) -> pa.Array:
        return pa.array(
            map(splitter.piece_count, to_object_array(pre_tokens)), pa.int64()
        )

    return map_texts(
        lambda: partial(count_batch, splitter_factory()), pre_token_col, "long"
    )
