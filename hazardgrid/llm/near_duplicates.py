"""Near-duplicate detection using b-bit MinHash and a multi-index Hamming join.

A document's signature keeps 8 bits from each of 128 MinHash values of its shingles (Li and König,
2010), in 16 chunks of 8 one-byte symbols. By the pigeonhole principle, two signatures that differ
in at most 31 symbols have a chunk that differs in at most one (Norouzi, Punjani and Fleet, 2012).
Each chunk is therefore indexed 8 times, masking each symbol in turn, so all such pairs share a key.
Most pairs at slightly greater distances also share a key and are accepted too.

Signatures that share a key and are within the distance threshold form candidate clusters. MinHash
can miss a few similar pairs, so an exact pass using ``set_filters`` then merges any two clusters
that a similar pair could span. Within each cluster, documents are linked by the Jaccard similarity
of their full shingle sets.

Boilerplate causes key skew, with many different documents sharing a key. If a key has more rows
than fit in a tile, they are clustered without comparison. A cluster that turns out not to be a
single group of near-duplicates is then split by the exact filter in ``crowds``.
"""

from functools import partial
from itertools import combinations
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from hazardgrid.joins import join_summary, materialize_lookup, spread
from hazardgrid.llm import set_filters
from hazardgrid.llm.batches import (
    SliceFunction,
    lengths_to_offsets,
    map_slices,
    to_object_array,
)
from hazardgrid.llm.columns import null_to_empty, unique_column_names
from hazardgrid.llm.crowds import group_by_rare_shingles
from hazardgrid.llm.linking import (
    filter_multi_component_groups,
    connect_approximately,
    connect_within_groups,
)
from hazardgrid.operators.components import connected_components, relabel
from hazardgrid.runtime import materialize, materialize_with_metrics

CHUNKS = 16
_CHUNK_SYMBOLS = 8

# Approximate size of a comparison tile, in rows (signatures or documents) and in bytes of text.
TILE_ROWS = 1_024
_TILE_BYTES = 8 << 20

# Maximum Hamming distance, in standard deviations above the mean at the similarity threshold.
_TOLERATED_DEVIATIONS = 4.5

# Approximate sample size for finding common shingles. Affects performance only, not the result.
_SAMPLED_SHINGLES = 1_000_000

_SHINGLE_BATCH_SIZE = 512
_MIX_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_32 = np.uint32(0x9E3779B1)


def find_near_duplicates(
    documents: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = 5,
    similarity: float = 0.8,
    chunks: int = CHUNKS,
    chunk_errors: int = 1,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return the integer ``key``, ``n_shingles``, ``component_id`` and ``kept`` flag for each row.

    A text's shingles are its distinct n-grams of ``shingle_words`` words, after ASCII lowercasing;
    a shorter text is a single shingle. Documents are linked if their Jaccard similarity is at least
    ``similarity``. ``component_id`` is the minimum key in the connected component, and that
    document is marked ``kept``. There are no false negatives: ``chunks`` and ``chunk_errors`` only
    control how many links are left for the exact pass to find.

    Null texts and texts without words are never linked. Neither are rows with a null key, which are
    kept with a null component. Rows with the same key count as one document, linked through any of
    their texts, and each gets an output row. No other columns are read. Empty input produces an
    empty result.
    """
    if not 0 < similarity <= 1 or min(shingle_words, chunks, tile_rows) < 1:
        raise ValueError(
            "similarity must lie in (0, 1], and the other settings must be positive"
        )
    texts = documents.select(
        F.col(key).cast("long").alias("node"),
        null_to_empty(text).cast("binary").alias("payload"),
    )
    sketch = map_slices(
        lambda: partial(_compute_sketches, shingle_words=shingle_words, chunks=chunks),
        F.col("payload"),
        "n_shingles long, signature array<long>, parities array<long>",
    )
    load = F.least(
        F.greatest(F.length("payload") / _TILE_BYTES, F.lit(1 / tile_rows)), F.lit(1.0)
    )
    sketches, metrics = materialize_with_metrics(
        texts.select("node", load.alias("load"), sketch.alias("sketch")).select(
            "node", "load", "sketch.*"
        ),
        shingles="coalesce(sum(n_shingles), 0)",
    )
    comparable = sketches.filter("n_shingles > 0 AND node IS NOT NULL")

    n_symbols = chunks * _CHUNK_SYMBOLS
    p_diff = 1 - similarity
    distance = ceil(
        n_symbols * p_diff
        + _TOLERATED_DEVIATIONS * sqrt(n_symbols * p_diff * similarity)
    )
    signatures = materialize(
        comparable.groupBy("signature").agg(F.min("node").alias("node"))
    )
    clusters = hamming_components(signatures, distance, tile_rows, chunk_errors)

    signature_groups = signatures.selectExpr(
        "xxhash64(signature) AS digest", "node AS group"
    )
    members = comparable.selectExpr(
        "xxhash64(signature) AS digest", "node", "load"
    ).distinct()
    members = materialize(
        join_summary(members, signature_groups, ["digest"]).drop("digest")
    )
    signature_edges = members.filter("node != group").selectExpr(
        "node AS src", "group AS dst"
    )
    clusters = connected_components(signature_edges.union(clusters))

    texts = _deduplicate_texts(texts, comparable)
    parities = comparable.selectExpr("node", "parities AS payload").distinct()
    parity_filter = partial(set_filters.parity_test, similarity=similarity)
    blocks = _assign_blocking_keys(
        texts, clusters, metrics["shingles"], shingle_words, similarity
    )
    blocks = filter_multi_component_groups(blocks).withColumn(
        "load", F.lit(1 / tile_rows)
    )
    if not blocks.isEmpty():
        clusters = connect_approximately(blocks, parities, parity_filter, clusters)
    members = relabel(members, "group", clusters)

    make_comparer = partial(
        _make_jaccard_comparer, shingle_words=shingle_words, similarity=similarity
    )
    split_groups = partial(
        _split_large_groups,
        texts=texts,
        parities=parities,
        shingle_words=shingle_words,
        similarity=similarity,
        tile_rows=tile_rows,
    )
    components = connect_within_groups(
        members, texts, make_comparer, regroup=split_groups
    )

    min_nodes = components.groupBy("component").agg(F.min("node").alias("lowest"))
    component_lookup = materialize_lookup(
        components.join(materialize_lookup(min_nodes), "component")
    )
    component_id = F.coalesce("lowest", "node")
    return sketches.join(component_lookup, "node", "left").select(
        F.col("node").alias(key),
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("node")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, *, key: str = "doc_id", **settings
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` marks as kept, with all their columns.

    Kept rows are deduplicated by key. All rows with a null key are retained.
    """
    node, kept_count = unique_column_names(documents, "node", "copies")
    results = find_near_duplicates(documents, key=key, **settings)
    duplicate_keys = materialize_lookup(
        results.filter(F.col(key).isNotNull())
        .groupBy(F.col(key).alias(node))
        .agg(F.count_if("kept").alias(kept_count))
        .filter(F.col(kept_count) != 1)
    )
    key_matches = F.col(key) == F.col(node)
    unique_rows = documents.join(duplicate_keys, key_matches, "left_anti")
    repeated_keys = duplicate_keys.filter(F.col(kept_count) > 1)
    if repeated_keys.isEmpty():
        return unique_rows
    rows = documents.join(repeated_keys, key_matches, "left_semi").select(
        F.struct("*").alias("row")
    )
    canonical_row = F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row")
    return unique_rows.union(
        rows.groupBy(F.col("row")[key]).agg(canonical_row).select("row.*")
    )


def hamming_components(
    signatures: DataFrame,
    distance: int,
    tile_rows: int = TILE_ROWS,
    chunk_errors: int = 1,
) -> DataFrame:
    """Return the ``component`` of each ``node`` whose ``signature`` is linked to another.

    A signature is an array of longs, each a chunk of 8 one-byte symbols. Signatures are linked if
    they differ in at most ``distance`` symbols overall and at most ``chunk_errors`` in some chunk.
    The latter is guaranteed below a distance of ``chunk_errors + 1`` times the number of chunks. If
    more than ``tile_rows`` signatures share a key, they are linked regardless of distance.

    The first pass uses exact chunk matches only. It connects large groups of near-duplicates, so
    they need not be compared again under the far more numerous wildcard keys.
    """
    if not 0 <= chunk_errors < _CHUNK_SYMBOLS:
        raise ValueError(f"chunk_errors must lie between 0 and {_CHUNK_SYMBOLS - 1}")
    payloads = signatures.selectExpr("node", "signature AS payload")
    make_comparer = partial(_make_hamming_comparer, distance=distance)

    def build_index(df: DataFrame, masks: list[int]) -> DataFrame:
        return (
            df.select("*", F.posexplode("signature").alias("place", "chunk"))
            .withColumn("mask", F.explode(F.lit(masks).cast("array<long>")))
            .withColumn("group", F.expr("xxhash64(place, mask, chunk & mask)"))
            .withColumn("load", F.lit(1 / tile_rows))
            .drop("signature", "place", "chunk", "mask")
        )

    components = connect_approximately(
        build_index(signatures, _wildcard_masks(0)), payloads, make_comparer
    )
    if chunk_errors == 0:
        return components
    labelled = materialize(spread(signatures.join(components, "node", "left"), "node"))
    members = filter_multi_component_groups(
        build_index(labelled, _wildcard_masks(chunk_errors))
    )
    return connect_approximately(members, payloads, make_comparer, components)


def shingle_set(text: bytes, shingle_words: int) -> np.ndarray:
    """Return a text's distinct shingles as sorted 64-bit hashes."""
    words = np.fromiter(map(xxh3_64_intdigest, text.lower().split()), np.uint64)
    width = min(shingle_words, len(words))
    if width == 0:
        return words
    shingles = np.zeros(len(words) - width + 1, np.uint64)
    for offset in range(width):
        shingles ^= shingles >> 29
        shingles *= _MIX_64
        shingles += words[offset : offset + len(shingles)]
    shingles.sort()
    return shingles[np.concatenate([[True], shingles[1:] != shingles[:-1]])]


def _wildcard_masks(errors: int) -> list[int]:
    """Return all bitmasks that zero out exactly ``errors`` symbols of a chunk."""
    return [
        int.from_bytes(
            [255 * (i not in masked) for i in range(_CHUNK_SYMBOLS)], signed=True
        )
        for masked in combinations(range(_CHUNK_SYMBOLS), errors)
    ]


def _deduplicate_texts(texts: DataFrame, nodes: DataFrame) -> DataFrame:
    """Deduplicate texts per node so that a heavily repeated row cannot overflow a tile.

    Only rows whose node appears more than once in ``nodes`` are shuffled.
    """
    repeated_nodes = materialize_lookup(
        nodes.groupBy("node").count().filter("count > 1")
    )
    if repeated_nodes.isEmpty():
        return texts
    unique_rows = texts.join(repeated_nodes, "node", "left_anti")
    return unique_rows.union(texts.join(repeated_nodes, "node", "left_semi").distinct())


def _assign_blocking_keys(
    texts: DataFrame,
    clusters: DataFrame,
    total_shingles: int,
    shingle_words: int,
    similarity: float,
) -> DataFrame:
    """Return ``group``, ``node`` and ``component`` rows in which similar texts share a group."""
    sample = texts.sample(
        _SAMPLED_SHINGLES / max(total_shingles, _SAMPLED_SHINGLES), seed=0
    )
    common_shingles = set_filters.count_common_shingles(
        sample.select(_shingles_column(shingle_words))
    )

    def make_key_fn() -> SliceFunction:
        rarity = set_filters.build_rarity_table(common_shingles)
        return partial(
            _keys, shingle_words=shingle_words, similarity=similarity, rarity=rarity
        )

    return (
        texts.filter("node IS NOT NULL")
        .select(
            "node",
            map_slices(make_key_fn, F.col("payload"), "array<long>").alias("keys"),
        )
        .join(clusters, "node", "left")
        .select(F.explode("keys").alias("group"), "node", "component")
    )


def _split_large_groups(
    crowds: DataFrame,
    known: DataFrame,
    *,
    texts: DataFrame,
    parities: DataFrame,
    shingle_words: int,
    similarity: float,
    tile_rows: int,
) -> DataFrame:
    """Split large groups into subgroups linked by a rare shingle and similar parity bitmaps."""
    sets = texts.join(
        materialize_lookup(crowds.selectExpr("group AS crowd", "node")), "node"
    ).select("crowd", "node", _shingles_column(shingle_words))
    keys = materialize(
        group_by_rare_shingles(sets, similarity).join(known, "node", "left")
    )
    candidates = keys.withColumn("load", F.lit(1 / tile_rows))
    parity_filter = partial(set_filters.parity_test, similarity=similarity)
    clusters = connect_within_groups(candidates, parities, parity_filter, known)

    ranks = materialize_lookup(keys.groupBy("node").agg(F.min("rank").alias("rank")))
    members = crowds.selectExpr("node AS group", "node", "load", "component").join(
        ranks, "node"
    )
    return relabel(members, "group", clusters)


def _shingles_column(shingle_words: int) -> Column:
    return map_slices(
        lambda: partial(_shingle_sets, shingle_words=shingle_words),
        F.col("payload"),
        "array<long>",
    ).alias("shingles")


def _shingle_sets(texts: pa.Array, shingle_words: int) -> pa.Array:
    sets = [
        shingle_set(text, shingle_words).view(np.int64)
        for text in to_object_array(texts)
    ]
    return pa.array(sets, pa.list_(pa.int64()))


def _keys(
    texts: pa.Array, shingle_words: int, similarity: float, rarity: np.ndarray
) -> pa.Array:
    sets = (shingle_set(text, shingle_words) for text in to_object_array(texts))
    keys = [
        set_filters.blocking_keys(shingles, similarity, rarity) for shingles in sets
    ]
    return pa.array(keys, pa.list_(pa.int64()))


def _compute_sketches(texts: pa.Array, shingle_words: int, chunks: int) -> pa.Array:
    """Compute each text's shingle count, MinHash signature and parity bitmap.

    The factors are odd so that multiplying by them permutes the 32-bit hash space.
    """
    seeds = range(chunks * _CHUNK_SYMBOLS)
    factors = np.array(
        [xxh3_64_intdigest(b"", seed) >> 32 | 1 for seed in seeds], np.uint32
    )
    sizes = np.zeros(len(texts), np.int64)
    min_hashes = np.full((len(texts), len(factors)), np.iinfo(np.uint32).max, np.uint32)
    bitmaps = []
    for row, text in enumerate(to_object_array(texts)):
        hashes = shingle_set(text, shingle_words)
        bitmaps.append(set_filters.parity_bitmap(hashes))
        shingles = hashes.astype(np.uint32)
        sizes[row] = len(shingles)
        for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
            permuted = factors[:, None] * shingles[start : start + _SHINGLE_BATCH_SIZE]
            np.minimum(min_hashes[row], permuted.min(axis=1), out=min_hashes[row])
    packed = (min_hashes * _MIX_32 >> 24).astype(np.uint8).view(np.int64).ravel()
    signatures = pa.ListArray.from_arrays(np.arange(len(texts) + 1) * chunks, packed)
    fields = [sizes, signatures, pa.array(bitmaps, pa.list_(pa.int64()))]
    return pa.StructArray.from_arrays(fields, ["n_shingles", "signature", "parities"])


def _make_hamming_comparer(signatures: pa.Array, distance: int):
    symbols = (
        signatures.flatten().to_numpy().view(np.uint8).reshape(len(signatures), -1)
    )

    def are_within_distance(member: int, others: np.ndarray) -> np.ndarray:
        return (symbols[others] != symbols[member]).sum(
            axis=1, dtype=np.uint16
        ) <= distance

    return are_within_distance


def _make_jaccard_comparer(texts: pa.Array, shingle_words: int, similarity: float):
    sets = [shingle_set(text, shingle_words) for text in to_object_array(texts)]
    sizes = np.array([len(shingles) for shingles in sets])
    encoded = pa.array(np.concatenate(sets)).dictionary_encode()
    sets = np.split(encoded.indices.to_numpy(), sizes.cumsum()[:-1])
    member_mask = np.zeros(len(encoded.dictionary), bool)

    def are_similar(member: int, others: np.ndarray) -> np.ndarray:
        member_mask[sets[member]] = True
        hits = np.flatnonzero(
            member_mask.take(np.concatenate([sets[other] for other in others]))
        )
        member_mask[sets[member]] = False
        overlap = np.diff(hits.searchsorted(lengths_to_offsets(sizes[others])))
        return (
            overlap / np.maximum(sizes[member] + sizes[others] - overlap, 1)
            >= similarity
        )

    return are_similar
