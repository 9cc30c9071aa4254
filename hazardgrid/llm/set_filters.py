"""Candidate filters for similarity joins on shingle sets, with no false negatives.

Similar sets differ in at most k shingles. If the shingles are hash-partitioned into more than k
blocks, the pigeonhole principle guarantees that similar sets have an identical block (Arasu, Ganti
and Kaushik, 2006). With blocks sorted rarest first, at most k precede the first identical one. The
later blocks, which unrelated texts are most likely to share, therefore need no blocking key.

A parity bitmap has one bit per hash bucket, set if the bucket has an odd number of shingles. The
Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric difference
(Sandes, Teodoro and Melo, 2020).
"""

from functools import cache
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazardgrid.llm.batches import lengths_to_offsets

# Relative tolerance on the bounds, so rounding cannot prune a pair exactly at the threshold.
_EPSILON = 1e-9

_RARITY_SLOTS = 1 << 22
_MAX_COMMON_SHINGLES = 100_000
_MIN_BITMAP_WORDS = 8


def count_common_shingles(shingle_sets: DataFrame) -> pa.Table:
    """Return the ``slot`` and ``count`` of the most frequent hash slots in ``shingles`` arrays."""
    slots = shingle_sets.select(F.explode("shingles")).selectExpr(
        f"col & {_RARITY_SLOTS - 1} AS slot"
    )
    slot_counts = slots.groupBy("slot").count().filter("count > 1")
    return (
        slot_counts.orderBy(F.desc("count"), "slot")
        .limit(_MAX_COMMON_SHINGLES)
        .toArrow()
    )


def build_rarity_table(common_shingles: pa.Table) -> np.ndarray:
    """Build a positive weight per slot, higher for rarer shingles. Weights never affect recall."""
    counts = common_shingles["count"].to_numpy()
    count_bound = 2 * counts.max(initial=1)
    rarity = np.full(_RARITY_SLOTS, int(4 * np.log2(2 * count_bound)), np.uint8)
    rarity[common_shingles["slot"].to_numpy()] = 4 * np.log2(count_bound / counts)
    return rarity


def blocking_keys(
    shingles: np.ndarray, similarity: float, rarity: np.ndarray
) -> np.ndarray:
    """Return blocking keys for a sorted set of hashes. Similar sets share at least one key.

    The number of blocks depends on the next power of two above the size of the smaller set in a
    pair, so keys are generated for every power that this set or a smaller similar set can have.
    """
    size = len(shingles)
    threshold = similarity * (1 - _EPSILON)
    if size == 0:
        return shingles.view(np.int64)
    weights = rarity.take(shingles.view(np.int64) & (_RARITY_SLOTS - 1))
    keys = []
    for power in range(ceil(threshold * size).bit_length(), size.bit_length() + 1):
        max_distance = int((1 / threshold - 1) * min(size, 2**power - 1))
        blocks = (shingles >> 32) * min(
            ceil(1.5 * (1 / threshold - 1) * 2**power), 2**32
        ) >> 32
        starts = np.flatnonzero(np.concatenate([[True], blocks[1:] != blocks[:-1]]))
        rarity_order = np.argsort(
            -np.add.reduceat(weights, starts, dtype=np.int64), kind="stable"
        )
        keys.append(
            np.add.reduceat(shingles, starts)[rarity_order[: max_distance + 1]] + power
        )
        if len(starts) <= max_distance:
            # A single sentinel key represents all empty blocks.
            keys.append(np.array([power], np.uint64))
    return np.concatenate(keys).view(np.int64)


def parity_bitmap(shingles: np.ndarray) -> np.ndarray:
    """Return the size of a set of hashes, followed by its parity bits packed into longs."""
    n_bits = 64 * _bitmap_word_count(len(shingles))
    counts = np.bincount(shingles.view(np.int64) & (n_bits - 1), minlength=n_bits)
    parities = np.packbits(counts.astype(np.uint8) & 1).view(np.int64)
    return np.concatenate([[len(shingles)], parities])


def parity_test(maps: pa.Array, similarity: float):
    """Build a filter comparing one ``parity_bitmap`` with candidates. Similar sets always pass."""
    threshold = similarity * (1 - _EPSILON)
    values = maps.flatten().to_numpy()
    offsets = lengths_to_offsets(maps.value_lengths().to_numpy())
    sizes = values[offsets[:-1]]
    widths = np.diff(offsets) - 1

    @cache
    def fold_bitmaps(n_words: int) -> tuple[np.ndarray, np.ndarray]:
        """XOR-fold bitmaps of at least ``n_words`` to that width; also return their row indices."""
        rows = [
            np.bitwise_xor.reduce(
                values[offsets[i] + 1 : offsets[i + 1]].reshape(-1, n_words)
            )
            for i in np.flatnonzero(widths >= n_words)
        ]
        return np.array(rows).view(np.uint64), np.cumsum(widths >= n_words) - 1

    def may_be_similar(index: int, candidates: np.ndarray) -> np.ndarray:
        size = sizes[index]
        max_distance = (size + sizes[candidates]) * ((1 - threshold) / (1 + threshold))
        n_words = _bitmap_word_count(int(threshold * size))
        mask = (abs(sizes[candidates] - size) <= max_distance) & (
            widths[candidates] >= n_words
        )
        parities, rows = fold_bitmaps(n_words)
        differing_bits = _popcount(
            parities[rows[candidates[mask]]] ^ parities[rows[index]]
        )
        mask[mask] = differing_bits.sum(axis=1) <= max_distance[mask]
        return mask

    return may_be_similar


def _bitmap_word_count(size: int) -> int:
    """Return a power-of-two number of 64-bit words that provides at least two bits per shingle."""
    return max(_MIN_BITMAP_WORDS, (2 << size.bit_length()) // 64)


def _popcount(words: np.ndarray) -> np.ndarray:
    pairs = words - (words >> 1 & 0x5555555555555555)
    nibbles = (pairs & 0x3333333333333333) + (pairs >> 2 & 0x3333333333333333)
    return (nibbles + (nibbles >> 4) & 0x0F0F0F0F0F0F0F0F) * 0x0101010101010101 >> 56
