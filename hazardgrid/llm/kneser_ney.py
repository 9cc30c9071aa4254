"""Interpolated Kneser-Ney character n-gram models (Chen and Goodman, 1999).

A model is stored as four flat arrays, looked up by n-gram hash. N-grams are passed as a matrix of
code points with one row per position and one column per n-gram.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from hazardgrid.llm.batches import SLICE_SIZE, to_code_points, lengths_to_offsets

CODE_POINTS = 0x110000

_SEPARATOR = ord(" ")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Standard discount, used when the counts are too sparse to estimate one.
_DEFAULT_DISCOUNT = 0.75


@dataclass(frozen=True, eq=False)
class CharacterModel:
    """A Kneser-Ney character language model.

    ``shares`` holds the discounted probabilities of ``grams``, and ``spare`` holds the backoff
    weights of ``contexts``.
    """

    grams: np.ndarray
    shares: np.ndarray
    contexts: np.ndarray
    spare: np.ndarray

    def probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the probability of each n-gram's last character given its context (never 0)."""
        probs = np.full(ngrams.shape[1], 1 / CODE_POINTS)
        for start in reversed(range(len(ngrams))):
            discounted_probs = _look_up(
                self.grams, self.shares, hash_ngrams(ngrams[start:]), 0.0
            )
            backoff_weights = _look_up(
                self.contexts, self.spare, hash_ngrams(ngrams[start:-1]), 1.0
            )
            probs = discounted_probs + backoff_weights * probs
        return probs


def fit_character_model(ngrams: np.ndarray, counts: np.ndarray) -> CharacterModel:
    """Fit a model from the counts of distinct highest-order n-grams.

    Lower-order n-grams use continuation counts: the number of distinct preceding characters.
    """
    prob_tables, backoff_tables = [], []
    while len(ngrams):
        singletons = (counts == 1).sum()
        doubletons = (counts == 2).sum()
        discount = (
            singletons / (singletons + 2 * doubletons)
            if singletons and doubletons
            else _DEFAULT_DISCOUNT
        )
        contexts, context_indices = np.unique(
            hash_ngrams(ngrams[:-1]), return_inverse=True
        )
        context_totals = np.bincount(context_indices, counts)
        prob_tables.append(
            (hash_ngrams(ngrams), (counts - discount) / context_totals[context_indices])
        )
        backoff_tables.append(
            (contexts, discount * np.bincount(context_indices) / context_totals)
        )
        _, first_indices, counts = np.unique(
            hash_ngrams(ngrams[1:]), return_index=True, return_counts=True
        )
        ngrams = ngrams[1:, first_indices]
    return CharacterModel(*_sort_by_hash(prob_tables), *_sort_by_hash(backoff_tables))


def hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each n-gram. N-grams may have any length, including 0."""
    hashes = np.full(ngrams.shape[1], _HASH_MULTIPLIER)
    for code_points in ngrams:
        hashes ^= code_points
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> 32
    return hashes


def iter_char_ngrams(texts: pa.Array, order: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the n-grams ending at each character of ``texts``, in size-bounded blocks.

    Texts are lowercased and left-padded with separators, and each run of non-letters collapses to
    one separator. A text without letters has no n-grams. Each block yields its distinct n-grams,
    plus the n-gram index and text index of every occurrence.
    """
    code_points, offsets = to_code_points(pc.utf8_lower(texts))
    letter_lookup = np.char.isalpha(
        np.arange(code_points.max(initial=0) + 1, dtype=np.uint32).view("U1")
    )
    is_letter = letter_lookup[code_points]
    follows_letter = np.concatenate([[False], is_letter])
    follows_letter[offsets] = False
    keep_mask = is_letter | follows_letter[:-1]
    dropped_indices = np.flatnonzero(~keep_mask)
    lengths = np.diff(offsets - dropped_indices.searchsorted(offsets))
    starts = lengths_to_offsets(lengths)
    pad_width = order - 1
    if starts[-1] == 0:
        return
    padded = np.insert(
        np.where(is_letter, code_points, _SEPARATOR)[keep_mask],
        starts[:-1].repeat(pad_width),
        _SEPARATOR,
    )
    windows = sliding_window_view(padded, order).T
    for block_start in range(0, starts[-1], 2 * SLICE_SIZE):
        lengths_in_block = np.diff(
            starts.clip(block_start, block_start + 2 * SLICE_SIZE)
        )
        text_indices = np.arange(len(texts)).repeat(lengths_in_block)
        positions = (
            block_start + np.arange(len(text_indices)) + pad_width * text_indices
        )
        keys = hash_ngrams(windows[:, positions[0] : positions[-1] + 1])[
            positions - positions[0]
        ]
        encoded = pa.array(keys).dictionary_encode()
        ngram_indices = encoded.indices.to_numpy()
        ngram_positions = np.empty(len(encoded.dictionary), np.int64)
        ngram_positions[ngram_indices] = positions
        yield windows[:, ngram_positions], ngram_indices, text_indices


def _sort_by_hash(
    parts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    keys, values = map(np.concatenate, zip(*parts))
    sort_indices = keys.argsort()
    return keys[sort_indices], values[sort_indices].astype(np.float32)


def _look_up(
    keys: np.ndarray, values: np.ndarray, queries: np.ndarray, default: float
) -> np.ndarray:
    """Look up hashes in sorted ``keys``, deduplicating first because short n-grams repeat often."""
    encoded = pa.array(queries).dictionary_encode()
    queries = encoded.dictionary.to_numpy()
    positions = keys.searchsorted(queries).clip(max=len(keys) - 1)
    return np.where(keys[positions] == queries, values[positions], default)[
        encoded.indices.to_numpy()
    ]
