"""Viterbi decoding over overlapping windows, for tagging texts of any length.

The network scores each window using a margin of context on both sides. Windows are then decoded in
parallel. Any window whose initial state differs from its neighbor's final state is decoded again,
until all boundary states converge. The result is the exact Viterbi path through the whole text
(Maleki, Musuvathi and Mytkowicz, 2014), so spans are never split at window boundaries. Most windows
skip decoding, because a bound on their scores proves that they contain no span.
"""

from collections.abc import Callable

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from hazardgrid.llm.batches import lengths_to_offsets
from hazardgrid.llm.tagger import PADDING, Network, tag_scores

WINDOW = 320
MARGIN = 24

# Windows per batch, chosen so that the network's state fits in the CPU cache.
_WINDOWS_AT_ONCE = 900

# Scores are quantized to integers, with the low bits reserved for the backpointer tag.
_RESOLUTION = 256
MAX_TAGS = 16


def predict_spans(
    network: Network, symbols: np.ndarray, offsets: np.ndarray
) -> list[list[tuple[int, int, int]]]:
    """Return the ``(tag, start, end)`` spans of each text delimited by ``offsets``."""
    lengths = np.diff(offsets)
    # Each text ends with at least one padding symbol, matching the training data.
    window_counts = np.where(lengths > 0, lengths // WINDOW + 1, 0)
    spans = [[] for _ in lengths]
    if not window_counts.any():
        return spans
    text_indices = np.arange(len(lengths)).repeat(window_counts)
    starts = (
        np.arange(len(text_indices)) - lengths_to_offsets(window_counts)[text_indices]
    ) * WINDOW
    padded = np.pad(symbols, (MARGIN, WINDOW + MARGIN))
    windows = sliding_window_view(padded, WINDOW + 2 * MARGIN)
    positions = np.arange(-MARGIN, WINDOW + MARGIN)
    remaining = lengths[text_indices] - starts

    def score_windows(batch: slice) -> np.ndarray:
        inputs = windows[offsets[text_indices[batch]] + starts[batch]]
        inputs[
            (positions < -starts[batch, None]) | (positions >= remaining[batch, None])
        ] = PADDING
        return tag_scores(network, np.ascontiguousarray(inputs.T), MARGIN)

    tags = decode_best_paths(score_windows, network.transitions, starts > 0)
    window_offsets = lengths_to_offsets(window_counts)
    for text_idx in np.unique(text_indices[tags.any(axis=1)]):
        path = tags[window_offsets[text_idx] : window_offsets[text_idx + 1]].ravel()[
            : lengths[text_idx]
        ]
        boundaries = np.flatnonzero(np.diff(path, prepend=0, append=0)).tolist()
        segments = zip(path[boundaries[:-1]].tolist(), boundaries, boundaries[1:])
        spans[text_idx] = [segment for segment in segments if segment[0]]
    return spans


def decode_best_paths(
    score_windows: Callable[[slice], np.ndarray],
    transitions: np.ndarray,
    continues: np.ndarray,
) -> np.ndarray:
    """Return the Viterbi tags, indexed by ``[window, position]``.

    ``continues`` flags windows that belong to the same text as the previous window. Scores are
    computed in batches of windows, and only a one-byte backpointer per tag score is retained.
    """
    moves = (
        _whole(transitions) + np.arange(len(transitions), dtype=np.int32)[:, None]
    )[..., None]
    batch_results = []
    prev_state = np.zeros(len(transitions), np.int32)
    for batch_start in range(0, len(continues), _WINDOWS_AT_ONCE):
        scores = score_windows(slice(batch_start, batch_start + _WINDOWS_AT_ONCE))
        candidates = _doubtful_windows(scores, transitions)
        has_prev = continues[batch_start + candidates] & (
            np.diff(candidates, prepend=-1) == 1
        )
        scores = scores.take(candidates, axis=2)
        scores = _whole(scores)
        backpointers, final_scores = _forward(scores, moves, has_prev, prev_state)
        batch_results.append(
            (batch_start + candidates, has_prev, backpointers, final_scores)
        )
        prev_state = final_scores[:, -1]
        del scores
    decoded_windows, has_prev, backpointers, final_scores = (
        np.concatenate(arrays, axis=-1) for arrays in zip(*batch_results)
    )
    tags = np.zeros((len(continues), len(backpointers)), np.uint8)

    def backtrack(reverse_indices: np.ndarray, end_tags: np.ndarray) -> np.ndarray:
        indices = len(decoded_windows) - 1 - reverse_indices
        tag = end_tags[0]
        path = np.empty((len(backpointers), len(indices)), np.uint8)
        for position in reversed(range(len(backpointers))):
            path[position] = tag
            tag = backpointers[position, tag, indices]
        tags[decoded_windows[indices]] = path.T
        return tag[None]

    has_next = np.append(has_prev[1:], False)
    _reconcile_window_states(
        backtrack, final_scores.argmax(axis=0)[None, ::-1].copy(), has_next[::-1]
    )
    return tags


def _doubtful_windows(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return the indices of windows that may contain a span, always including the first and last.

    A window is low-scoring if, even with the best tag at every position, a span covering all of it
    loses more than breaking that span could cost, and no segment gains either half the cost of
    opening and closing a span or the cost of opening one. A span overlapping the middle of three
    consecutive low-scoring windows would lie within two of them, and so score worse than no span.
    """
    moves = _whole(transitions)
    outside_score = moves[0, 0]
    inside_score = moves[1:, 1:].max()
    open_cost = inside_score - moves[0, 1:].max()
    close_cost = outside_score - moves[1:, 0].max()
    gains = (
        _whole(scores[:, 1:].max(axis=1))
        - _whole(scores[:, 0])
        + (inside_score - outside_score)
    )
    segment_gain, max_gain = np.zeros((2, gains.shape[1]), gains.dtype)
    for gain in gains:
        segment_gain = np.maximum(segment_gain + gain, gain)
        max_gain = np.maximum(max_gain, segment_gain)
    breaks_span = gains.sum(axis=0) < -3 * np.ptp(moves)
    is_low_scoring = np.pad(
        breaks_span & (2 * max_gain < open_cost + close_cost) & (max_gain < open_cost),
        1,
    )
    return np.flatnonzero(
        ~(is_low_scoring[:-2] & is_low_scoring[1:-1] & is_low_scoring[2:])
    )


def _forward(
    scores: np.ndarray, moves: np.ndarray, continues: np.ndarray, before: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run the Viterbi forward pass and return the backpointers and each window's final scores.

    A text starts outside any span. Paths converge quickly regardless of their initial state, so the
    last few positions of a window almost always predict the initial state of the next one.
    """
    backpointers = np.empty(scores.shape, np.uint8)
    final_scores = np.empty(scores.shape[1:], np.int32)
    outside_state = np.zeros_like(final_scores)
    outside_state[1:] = -(2**28)
    _, estimated_states = _viterbi(scores[-MARGIN:], moves, outside_state)
    initial_states = np.where(
        continues, np.column_stack([before, estimated_states[:, :-1]]), outside_state
    )

    def run_forward_pass(indices: np.ndarray, state: np.ndarray) -> np.ndarray:
        indices = slice(None) if len(indices) == len(continues) else indices
        backpointers[:, :, indices], final_scores[:, indices] = _viterbi(
            scores[:, :, indices], moves, state
        )
        return final_scores[:, indices]

    _reconcile_window_states(run_forward_pass, initial_states, continues)
    return backpointers, final_scores


def _viterbi(
    scores: np.ndarray, moves: np.ndarray, state: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    backpointers = np.empty(scores.shape, np.uint8)
    for position, score in enumerate(scores):
        state = (state[:, None] + moves).max(axis=0)
        backpointers[position] = state
        state &= -MAX_TAGS
        state += score
    return backpointers & (MAX_TAGS - 1), state - state.max(axis=0)


def _reconcile_window_states(
    run_pass: Callable[[np.ndarray, np.ndarray], np.ndarray],
    initial_states: np.ndarray,
    continues: np.ndarray,
) -> None:
    """Rerun windows until each continuation's initial state matches its predecessor's final state."""
    pending = np.arange(len(continues))
    has_next = np.append(continues[1:], False)
    while len(pending):
        final_states = run_pass(pending, initial_states.take(pending, axis=1))[
            :, has_next[pending]
        ]
        successors = pending[has_next[pending]] + 1
        pending = successors[
            (initial_states[:, successors] != final_states).any(axis=0)
        ]
        initial_states[:, successors] = final_states


def _whole(scores: np.ndarray) -> np.ndarray:
    quantized = np.multiply(
        scores, _RESOLUTION, out=np.empty(scores.shape, np.int32), casting="unsafe"
    )
    quantized *= MAX_TAGS
    return quantized
