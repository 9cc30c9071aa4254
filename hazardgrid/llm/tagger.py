"""A character-level bidirectional LSTM with a CRF output layer (Lample et al., 2016), in NumPy.

The gates are piecewise linear and the cell state is clipped. This is 10x cheaper than exponential
gates, making it feasible to run on every character of a corpus. Arrays are laid out as
``[position, feature, sequence]``, so each time step is vectorized over a batch of sequences.
"""

from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np

# A character's symbol id is its ASCII code (all digits share one id) or one of these special ids.
PADDING = ord("\n")
_OTHER_LETTER, _OTHER_SIGN = 128, 129
_VOCAB_SIZE = 130

_EMBEDDING_DIM = 7
_MAX_GRADIENT_NORM = 1.0


class Network(NamedTuple):
    """BiLSTM-CRF weights. Tag 0 marks positions outside any span.

    ``gates`` and ``outputs`` have one matrix per direction. The gate order is input, forget, output
    and candidate. Each takes the previous hidden state, the character embedding and a constant 1.
    """

    embeddings: np.ndarray
    gates: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray
    transitions: np.ndarray


def encode_symbols(code_points: np.ndarray) -> np.ndarray:
    """Map code points to the network's input symbol ids."""
    chars = np.arange(max(code_points.max(initial=0) + 1, 128), dtype=np.uint32).view(
        "U1"
    )
    lookup = np.where(np.char.isalpha(chars), _OTHER_LETTER, _OTHER_SIGN).astype(
        np.uint8
    )
    lookup[:128] = np.arange(128)
    lookup[np.char.isspace(chars) & (chars != "\n")] = ord(" ")
    lookup[np.char.isdecimal(chars)] = ord("0")
    return lookup[code_points]


def tag_scores(network: Network, symbols: np.ndarray, margin: int = 0) -> np.ndarray:
    """Compute emission scores for every tag and position in a batch of equal-length sequences.

    The first and last ``margin`` positions are used only as context and are not scored.
    """
    length = len(symbols) - 2 * margin
    scores = np.empty((length, len(network.bias), symbols.shape[1]), network.bias.dtype)
    scores[:] = network.bias[:, None]
    forward, backward = outputs = np.empty((2, *scores.shape[1:]), scores.dtype)
    states = islice(_lstm_forward(network, symbols), margin, margin + length)
    for position, (_, _, _, hidden) in enumerate(states):
        np.matmul(network.outputs, hidden, out=outputs)
        scores[position] += forward
        scores[-1 - position] += backward
    return scores


def train(
    symbols: np.ndarray,
    tags: np.ndarray,
    n_tags: int,
    *,
    hidden_size: int = 12,
    steps: int = 300,
    batch_size: int = 32,
    lr: float = 0.03,
    seed: int = 0,
) -> Network:
    """Train a network on tagged sequences with Adam and linear learning rate decay to zero."""
    rng = np.random.default_rng(seed)
    network = init_network(n_tags, hidden_size, rng)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in network] for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch_indices = rng.integers(symbols.shape[1], size=batch_size)
        _, grads = loss_and_gradient(
            network, symbols[:, batch_indices], tags[:, batch_indices]
        )
        grad_norm = np.sqrt(sum(np.square(grad).sum() for grad in grads))
        clip_scale = _MAX_GRADIENT_NORM / max(grad_norm, _MAX_GRADIENT_NORM)
        step_size = (
            lr * (1 - (step - 1) / steps) * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
        )
        for param, grad, m, v in zip(network, grads, first_moments, second_moments):
            m += 0.1 * (clip_scale * grad - m)
            v += 0.01 * (np.square(clip_scale * grad) - v)
            param -= step_size * m / (np.sqrt(v) + 1e-4)
    return network


def init_network(n_tags: int, hidden_size: int, rng: np.random.Generator) -> Network:
    """Initialize random weights. Letter embeddings start similar to generalize to rare letters."""
    embeddings = rng.normal(0, 1, (_EMBEDDING_DIM, _VOCAB_SIZE))
    is_letter = [
        chr(code).isalpha() or code == _OTHER_LETTER for code in range(_VOCAB_SIZE)
    ]
    embeddings[:, is_letter] *= 0.05
    gates = rng.normal(0, 0.1, (2, 4 * hidden_size, hidden_size + _EMBEDDING_DIM + 1))
    gates[:, :, -1] = np.repeat([0.3, 0.8, 0.7, 0.0], hidden_size)
    outputs = rng.normal(0, 0.3, (2, n_tags, hidden_size))
    weights = embeddings, gates, outputs, np.zeros(n_tags), 3.0 * (np.eye(n_tags) - 1)
    return Network(*(array.astype(np.float32) for array in weights))


def loss_and_gradient(
    network: Network, symbols: np.ndarray, tags: np.ndarray
) -> tuple[float, Network]:
    """Return the mean negative log-likelihood per sequence and its gradient for every weight."""
    states = [
        [array.copy() for array in state] for state in _lstm_forward(network, symbols)
    ]
    inputs, gates, cells, hidden_states = map(np.stack, zip(*states))
    hidden_size = hidden_states.shape[2]
    inputs[0, :, :hidden_size], inputs[1:, :, :hidden_size] = 0, hidden_states[:-1]
    outputs = network.outputs @ hidden_states
    scores = outputs[:, 0] + outputs[::-1, 1] + network.bias[:, None]
    loss, d_scores, d_transitions = _crf_loss(scores, network.transitions, tags)

    d_outputs = np.stack([d_scores, d_scores[::-1]], axis=1)
    d_hidden_states = network.outputs.transpose(0, 2, 1) @ d_outputs
    d_gates = _backprop_through_time(network, gates, cells, d_hidden_states)
    d_inputs = network.gates[:, :, hidden_size:-1].transpose(0, 2, 1) @ d_gates
    d_embeddings = (d_inputs[:, 0] + d_inputs[::-1, 1]).transpose(1, 0, 2)
    return loss, Network(
        np.stack(
            [
                np.bincount(symbols.ravel(), row.ravel(), _VOCAB_SIZE)
                for row in d_embeddings
            ]
        ),
        (d_gates @ inputs.transpose(0, 1, 3, 2)).sum(axis=0),
        (d_outputs @ hidden_states.transpose(0, 1, 3, 2)).sum(axis=0),
        d_scores.sum(axis=(0, 2)),
        d_transitions,
    )


def _lstm_forward(
    network: Network, symbols: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the inputs, gates, cell state and hidden state after each step, in reused buffers.

    The first axis is the direction: forward, then backward. The hidden state is a view into the
    input buffer, where the next step reads it. The directions are interleaved in memory so that
    each gate is a contiguous block, which is fastest for NumPy.
    """
    hidden_size = network.outputs.shape[2]
    batch_size = symbols.shape[1]
    dtype = network.gates.dtype
    inputs = np.ones((network.gates.shape[2], 2, batch_size), dtype)
    gates = np.empty((4 * hidden_size, 2, batch_size), dtype)
    cell, hidden = np.zeros((hidden_size, 2, batch_size), dtype), inputs[:hidden_size]
    hidden[:] = 0
    input_gate, forget_gate, output_gate, candidate = np.split(gates, 4)
    minus_one, zero, one = (np.full_like(cell, bound) for bound in (-1, 0, 1))
    state = tuple(array.swapaxes(0, 1) for array in (inputs, gates, cell, hidden))
    inputs_by_direction, gates_by_direction, _, _ = state
    for step_symbols in np.stack([symbols, symbols[::-1]], axis=1):
        network.embeddings.take(
            step_symbols, axis=1, out=inputs[hidden_size:-1], mode="wrap"
        )
        np.matmul(network.gates, inputs_by_direction, out=gates_by_direction)
        for gate in (input_gate, forget_gate, output_gate):
            _clip(gate, zero, one)
        _clip(candidate, minus_one, one)
        cell *= forget_gate
        cell += np.multiply(input_gate, candidate, out=hidden)
        _clip(cell, minus_one, one)
        np.multiply(output_gate, cell, out=hidden)
        yield state


def _clip(values: np.ndarray, low: np.ndarray, high: np.ndarray) -> None:
    """Clip in place. With full arrays as bounds, these two passes are faster than ``np.clip``."""
    np.maximum(values, low, out=values)
    np.minimum(values, high, out=values)


def _backprop_through_time(
    network: Network, gates: np.ndarray, cells: np.ndarray, d_hidden_states: np.ndarray
) -> np.ndarray:
    """Return the loss gradient for each step's gate pre-activations, zero where clipped."""
    input_gate, forget_gate, output_gate, candidate = np.split(gates, 4, axis=2)
    prev_cells = np.concatenate([np.zeros_like(cells[:1]), cells[:-1]])
    hidden_size = cells.shape[2]
    is_unclipped = np.abs(cells) < 1
    d_gates = np.concatenate([candidate, prev_cells, cells, input_gate], axis=2)
    d_gates *= np.abs(gates) < 1
    d_gates[:, :, : 3 * hidden_size] *= gates[:, :, : 3 * hidden_size] > 0
    recurrent_weights = np.ascontiguousarray(
        network.gates[:, :, :hidden_size].transpose(0, 2, 1)
    )
    d_hidden_next, d_cell_next = 0, 0
    for step in reversed(range(len(cells))):
        d_hidden = d_hidden_states[step] + d_hidden_next
        d_cell = (d_hidden * output_gate[step] + d_cell_next) * is_unclipped[step]
        d_gates[step] *= np.concatenate([d_cell, d_cell, d_hidden, d_cell], axis=1)
        d_hidden_next = recurrent_weights @ d_gates[step]
        d_cell_next = d_cell * forget_gate[step]
    return d_gates


def _crf_loss(
    scores: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the CRF loss and its score and transition gradients using forward-backward."""
    max_scores = scores.max(axis=1, keepdims=True)
    exp_scores = np.exp(scores - max_scores, dtype=float)
    exp_trans = np.exp(transitions, dtype=float)
    alpha = exp_scores.copy()
    beta = np.ones_like(exp_scores)
    norms = np.empty(max_scores.shape)
    for step in range(len(scores)):
        if step:
            alpha[step] *= exp_trans.T @ alpha[step - 1]
        norms[step] = alpha[step].sum(axis=0)
        alpha[step] /= norms[step]
    exp_scores /= norms
    for step in reversed(range(1, len(scores))):
        beta[step - 1] = exp_trans @ (exp_scores[step] * beta[step])

    one_hot = (tags[:, None] == np.arange(len(exp_trans))[:, None]).astype(float)
    observed = (one_hot[:-1] @ one_hot[1:].transpose(0, 2, 1)).sum(axis=0)
    expected = exp_trans * (
        alpha[:-1] @ (exp_scores * beta)[1:].transpose(0, 2, 1)
    ).sum(axis=0)
    loss = (
        (np.log(norms) + max_scores).sum()
        - (scores * one_hot).sum()
        - (transitions * observed).sum()
    )
    d_scores = (alpha * beta - one_hot).astype(scores.dtype)
    batch_size = tags.shape[1]
    return loss / batch_size, d_scores / batch_size, (expected - observed) / batch_size
