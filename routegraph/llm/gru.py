"""A NumPy gated recurrent unit (GRU) with a class-factored softmax, for use inside Spark tasks.

See K. Cho et al., "Learning Phrase Representations using RNN Encoder-Decoder", 2014, and J. Goodman,
"Classes for Fast Maximum Entropy Training", 2001.

Classes may be nested (hierarchical softmax). A symbol's probability is then the product of one softmax per level,
each over the children of the class selected at the level above.

A document is a sequence of symbols terminated by ``END``. ``END`` is also the input before a document's
first symbol, and resets the hidden state. Symbol arrays have shape ``(time steps, batch size)``.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cached_property
from math import log, prod

import numpy as np

from routegraph.llm.ragged import bounds_of, parent_indices, concat_ranges

END = 0
# Truncation length for backpropagation through time; the hidden state still carries over between windows.
WINDOW_STEPS = 16
# Symbols per window across the whole batch. Scoring stores no activations for backpropagation, so it can fit more.
_WINDOW_SYMBOLS = 1 << 15
_SCORED_SYMBOLS = 1 << 16
# Short streams use a smaller batch size so that they still produce this many updates.
_MIN_UPDATES = 64
# Bound on the hidden state's contribution to a logit. Keeps exponentials finite without a max-subtraction pass.
_MAX_SWAY, _UPDATES_PER_CLIP = 40.0, 4
# RMSProp epsilon. Smaller gradients give proportional steps, so a rare symbol's few occurrences weigh as much as
# its absences.
_DAMPING = 0.3
# Parameter updates and softmax exponentials are computed in blocks that fit the CPU cache.
_CACHED_VALUES = 1 << 15
_CACHED_ODDS = 1 << 17
_MIN_SPAN_ROWS = 32
# IEEE 754 single-precision layout.
_MANTISSA, _EXPONENT_BIAS = 2.0**23, 127


def _scale_output_weights(weights: np.ndarray) -> np.ndarray:
    """Scale the output weights so that their products with the features can be passed to ``_fast_exp``.

    For float32, the products are the bit patterns of the exponentials. Scaling the weights avoids scaling every logit.
    """
    if weights.dtype != np.float32:
        return weights
    scaled = weights * (_MANTISSA / log(2))
    scaled[:, -1] += _MANTISSA * _EXPONENT_BIAS
    return scaled


def _fast_exp(exponents: np.ndarray) -> np.ndarray:
    """Exponentiate logits. Pre-scaled float32 inputs are cast to bit patterns, interpolating between powers of two.

    This is several times faster (N. N. Schraudolph, "A Fast, Compact Approximation of the Exponential
    Function", 1999). The results are normalized by their own sum, so probabilities still add up to 1.
    """
    return (
        exponents.astype(np.int32).view(np.float32)
        if exponents.dtype == np.float32
        else np.exp(exponents)
    )


def _split_into_cache_blocks(
    row_bounds: np.ndarray, child_bounds: np.ndarray
) -> np.ndarray:
    """Split each class's rows into cache-sized blocks of ``(row_start, row_end, child_start, child_end)``."""
    max_rows = np.maximum(_CACHED_ODDS // np.diff(child_bounds), _MIN_SPAN_ROWS)
    n_blocks = -(-np.diff(row_bounds) // max_rows)
    classes = parent_indices(bounds_of(n_blocks))
    starts = row_bounds[classes] + concat_ranges(0, n_blocks) * max_rows[classes]
    return np.column_stack(
        [
            starts,
            np.append(starts[1:], row_bounds[-1]),
            child_bounds[classes],
            child_bounds[classes + 1],
        ]
    )


class Gru:
    """A GRU language model whose symbol IDs are contiguous within each class. All weights are views of ``values``.

    ``fan_outs`` gives the number of children of each class, level by level from the root down.
    """

    def __init__(
        self,
        hidden_size: int,
        fan_outs: Sequence[Sequence[int]],
        values: np.ndarray | None = None,
    ) -> None:
        self.sizes = (hidden_size, fan_outs)
        self._children = list(map(bounds_of, fan_outs))
        # Leading axes of size 3 index the update gate, reset gate and candidate. The last output column is the bias.
        shapes = [
            (sum(fan_outs[-1]), hidden_size),
            (3, hidden_size, hidden_size),
            (3, hidden_size, hidden_size),
            (3, hidden_size, 1),
        ]
        shapes += [(sum(level), hidden_size + 1) for level in fan_outs]
        bounds = bounds_of([prod(shape) for shape in shapes])
        self.values = np.zeros(bounds[-1], np.float32) if values is None else values
        params = (
            param.reshape(shape)
            for param, shape in zip(np.split(self.values, bounds[1:-1]), shapes)
        )
        (
            self.embeddings,
            self.from_input,
            self.from_state,
            self.biases,
            *self.outputs,
        ) = params

    def __reduce__(self) -> tuple:
        return Gru, (*self.sizes, self.values)

    @cached_property
    def _parents(self) -> list[np.ndarray]:
        """The parent class of each child, per level."""
        return [parent_indices(bounds).astype(np.uint16) for bounds in self._children]

    @classmethod
    def untrained(
        cls,
        hidden_size: int,
        fan_outs: Sequence[Sequence[int]],
        counts: np.ndarray,
        symbol_features: np.ndarray,
    ) -> Gru:
        """Initialize output biases from unigram ``counts``; similar ``symbol_features`` give similar embeddings."""
        network = cls(hidden_size, fan_outs)
        rng = np.random.default_rng(0)
        network.embeddings[:] = symbol_features @ rng.normal(
            0, 0.5, (symbol_features.shape[1], hidden_size)
        )
        network.embeddings += rng.normal(0, 0.2, network.embeddings.shape)
        network.from_input[:] = rng.normal(
            0, 1 / np.sqrt(hidden_size), network.from_input.shape
        )
        network.from_state[:] = rng.normal(
            0, 0.5 / np.sqrt(hidden_size), network.from_state.shape
        )
        # Spread the update gate biases so that units start with a mix of short and long memory.
        network.biases[0, :, 0] = np.linspace(-1, 1.5, hidden_size)
        for weights, parents in zip(network.outputs[::-1], network._parents[::-1]):
            child_counts = counts
            counts = np.bincount(parents, counts)
            weights[:, -1] = np.log(child_counts / counts[parents])
        return network

    def _unroll(
        self, inputs: np.ndarray, state: np.ndarray
    ) -> Iterator[tuple[np.ndarray, tuple]]:
        """Run the forward pass, yielding each step's hidden state and the activations needed for backpropagation.

        Within a step the batch is the last axis, so every operation works on long rows.
        """
        state, hidden_size = state.T, self.sizes[0]
        input_weights = self.from_input.reshape(-1, hidden_size)
        recurrent_weights = self.from_state.reshape(-1, hidden_size)
        for symbols in inputs:
            (doc_start_idx,) = (symbols == END).nonzero()
            if len(doc_start_idx):
                state = state.copy()
                state[:, doc_start_idx] = 0
            embedded = self.embeddings.take(symbols, axis=0)
            preacts = (input_weights @ embedded.T).reshape(3, hidden_size, -1)
            recurrent = (recurrent_weights @ state).reshape(3, hidden_size, -1)
            preacts += self.biases
            gates, candidate = preacts[:2], preacts[2]
            gates += recurrent[:2]
            np.tanh(gates, out=gates)
            gates += 1
            gates *= 0.5
            gated_recurrent = gates[1] * recurrent[2]
            candidate += gated_recurrent
            gated_delta = state - np.tanh(candidate, out=candidate)
            gated_delta *= gates[0]
            prev_state, state = state, candidate + gated_delta
            yield state.T, (
                embedded,
                prev_state,
                doc_start_idx,
                gates,
                gated_recurrent,
                candidate,
                gated_delta,
            )

    def _choose(
        self, level: int, features: np.ndarray, labels: np.ndarray, gradient: Gru | None
    ) -> tuple[np.ndarray, np.ndarray | int]:
        """Return each label's softmax probability within its class, and the feature gradient if ``gradient`` is given.

        Rows of the same class must be contiguous.
        """
        classes = self._parents[level].take(labels)
        child_bounds = self._children[level]
        weights = self.outputs[level]
        blocks = _split_into_cache_blocks(
            np.searchsorted(classes, np.arange(len(child_bounds), dtype=np.uint16)),
            child_bounds,
        )
        n_rows = blocks[:, 1] - blocks[:, 0]
        flat_idx = labels * n_rows.repeat(n_rows) + concat_ranges(
            -blocks[:, 2] * n_rows, n_rows
        )
        (numerators, normalizers), grad_features = np.empty(
            (2, len(labels)), features.dtype
        ), np.empty_like(features)
        ones = np.ones(len(weights), features.dtype)
        scaled_weights = _scale_output_weights(weights)
        for start, end, child_start, child_end in blocks.tolist():
            block_features = features[start:end]
            label_idx = flat_idx[start:end]
            exp_logits = _fast_exp(
                scaled_weights[child_start:child_end].dot(block_features.T)
            )
            numerators[start:end] = numerator = exp_logits.take(label_idx)
            normalizer = ones[child_start:child_end].dot(
                exp_logits, normalizers[start:end]
            )
            if gradient is not None:
                exp_logits.put(label_idx, numerator - normalizer)
                exp_logits *= np.reciprocal(normalizer)
                gradient.outputs[level][child_start:child_end] += exp_logits.dot(
                    block_features
                )
                exp_logits.T.dot(
                    weights[child_start:child_end], grad_features[start:end]
                )
        return numerators / normalizers, 0 if gradient is None else grad_features

    def _predict(
        self, states: np.ndarray, targets: np.ndarray, gradient: Gru | None = None
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return each target's log probability. Given ``gradient``, update it and also return the state gradient."""
        sort_idx = np.argsort(self._parents[-1].take(targets.ravel()), kind="stable")
        labels = targets.ravel()[sort_idx]
        inverse_idx = np.empty_like(sort_idx)
        inverse_idx[sort_idx] = np.arange(len(sort_idx))
        features = np.ones((len(sort_idx), self.sizes[0] + 1), states.dtype)
        features[:, :-1] = states.reshape(len(sort_idx), -1).take(sort_idx, axis=0)

        log_probability = grad_features = 0
        for level in reversed(range(len(self.outputs))):
            probability, level_grad = self._choose(level, features, labels, gradient)
            log_probability += np.log(probability)
            grad_features += level_grad
            labels = self._parents[level].take(labels)
        grad_states = (
            None
            if gradient is None
            else grad_features[:, :-1].take(inverse_idx, axis=0).reshape(states.shape)
        )
        return log_probability[inverse_idx].reshape(targets.shape), grad_states

    def backpropagate(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[float, Gru, np.ndarray]:
        """Return the negative log likelihood, its gradient and the final hidden state for one window."""
        hidden_size = self.sizes[0]
        gradient = Gru(*self.sizes, np.zeros_like(self.values))
        states, activations = zip(*self._unroll(inputs, state))
        log_probability, grad_states = self._predict(
            np.stack(states), targets, gradient
        )
        grad_preacts = np.empty((3, hidden_size, len(state)), state.dtype)
        grad_carry = 0
        grad_preacts_2d = grad_preacts.reshape(3 * hidden_size, -1)
        ones = np.ones((len(state), 1), state.dtype)
        for step in reversed(range(len(inputs))):
            (
                embedded,
                prev_state,
                doc_start_idx,
                gates,
                gated_recurrent,
                candidate,
                gated_delta,
            ) = activations[step]
            grad_state = np.add(grad_states[step].T, grad_carry, order="C")
            one_minus_gates = 1 - gates
            grad_candidate = (
                grad_state * one_minus_gates[0] * (1 - candidate * candidate)
            )
            np.multiply(grad_state, gated_delta, out=grad_preacts[0])
            np.multiply(grad_candidate, gated_recurrent, out=grad_preacts[1])
            np.multiply(grad_candidate, gates[1], out=grad_preacts[2])
            grad_preacts[:2] *= 2 * one_minus_gates
            gradient.from_state += (grad_preacts_2d @ prev_state.T).reshape(
                3, hidden_size, -1
            )
            grad_carry = (
                self.from_state.reshape(-1, hidden_size).T @ grad_preacts_2d
                + grad_state * gates[0]
            )
            grad_carry[:, doc_start_idx] = 0

            grad_preacts[2] = grad_candidate
            gradient.from_input += (grad_preacts_2d @ embedded).reshape(
                3, hidden_size, -1
            )
            gradient.biases += grad_preacts @ ones
            flat_idx = np.add.outer(
                np.arange(hidden_size), inputs[step] * np.intp(hidden_size)
            )
            grad_embedded = self.from_input.reshape(-1, hidden_size).T @ grad_preacts_2d
            np.add.at(
                gradient.embeddings.reshape(-1), flat_idx.ravel(), grad_embedded.ravel()
            )
        return -log_probability.sum(), gradient, states[-1]

    def log_likelihoods(self, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return each document's natural log probability, scoring it as one sequence with its own hidden state."""
        sort_idx = np.argsort(-np.diff(bounds), kind="stable")
        cursors = bounds[sort_idx]
        ends = bounds[sort_idx + 1]
        inputs = np.roll(symbols, 1)
        totals = np.zeros(len(sort_idx))
        state = np.zeros((len(sort_idx), self.sizes[0]), self.values.dtype)
        while batch_size := np.count_nonzero(cursors < ends):
            cursors = cursors[:batch_size]
            ends = ends[:batch_size]
            n_steps = min(
                max(1, _SCORED_SYMBOLS // batch_size),
                32 * WINDOW_STEPS,
                ends[0] - cursors[0],
            )
            positions = np.add.outer(np.arange(n_steps), cursors)
            steps = self._unroll(
                inputs.take(positions, mode="clip"), state[:batch_size]
            )
            states = np.stack([step_state for step_state, _ in steps])
            log_probability, _ = self._predict(
                states, symbols.take(positions, mode="clip")
            )
            totals[sort_idx[:batch_size]] += (log_probability * (positions < ends)).sum(
                axis=0, dtype=np.float64
            )
            cursors, state = cursors + n_steps, states[-1]
        return totals


class GruTrainer:
    """Trains a copy of a network using truncated backpropagation through time and RMSProp."""

    def __init__(self, network: Gru, learning_rate: float) -> None:
        self.network = Gru(*network.sizes, network.values.copy())
        self.n_symbols = 0
        self._rate = learning_rate
        self._n_updates = 0
        self._squares = np.zeros_like(network.values)

    def learn(self, symbols: np.ndarray) -> None:
        """Train for one pass over a stream of documents, split into a batch of equal-length sequences."""
        max_batch_size = _WINDOW_SYMBOLS // WINDOW_STEPS
        batch_size = min(
            max(len(symbols) // (WINDOW_STEPS * _MIN_UPDATES), 1), max_batch_size
        )
        shape = batch_size, -(-len(symbols) // batch_size)
        inputs, targets = (
            np.resize(stream, shape).T.copy()
            for stream in (np.roll(symbols, 1), symbols)
        )
        state = np.zeros((batch_size, self.network.sizes[0]), np.float32)
        for start in range(0, len(inputs), WINDOW_STEPS):
            window = slice(start, start + WINDOW_STEPS)
            _, gradient, state = self.network.backpropagate(
                inputs[window], targets[window], state
            )
            self._update(gradient.values)
        self.n_symbols += len(symbols)

    def _update(self, gradient: np.ndarray) -> None:
        self._n_updates += 1
        for start in range(0, len(gradient), _CACHED_VALUES):
            block = slice(start, start + _CACHED_VALUES)
            mean_squares = self._squares[block]
            scratch = np.square(gradient[block])
            scratch -= mean_squares
            scratch *= max(0.01, 1 / self._n_updates)
            mean_squares += scratch
            np.sqrt(mean_squares, out=scratch)
            scratch += _DAMPING
            self.network.values[block] -= np.divide(
                self._rate * gradient[block], scratch, out=scratch
            )
        # States lie in [-1, 1], so clipping the weights bounds the logits. Steps are small, so clip only periodically.
        limit = _MAX_SWAY / self.network.sizes[0]
        for weights in (
            self.network.outputs if self._n_updates % _UPDATES_PER_CLIP == 0 else ()
        ):
            np.clip(weights[:, :-1], -limit, limit, out=weights[:, :-1])
