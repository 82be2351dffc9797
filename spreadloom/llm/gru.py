"""A gated recurrent unit (GRU; Cho et al., 2014) with a class-factored softmax (Goodman, 2001).

Inputs and targets are integer *symbols*. Shortlist symbols represent individual tokens, grouped
into equal-sized classes; each remaining symbol represents an entire class of rare words. Factoring
P(symbol) as P(class) * P(symbol | class) replaces one large softmax with two small ones.
``END_SYMBOL`` marks the end of a document and resets the hidden state when used as an input.
"""

from __future__ import annotations

import math
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from spreadloom.llm.arrays import lengths_to_offsets

END_SYMBOL = 0
NUM_RARE_CLASSES = 32

_MASKED_LOGIT = -1e4
_WINDOW_TOKENS = 8192
_MIN_UPDATES = 64


class GruConfig(NamedTuple):
    """Model dimensions: ``hidden`` units and a shortlist of ``side`` classes of ``side`` tokens."""

    hidden: int
    side: int

    @property
    def shortlist(self) -> int:
        return self.side**2

    @property
    def symbols(self) -> int:
        return self.shortlist + NUM_RARE_CLASSES

    def class_of(self, symbols: np.ndarray) -> np.ndarray:
        return np.maximum(symbols // self.side, symbols - (self.shortlist - self.side))

    def shapes(self) -> list[tuple[int, ...]]:
        """Return the embedding, input, recurrent and two output layer (with bias) shapes."""
        gate_shape = (3 * self.hidden, self.hidden)
        n_features = self.hidden + 1
        output_shapes = [
            (self.side + NUM_RARE_CLASSES, n_features),
            (self.side, self.side, n_features),
        ]
        return [(self.symbols, self.hidden), gate_shape, gate_shape, *output_shapes]


class Gru:
    """A GRU language model whose layers are views into the flat ``weights`` vector."""

    def __init__(self, config: GruConfig, weights: np.ndarray) -> None:
        self.layout = config
        self.hidden = config.hidden
        self.weights = weights
        shapes = config.shapes()
        bounds = pairwise(lengths_to_offsets([math.prod(shape) for shape in shapes]))
        (
            self.embeddings,
            self.from_input,
            self.from_state,
            self.to_class,
            self.to_word,
        ) = (
            weights[start:end].reshape(shape)
            for (start, end), shape in zip(bounds, shapes)
        )

    @classmethod
    def untrained(cls, config: GruConfig, symbol_counts: np.ndarray) -> Gru:
        """Initialize a model that predicts unigram frequencies, masking zero-count symbols."""
        rng = np.random.default_rng(0)
        hidden = config.hidden
        model = cls(config, np.zeros(sum(map(math.prod, config.shapes())), np.float32))
        for layer in (model.embeddings, model.from_input, model.from_state):
            layer[:] = rng.normal(0, hidden**-0.5, layer.shape)
        # The first input feature acts as the bias. Spreading the update gate biases gives the
        # units a range of short to long timescales.
        model.embeddings[:, 0] = 1
        model.from_input[:, 0] = 0
        model.from_input[hidden : 2 * hidden, 0] = np.linspace(-1, 2, hidden)
        word_counts = symbol_counts[: config.shortlist].reshape(
            config.side, config.side
        )
        class_counts = np.bincount(
            config.class_of(np.arange(config.symbols)), symbol_counts
        )
        for layer, counts in (
            (model.to_word, word_counts),
            (model.to_class, class_counts),
        ):
            layer[..., -1] = np.where(
                counts > 0, np.log(np.maximum(counts, 1)), _MASKED_LOGIT
            )
        return model

    def log_likelihoods(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each document, which must end in ``END_SYMBOL``.

        Documents are batched longest first, and each keeps its hidden state across windows.
        """
        order = np.argsort(-np.diff(offsets), kind="stable")
        starts = offsets[order]
        lengths = np.diff(offsets)[order]
        state = np.zeros((self.hidden, len(order)), self.weights.dtype)
        totals, window_start = np.zeros(len(order)), 0
        while batch_size := np.count_nonzero(lengths > window_start):
            window_end = min(
                window_start + math.ceil(_WINDOW_TOKENS / batch_size),
                lengths[batch_size // 2],
            )
            steps = np.arange(window_start, window_end)[:, None]
            indices = starts[:batch_size] + np.minimum(steps, lengths[:batch_size] - 1)
            forward = ForwardPass(
                self, symbols[indices - 1], symbols[indices], state[:, :batch_size]
            )
            valid_mask = steps < lengths[:batch_size]
            totals[order[:batch_size]] += forward.log_probabilities.sum(
                0, np.float64, where=valid_mask
            )
            state = forward.last_state
            window_start = window_end
        return totals


class ForwardPass:
    """One forward pass over ``inputs`` and ``targets`` of shape (n_steps, batch_size)."""

    def __init__(
        self, model: Gru, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> None:
        self.model, self.inputs = model, inputs
        self._recur(state)
        self._predict(targets)

    def _recur(self, state: np.ndarray) -> None:
        model, hidden, (n_steps, batch_size) = (
            self.model,
            self.model.hidden,
            self.inputs.shape,
        )
        self.embedded = model.embeddings.take(self.inputs, axis=0)
        self.continues = (self.inputs != END_SYMBOL).astype(state.dtype)
        self.gates = model.from_input @ self.embedded.transpose(0, 2, 1)
        self.traces = []
        features = np.ones((n_steps, batch_size, hidden + 1), state.dtype)
        for step, gates in enumerate(self.gates):
            prev_state = state * self.continues[step]
            recurrent = model.from_state @ prev_state
            sigmoid_gates = gates[: 2 * hidden]
            candidate = gates[2 * hidden :]
            # The reset and update gates are sigmoids, computed with tanh because it is faster.
            sigmoid_gates += recurrent[: 2 * hidden]
            np.tanh(sigmoid_gates, out=sigmoid_gates)
            sigmoid_gates += 1
            sigmoid_gates *= 0.5
            reset_term = sigmoid_gates[:hidden] * recurrent[2 * hidden :]
            candidate += reset_term
            np.tanh(candidate, out=candidate)
            update_term = sigmoid_gates[hidden:] * (prev_state - candidate)
            state = candidate + update_term
            features[step, :, :hidden] = state.T
            self.traces.append((prev_state, reset_term, update_term))
        self.features, self.last_state = features.reshape(-1, hidden + 1), state

    def _predict(self, targets: np.ndarray) -> None:
        model, symbols = self.model, targets.ravel()
        classes = model.layout.class_of(symbols)
        side = model.layout.side
        self.class_layer = _Softmax(model.to_class @ self.features.T, classes)

        bounds = lengths_to_offsets(
            np.bincount(classes, minlength=side)[:side]
        ).tolist()
        self.runs = [
            (class_id, slice(a, b))
            for class_id, (a, b) in enumerate(pairwise(bounds))
            if a < b
        ]
        self.listed = np.argsort(classes.astype(np.uint8), kind="stable")[: bounds[-1]]
        self.listed_features = self.features.take(self.listed, axis=0)
        logits = np.empty((side, bounds[-1]), model.weights.dtype)
        for class_id, span in self.runs:
            np.matmul(
                model.to_word[class_id],
                self.listed_features[span].T,
                out=logits[:, span],
            )
        self.word_layer = _Softmax(logits, symbols[self.listed] % side)

        log_probs = self.class_layer.log_probabilities.copy()
        log_probs[self.listed] += self.word_layer.log_probabilities
        self.log_probabilities = log_probs.reshape(targets.shape)

    def gradient(self) -> np.ndarray:
        """Return the gradient of the summed loss, truncating backpropagation to this window."""
        model, hidden = self.model, self.model.hidden
        grads = Gru(model.layout, np.zeros_like(model.weights))
        d_features = self._output_gradient(grads).reshape(
            *self.inputs.shape, hidden + 1
        )
        d_embedded = np.empty((hidden, *self.inputs.shape), model.weights.dtype)
        d_state = np.zeros_like(self.last_state)
        d_gates = np.empty_like(self.gates[0])
        d_reset, d_update, d_candidate = d_gates.reshape(3, hidden, -1)
        for step in reversed(range(len(self.inputs))):
            prev_state, reset_term, update_term = self.traces[step]
            reset, update, candidate = self.gates[step].reshape(3, hidden, -1)
            d_state += d_features[step, :, :hidden].T
            d_candidate_out = d_state * (1 - update)
            np.multiply(d_candidate_out, 1 - candidate * candidate, out=d_candidate)
            np.multiply(d_candidate_out, 2 * update_term, out=d_update)
            np.multiply(d_candidate * reset_term, 2 - 2 * reset, out=d_reset)
            grads.from_input += d_gates @ self.embedded[step]
            np.matmul(model.from_input.T, d_gates, out=d_embedded[:, step])
            d_candidate *= reset
            grads.from_state += d_gates @ prev_state.T
            d_state -= d_candidate_out
            d_state += model.from_state.T @ d_gates
            d_state *= self.continues[step]
        input_ids = self.inputs.ravel().astype(np.intp)
        for feature, values in enumerate(d_embedded):
            grads.embeddings[:, feature] = np.bincount(
                input_ids, values.ravel(), model.layout.symbols
            )
        return grads.weights

    def _output_gradient(self, grads: Gru) -> np.ndarray:
        """Write both output layers' gradients to ``grads`` and return the feature gradient."""
        d_logits = self.class_layer.errors()
        grads.to_class[:] = d_logits @ self.features
        d_features = d_logits.T @ self.model.to_class
        d_logits = self.word_layer.errors()
        d_shortlist = d_features.take(self.listed, axis=0)
        for class_id, span in self.runs:
            grads.to_word[class_id] = d_logits[:, span] @ self.listed_features[span]
            d_shortlist[span] += d_logits[:, span].T @ self.model.to_word[class_id]
        d_features[self.listed] = d_shortlist
        return d_features


class _Softmax:
    """A column-wise softmax with one target per column. Overwrites ``logits`` in place."""

    def __init__(self, logits: np.ndarray, targets: np.ndarray) -> None:
        self._chosen = targets.astype(np.intp) * len(targets) + np.arange(len(targets))
        logits -= logits.max(axis=0)
        target_logits = logits.take(self._chosen)
        self._odds = np.exp(logits, out=logits)
        self._sums = self._odds.sum(axis=0)
        self.log_probabilities = target_logits - np.log(self._sums)

    def errors(self) -> np.ndarray:
        """Return the loss gradient w.r.t. the logits: probabilities minus one-hot targets."""
        d_logits = self._odds * (1 / self._sums)
        d_logits.ravel()[self._chosen] -= 1
        return d_logits


class Trainer:
    """Trains a model in place with truncated backpropagation through time and RMSProp."""

    def __init__(self, model: Gru, learning_rate: float, bptt_steps: int) -> None:
        self.model = model
        self.rate = learning_rate
        self.truncation = bptt_steps
        self.tokens = self._updates = 0
        self._squares = np.zeros_like(model.weights)

    def learn(self, symbols: np.ndarray) -> None:
        """Train for one pass over concatenated documents, split into a batch of sequences."""
        tokens_per_update = min(_WINDOW_TOKENS, len(symbols) // _MIN_UPDATES)
        batch_size = max(1, tokens_per_update // self.truncation)
        # Pad the last sequence by wrapping around to the start of the stream.
        stream = np.resize(symbols, batch_size * math.ceil(len(symbols) / batch_size))
        inputs, targets = (
            np.ascontiguousarray(sequence.reshape(batch_size, -1).T)
            for sequence in (np.insert(stream[:-1], 0, END_SYMBOL), stream)
        )
        state = np.zeros((self.model.hidden, batch_size), np.float32)
        for start in range(0, len(targets), self.truncation):
            steps = slice(start, start + self.truncation)
            forward = ForwardPass(self.model, inputs[steps], targets[steps], state)
            self._descend(forward.gradient(), forward.inputs.size)
            state = forward.last_state
        self.tokens += len(symbols)

    def _descend(self, gradient: np.ndarray, n_tokens: int) -> None:
        """Apply an RMSProp update, with a lower learning rate for smaller, noisier batches."""
        self._updates += 1
        gradient /= math.sqrt(n_tokens)
        self._squares += (gradient * gradient - self._squares) / min(self._updates, 100)
        learning_rate = self.rate * math.sqrt(n_tokens / _WINDOW_TOKENS)
        self.model.weights -= learning_rate * gradient / (np.sqrt(self._squares) + 1e-4)
