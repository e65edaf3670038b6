"""A gated recurrent unit (GRU) network over symbols that runs within a single task.

The output layer is a class-factored softmax: symbol ``s`` is member ``s % class_size`` of class
``s // class_size``. Its probability is the product of the class and member probabilities, so each
step costs two small softmaxes instead of a large one. Every text ends with ``END_SYMBOL``, which is
also the input before its first symbol.
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

END_SYMBOL = 0
WINDOW = 16

# Approximate number of symbols per scoring window, across all active texts.
_SYMBOLS_PER_WINDOW = 8192
_MAX_GRADIENT_NORM = 1.0


@dataclass(frozen=True)
class Architecture:
    """The layer sizes of a network."""

    hidden: int = 16
    classes: int = 32
    class_size: int = 32

    @property
    def symbols(self) -> int:
        """The vocabulary size."""
        return self.classes * self.class_size

    def shapes(self) -> dict[str, tuple[int, ...]]:
        """Return parameter shapes; a leading 3 indexes update gate, reset gate and candidate."""
        return {
            "inputs": (3, self.symbols, self.hidden),
            "recurrent": (3, self.hidden, self.hidden),
            "class_weights": (self.classes, self.hidden),
            "class_biases": (self.classes, 1),
            "member_weights": (self.classes, self.class_size, self.hidden),
            "member_biases": (self.classes, self.class_size, 1),
        }

    def split(self, flat: np.ndarray) -> dict[str, np.ndarray]:
        """Split a flat vector into views keyed by parameter name."""
        shapes = self.shapes()
        parts = np.split(
            flat, np.cumsum([math.prod(shape) for shape in shapes.values()])[:-1]
        )
        return {name: part.reshape(shapes[name]) for name, part in zip(shapes, parts)}

    def initial_weights(self, frequencies: np.ndarray) -> np.ndarray:
        """Return weights that predict the unigram distribution. Frequencies must be positive."""
        flat = np.zeros(sum(map(math.prod, self.shapes().values())), np.float32)
        weights = self.split(flat)
        rng = np.random.default_rng(0)
        weights["inputs"][:] = rng.normal(0, 0.3, weights["inputs"].shape)
        # A negative update gate bias lets some units retain their state for tens of steps.
        weights["inputs"][0] -= np.linspace(0, 3, self.hidden)
        weights["recurrent"][:] = rng.normal(0, 0.1, weights["recurrent"].shape)
        probs = frequencies.reshape(self.classes, self.class_size) / frequencies.sum()
        weights["class_biases"][:, 0] = np.log(probs.sum(axis=1))
        weights["member_biases"][:, :, 0] = np.log(
            probs / probs.sum(axis=1, keepdims=True)
        )
        return flat


class Network:
    """Forward and backward passes of a GRU backed by a flat weight vector."""

    def __init__(self, architecture: Architecture, flat: np.ndarray):
        self.architecture, self.flat = architecture, flat
        self.weights = architecture.split(flat)

    def log_likelihoods(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the natural log-probability of each text concatenated in ``symbols``.

        Texts are scored as a batch, one window at a time, and each keeps its hidden state across
        windows.
        """
        order = np.argsort(-lengths, kind="stable")
        starts = (np.cumsum(lengths) - lengths)[order]
        lengths = lengths[order]
        state = np.zeros((len(order), self.architecture.hidden), self.flat.dtype)
        totals, offset = np.zeros(len(order)), 0
        while n_active := np.count_nonzero(lengths > offset):
            n_steps = min(
                max(_SYMBOLS_PER_WINDOW // n_active, 1), lengths[n_active // 2] - offset
            )
            timesteps = offset + np.arange(n_steps)[:, None]
            indices = np.minimum(starts[:n_active] + timesteps, len(symbols) - 1)
            inputs = np.where(timesteps > 0, symbols[indices - 1], END_SYMBOL)
            states = self._recur(inputs, state[:n_active])[0]
            scores = self._predict(
                states.reshape(-1, state.shape[1]), symbols[indices].ravel()
            )[0]
            scores = np.where(
                timesteps < lengths[:n_active], scores.reshape(n_steps, n_active), 0
            )
            totals[order[:n_active]] += scores.sum(axis=0, dtype=np.float64)
            state, offset = states[-1], offset + n_steps
        return totals

    def gradient(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the mean loss, its gradient and the final state for a (time, batch) window.

        Backpropagation is truncated at the start of the window.
        """
        flat_grad = np.zeros_like(self.flat)
        grads = self.architecture.split(flat_grad)
        hidden = self.architecture.hidden
        states, activations = self._recur(inputs, state)
        scores, d_states = self._predict(
            states.reshape(-1, hidden), targets.ravel(), grads
        )
        d_states = d_states.reshape(states.shape)

        d_inputs = np.empty((3, *states.shape), flat_grad.dtype)
        recurrent_transposed = self.weights["recurrent"].transpose(0, 2, 1).copy()
        d_carry = np.zeros_like(state)
        for t in reversed(range(len(inputs))):
            prev_state, update, reset, hidden_proj, candidate = activations[t]
            d_state = d_states[t] + d_carry
            d_gates = d_inputs[:, t]
            d_candidate = d_state * update
            d_gates[2] = d_candidate * (1 - candidate * candidate)
            d_gates[0] = d_candidate * (candidate - prev_state) * (1 - update)
            d_hidden_proj = d_gates.copy()
            d_hidden_proj[2] *= reset
            d_gates[1] = d_hidden_proj[1] = d_hidden_proj[2] * hidden_proj * (1 - reset)
            grads["recurrent"] += prev_state.T @ d_hidden_proj
            d_carry = (
                d_state
                - d_candidate
                + (d_hidden_proj @ recurrent_transposed).sum(axis=0)
            )
            d_carry[inputs[t] == END_SYMBOL] = 0

        flat_indices = (
            inputs.reshape(-1, 1).astype(np.int64) * hidden + np.arange(hidden)
        ).ravel()
        for gate_grad, values in zip(grads["inputs"], d_inputs):
            gate_grad.ravel()[:] = np.bincount(
                flat_indices, values.ravel(), minlength=gate_grad.size
            )
        return -float(scores.mean()), flat_grad / targets.size, states[-1]

    def _recur(
        self, inputs: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, list[tuple]]:
        """Return each step's hidden state and activations. ``END_SYMBOL`` resets the state."""
        states = np.empty((*inputs.shape, state.shape[1]), state.dtype)
        activations = []
        for t, (symbols, has_end) in enumerate(
            zip(inputs, (inputs == END_SYMBOL).any(axis=1))
        ):
            prev_state = (
                np.where((symbols == END_SYMBOL)[:, None], 0, state)
                if has_end
                else state
            )
            input_proj = self.weights["inputs"].take(symbols, axis=1)
            hidden_proj = prev_state @ self.weights["recurrent"]
            update, reset = 0.5 + 0.5 * np.tanh(
                0.5 * (input_proj[:2] + hidden_proj[:2])
            )
            candidate = np.tanh(input_proj[2] + reset * hidden_proj[2])
            state = np.add(prev_state, update * (candidate - prev_state), out=states[t])
            activations.append((prev_state, update, reset, hidden_proj[2], candidate))
        return states, activations

    def _predict(
        self,
        states: np.ndarray,
        targets: np.ndarray,
        grads: dict[str, np.ndarray] | None = None,
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return each target's log-probability and, if ``grads`` is given, the state gradients.

        The output layer's gradients are written to ``grads`` in place.
        """
        weights = self.weights
        size = self.architecture.class_size
        order = np.argsort(targets, kind="stable")
        states, (classes, members) = states.take(order, axis=0), np.divmod(
            targets[order], size
        )
        bounds = np.searchsorted(
            classes, np.arange(self.architecture.classes + 1)
        ).tolist()
        groups = [
            (n, slice(a, b))
            for n, (a, b) in enumerate(zip(bounds, bounds[1:]))
            if a < b
        ]

        class_logits = weights["class_weights"] @ states.T + weights["class_biases"]
        member_logits = np.empty((size, len(targets)), states.dtype)
        for class_id, rows in groups:
            logits = weights["member_weights"][class_id] @ states[rows].T
            np.add(
                logits, weights["member_biases"][class_id], out=member_logits[:, rows]
            )
        scores = np.empty(len(targets), states.dtype)
        is_training = grads is not None
        class_scores = _softmax(class_logits, classes, is_training)
        scores[order] = class_scores + _softmax(member_logits, members, is_training)
        if not is_training:
            return scores, None

        # _softmax has overwritten both logit arrays with their gradients.
        grads["class_weights"][:] = class_logits @ states
        grads["class_biases"][:, 0] = class_logits.sum(axis=1)
        d_states = class_logits.T @ weights["class_weights"]
        for class_id, rows in groups:
            grads["member_weights"][class_id] = member_logits[:, rows] @ states[rows]
            grads["member_biases"][class_id, :, 0] = member_logits[:, rows].sum(axis=1)
            d_states[rows] += (
                member_logits[:, rows].T @ weights["member_weights"][class_id]
            )
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        return scores, d_states.take(inverse_order, axis=0)


def _softmax(
    logits: np.ndarray, targets: np.ndarray, compute_gradient: bool
) -> np.ndarray:
    """Return the log-probability of the target row in each column.

    ``logits`` is overwritten, and holds the loss gradient if ``compute_gradient`` is set.
    """
    flat_indices = targets.astype(np.int64) * logits.shape[1] + np.arange(
        logits.shape[1]
    )
    logits -= logits.max(axis=0)
    target_logits = logits.ravel()[flat_indices]
    exp_sums = np.exp(logits, out=logits).sum(axis=0)
    if compute_gradient:
        logits *= 1 / exp_sums
        logits.ravel()[flat_indices] -= 1
    return target_logits - np.log(exp_sums)


def train(
    network: Network, streams: Iterable[np.ndarray], batch_size: int, lr: float
) -> int:
    """Train in place with Adam and truncated backpropagation; return the number of symbols seen.

    Each stream of texts is split into up to ``batch_size`` sequences, which advance by ``WINDOW``
    steps per update and keep their hidden state between updates. The last sequence is padded with
    symbols from the start of the stream.
    """
    first_moment = np.zeros_like(network.flat)
    second_moment = np.zeros_like(network.flat)
    n_updates = n_symbols = 0
    for stream in streams:
        n_symbols += len(stream)
        n_sequences = min(batch_size, math.ceil(len(stream) / WINDOW))
        n_steps = math.ceil(len(stream) / n_sequences)
        targets = np.resize(stream, (n_sequences, n_steps)).T.copy()
        inputs = np.resize(np.roll(stream, 1), (n_sequences, n_steps)).T.copy()
        state = np.zeros((n_sequences, network.architecture.hidden), network.flat.dtype)
        for start in range(0, n_steps, WINDOW):
            window = slice(start, start + WINDOW)
            _, gradient, state = network.gradient(
                inputs[window], targets[window], state
            )
            gradient *= _MAX_GRADIENT_NORM / max(
                np.linalg.norm(gradient), _MAX_GRADIENT_NORM
            )
            n_updates += 1
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            bias_corrected_lr = (
                lr * math.sqrt(1 - 0.99**n_updates) / (1 - 0.9**n_updates)
            )
            network.flat -= (
                bias_corrected_lr * first_moment / (np.sqrt(second_moment) + 1e-6)
            )
    return n_symbols
