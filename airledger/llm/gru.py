"""A GRU language model (Cho et al., 2014) for a vocabulary of a few thousand tokens.

The output layer is a class-factored softmax (Goodman, 2001): it predicts a class and then a member
of that class, using two small softmaxes instead of a large one. Sequences are processed in batches.
Hidden states have shape (hidden, batch), and token windows have shape (time steps, batch).
"""

import math

import numpy as np

from airledger.llm.arrays import lengths_to_offsets, find_runs

# End-of-document token. As an input, it resets the hidden state for the next document.
END = 0

_BPTT_STEPS = 16
_TRAINING_BATCH_SIZE = 256
_SCORING_BATCH_SIZE = 2**12
_MAX_GRADIENT_NORM = 1.0


class Network:
    """Model weights with named views, stored as a flat vector for easy updating and averaging."""

    def __init__(self, n_classes: int, hidden: int, weights: np.ndarray | None = None):
        shapes = {
            "embedding": (n_classes**2, hidden),
            "from_input": (3 * hidden, hidden),
            "from_state": (3 * hidden, hidden),
            "gate_bias": (3 * hidden, 1),
            "to_class": (n_classes, hidden),
            "class_bias": (n_classes, 1),
            "to_member": (n_classes, n_classes, hidden),
            "member_bias": (n_classes, n_classes, 1),
        }
        ends = np.cumsum([math.prod(shape) for shape in shapes.values()])
        self.n_classes, self.hidden = n_classes, hidden
        self.weights = np.zeros(ends[-1], np.float32) if weights is None else weights
        for (name, shape), view in zip(
            shapes.items(), np.split(self.weights, ends[:-1])
        ):
            setattr(self, name, view.reshape(shape))

    def __reduce__(self):
        return Network, (self.n_classes, self.hidden, self.weights)

    def with_weights(self, weights: np.ndarray) -> "Network":
        """Return a network of the same shape and dtype with a copy of the given weights."""
        return Network(self.n_classes, self.hidden, weights.astype(self.weights.dtype))


def init_network(n_classes: int, hidden: int, token_counts: np.ndarray) -> Network:
    """Initialize a network to predict the unigram distribution given by ``token_counts``."""
    network = Network(n_classes, hidden)
    rng = np.random.default_rng(0)
    for weights in (network.embedding, network.from_input, network.from_state):
        weights[:] = rng.normal(scale=hidden**-0.5, size=weights.shape)
    # Vary the update gate bias across units to capture both short- and long-range context.
    network.gate_bias[hidden : 2 * hidden, 0] = np.linspace(-2, 3, hidden)
    counts_by_class = np.maximum(token_counts, 1e-9).reshape(n_classes, n_classes, 1)
    network.class_bias[:] = np.log(counts_by_class.sum(axis=1) / counts_by_class.sum())
    network.member_bias[:] = np.log(
        counts_by_class / counts_by_class.sum(axis=1, keepdims=True)
    )
    return network


def log_likelihoods(
    network: Network, tokens: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the natural log probability of each document. Every document must end in ``END``.

    Each document is one sequence in the batch, and its hidden state carries over between windows.
    """
    order = np.argsort(-lengths, kind="stable")
    starts = lengths_to_offsets(lengths)[order]
    remaining = lengths[order]
    inputs = np.roll(tokens, 1)
    cell = _GRUCell(network)
    output_layer = _OutputLayer(network)
    state = np.zeros((network.hidden, len(lengths)), network.weights.dtype)
    totals = np.zeros(len(lengths))
    while n_active := np.count_nonzero(remaining > 0):
        steps = np.arange(min(max(_SCORING_BATCH_SIZE // n_active, 1), remaining[0]))[
            :, None
        ]
        positions = starts[:n_active] + steps
        valid_mask = steps < remaining[:n_active]
        states = cell.advance(inputs.take(positions, mode="clip"), state[:, :n_active])
        log_probs, _ = output_layer.predict(states, tokens.take(positions, mode="clip"))
        totals[order[:n_active]] += (log_probs * valid_mask).sum(axis=0, dtype=float)
        state = states[-1]
        starts = starts + len(steps)
        remaining = remaining - len(steps)
    return totals


class Trainer:
    """Trains a copy of a network with Adam and truncated backpropagation through time."""

    def __init__(self, network: Network, learning_rate: float):
        self.network = network.with_weights(network.weights)
        self._learning_rate = learning_rate
        self._mean, self._square = np.zeros((2, len(network.weights)), np.float32)
        self._n_updates = 0

    def learn(self, tokens: np.ndarray) -> None:
        """Train one pass on concatenated documents. State carries across windows; gradients don't."""
        batch_size = min(
            _TRAINING_BATCH_SIZE, math.isqrt(len(tokens) // _BPTT_STEPS) + 1
        )
        shape = (batch_size, -(-len(tokens) // batch_size))
        inputs, targets = (
            np.resize(seq, shape).T for seq in (np.roll(tokens, 1), tokens)
        )
        state = np.zeros((self.network.hidden, batch_size), np.float32)
        for start in range(0, len(inputs), _BPTT_STEPS):
            window = slice(start, start + _BPTT_STEPS)
            _, grads, state = backpropagate(
                self.network, inputs[window], targets[window], state
            )
            self._update(
                grads, inputs[window].size, math.sqrt(batch_size / _TRAINING_BATCH_SIZE)
            )

    def _update(self, grads: np.ndarray, n_tokens: int, lr_scale: float) -> None:
        """Apply one Adam update. Uses in-place operations because it runs for every window."""
        self._n_updates += 1
        bias_correction = math.sqrt(1 - 0.99**self._n_updates) / (
            1 - 0.9**self._n_updates
        )
        # Scaling by 0.1 gives the first-moment increment, and its square the second-moment one.
        # The epsilon terms keep the moments of unused weights from decaying into slow subnormals.
        grads *= 0.1 / max(n_tokens, np.linalg.norm(grads) / _MAX_GRADIENT_NORM)
        grads += 1e-18
        self._mean *= 0.9
        self._mean += grads
        grads *= grads
        grads += 1e-12
        self._square *= 0.99
        self._square += grads
        step = np.divide(self._mean, np.sqrt(self._square, out=grads), out=grads)
        step *= self._learning_rate * lr_scale * bias_correction
        self.network.weights -= step


def backpropagate(
    network: Network, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the negative log-likelihood, its gradient and the final hidden state for one window."""
    grads = Network(network.n_classes, network.hidden, np.zeros_like(network.weights))
    cell, cache = _GRUCell(network), []
    states = cell.advance(inputs, state, cache)
    log_probs, d_output = _OutputLayer(network).predict(states, targets, grads)
    cell.go_back(inputs, cache, d_output, grads)
    return -float(log_probs.sum()), grads.weights, states[-1]


class _GRUCell:
    """A GRU cell that computes one time step at a time, in place, for CPU cache locality."""

    def __init__(self, network: Network):
        self._network = network
        self._hidden = network.hidden
        self._embedding = _append_column(network.embedding, 1)
        self._incoming = _append_column(network.from_input, network.gate_bias)
        self._recurrent = network.from_state.copy()
        # Halve the gate weights up front, since sigmoid(x) = 0.5 * tanh(x / 2) + 0.5.
        for weights in (self._incoming, self._recurrent):
            weights[: 2 * self._hidden] /= 2

    def advance(
        self, inputs: np.ndarray, state: np.ndarray, cache: list | None = None
    ) -> np.ndarray:
        """Return the hidden state after each step, optionally caching activations for ``go_back``."""
        hidden = self._hidden
        half = np.array(0.5, state.dtype)
        states = np.empty((len(inputs), *state.shape), state.dtype)
        is_end = inputs == END
        steps = zip(
            self._embedding.take(inputs, axis=0), is_end.any(axis=1).tolist(), states
        )
        for step, (embedded, any_ended, h_next) in enumerate(steps):
            if any_ended:
                state = state.copy()
                state[:, is_end[step]] = 0
            x_proj = self._incoming.dot(embedded.T)
            h_proj = self._recurrent.dot(state)
            gates = h_proj[:-hidden]
            recurrent_term = h_proj[-hidden:]
            candidate = x_proj[-hidden:]
            gates += x_proj[:-hidden]
            np.tanh(gates, gates)
            gates *= half
            gates += half
            recurrent_term *= gates[:hidden]
            candidate += recurrent_term
            candidate = np.tanh(candidate)
            if cache is not None:
                cache.append((embedded, h_proj, candidate, state, h_next))
            state = np.subtract(state, candidate, h_next)
            state *= gates[hidden:]
            state += candidate
        return states

    def go_back(
        self, inputs: np.ndarray, cache: list, d_output: np.ndarray, grads: Network
    ) -> None:
        """Backpropagate ``d_output`` through a window and store the cell's gradients in ``grads``."""
        network, hidden = self._network, self._hidden
        d_state = np.zeros(d_output.shape[1:], d_output.dtype)
        d_gates = np.tile(d_state, (3, 1))
        d_input_weights = np.zeros_like(self._incoming)
        d_reset, d_update, d_candidate_proj = d_gates.reshape(3, hidden, -1)
        d_input = np.empty((hidden, *inputs.shape), d_state.dtype)
        for step, (embedded, h_proj, candidate, h_prev, h_next) in reversed(
            list(enumerate(cache))
        ):
            reset_gate, update_gate, recurrent_term = h_proj.reshape(3, hidden, -1)
            d_state += d_output[step]
            d_carry = d_state * update_gate
            d_state -= d_carry
            np.subtract(h_next, candidate, d_update)
            d_update *= d_state
            candidate *= candidate
            candidate *= d_state
            d_candidate = np.subtract(d_state, candidate, candidate)
            np.multiply(d_candidate, reset_gate, d_candidate_proj)
            np.subtract(d_candidate, d_candidate_proj, d_reset)
            d_reset *= recurrent_term
            grads.from_state += d_gates.dot(h_prev.T)
            d_state = network.from_state.T.dot(d_gates)
            d_state += d_carry
            d_state[:, inputs[step] == END] = 0
            d_candidate_proj[:] = d_candidate
            d_input_weights += d_gates.dot(embedded)
            np.matmul(network.from_input.T, d_gates, d_input[:, step])

        grads.from_input[:], grads.gate_bias[:] = (
            d_input_weights[:, :-1],
            d_input_weights[:, -1:],
        )
        token_ids = inputs.ravel().astype(np.intp)
        for d_embedding, d_unit in zip(grads.embedding.T, d_input):
            d_embedding[:] = np.bincount(token_ids, d_unit.ravel(), len(d_embedding))


class _OutputLayer:
    """Class-factored softmax. Biases are an extra weight column, multiplied by a constant 1."""

    def __init__(self, network: Network):
        self._to_class = _append_column(network.to_class, network.class_bias)
        self._to_member = _append_column(network.to_member, network.member_bias)

    def predict(
        self, states: np.ndarray, targets: np.ndarray, grads: Network | None = None
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return target log probabilities. Given ``grads``, fill it and return state gradients too."""
        w_class = self._to_class
        w_member = self._to_member
        training = grads is not None
        order = np.argsort(targets, axis=None, kind="stable")
        inverse = np.empty(targets.shape, order.dtype)
        inverse.put(order, np.arange(len(order)))
        outputs = (
            _append_column(states.swapaxes(1, 2), 1)
            .reshape(len(order), -1)
            .take(order, axis=0)
        )
        classes, members = np.divmod(targets.take(order), len(w_class))
        starts, sizes = find_runs(classes)
        class_slices = map(slice, starts.tolist(), (starts + sizes).tolist())
        groups = list(zip(classes[starts].tolist(), class_slices))

        scores = w_class @ outputs.T
        log_probs = _softmax(scores, classes, training)
        if training:
            d_class = scores @ outputs
            d_output = scores.T @ w_class
        for class_id, rows in groups:
            np.matmul(w_member[class_id], outputs[rows].T, scores[:, rows])
        log_probs += _softmax(scores, members, training)
        if not training:
            return log_probs[inverse], None

        d_member = np.zeros_like(w_member)
        for class_id, rows in groups:
            np.matmul(scores[:, rows], outputs[rows], d_member[class_id])
            np.matmul(scores[:, rows].T, w_member[class_id], outputs[rows])
        d_output += outputs
        grads.to_class[:], grads.class_bias[:] = d_class[:, :-1], d_class[:, -1:]
        grads.to_member[:], grads.member_bias[:] = (
            d_member[..., :-1],
            d_member[..., -1:],
        )
        return (
            log_probs[inverse],
            d_output.take(inverse, axis=0)[..., :-1].swapaxes(1, 2).copy(),
        )


def _append_column(matrix: np.ndarray, column: np.ndarray | float) -> np.ndarray:
    augmented = np.empty((*matrix.shape[:-1], matrix.shape[-1] + 1), matrix.dtype)
    augmented[..., :-1], augmented[..., -1:] = matrix, column
    return augmented


def _softmax(logits: np.ndarray, targets: np.ndarray, compute_grad: bool) -> np.ndarray:
    """Return the log probability of each column's target.

    Overwrites ``logits``. If ``compute_grad`` is set, it holds the loss gradient on return.
    """
    flat = logits.ravel()
    indices = targets.astype(np.intp) * len(targets) + np.arange(len(targets))
    logits -= logits.max(axis=0)
    target_logits = flat[indices]
    sum_exp = np.exp(logits, out=logits).sum(axis=0)
    if compute_grad:
        logits *= 1 / sum_exp
        flat[indices] -= 1
    return target_logits - np.log(sum_exp)
