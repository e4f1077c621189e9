"""A bidirectional GRU (Cho et al., 2014) for byte-level sequence labelling.

Windows are processed in batches, with both directions computed together. In array shapes,
``steps`` is the window length and ``batch`` is the number of windows. If ``carry`` is given, it
supplies the initial hidden states and is overwritten in place with the final ones.
"""

from typing import NamedTuple

import numpy as np

# Token that pads a window past the end of its text. It leaves the hidden state unchanged.
PADDING = 256
_SYMBOLS = 257
_RESET, _UPDATE, _CANDIDATE = range(3)


class ByteGru(NamedTuple):
    """GRU weights for three gates and two directions.

    ``inputs`` is (3, 2 * symbols, hidden), ``recurrent`` (3, 2, hidden, hidden), ``outputs``
    (2, labels, hidden) and ``bias`` (labels, 1).
    """

    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(
        cls, n_labels: int, hidden_size: int, rng: np.random.Generator
    ) -> "ByteGru":
        """Initialize small random weights. Padding saturates the update gate, so it gets no gradient."""
        inputs = rng.normal(0, 0.1, (3, 2 * _SYMBOLS, hidden_size))
        inputs[_UPDATE] += 0.5
        inputs[_UPDATE, PADDING::_SYMBOLS] = 1e3
        recurrent = rng.normal(
            0, 0.5 / hidden_size**0.5, (3, 2, hidden_size, hidden_size)
        )
        outputs = rng.normal(0, 1 / hidden_size**0.5, (2, n_labels, hidden_size))
        weights = inputs, recurrent, outputs, np.zeros((n_labels, 1))
        return cls(*(param.astype(np.float32) for param in weights))

    def blank_states(self, batch_size: int) -> np.ndarray:
        """Return all-zero initial hidden states of shape (2, batch, hidden)."""
        return np.zeros((2, batch_size, self.inputs.shape[2]), self.inputs.dtype)

    def guess_last_states(self, windows: np.ndarray, n_steps: int) -> np.ndarray:
        """Estimate the final hidden states from only the last ``n_steps`` in each direction."""
        tails = np.stack(
            [windows[-n_steps:], windows[n_steps - 1 :: -1] + _SYMBOLS], axis=1
        )
        return self._run(tails.astype(np.intp, order="C"))[-1]

    def probabilities(
        self, windows: np.ndarray, carry: np.ndarray | None = None
    ) -> np.ndarray:
        """Map symbols (steps, batch) to probabilities (steps, labels, batch), with 0 for padding."""
        return self._read_out(
            self._run(_bidirectional_inputs(windows), carry)[1:], windows
        )

    def gradients(
        self, windows: np.ndarray, labels: np.ndarray, carry: np.ndarray | None = None
    ) -> "ByteGru":
        """Compute gradients of the mean per-byte cross-entropy by backpropagation through time."""
        symbols = _bidirectional_inputs(windows)
        gate_cache = []
        states = self._run(symbols, carry, gate_cache)
        valid_mask = windows != PADDING
        grad_logits = self._read_out(states[1:], windows)
        grad_logits[:, labels, np.arange(len(labels))] -= valid_mask
        grad_logits /= valid_mask.sum()
        grad_by_direction = np.stack([grad_logits, grad_logits[::-1]], axis=1)
        grad_from_outputs = grad_by_direction.swapaxes(2, 3) @ self.outputs

        grad_inputs = np.empty((len(symbols), 3, *states.shape[1:]), states.dtype)
        grad_recurrent = np.zeros_like(self.recurrent)
        grad_state = 0
        for step in reversed(range(len(symbols))):
            (reset, update, candidate), candidate_proj = gate_cache[step]
            grad_state = grad_state + grad_from_outputs[step]
            grad_gates = grad_inputs[step]
            grad_gates[_CANDIDATE] = grad_state * (1 - update) * (1 - candidate**2)
            grad_gates[_UPDATE] = (
                grad_state * (states[step] - candidate) * 2 * update * (1 - update)
            )
            grad_gates[_RESET] = (
                grad_gates[_CANDIDATE] * candidate_proj * 2 * reset * (1 - reset)
            )
            grad_hidden_proj = grad_gates.copy()
            grad_hidden_proj[_CANDIDATE] *= reset
            grad_recurrent += states[step].swapaxes(1, 2) @ grad_hidden_proj
            grad_state = grad_state * update + (
                grad_hidden_proj @ self.recurrent.swapaxes(2, 3)
            ).sum(axis=0)

        grad_embeddings = np.empty_like(self.inputs)
        for gate, unit in np.ndindex(3, self.inputs.shape[2]):
            grad_unit = grad_inputs[:, gate, :, :, unit].ravel()
            grad_embeddings[gate, :, unit] = np.bincount(
                symbols.ravel(), grad_unit, 2 * _SYMBOLS
            )
        grad_outputs = (grad_by_direction @ states[1:]).sum(axis=0)
        return ByteGru(
            grad_embeddings,
            grad_recurrent,
            grad_outputs,
            grad_logits.sum(axis=(0, 2))[:, None],
        )

    def _run(
        self,
        symbols: np.ndarray,
        carry: np.ndarray | None = None,
        gate_cache: list | None = None,
    ) -> np.ndarray:
        """Return hidden states (1 + steps, 2, batch, hidden), saving gates per step in ``gate_cache``."""
        shape = (len(symbols) + 1, *symbols.shape[1:], self.inputs.shape[2])
        states = np.empty(shape, self.inputs.dtype)
        states[0] = 0 if carry is None else carry
        for step_symbols, prev_state, next_state in zip(symbols, states, states[1:]):
            gates = self.inputs.take(step_symbols, axis=1, mode="clip")
            hidden_proj = prev_state @ self.recurrent
            sigmoid_gates = gates[:_CANDIDATE]
            candidate = gates[_CANDIDATE]
            sigmoid_gates += hidden_proj[:_CANDIDATE]
            np.tanh(sigmoid_gates, out=sigmoid_gates)
            sigmoid_gates *= 0.5
            sigmoid_gates += 0.5
            candidate += gates[_RESET] * hidden_proj[_CANDIDATE]
            np.tanh(candidate, out=candidate)
            np.subtract(prev_state, candidate, out=next_state)
            next_state *= gates[_UPDATE]
            next_state += candidate
            if gate_cache is not None:
                gate_cache.append((gates, hidden_proj[_CANDIDATE]))
        if carry is not None:
            carry[:] = states[-1]
        return states

    def _read_out(self, states: np.ndarray, windows: np.ndarray) -> np.ndarray:
        logits_by_direction = self.outputs @ states.swapaxes(2, 3)
        scores = logits_by_direction[:, 0] + logits_by_direction[::-1, 1]
        scores += self.bias
        scores -= scores.max(axis=1, keepdims=True)
        np.exp(scores, out=scores)
        scores *= ((windows != PADDING) / scores.sum(axis=1))[:, None]
        return scores


def _bidirectional_inputs(windows: np.ndarray) -> np.ndarray:
    """Return embedding indices (steps, 2, batch) for each window, forwards and reversed."""
    return np.stack([windows, windows[::-1] + _SYMBOLS], axis=1, dtype=np.intp)
