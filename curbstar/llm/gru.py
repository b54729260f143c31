"""A NumPy bidirectional GRU that classifies each byte in a window.

State arrays have shape (direction, window, unit). Gate arrays have shape (gate, direction, window, unit).
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

PADDING = 256

_DIRECTIONS = np.arange(2)[:, None]
_SYMBOLS = PADDING + 1
_MAX_GRADIENT_NORM = 1.0
_ADAM_DECAYS = 0.9, 0.99


class BiGRU(NamedTuple):
    """Bidirectional GRU weights. Gates are ordered reset, update, candidate; ``inputs`` includes the gate biases."""

    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(
        cls,
        hidden_size: int,
        num_classes: int,
        rng: np.random.Generator,
        dtype=np.float32,
    ) -> "BiGRU":
        return cls(
            rng.normal(0, 0.3, (3, 2 * _SYMBOLS, hidden_size)).astype(dtype),
            rng.normal(0, hidden_size**-0.5, (3, 2, hidden_size, hidden_size)).astype(
                dtype
            ),
            rng.normal(0, hidden_size**-0.5, (2, num_classes, hidden_size)).astype(
                dtype
            ),
            np.zeros((num_classes, 1), dtype),
        )

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return probabilities of shape (position, class, window) for input bytes of shape (position, window)."""
        logits = np.empty(
            (len(windows), 2, len(self.bias), windows.shape[1]), self.bias.dtype
        )
        for step, (state, *_) in enumerate(self._steps(_input_indices(windows))):
            np.matmul(self.outputs, state.swapaxes(1, 2), out=logits[step])
        return self._softmax(logits)

    def loss_and_gradient(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> tuple[float, "BiGRU"]:
        """Compute the mean per-byte cross-entropy against the window labels and backpropagate it through time."""
        input_ids = _input_indices(windows)
        valid_mask = (windows != PADDING)[:, None]
        activations = list(self._steps(input_ids))
        states = np.stack([state for state, *_ in activations])
        probabilities = self._softmax(self.outputs @ states.swapaxes(2, 3))
        one_hot_labels = np.arange(len(self.bias))[:, None] == labels
        loss = -np.log(probabilities[one_hot_labels & valid_mask] + 1e-12).mean()

        d_logits = (probabilities - one_hot_labels) * valid_mask / int(valid_mask.sum())
        d_direction_logits = np.stack([d_logits, d_logits[::-1]], axis=1)
        d_states = d_direction_logits.swapaxes(2, 3) @ self.outputs
        d_inputs = np.empty((3, *states.shape), states.dtype)
        d_recurrent = np.zeros_like(self.recurrent)
        d_state = np.zeros_like(states[0])
        for step in reversed(range(len(windows))):
            _, prev_state, (reset, update), candidate, candidate_hidden_proj = (
                activations[step]
            )
            d_state = d_state + d_states[step]
            d_candidate = d_state * (1 - update) * (1 - candidate**2)
            d_reset = d_candidate * candidate_hidden_proj * reset * (1 - reset)
            d_update = d_state * (prev_state - candidate) * update * (1 - update)
            d_inputs[:, step] = d_reset, d_update, d_candidate
            d_hidden_proj = np.stack([d_reset, d_update, d_candidate * reset])
            d_recurrent += prev_state.swapaxes(1, 2) @ d_hidden_proj
            d_state = d_state * update + (
                d_hidden_proj @ self.recurrent.swapaxes(2, 3)
            ).sum(axis=0)

        hidden_size = states.shape[-1]
        flat_indices = (
            input_ids[..., None] * hidden_size + np.arange(hidden_size)
        ).ravel()
        d_embeddings = np.stack(
            [
                np.bincount(flat_indices, d_gate.ravel(), self.inputs[0].size)
                for d_gate in d_inputs
            ]
        )
        d_outputs = (d_direction_logits @ states).sum(axis=0)
        d_bias = d_logits.sum(axis=(0, 2))[:, None]
        return float(loss), BiGRU(
            d_embeddings.reshape(self.inputs.shape), d_recurrent, d_outputs, d_bias
        )

    def _steps(self, input_ids: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield each time step's hidden state and the activations needed for backpropagation."""
        state = np.zeros(
            (*input_ids.shape[1:], self.inputs.shape[-1]), self.inputs.dtype
        )
        for step_ids in input_ids:
            prev_state = state
            input_proj = self.inputs.take(step_ids, axis=1)
            hidden_proj = state @ self.recurrent
            gates, candidate = input_proj[:2], input_proj[2]
            gates += hidden_proj[:2]
            _sigmoid_inplace(gates)
            candidate += gates[0] * hidden_proj[2]
            np.tanh(candidate, out=candidate)
            state = prev_state - candidate
            state *= gates[1]
            state += candidate
            yield state, prev_state, gates, candidate, hidden_proj[2]

    def _softmax(self, logits: np.ndarray) -> np.ndarray:
        """Sum both directions' logits and apply softmax. The backward direction is reversed to align positions."""
        combined = logits[:, 0] + logits[::-1, 1] + self.bias
        combined -= combined.max(axis=1, keepdims=True)
        np.exp(combined, out=combined)
        return combined / combined.sum(axis=1, keepdims=True)


def train(
    network: BiGRU,
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
    num_steps: int,
    learning_rate: float,
) -> None:
    """Train in place with Adam on (windows, labels) batches, decaying the learning rate linearly to zero."""
    beta1, beta2 = _ADAM_DECAYS
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step, batch in zip(range(1, num_steps + 1), batches):
        _, grads = network.loss_and_gradient(*batch)
        grad_norm = sum(float((grad**2).sum()) for grad in grads) ** 0.5
        step_size = (
            learning_rate
            * (1 - (step - 1) / num_steps)
            * (1 - beta2**step) ** 0.5
            / (1 - beta1**step)
        )
        for weights, grad, first_moment, second_moment in zip(
            network, grads, first_moments, second_moments, strict=True
        ):
            grad = grad * (_MAX_GRADIENT_NORM / max(grad_norm, _MAX_GRADIENT_NORM))
            first_moment += (1 - beta1) * (grad - first_moment)
            second_moment += (1 - beta2) * (grad**2 - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)


def _input_indices(windows: np.ndarray) -> np.ndarray:
    """Return indices into the input embedding table, with shape (step, direction, window)."""
    return np.stack([windows, windows[::-1]], axis=1) + _SYMBOLS * _DIRECTIONS


def _sigmoid_inplace(values: np.ndarray) -> None:
    """Apply the sigmoid function in place, using tanh to avoid overflow."""
    values *= 0.5
    np.tanh(values, out=values)
    values *= 0.5
    values += 0.5
