"""Forward and backward passes of a bidirectional GRU with attention pooling and one logit per sequence.

Arrays are laid out as (step, feature, sequence), so each gate of a step is one contiguous block.
"""

from __future__ import annotations

import numpy as np

Weights = dict[str, np.ndarray]

DIRECTIONS = {"forward": slice(None), "backward": slice(None, None, -1)}


def init_weights(
    input_size: int, hidden_size: int, attention_size: int, rng: np.random.Generator
) -> Weights:
    """Initialize random weights and zero biases. Each direction's gates are stacked as reset, update, candidate."""
    shapes = {
        "attention": (attention_size, 2 * hidden_size),
        "focus": (attention_size,),
        "output": (2 * hidden_size,),
    }
    bias_shapes = {"output_bias": (1,)}
    for direction in DIRECTIONS:
        shapes |= {
            f"{direction}_input": (3 * hidden_size, input_size),
            f"{direction}_state": (3 * hidden_size, hidden_size),
        }
        bias_shapes |= {f"{direction}_bias": (3 * hidden_size, 1)}
    weights = {
        name: rng.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)
        for name, shape in shapes.items()
    }
    return weights | {
        name: np.zeros(shape, np.float32) for name, shape in bias_shapes.items()
    }


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function in a form that cannot overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class BatchPass:
    """A forward pass over a batch of sequences. ``mask`` has shape (step, sequence) and is false at padding."""

    def __init__(
        self,
        weights: Weights,
        inputs: np.ndarray,
        mask: np.ndarray,
        training: bool = False,
    ):
        self._weights, self._inputs = weights, inputs
        self._tapes: dict[str, list] = {direction: [] for direction in DIRECTIONS}
        self._states = np.empty(
            (len(inputs), len(weights["output"]), inputs.shape[2]), inputs.dtype
        )
        for direction, states in zip(DIRECTIONS, np.split(self._states, 2, axis=1)):
            self._recur(direction, states, training)

        self._keys = np.tanh(weights["attention"] @ self._states)
        scores = np.where(mask, weights["focus"] @ self._keys, -np.inf)
        exp_scores = np.exp(scores - scores.max(axis=0))
        self._share = exp_scores / exp_scores.sum(axis=0)
        # The output layer is linear, so pooling its values equals applying it to the pooled states.
        self._values = weights["output"] @ self._states
        self._pooled = (self._share * self._values).sum(axis=0)
        self.logits = self._pooled + weights["output_bias"]

    def gradients(self, d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Backpropagate ``d_logits`` and return the loss gradients with respect to the weights and the inputs."""
        weights = self._weights
        d_values = self._share * d_logits
        d_scores = d_values * (self._values - self._pooled)
        d_keys = weights["focus"][:, None] * d_scores[:, None] * (1 - self._keys**2)
        grads = {
            "output_bias": d_logits.sum(keepdims=True),
            "output": np.einsum("tb,tfb->f", d_values, self._states),
            "focus": np.einsum("tb,tab->a", d_scores, self._keys),
            "attention": _sum_outer_products(d_keys, self._states),
        }
        d_states = (
            weights["output"][:, None] * d_values[:, None]
            + weights["attention"].T @ d_keys
        )
        d_states_by_direction = zip(DIRECTIONS, np.split(d_states, 2, axis=1))
        return grads, sum(
            self._unroll(direction, d_hidden, grads)
            for direction, d_hidden in d_states_by_direction
        )

    def _recur(self, direction: str, states: np.ndarray, training: bool) -> None:
        w_input, w_state, bias = (
            self._weights[f"{direction}_{part}"] for part in ("input", "state", "bias")
        )
        state = np.zeros_like(states[0])
        hidden_size = states.shape[1]
        for step in range(len(states))[DIRECTIONS[direction]]:
            input_proj = w_input @ self._inputs[step]
            state_proj = w_state @ state
            input_proj += bias
            gates = sigmoid(input_proj[:-hidden_size] + state_proj[:-hidden_size])
            reset = gates[:hidden_size]
            update = gates[hidden_size:]
            candidate = np.tanh(
                input_proj[-hidden_size:] + reset * state_proj[-hidden_size:]
            )
            if training:
                self._tapes[direction].append(
                    (step, state, reset, update, candidate, state_proj[-hidden_size:])
                )
            state = states[step] = candidate + update * (state - candidate)

    def _unroll(
        self, direction: str, d_states: np.ndarray, grads: Weights
    ) -> np.ndarray:
        w_input = self._weights[f"{direction}_input"]
        w_state = self._weights[f"{direction}_state"]
        d_input_proj = np.empty(
            (len(d_states), len(w_input), d_states.shape[2]), d_states.dtype
        )
        d_state, d_w_state = 0, 0
        for step, prev_state, reset, update, candidate, state_proj in reversed(
            self._tapes[direction]
        ):
            d_state = d_state + d_states[step]
            d_candidate = d_state * (1 - update) * (1 - candidate**2)
            d_reset = d_candidate * state_proj * reset * (1 - reset)
            d_update = d_state * (prev_state - candidate) * update * (1 - update)
            d_input_proj[step] = np.concatenate([d_reset, d_update, d_candidate])
            d_state_proj = np.concatenate([d_reset, d_update, d_candidate * reset])
            d_w_state = d_w_state + d_state_proj @ prev_state.T
            d_state = d_state * update + w_state.T @ d_state_proj
        grads[f"{direction}_input"] = _sum_outer_products(d_input_proj, self._inputs)
        grads[f"{direction}_state"] = d_w_state
        grads[f"{direction}_bias"] = d_input_proj.sum(axis=(0, 2))[:, None]
        return w_input.T @ d_input_proj


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates weights in place."""

    def __init__(self, weights: Weights, learning_rate: float):
        self._weights = weights
        self._rate = learning_rate
        self._steps = 0
        self._moments = {
            name: (np.zeros_like(value), np.zeros_like(value))
            for name, value in weights.items()
        }

    def step(self, gradients: Weights) -> None:
        """Apply one optimization step to all weights."""
        self._steps += 1
        for name, (first_moment, second_moment) in self._moments.items():
            first_moment += 0.1 * (gradients[name] - first_moment)
            second_moment += 0.001 * (gradients[name] ** 2 - second_moment)
            denominator = np.sqrt(second_moment / (1 - 0.999**self._steps)) + 1e-6
            self._weights[name] -= (
                self._rate * first_moment / (1 - 0.9**self._steps) / denominator
            )


def _sum_outer_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.tensordot(left, right, ((0, 2), (0, 2)))
