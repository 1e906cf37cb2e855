"""A bidirectional GRU with attention pooling, and an Adam optimiser.

Arrays have shape ``(step, feature, window)``, so every operation is vectorised across windows.
"""

from dataclasses import dataclass, field

import numpy as np

Weights = dict[str, np.ndarray]

_DIRECTIONS = (slice(None), slice(None, None, -1))


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def init_weights(n_inputs: int, n_hidden: int, rng: np.random.Generator) -> Weights:
    """Initialise random weights, stacking each direction's gates as update, reset, candidate."""
    weights = {
        "input": rng.normal(0, n_inputs**-0.5, (2, 3 * n_hidden, n_inputs)),
        "state": rng.normal(0, 0.5 * n_hidden**-0.5, (2, 3 * n_hidden, n_hidden)),
        "bias": np.zeros((2, 3 * n_hidden, 1)),
        "attention": np.zeros(2 * n_hidden),
        "output": np.zeros(2 * n_hidden),
        "offset": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


@dataclass
class ForwardCache:
    """Activations saved during the forward pass for use in the backward pass."""

    steps: list[tuple[np.ndarray, ...]] = field(default_factory=list)
    pooling: tuple[np.ndarray, ...] = ()


def forward(
    weights: Weights, inputs: np.ndarray, cache: ForwardCache | None = None
) -> np.ndarray:
    """Run the forward pass and return one logit per window."""
    n_steps, _, n_windows = inputs.shape
    n_hidden = weights["state"].shape[2]
    states = np.empty((n_steps, 2, n_hidden, n_windows), inputs.dtype)
    for direction, step_order in enumerate(_DIRECTIONS):
        state = np.zeros((n_hidden, n_windows), inputs.dtype)
        for step in range(n_steps)[step_order]:
            input_proj = (
                weights["input"][direction] @ inputs[step] + weights["bias"][direction]
            )
            state_proj = weights["state"][direction] @ state
            gates = sigmoid(input_proj[: 2 * n_hidden] + state_proj[: 2 * n_hidden])
            candidate = np.tanh(
                input_proj[2 * n_hidden :]
                + gates[n_hidden:] * state_proj[2 * n_hidden :]
            )
            if cache is not None:
                cache.steps.append(
                    (state, gates, candidate, state_proj[2 * n_hidden :])
                )
            states[step, direction] = state = state + gates[:n_hidden] * (
                candidate - state
            )
    states = states.reshape(n_steps, 2 * n_hidden, n_windows)
    attention_scores = weights["attention"] @ states
    attention = np.exp(attention_scores - attention_scores.max(axis=0))
    attention /= attention.sum(axis=0)
    step_logits = weights["output"] @ states
    pooled = (attention * step_logits).sum(axis=0)
    if cache is not None:
        cache.pooling = (states, attention, step_logits - pooled)
    return pooled + weights["offset"]


def backward(
    weights: Weights, inputs: np.ndarray, cache: ForwardCache, d_logits: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Compute the weight and input gradients by backpropagation through time."""
    states, attention, centred_step_logits = cache.pooling
    n_hidden = weights["state"].shape[2]
    d_step_logits = attention * d_logits
    d_attention_scores = d_step_logits * centred_step_logits
    gradients = {name: np.zeros_like(values) for name, values in weights.items()}
    gradients["offset"] += d_logits.sum()
    gradients["output"] += np.einsum("sfw,sw->f", states, d_step_logits)
    gradients["attention"] += np.einsum("sfw,sw->f", states, d_attention_scores)
    d_states = (
        weights["output"][:, None] * d_step_logits[:, None]
        + weights["attention"][:, None] * d_attention_scores[:, None]
    ).reshape(len(inputs), 2, n_hidden, -1)
    d_inputs = np.zeros_like(inputs)
    cached_steps = reversed(cache.steps)
    for direction in (1, 0):
        d_state = 0
        for step in reversed(range(len(inputs))[_DIRECTIONS[direction]]):
            prev_state, gates, candidate, candidate_state_proj = next(cached_steps)
            d_state = d_state + d_states[step, direction]
            d_candidate = d_state * gates[:n_hidden] * (1 - candidate**2)
            d_gates = np.concatenate(
                (d_state * (candidate - prev_state), d_candidate * candidate_state_proj)
            )
            d_gates *= gates * (1 - gates)
            d_input_proj = np.concatenate((d_gates, d_candidate))
            d_state_proj = np.concatenate((d_gates, d_candidate * gates[n_hidden:]))
            gradients["input"][direction] += d_input_proj @ inputs[step].T
            gradients["bias"][direction] += d_input_proj.sum(axis=1, keepdims=True)
            gradients["state"][direction] += d_state_proj @ prev_state.T
            d_inputs[step] += weights["input"][direction].T @ d_input_proj
            d_state = (
                d_state * (1 - gates[:n_hidden])
                + weights["state"][direction].T @ d_state_proj
            )
    return gradients, d_inputs


class Adam:
    """The Adam optimiser (Kingma and Ba, 2015). Updates ``weights`` in place."""

    def __init__(self, weights: Weights, learning_rate: float) -> None:
        self.weights = weights
        self.rate = learning_rate
        self.n_steps = 0
        self.means = {name: np.zeros_like(values) for name, values in weights.items()}
        self.squares = {name: np.zeros_like(values) for name, values in weights.items()}

    def step(self, gradients: Weights) -> None:
        """Apply one bias-corrected update to the weights."""
        self.n_steps += 1
        step_size = (
            self.rate * (1 - 0.999**self.n_steps) ** 0.5 / (1 - 0.9**self.n_steps)
        )
        for name, gradient in gradients.items():
            self.means[name] += 0.1 * (gradient - self.means[name])
            self.squares[name] += 0.001 * (gradient**2 - self.squares[name])
            self.weights[name] -= (
                step_size * self.means[name] / (np.sqrt(self.squares[name]) + 1e-8)
            )
