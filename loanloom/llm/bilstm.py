"""A NumPy bidirectional LSTM that predicts a probability for each element of a sequence.

Sequences are concatenated in one matrix. Each time step processes all active sequences, longest first,
in both directions at once, so no padding or truncation is needed.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

_DIRECTIONS = np.array([[0], [1]])

Weights = dict[str, np.ndarray]


@dataclass(frozen=True)
class BiLstm:
    """A BiLSTM with a dense embedding layer. The output layer takes the embedding and both hidden states."""

    weights: Weights

    @classmethod
    def initial(
        cls, input_dim: int, embed_dim: int, hidden_dim: int, rng: np.random.Generator
    ) -> "BiLstm":
        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, shape[-2] ** -0.5, shape).astype(np.float32)

        matrices = {
            "embed": init_weights(input_dim, embed_dim),
            "gates": init_weights(2, embed_dim, 4 * hidden_dim),
            "recurrent": init_weights(2, hidden_dim, 4 * hidden_dim),
            "output": init_weights(embed_dim + 2 * hidden_dim, 1),
        }
        biases = {
            f"{name}_bias": 0 * matrices[name][..., :1, :]
            for name in ("embed", "gates", "output")
        }
        # Use a positive forget gate bias so that distant blocks contribute from the first training step.
        biases["gates_bias"][..., hidden_dim : 2 * hidden_dim] = 2
        return cls(matrices | biases)

    def predict(self, inputs: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return self._forward(inputs, offsets, None)[0]

    def gradients(
        self, inputs: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> Weights:
        """Compute the gradients of the mean cross-entropy loss by backpropagation through time."""
        weights, cache = self.weights, []
        probabilities, features = self._forward(inputs, offsets, cache)
        embed_dim = weights["embed"].shape[1]
        hidden_dim = weights["recurrent"].shape[1]
        embedded = features[:, :embed_dim]
        d_output = ((probabilities - labels) / len(labels))[:, None].astype(
            inputs.dtype
        )
        d_features = d_output @ weights["output"].T
        d_states = np.stack(np.split(d_features[:, embed_dim:], 2, axis=1))

        d_gates = np.zeros((2, len(inputs), 4 * hidden_dim), inputs.dtype)
        prev_states = np.zeros_like(d_states)
        d_state, d_cell = np.zeros((2, 2, len(offsets) - 1, hidden_dim), inputs.dtype)
        for (
            rows,
            state,
            cell,
            in_gate,
            forget_gate,
            out_gate,
            candidate,
            cell_tanh,
        ) in reversed(cache):
            active = slice(rows.shape[1])
            d_state_t = d_state[:, active] + d_states[_DIRECTIONS, rows]
            d_cell_t = d_cell[:, active] + d_state_t * out_gate * (1 - cell_tanh**2)
            d_gates_t = np.concatenate(
                [
                    d_cell_t * candidate * in_gate * (1 - in_gate),
                    d_cell_t * cell * forget_gate * (1 - forget_gate),
                    d_state_t * cell_tanh * out_gate * (1 - out_gate),
                    d_cell_t * in_gate * (1 - candidate**2),
                ],
                axis=2,
            )
            d_gates[_DIRECTIONS, rows], prev_states[_DIRECTIONS, rows] = (
                d_gates_t,
                state,
            )
            d_state[:, active], d_cell[:, active] = (
                d_gates_t @ weights["recurrent"].mT,
                d_cell_t * forget_gate,
            )

        d_embed = (
            d_features[:, :embed_dim] + (d_gates @ weights["gates"].mT).sum(axis=0)
        ) * (1 - embedded**2)
        gradients = {"recurrent": prev_states.mT @ d_gates}
        for name, layer_input, delta in (
            ("embed", inputs, d_embed),
            ("gates", embedded, d_gates),
            ("output", features, d_output),
        ):
            gradients[name], gradients[f"{name}_bias"] = (
                layer_input.T @ delta,
                delta.sum(axis=-2, keepdims=True),
            )
        return gradients

    def fitted(
        self,
        batches: Iterable[tuple[np.ndarray, np.ndarray, np.ndarray]],
        learning_rates: Iterable[float],
    ) -> "BiLstm":
        """Return a copy trained with one Adam step per learning rate and ``(inputs, offsets, labels)`` batch."""
        model = BiLstm({name: values.copy() for name, values in self.weights.items()})
        first_moments, second_moments = (
            {name: 0 * values for name, values in self.weights.items()}
            for _ in range(2)
        )
        for step, (lr, batch) in enumerate(zip(learning_rates, batches), 1):
            for name, gradient in model.gradients(*batch).items():
                first_moments[name] += 0.1 * (gradient - first_moments[name])
                second_moments[name] += 0.01 * (gradient**2 - second_moments[name])
                scale = np.sqrt(second_moments[name] / (1 - 0.99**step)) + 1e-8
                model.weights[name] -= (
                    lr * first_moments[name] / (1 - 0.9**step) / scale
                )
        return model

    def _forward(
        self, inputs: np.ndarray, offsets: np.ndarray, cache: list | None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the probabilities and output layer inputs, appending each step's activations to ``cache`` if given."""
        weights = self.weights
        hidden_dim = self.weights["recurrent"].shape[1]
        embedded = np.tanh(inputs @ weights["embed"] + weights["embed_bias"])
        input_projection = embedded @ weights["gates"] + weights["gates_bias"]
        states = np.empty((2, len(inputs), hidden_dim), inputs.dtype)

        lengths = np.diff(offsets)
        order = np.argsort(-lengths, kind="stable")
        starts = np.stack([offsets[:-1], offsets[1:] - 1])[:, order]
        state, cell = np.zeros((2, 2, len(order), hidden_dim), inputs.dtype)
        for step, active in enumerate(
            np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))
        ):
            rows = starts[:, :active] + step * (1 - 2 * _DIRECTIONS)
            state = state[:, :active]
            cell = cell[:, :active]
            logits = input_projection[_DIRECTIONS, rows] + state @ weights["recurrent"]
            gates = _sigmoid(logits[..., : 3 * hidden_dim])
            candidate = np.tanh(logits[..., 3 * hidden_dim :])
            in_gate = gates[..., :hidden_dim]
            forget_gate = gates[..., hidden_dim:-hidden_dim]
            out_gate = gates[..., -hidden_dim:]
            new_cell = forget_gate * cell + in_gate * candidate
            cell_tanh = np.tanh(new_cell)
            if cache is not None:
                cache.append(
                    (
                        rows,
                        state,
                        cell,
                        in_gate,
                        forget_gate,
                        out_gate,
                        candidate,
                        cell_tanh,
                    )
                )
            state, cell = out_gate * cell_tanh, new_cell
            states[_DIRECTIONS, rows] = state
        features = np.hstack([embedded, *states])
        return (
            _sigmoid(features @ weights["output"] + weights["output_bias"])[:, 0],
            features,
        )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
