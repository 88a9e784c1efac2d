"""A small NumPy bidirectional LSTM for binary sequence labelling.

Sequences are concatenated into flat arrays (see `arrays`) and processed together at each timestep, without padding.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

from tallyhouse.llm.arrays import sigmoid

_DIRECTIONS = ("forward", "backward")


@dataclass(frozen=True)
class BiLstm:
    """An embedding layer, one LSTM per direction, and an output layer over the embedding and both hidden states."""

    weights: dict[str, np.ndarray]

    @classmethod
    def untrained(
        cls, input_dim: int, hidden_dim: int, rng: np.random.Generator
    ) -> BiLstm:
        shapes = {"embedding": (input_dim, hidden_dim), "output": (3 * hidden_dim + 1,)}
        shapes |= dict.fromkeys(_DIRECTIONS, (2 * hidden_dim + 1, 4 * hidden_dim))
        weights = {
            name: rng.normal(0, 0.1, shape).astype(np.float32)
            for name, shape in shapes.items()
        }
        for direction in _DIRECTIONS:
            # Initialize some cells with a high forget-gate bias so long-range dependencies can be learned.
            weights[direction][-1, hidden_dim : 2 * hidden_dim] += np.linspace(
                -1, 3, hidden_dim
            )
        return cls(weights)

    def embed(self, inputs: np.ndarray) -> np.ndarray:
        """Project inputs to embeddings for the LSTMs. Rows are independent, so wide inputs can be batched."""
        return np.tanh(inputs @ self.weights["embedding"])

    def logits(self, embeddings: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the positive-class logit at each timestep, conditioned on the full sequence."""
        states = [
            self._run(direction, embeddings, offsets) for direction in _DIRECTIONS
        ]
        return _concat_with_bias(embeddings, *states) @ self.weights["output"]

    def gradients(
        self, inputs: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the gradient of the mean log loss for each weight using backpropagation through time."""
        embeddings = self.embed(inputs)
        tapes = {direction: [] for direction in _DIRECTIONS}
        states = [
            self._run(direction, embeddings, offsets, tapes[direction])
            for direction in _DIRECTIONS
        ]
        features = _concat_with_bias(embeddings, *states)
        d_logits = (sigmoid(features @ self.weights["output"]) - labels) / len(labels)
        grads = {"output": d_logits @ features}
        d_embeddings, *d_states = np.hsplit(
            np.outer(d_logits, self.weights["output"][:-1]), 3
        )
        for direction, d_hidden in zip(_DIRECTIONS, d_states, strict=True):
            grads[direction] = self._unwind(
                direction, tapes[direction], d_hidden, d_embeddings
            )
        return {**grads, "embedding": inputs.T @ (d_embeddings * (1 - embeddings**2))}

    def fit(
        self,
        batches: Iterable[tuple[np.ndarray, np.ndarray, np.ndarray]],
        lr_schedule: Iterable[float],
    ) -> None:
        """Run one Adam step with light weight decay for each (inputs, offsets, labels) batch and learning rate."""
        exp_avg, exp_avg_sq = (
            {name: np.zeros_like(value) for name, value in self.weights.items()}
            for _ in range(2)
        )
        for step, (lr, batch) in enumerate(zip(lr_schedule, batches, strict=False), 1):
            for name, grad in self.gradients(*batch).items():
                exp_avg[name] += 0.1 * (grad - exp_avg[name])
                exp_avg_sq[name] += 0.01 * (grad**2 - exp_avg_sq[name])
                update = (
                    exp_avg[name]
                    / (1 - 0.9**step)
                    / (np.sqrt(exp_avg_sq[name] / (1 - 0.99**step)) + 1e-5)
                )
                self.weights[name] -= lr * (update + 0.02 * self.weights[name])

    def _run(
        self,
        direction: str,
        embeddings: np.ndarray,
        offsets: np.ndarray,
        tape: list | None = None,
    ) -> np.ndarray:
        hidden_dim = embeddings.shape[1]
        states = np.empty_like(embeddings)
        hidden = cell = np.zeros((len(offsets) - 1, hidden_dim), embeddings.dtype)
        for rows in _iter_timesteps(offsets, direction):
            step_input = _concat_with_bias(embeddings[rows], hidden[: len(rows)])
            prev_cell = cell[: len(rows)]
            preactivations = (
                (step_input @ self.weights[direction])
                .reshape(len(rows), 4, hidden_dim)
                .swapaxes(0, 1)
            )
            (input_gate, forget_gate, output_gate), candidate = sigmoid(
                preactivations[:3]
            ), np.tanh(preactivations[3])
            cell = forget_gate * prev_cell + input_gate * candidate
            cell_tanh = np.tanh(cell)
            states[rows] = hidden = output_gate * cell_tanh
            if tape is not None:
                tape.append(
                    (
                        rows,
                        step_input,
                        prev_cell,
                        input_gate,
                        forget_gate,
                        output_gate,
                        candidate,
                        cell_tanh,
                    )
                )
        return states

    def _unwind(
        self, direction: str, tape: list, d_states: np.ndarray, d_embeddings: np.ndarray
    ) -> np.ndarray:
        """Backpropagate one direction, returning its weight gradient and accumulating into `d_embeddings` in place."""
        weights = self.weights[direction]
        hidden_dim = d_states.shape[1]
        d_weights = np.zeros_like(weights)
        d_hidden_next, d_cell_next = np.zeros(
            (2, len(tape[0][0]), hidden_dim), weights.dtype
        )
        for (
            rows,
            step_input,
            prev_cell,
            input_gate,
            forget_gate,
            output_gate,
            candidate,
            cell_tanh,
        ) in reversed(tape):
            active = slice(len(rows))
            d_hidden = d_states[rows] + d_hidden_next[active]
            d_cell = d_cell_next[active] + d_hidden * output_gate * (1 - cell_tanh**2)
            d_preactivations = np.hstack(
                (
                    d_cell * candidate * input_gate * (1 - input_gate),
                    d_cell * prev_cell * forget_gate * (1 - forget_gate),
                    d_hidden * cell_tanh * output_gate * (1 - output_gate),
                    d_cell * input_gate * (1 - candidate**2),
                )
            )
            d_weights += step_input.T @ d_preactivations
            d_step_input = d_preactivations @ weights.T
            d_embeddings[rows] += d_step_input[:, :hidden_dim]
            d_hidden_next[active], d_cell_next[active] = (
                d_step_input[:, hidden_dim:-1],
                d_cell * forget_gate,
            )
        return d_weights


def _iter_timesteps(offsets: np.ndarray, direction: str) -> Iterator[np.ndarray]:
    """Yield the row indices for each timestep: one per active sequence, longest sequence first."""
    lengths = np.diff(offsets)
    order = np.argsort(-lengths, kind="stable")
    start_rows, stride = (
        (offsets[:-1][order], 1)
        if direction == "forward"
        else (offsets[1:][order] - 1, -1)
    )
    for step, num_active in enumerate(
        np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))
    ):
        yield start_rows[:num_active] + stride * step


def _concat_with_bias(*arrays: np.ndarray) -> np.ndarray:
    return np.concatenate(
        (*arrays, np.ones((len(arrays[0]), 1), arrays[0].dtype)), axis=1
    )
