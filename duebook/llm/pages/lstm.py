"""A bidirectional LSTM in NumPy that labels every block of a page (based on Leonhardt, Anand and Khosla, 2020)."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from duebook.llm.arrays import lengths_to_offsets, concat_ranges
from duebook.llm.logistic import sigmoid

_EMBEDDING = 48
_STATE = 24
_PAGES_PER_STEP = 24
_LEARNING_RATE = 0.012
_WEIGHT_DECAY = 0.05
_BLOCKS_AT_ONCE = 16_384


class _BatchSchedule:
    """Packed-sequence indices for processing a batch of pages in both directions.

    ``rows[direction, start:stop]`` holds the block indices of one timestep. Pages are sorted by descending length,
    so the active pages are always a prefix of the batch and no padding is needed.
    """

    def __init__(self, lengths: np.ndarray) -> None:
        longest_first = np.argsort(-lengths, kind="stable")
        batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        page_indices = longest_first[concat_ranges(0, batch_sizes)]
        timesteps = np.repeat(np.arange(len(batch_sizes)), batch_sizes)
        offsets = lengths_to_offsets(lengths)
        self.rows = np.stack(
            [
                offsets[page_indices] + timesteps,
                offsets[page_indices + 1] - 1 - timesteps,
            ]
        )
        self.steps = list(pairwise(lengths_to_offsets(batch_sizes).tolist()))

    def in_page_order(self, values: np.ndarray) -> np.ndarray:
        unpacked = np.empty_like(values)
        unpacked[[[0], [1]], self.rows] = values
        return unpacked


class _StepCache(NamedTuple):
    """Input states and activations of one timestep in both directions, cached for backpropagation."""

    state_before: np.ndarray
    cell_before: np.ndarray
    gates: np.ndarray
    proposal: np.ndarray
    squashed: np.ndarray
    state: np.ndarray


class BlockLabeller:
    """A dense embedding layer, a bidirectional LSTM, and a linear output layer over the embedding and both states."""

    def __init__(self, input_dim: int, seed: int = 0) -> None:
        rng = np.random.default_rng(seed)
        weight_shapes = {
            "embed": (input_dim, _EMBEDDING),
            "read": (2, _EMBEDDING, 4 * _STATE),
            "recur": (2, _STATE, 4 * _STATE),
            "score": (_EMBEDDING + 2 * _STATE, 1),
        }
        bias_shapes = {
            "embed_bias": (_EMBEDDING,),
            "gate_bias": (2, 1, 4 * _STATE),
            "score_bias": (1,),
        }
        self.weights = {
            name: rng.normal(0, shape[-2] ** -0.5, shape).astype("f")
            for name, shape in weight_shapes.items()
        }
        self.weights |= {
            name: np.zeros(shape, "f") for name, shape in bias_shapes.items()
        }
        # Gate order is input, forget, output. A forget bias of 1 retains the cell state early in training.
        self.weights["gate_bias"][..., _STATE : 2 * _STATE] = 1

    def probabilities(self, pages: Sequence[np.ndarray]) -> list[np.ndarray]:
        """Return the probability that each block is main text, given one feature matrix per page."""
        return self.read_slices(pages, np.array([len(page) for page in pages]))

    def read_slices(
        self, vectors: Iterable[np.ndarray], lengths: np.ndarray
    ) -> list[np.ndarray]:
        """Compute :meth:`probabilities` for pages of the given ``lengths`` from arbitrarily split feature batches.

        Only embeddings and hidden states are retained, so even very long pages are processed in full in both directions.
        """
        schedule = _BatchSchedule(lengths)
        embeddings = np.concatenate([self._embed(batch) for batch in vectors])
        states = np.empty((2, len(embeddings), _STATE), embeddings.dtype)
        for step, (start, stop) in zip(
            self._read(embeddings, schedule), schedule.steps, strict=True
        ):
            states[:, start:stop] = step.state
        embedding_weights, state_weights = np.split(self.weights["score"], [_EMBEDDING])
        context = schedule.in_page_order(
            states @ state_weights.reshape(2, _STATE, 1)
        ).sum(axis=0)
        logits = (embeddings @ embedding_weights + context)[:, 0] + self.weights[
            "score_bias"
        ]
        return np.split(sigmoid(logits), lengths_to_offsets(lengths)[1:-1])

    def fit(
        self,
        pages: Sequence[np.ndarray],
        labels: Sequence[np.ndarray],
        steps: int,
        seed: int = 0,
    ) -> None:
        """Train with Adam on random mini-batches, decaying the learning rate to zero. Pages must be non-empty."""
        rng = np.random.default_rng(seed)
        first_moments, second_moments = (
            {name: np.zeros_like(weight) for name, weight in self.weights.items()}
            for _ in range(2)
        )
        for step in range(1, steps + 1):
            batch_indices = rng.integers(len(pages), size=_PAGES_PER_STEP)
            gradients = self.gradients(
                [pages[i] for i in batch_indices], [labels[i] for i in batch_indices]
            )
            learning_rate = _LEARNING_RATE * min(1, 2 * (1 - step / steps))
            for name, gradient in gradients.items():
                first_moments[name] += 0.1 * (gradient - first_moments[name])
                second_moments[name] += 0.01 * (gradient**2 - second_moments[name])
                update = (
                    first_moments[name]
                    / (1 - 0.9**step)
                    / (np.sqrt(second_moments[name] / (1 - 0.99**step)) + 1e-6)
                )
                self.weights[name] -= learning_rate * (
                    update + _WEIGHT_DECAY * self.weights[name]
                )

    def gradients(
        self, pages: Sequence[np.ndarray], labels: Sequence[np.ndarray]
    ) -> dict[str, np.ndarray]:
        """Compute the gradients of the mean per-block cross-entropy by backpropagation through time."""
        weights = self.weights
        vectors = np.concatenate(pages)
        schedule = _BatchSchedule(np.array([len(page) for page in pages]))
        embeddings = self._embed(vectors)
        steps = list(self._read(embeddings, schedule))
        features, logits = self._score(
            embeddings, [step.state for step in steps], schedule
        )

        d_logits = ((sigmoid(logits) - np.concatenate(labels)) / len(logits))[:, None]
        d_embeddings, *d_states = np.split(
            d_logits * weights["score"].T, [_EMBEDDING, _EMBEDDING + _STATE], axis=1
        )
        d_gates = self._unread(
            steps, np.stack(d_states)[[[0], [1]], schedule.rows], schedule
        )
        d_embeddings = d_embeddings + schedule.in_page_order(
            d_gates @ weights["read"].swapaxes(1, 2)
        ).sum(axis=0)
        d_embeddings *= embeddings > 0
        return {
            "embed": vectors.T @ d_embeddings,
            "embed_bias": d_embeddings.sum(axis=0),
            "read": embeddings[schedule.rows].swapaxes(1, 2) @ d_gates,
            "recur": np.concatenate(
                [step.state_before for step in steps], axis=1
            ).swapaxes(1, 2)
            @ d_gates,
            "gate_bias": d_gates.sum(axis=1, keepdims=True),
            "score": features.T @ d_logits,
            "score_bias": d_logits.sum(axis=0),
        }

    def _embed(self, vectors: np.ndarray) -> np.ndarray:
        return np.maximum(
            vectors @ self.weights["embed"] + self.weights["embed_bias"], 0
        )

    def _gate_inputs(
        self, embeddings: np.ndarray, schedule: _BatchSchedule
    ) -> Iterator[np.ndarray]:
        """Yield the input projection for each timestep, computed in chunks of many timesteps."""
        chunk_start = chunk_stop = 0
        for start, stop in schedule.steps:
            if stop > chunk_stop:
                chunk_start = start
                chunk_stop = max(stop, start + _BLOCKS_AT_ONCE)
                inputs = (
                    embeddings[schedule.rows[:, chunk_start:chunk_stop]]
                    @ self.weights["read"]
                    + self.weights["gate_bias"]
                )
            yield inputs[:, start - chunk_start : stop - chunk_start]

    def _read(
        self, embeddings: np.ndarray, schedule: _BatchSchedule
    ) -> Iterator[_StepCache]:
        state = cell = np.zeros(
            (2, schedule.steps[0][1] if schedule.steps else 0, _STATE), embeddings.dtype
        )
        for inputs in self._gate_inputs(embeddings, schedule):
            previous = state[:, : inputs.shape[1]], cell[:, : inputs.shape[1]]
            preactivations = inputs + previous[0] @ self.weights["recur"]
            gates = sigmoid(preactivations[..., : 3 * _STATE])
            candidate = np.tanh(preactivations[..., 3 * _STATE :])
            input_gate, forget_gate, output_gate = _split_gates(gates)
            cell = forget_gate * previous[1] + input_gate * candidate
            cell_tanh = np.tanh(cell)
            state = output_gate * cell_tanh
            yield _StepCache(*previous, gates, candidate, cell_tanh, state)

    def _unread(
        self,
        steps: Sequence[_StepCache],
        d_states: np.ndarray,
        schedule: _BatchSchedule,
    ) -> np.ndarray:
        """Backpropagate the hidden state gradients to the gate pre-activations."""
        d_preactivations = np.empty((*d_states.shape[:2], 4 * _STATE), d_states.dtype)
        d_next_state, d_next_cell = np.zeros((2, *steps[0].state.shape), d_states.dtype)
        recurrent_weights_t = np.ascontiguousarray(self.weights["recur"].swapaxes(1, 2))
        for step, (start, stop) in zip(
            reversed(steps), reversed(schedule.steps), strict=True
        ):
            input_gate, forget_gate, output_gate = _split_gates(step.gates)
            d_state = d_states[:, start:stop] + d_next_state[:, : stop - start]
            d_cell = (
                d_state * output_gate * (1 - step.squashed**2)
                + d_next_cell[:, : stop - start]
            )
            d_gates = np.concatenate(
                [
                    d_cell * step.proposal,
                    d_cell * step.cell_before,
                    d_state * step.squashed,
                ],
                2,
            )
            d_preactivations[:, start:stop, : 3 * _STATE] = (
                d_gates * step.gates * (1 - step.gates)
            )
            d_preactivations[:, start:stop, 3 * _STATE :] = (
                d_cell * input_gate * (1 - step.proposal**2)
            )
            d_next_state[:, : stop - start] = (
                d_preactivations[:, start:stop] @ recurrent_weights_t
            )
            d_next_cell[:, : stop - start] = d_cell * forget_gate
        return d_preactivations

    def _score(
        self,
        embeddings: np.ndarray,
        states: Sequence[np.ndarray],
        schedule: _BatchSchedule,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the output layer's input features and the logit for each block."""
        features = np.hstack(
            [embeddings, *schedule.in_page_order(np.concatenate(states, axis=1))]
        )
        return (
            features,
            (features @ self.weights["score"])[:, 0] + self.weights["score_bias"],
        )


def _split_gates(gates: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return (
        gates[..., :_STATE],
        gates[..., _STATE : 2 * _STATE],
        gates[..., 2 * _STATE :],
    )
