"""A bidirectional LSTM in NumPy that classifies each leaf in a page's leaf sequence as main text or boilerplate."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from pyspark.sql import SparkSession

from tallyward.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)
from tallyward.llm.extraction.features import NUM_DENSE_FEATURES, FeatureBags, Features
from tallyward.storage import create_record, read_json_record

_EMBEDDING_DIMS = {"paths": 12, "words": 4}
_DENSE, _STATE = 32, 16
_POOLING_SMOOTHING = 4

Arrays = dict[str, np.ndarray]


@dataclass(frozen=True)
class BlockLabeller:
    """The model's vocabularies and weights.

    ``vocabularies`` map hash slots to embedding indices. Embedding 0 is fixed at zero and is shared by all slots that
    are too rare to learn.
    """

    vocabularies: Arrays
    weights: Arrays

    @classmethod
    def untrained(
        cls, vocabularies: Arrays, rng: np.random.Generator
    ) -> "BlockLabeller":
        def init_weights(*shape: int) -> np.ndarray:
            return rng.standard_normal(shape) / np.sqrt(shape[-2])

        weights = {
            **{
                bag: np.zeros((dim, vocabularies[bag].max() + 1))
                for bag, dim in _EMBEDDING_DIMS.items()
            },
            "dense": init_weights(
                sum(_EMBEDDING_DIMS.values()) + NUM_DENSE_FEATURES, _DENSE
            ),
            "dense_bias": np.zeros(_DENSE),
            "gates": init_weights(2, _DENSE, 4 * _STATE),
            "recurrent": init_weights(2, _STATE, 4 * _STATE),
            # Gate order is input, forget, output, candidate. The forget gate bias starts at 1 to retain cell state.
            "gate_bias": np.tile(np.repeat([0.0, 1.0, 0.0, 0.0], _STATE), (2, 1, 1)),
            "output": init_weights(_DENSE + 2 * _STATE, 1)[:, 0],
            "output_bias": np.zeros(1),
        }
        return cls(
            vocabularies,
            {name: values.astype(np.float32) for name, values in weights.items()},
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BlockLabeller":
        """Load the labeller saved at ``path``, so later crawls can reuse it without retraining."""
        if (record := read_json_record(spark, path)) is None:
            raise FileNotFoundError(path)
        return cls(
            **{
                field: {name: np.array(*saved) for name, saved in record[field].items()}
                for field in record
            }
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the labeller losslessly as JSON to a new ``path`` on any file system that Spark can access."""
        record = {
            field: {
                name: [values.tolist(), values.dtype.name]
                for name, values in arrays.items()
            }
            for field, arrays in vars(self).items()
        }
        if not create_record(spark, path, record):
            raise FileExistsError(path)

    def scores(self, features: Features) -> np.ndarray:
        """Return the log odds that each leaf is main text."""
        return _ForwardPass(self, features).scores

    def gradients(
        self, features: Features, labels: np.ndarray, sample_weights: np.ndarray
    ) -> Arrays:
        """Return the gradients of the cross-entropy loss against ``labels``, weighting leaves by ``sample_weights``."""
        forward = _ForwardPass(self, features)
        return forward.backward((_sigmoid(forward.scores) - labels) * sample_weights)


class _ForwardPass:
    """A forward pass over a batch of pages that caches the activations needed by the backward pass.

    Leaves are arranged as packed sequences: time step ``t`` holds leaf ``t`` of every page that is long enough, longest
    pages first. No page is padded or truncated. The first axis of the recurrent arrays is the LSTM direction.
    """

    def __init__(self, labeller: BlockLabeller, features: Features) -> None:
        weights = self._weights = labeller.weights
        self._bags = {
            bag: _MeanPooling(getattr(features, bag), labeller.vocabularies[bag])
            for bag in _EMBEDDING_DIMS
        }
        self._inputs = np.hstack(
            [
                *(self._bags[bag].pool(weights[bag]) for bag in _EMBEDDING_DIMS),
                features.measures,
            ]
        )
        self._dense = np.tanh(self._inputs @ weights["dense"] + weights["dense_bias"])

        lengths = np.diff(features.bounds)
        page_order = np.argsort(-lengths, kind="stable")
        batch_sizes = np.searchsorted(
            -lengths[page_order], -np.arange(lengths.max(initial=0))
        )
        page_ids = page_order[concat_ranges(np.zeros_like(batch_sizes), batch_sizes)]
        step_ids = offsets_to_segment_ids(lengths_to_offsets(batch_sizes))
        self._order = np.stack(
            [
                features.bounds[page_ids] + step_ids,
                features.bounds[page_ids + 1] - 1 - step_ids,
            ]
        )
        self._steps = list(pairwise(lengths_to_offsets(batch_sizes).tolist()))

        gates = self._gates = (
            self._dense[self._order] @ weights["gates"] + weights["gate_bias"]
        )
        states, self._cells, self._states_before, self._cells_before = np.zeros(
            (4, 2, len(page_ids), _STATE), gates.dtype
        )
        state = cell = np.zeros((2, len(lengths), _STATE), gates.dtype)
        for start, end in self._steps:
            state = state[:, : end - start]
            cell = cell[:, : end - start]
            step_slice = np.s_[:, start:end]
            self._states_before[step_slice], self._cells_before[step_slice] = (
                state,
                cell,
            )
            preactivations = gates[step_slice] + state @ weights["recurrent"]
            gates[step_slice] = np.concatenate(
                [
                    _sigmoid(preactivations[..., :-_STATE]),
                    np.tanh(preactivations[..., -_STATE:]),
                ],
                -1,
            )
            input_gate, forget_gate, output_gate, candidate = _split_gates(
                gates[step_slice]
            )
            self._cells[step_slice] = cell = forget_gate * cell + input_gate * candidate
            states[step_slice] = state = output_gate * np.tanh(cell)

        self._places = np.argsort(self._order)
        self._hidden = np.hstack(
            [self._dense, states[0, self._places[0]], states[1, self._places[1]]]
        )
        self.scores = self._hidden @ weights["output"] + weights["output_bias"]

    def backward(self, d_scores: np.ndarray) -> Arrays:
        """Run backpropagation through time. ``d_x`` is the gradient of the loss with respect to ``x``."""
        weights = self._weights
        d_dense, d_forward, d_backward = np.split(
            np.outer(d_scores, weights["output"]), [_DENSE, -_STATE], axis=1
        )
        d_states = np.stack([d_forward[self._order[0]], d_backward[self._order[1]]])

        input_gate, forget_gate, output_gate, candidate = _split_gates(self._gates)
        tanh_cells = np.tanh(self._cells)
        local_grads = [
            candidate * input_gate * (1 - input_gate),
            self._cells_before * forget_gate * (1 - forget_gate),
            tanh_cells * output_gate * (1 - output_gate),
        ]
        d_gates = np.concatenate([*local_grads, input_gate * (1 - candidate**2)], -1)
        state_wrt_cell = output_gate * (1 - tanh_cells**2)
        d_state_next = d_cell_next = d_states[:, :0]
        for start, end in reversed(self._steps):
            step_slice = np.s_[:, start:end]
            carry_slice = np.s_[:, : d_state_next.shape[1]]
            d_state = d_states[step_slice]
            d_state[carry_slice] += d_state_next
            d_cell = d_state * state_wrt_cell[step_slice]
            d_cell[carry_slice] += d_cell_next
            d_gates[step_slice] *= np.concatenate([d_cell, d_cell, d_state, d_cell], -1)
            d_state_next = d_gates[step_slice] @ weights["recurrent"].mT
            d_cell_next = d_cell * forget_gate[step_slice]

        d_lstm_inputs = d_gates @ weights["gates"].mT
        d_dense = (
            d_dense
            + d_lstm_inputs[0, self._places[0]]
            + d_lstm_inputs[1, self._places[1]]
        ) * (1 - self._dense**2)
        d_bags = np.split(
            d_dense @ weights["dense"].T,
            np.cumsum(list(_EMBEDDING_DIMS.values())),
            axis=1,
        )
        return {
            **{
                bag: self._bags[bag].spread(d_bag, weights[bag])
                for bag, d_bag in zip(_EMBEDDING_DIMS, d_bags)
            },
            "dense": self._inputs.T @ d_dense,
            "dense_bias": d_dense.sum(axis=0),
            "gates": self._dense[self._order].mT @ d_gates,
            "recurrent": self._states_before.mT @ d_gates,
            "gate_bias": d_gates.sum(axis=1, keepdims=True),
            "output": d_scores @ self._hidden,
            "output_bias": d_scores.sum(keepdims=True),
        }


class _MeanPooling:
    """Mean-pools each bag's embeddings with additive smoothing, so neither one word nor thousands dominate a leaf."""

    def __init__(self, bags: FeatureBags, vocabulary: np.ndarray) -> None:
        self._columns = vocabulary[bags.slots]
        self._starts = bags.bounds[:-1]
        self._sizes = np.diff(bags.bounds)
        self._scales = (_POOLING_SMOOTHING / (self._sizes + _POOLING_SMOOTHING)).astype(
            np.float32
        )[:, None]

    def pool(self, embeddings: np.ndarray) -> np.ndarray:
        sums = [
            np.add.reduceat(row.take(self._columns), self._starts) for row in embeddings
        ]
        return np.column_stack(sums) * self._scales

    def spread(self, d_pooled: np.ndarray, embeddings: np.ndarray) -> np.ndarray:
        d_sums = (d_pooled * self._scales).T
        d_embeddings = np.stack(
            [
                np.bincount(self._columns, row.repeat(self._sizes), embeddings.shape[1])
                for row in d_sums
            ]
        )
        d_embeddings[:, 0] = 0
        return d_embeddings.astype(embeddings.dtype)


def _split_gates(gates: np.ndarray) -> list[np.ndarray]:
    return [
        gates[..., start : start + _STATE] for start in range(0, 4 * _STATE, _STATE)
    ]


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
