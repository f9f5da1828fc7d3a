"""Exact top-k search by integer inner product, using score-at-a-time traversal of an impact-ordered index.

Each dimension has a posting list, split into *segments* of equal quantised magnitude. A query processes the segments of
all lists in descending impact order, following Anh and Moffat, "Pruned Query Evaluation Using Pre-Computed Impacts"
(2006). The unread postings give an upper bound on every score, and traversal terminates early only once those bounds
prune all but a few rows. The remaining candidates are then rescored exactly.
"""

import math
from fractions import Fraction
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from tallyward.llm.vectors import (
    SHARD_BYTES,
    SearchFn,
    Vectors,
    filter_finite_vectors,
    deduplicate_queries,
    search_shards,
)

# Fractions of a query's postings after which pruning is attempted. Any earlier, the bounds are too loose to prune.
_PRUNING_CHECKPOINTS = (0.4, 0.65, 0.8, 0.9, 1.0)
# While more than this fraction of a shard's rows are candidates, reading more postings is cheaper than rescoring.
_RESCORE_FRACTION = 0.04
# Well above the rounding error of double-precision sums.
_EPSILON = 1e-9
_MAX_SCORE = 2**63 - 1


def exact_top_k(
    corpus: DataFrame,
    queries: DataFrame,
    k: int = 10,
    *,
    scale: int = 256,
    levels: int = 64,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return the top ``k`` matches for each query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Each component ``x`` is quantised to
    ``floor(scale * x)``, and the score is the inner product of these integers. Ties are broken by the smaller id.
    ``levels`` affects only performance.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. All other vectors are searched,
    regardless of magnitude; scores are clamped to the bigint range. Zero and empty vectors score 0, and shorter vectors
    are zero-padded. A query never matches its own id, and returns all other rows if there are fewer than ``k``.
    Duplicate corpus rows produce duplicate matches; queries are deduplicated by id, keeping the greatest vector. An
    empty input returns an empty DataFrame.
    """
    corpus_vectors = Vectors.measured(filter_finite_vectors(corpus))
    query_vectors = Vectors.measured(
        deduplicate_queries(filter_finite_vectors(queries))
    )
    build_index = partial(_build_shard_index, scale=scale, levels=levels)
    score_fn = partial(_compute_exact_scores, scale=scale)
    return search_shards(
        corpus_vectors, query_vectors, k, build_index, shard_bytes, score_fn, "bigint"
    )


class ImpactIndex:
    """An impact-ordered index over one shard. Calling it with a query returns the candidate rows for the top ``k``."""

    def __init__(self, shard: np.ndarray, levels: int) -> None:
        self._shard = shard
        self._step = max(1.0, np.ceil(np.abs(shard).max() / levels))
        self._rows = []
        self._impacts = []
        self._errors = np.zeros(shard.shape[1])
        segment_sizes = []
        for dimension, components in enumerate(shard.T):
            impacts = np.rint(components / self._step)
            segment_ids = (levels - np.abs(impacts)).astype(np.uint16)
            order = np.argsort(segment_ids, kind="stable")
            self._rows.append(order)
            self._impacts.append(impacts[order])
            self._errors[dimension] = np.abs(components - impacts * self._step).max()
            segment_sizes.append(
                np.bincount(segment_ids, minlength=levels + 1)[:levels]
            )
        self._segment_sizes = np.array(segment_sizes)
        self._segment_bounds = np.cumulative_sum(
            self._segment_sizes, axis=1, include_initial=True
        )
        self._magnitudes = np.arange(levels, -1, -1) * self._step

    def __call__(self, query: np.ndarray, k: int) -> np.ndarray:
        num_rows = len(self._shard)
        if num_rows <= k:
            return np.arange(num_rows)
        weights = np.abs(query).astype(float)
        segment_impacts = np.outer(weights, self._magnitudes[:-1]).ravel()
        segment_order = np.argsort(-segment_impacts)[
            : np.count_nonzero(segment_impacts)
        ]
        posting_offsets = np.cumulative_sum(
            self._segment_sizes.ravel()[segment_order], include_initial=True
        )
        error_bound = (
            weights @ self._errors + _EPSILON * weights.sum() * self._magnitudes[0]
        )

        scores = np.zeros(num_rows)
        cursors = np.zeros(len(query), np.int64)
        for fraction in _PRUNING_CHECKPOINTS:
            segments = segment_order[
                : np.searchsorted(
                    posting_offsets, fraction * posting_offsets[-1], "right"
                )
                - 1
            ]
            segment_counts = np.bincount(
                segments // self._segment_sizes.shape[1], minlength=len(query)
            )
            next_cursors = self._segment_bounds[np.arange(len(query)), segment_counts]
            self._accumulate(scores, query, cursors, next_cursors)
            cursors = next_cursors
            unread_bound = weights @ np.where(
                cursors < self._segment_bounds[:, -1],
                self._magnitudes[segment_counts],
                0,
            )
            top_rows = np.argpartition(scores, -k)[-k:]
            # The lowest exact score in the current top k is a safe threshold: prune rows whose upper bound is below it.
            candidates = np.flatnonzero(
                scores
                >= (self._shard[top_rows] @ query).min() - unread_bound - error_bound
            )
            if len(candidates) <= max(2 * k, _RESCORE_FRACTION * num_rows):
                break
        return candidates

    def _accumulate(
        self,
        scores: np.ndarray,
        query: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> None:
        """Add the pending segments to ``scores``. A list's segments are contiguous, so they are read as one slice."""
        posting_lists = zip(
            self._rows,
            self._impacts,
            (query * self._step).tolist(),
            starts.tolist(),
            ends.tolist(),
        )
        for rows, impacts, weight, start, end in posting_lists:
            if start < end:
                np.add.at(scores, rows[start:end], impacts[start:end] * weight)


def _build_shard_index(shard: np.ndarray, scale: int, levels: int) -> SearchFn:
    """Index a shard and return its search function.

    Outlier rows would coarsen the quantisation of all other rows, so they are excluded from the index and always
    rescored.
    """
    is_outlier = _is_outlier(shard, scale)
    indexed_rows = np.flatnonzero(~is_outlier)
    outlier_rows = np.flatnonzero(is_outlier)
    index = (
        ImpactIndex(_quantize(shard[indexed_rows], scale), levels)
        if len(indexed_rows)
        else None
    )

    def search(query: np.ndarray, k: int) -> np.ndarray:
        if index is None or _is_outlier(query, scale):
            return np.arange(len(shard))
        return np.sort(
            np.concatenate(
                [indexed_rows[index(_quantize(query, scale), k)], outlier_rows]
            )
        )

    return search


def _compute_exact_scores(
    rows: np.ndarray, query: np.ndarray, scale: int
) -> np.ndarray:
    """Compute inner products in int64, falling back to arbitrary-precision integers where they could overflow."""
    scores = np.zeros(len(rows), np.int64)
    may_overflow = _is_outlier(rows, scale) | _is_outlier(query, scale)
    if not may_overflow.all():
        scores[~may_overflow] = _quantize(rows[~may_overflow], scale) @ _quantize(
            query, scale
        )
    for i in np.flatnonzero(may_overflow):
        quantized = (
            [math.floor(Fraction(component) * scale) for component in vector]
            for vector in (rows[i], query)
        )
        scores[i] = max(-_MAX_SCORE - 1, min(math.sumprod(*quantized), _MAX_SCORE))
    return scores


def _is_outlier(vectors: np.ndarray, scale: int) -> np.ndarray:
    return (
        np.abs(vectors).max(axis=-1)
        > math.sqrt(_MAX_SCORE / vectors.shape[-1]) / scale / 2
    )


def _quantize(vectors: np.ndarray, scale: int) -> np.ndarray:
    return np.floor(vectors * scale).astype(np.int64)
