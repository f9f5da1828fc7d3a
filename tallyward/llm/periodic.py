"""Detect periodic runs (word-level tandem repeats), such as those produced by looping generators and broken scrapers.

A run of period ``q`` has at least ``q`` consecutive words that repeat ``q`` words later, so sampling every ``q``-th
word is sufficient. Across all periods this harmonic grid has about ``n log n`` points, and forward and backward longest
common extension (LCE) queries from a point recover the full run containing it. Each text is processed within its input
partition, so no shuffle is needed.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.llm.arrays import (
    lengths_to_offsets,
    to_list_array,
    concat_ranges,
    segment_sums,
)
from tallyward.llm.columns import with_arrow_columns
from tallyward.llm.extensions import LceIndex

_RESULT_SCHEMA = "n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"
_POINT_BATCH_SIZE = 2**18


def find_periodic_runs(docs: DataFrame, min_length: int = 12) -> DataFrame:
    """Add ``n_words``, all ``runs`` in the full ``text`` ordered by start and period, and the ``collapsed`` text.

    A run is a maximal periodic span of at least ``min_length`` words and at least twice its smallest ``period``. Its
    ``start`` is a zero-based word index. Runs may overlap and nest. ``collapsed`` drops the words after each run's
    first period and joins the rest with single spaces. Words are compared exactly, never by fingerprint.

    A null or blank text has no runs and collapses to an empty string. Duplicate rows get identical results, and empty
    input returns an empty result. Other columns pass through; those with the same name as an output column are replaced.
    """
    if min_length < 2:
        raise ValueError("A run has at least two words.")
    return with_arrow_columns(
        docs,
        F.col("text").cast("string"),
        lambda: partial(_analyse_batch, min_length),
        _RESULT_SCHEMA,
    )


def longest_run(runs_col: str = "runs") -> str:
    """Return a SQL expression for the longest run, or null if none. Ties are broken by smallest start, then period."""
    return f"array_min(transform({runs_col}, run -> struct(-run.length AS shortness, run))).run"


def find_maximal_runs(
    symbols: np.ndarray, text_starts: np.ndarray, sizes: np.ndarray, min_length: int
) -> np.ndarray:
    """Return a (start, length, period) row for each run in the texts given by ``text_starts`` and ``sizes``.

    Each text must be preceded and followed by a unique sentinel symbol.
    """
    forward_lce = LceIndex(symbols)
    backward_lce = LceIndex(symbols[::-1])
    run_batches = [np.zeros((0, 3), np.int64)]
    for points, periods in _iter_harmonic_grid(text_starts, sizes, min_length):
        match_indices = np.flatnonzero(symbols[points] == symbols[points + periods])
        points = points[match_indices]
        periods = periods[match_indices]
        left_lengths = backward_lce.extensions(
            len(symbols) - points, len(symbols) - points - periods
        )
        is_first_point = left_lengths < _grid_spacing(periods, min_length)
        points = points[is_first_point]
        periods = periods[is_first_point]
        left_lengths = left_lengths[is_first_point]
        lengths = (
            left_lengths + forward_lce.extensions(points, points + periods) + periods
        )
        candidates = np.column_stack([points - left_lengths, lengths, periods])
        run_batches.append(candidates[lengths >= np.maximum(min_length, 2 * periods)])
    return _deduplicate_runs(np.concatenate(run_batches))


def _grid_spacing(periods: np.ndarray, min_length: int) -> np.ndarray:
    """Return the minimum number of consecutive words in a run that repeat one period later."""
    return np.maximum(periods, min_length - periods)


def _iter_harmonic_grid(
    text_starts: np.ndarray, sizes: np.ndarray, min_length: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of grid points and their periods, such that every run contains a point of its period."""
    periods = concat_ranges(np.ones_like(sizes), sizes // 2)
    origins = np.repeat(text_starts, sizes // 2)
    spacings = _grid_spacing(periods, min_length)
    counts = (np.repeat(sizes, sizes // 2) - periods) // spacings
    splits = np.flatnonzero(np.diff(np.cumsum(counts) // _POINT_BATCH_SIZE)) + 1
    for origin, period, spacing, count in zip(
        *(np.split(arr, splits) for arr in (origins, periods, spacings, counts))
    ):
        offsets = (
            concat_ranges(np.ones_like(count), count) * np.repeat(spacing, count) - 1
        )
        yield np.repeat(origin, count) + offsets, np.repeat(period, count)


def _deduplicate_runs(candidates: np.ndarray) -> np.ndarray:
    """Keep the smallest period per span, since a run is also detected at each period multiple that fits twice."""
    candidates = candidates[np.lexsort(candidates.T[::-1])]
    runs = candidates[np.diff(candidates[:, :2], axis=0, prepend=-1).any(axis=1)]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _analyse_batch(min_length: int, texts: pa.Array) -> list[pa.Array]:
    tokens = pc.ascii_split_whitespace(texts.fill_null(""))
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    words = tokens.values.filter(is_word)
    sizes = segment_sums(is_word, tokens.offsets.to_numpy())
    bounds = lengths_to_offsets(sizes)
    boundary_indices = np.arange(len(sizes) + 1)
    symbols = np.insert(
        words.dictionary_encode().indices.to_numpy(),
        bounds,
        len(words) + boundary_indices,
    )
    text_starts = (bounds + boundary_indices + 1)[:-1]

    starts, lengths, periods = find_maximal_runs(
        symbols, text_starts, sizes, min_length
    ).T
    text_indices = np.searchsorted(text_starts, starts, "right") - 1
    starts = starts - text_starts[text_indices]
    runs = pa.StructArray.from_arrays(
        [starts, lengths, periods], ["start", "length", "period"]
    )

    global_starts = bounds[text_indices] + starts
    start_counts, end_counts = (
        np.bincount(global_starts + offsets, minlength=len(words) + 1)
        for offsets in (periods, lengths)
    )
    keep_mask = np.cumsum(start_counts - end_counts)[:-1] == 0
    retained_words = to_list_array(
        words.filter(keep_mask), lengths_to_offsets(segment_sums(keep_mask, bounds))
    )
    collapsed = pc.binary_join(retained_words, pa.scalar(" ", texts.type))
    return [
        pa.array(sizes),
        to_list_array(runs, np.searchsorted(text_indices, boundary_indices)),
        collapsed,
    ]
