"""Word tokenization and hashing. Words are delimited by ASCII whitespace."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyward.llm.arrays import (
    lengths_to_offsets,
    arrow_to_bytes,
    concat_ranges,
    segment_sums,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_LANE_BYTES = 8
_LANE_MASKS = np.array([256**size - 1 for size in range(_LANE_BYTES + 1)], np.uint64)
# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_MIX_FIRST = 0xBF58476D1CE4E5B9
_MIX_SECOND = 0x94D049BB133111EB


def word_count(text: Column) -> Column:
    """Count the words in ``text``, returning zero for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def normalize_whitespace(text: Column) -> Column:
    """Collapse whitespace to single spaces and trim, returning an empty string for null."""
    return F.trim(
        F.regexp_replace(F.coalesce(text, F.lit("")), r"\s(?:\s+|(?<! ))", " ")
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function, so that every output bit depends on all input bits."""
    values = values + np.uint64(_GOLDEN)
    for shift, multiplier in ((30, _MIX_FIRST), (27, _MIX_SECOND)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(multiplier)
    values ^= values >> np.uint64(31)
    return values


@dataclass(frozen=True)
class Words:
    """A batch of tokenized texts. Word ``i`` is ``data[starts[i]:ends[i]]``; ``bounds`` holds per-text word offsets."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray) -> "Words":
        # Padding separates the texts and keeps a full-lane read at the end of the last word in bounds.
        padded = pc.binary_join_element_wise(
            texts.cast(pa.binary()).fill_null(b""), b"", b" " * _LANE_BYTES
        )
        data, text_offsets = arrow_to_bytes(padded)
        is_word_byte = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        starts, ends = (
            np.flatnonzero(np.diff(is_word_byte, prepend=False)).reshape(-1, 2).T.copy()
        )
        return cls(data, starts, ends, np.searchsorted(starts, text_offsets))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, reading all of its bytes in 8-byte lanes."""
        if not len(self.starts):
            return np.zeros(0, np.uint64)
        lanes = np.ndarray(
            len(self.data) - _LANE_BYTES + 1, "<u8", self.data, strides=(1,)
        )
        lengths = self.ends - self.starts
        hashes = mix64(
            lanes[self.starts] & _LANE_MASKS[np.minimum(lengths, _LANE_BYTES)]
        ) + lengths.view(np.uint64)

        long_word_idx = np.flatnonzero(lengths > _LANE_BYTES)
        tail_counts = (lengths[long_word_idx] - 1) // _LANE_BYTES
        word_idx = np.repeat(long_word_idx, tail_counts)
        offsets = concat_ranges(np.ones_like(tail_counts), tail_counts) * _LANE_BYTES
        tail_lanes = (
            lanes[self.starts[word_idx] + offsets]
            & _LANE_MASKS[np.minimum(lengths[word_idx] - offsets, _LANE_BYTES)]
        )
        hashes[long_word_idx] += segment_sums(
            mix64(mix64(tail_lanes) + offsets.view(np.uint64)),
            lengths_to_offsets(tail_counts),
        )
        return hashes


def window_starts(bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index of every ``width``-word window within a single text, and the per-text window offsets."""
    counts = np.maximum(np.diff(bounds) - width + 1, 0)
    return concat_ranges(bounds[:-1], counts), lengths_to_offsets(counts)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a polynomial rolling hash of ``hashes[i:i + width]`` for every ``i``, computed by doubling the width."""
    if len(hashes) < width:
        return hashes[:0]
    rolling_hashes, current_width = hashes, 1
    for bit in f"{width:b}"[1:]:
        rolling_hashes = (
            rolling_hashes[:-current_width]
            * np.uint64(pow(_GOLDEN, current_width, 2**64))
            + rolling_hashes[current_width:]
        )
        current_width *= 2
        if bit == "1":
            rolling_hashes = (
                rolling_hashes[:-1] * np.uint64(_GOLDEN) + hashes[current_width:]
            )
            current_width += 1
    return mix64(rolling_hashes)
