"""Longest common extension (LCE) queries that need only a fifth of all suffixes to be sorted.

The sampled suffixes start at the residues of a difference cover, as in Burkhardt and Kärkkäinen, "Fast Lightweight
Suffix Array Construction and Checking" (2003). For any two positions, some small offset moves both onto samples. The
symbols up to that offset are compared directly, and the rest is a range minimum query over the samples' longest common
prefix (LCP) array.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# A perfect difference cover: every residue modulo 31 is the difference of two of these.
MODULUS = 31
DIFFERENCE_COVER = (0, 1, 3, 8, 12, 18)

# For each distance, a residue x in the cover such that x + distance is also in the cover.
_COVER_OFFSETS = np.array(
    [
        next(
            x for x in DIFFERENCE_COVER if (x + distance) % MODULUS in DIFFERENCE_COVER
        )
        for distance in range(MODULUS)
    ]
)
_PLACE = np.searchsorted(DIFFERENCE_COVER, np.arange(MODULUS))


class LceIndex:
    """Index for longest common extension queries over ``symbols``, which must be integers in [0, 2**31)."""

    def __init__(self, symbols: np.ndarray) -> None:
        # Padding symbols are unique and never match, so comparisons need no bounds checks.
        padding = symbols.max(initial=0) + 1 + np.arange(3 * MODULUS)
        self._symbols = np.concatenate([symbols, padding]).astype(np.uint32)
        self.samples = (
            np.arange(len(symbols) // MODULUS + 2)[:, None] * MODULUS + DIFFERENCE_COVER
        ).ravel()
        *coarser_ranks, self._ranks = self._ranks_by_doubling()
        self._minima = _build_sparse_table(self._neighbour_extensions(coarser_ranks))

    def extensions(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the LCP lengths of the suffixes at positions ``left`` and ``right``, which must differ."""
        offsets = (_COVER_OFFSETS[(right - left) % MODULUS] - left) % MODULUS
        match_lengths = self._compared(left, right, offsets)
        at_sample = np.flatnonzero(match_lengths == offsets)
        left_ranks, right_ranks = (
            self._rank_at(positions[at_sample] + offsets[at_sample])
            for positions in (left, right)
        )
        low = np.minimum(left_ranks, right_ranks)
        high = np.maximum(left_ranks, right_ranks)
        level = np.frexp(high - low)[1] - 1
        match_lengths[at_sample] += np.minimum(
            self._minima[level, low], self._minima[level, high - (1 << level)]
        )
        return match_lengths

    def _rank_at(self, samples: np.ndarray) -> np.ndarray:
        return self._ranks[
            samples // MODULUS * len(DIFFERENCE_COVER) + _PLACE[samples % MODULUS]
        ]

    def _compared(
        self, left: np.ndarray, right: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Compute match lengths, capped at ``limits``, by comparing one symbol at a time."""
        match_lengths = np.zeros(len(left), np.int64)
        active = np.flatnonzero(limits)
        offset = 0
        while len(active):
            active = active[
                self._symbols[left[active] + offset]
                == self._symbols[right[active] + offset]
            ]
            offset += 1
            match_lengths[active] = offset
            active = active[limits[active] > offset]
        return match_lengths

    def _ranks_by_doubling(self) -> list[np.ndarray]:
        """Rank samples by prefix doubling. Level ``k`` uses ``MODULUS * 2**k`` symbols; the last level has no ties."""
        prefixes = sliding_window_view(self._symbols.astype(">u4"), MODULUS)[
            self.samples
        ]
        levels = [_dense_ranks(prefixes.view(f"V{4 * MODULUS}").ravel())]
        while (ranks := levels[-1]).max() < len(ranks) - 1:
            shifted_ranks = np.roll(ranks, -(len(DIFFERENCE_COVER) << len(levels) - 1))
            levels.append(
                _dense_ranks(ranks.astype(np.int64) * len(ranks) + shifted_ranks)
            )
        return levels

    def _neighbour_extensions(self, levels: list[np.ndarray]) -> np.ndarray:
        """Build the LCP array: the common prefix length of each sample and the next in sorted order."""
        order = np.argsort(self._ranks)
        left, right = order[:-1].copy(), order[1:].copy()
        for level, ranks in reversed(list(enumerate(levels))):
            steps = (ranks[left] == ranks[right]) * (len(DIFFERENCE_COVER) << level)
            left += steps
            right += steps
        tail_lengths = self._compared(
            self.samples[left], self.samples[right], np.full(len(left), MODULUS)
        )
        return self.samples[left] - self.samples[order[:-1]] + tail_lengths


def _dense_ranks(keys: np.ndarray) -> np.ndarray:
    return np.unique(keys, return_inverse=True)[1].astype(np.int32)


def _build_sparse_table(values: np.ndarray) -> np.ndarray:
    """Build a range minimum table whose row ``k`` holds the minimum of the ``2**k`` values starting at each index."""
    table = np.zeros((len(values).bit_length(), len(values)), np.int32)
    table[0] = values
    for level in range(1, len(table)):
        half = 1 << level - 1
        np.minimum(
            table[level - 1, :-half], table[level - 1, half:], out=table[level, :-half]
        )
    return table
