"""Brute-force reference implementation of periodic run detection: checks every period at every position."""

import re
from collections.abc import Sequence
from hashlib import sha256

import numpy as np


def naive_find_runs(
    words: Sequence, min_length: int = 12
) -> list[tuple[int, int, int]]:
    word_to_id = {word: word_id for word_id, word in enumerate(words)}
    word_ids = np.array([word_to_id[word] for word in words])
    runs = []
    for period in range(1, len(word_ids) // 2 + 1):
        match_mask = (word_ids[:-period] == word_ids[period:]).tobytes()
        for match in re.finditer(
            b"\x01{%d,}" % (max(min_length, 2 * period) - period), match_mask
        ):
            run = word_ids[match.start() : match.end() + period]
            if not any(
                (run[:-shorter_period] == run[shorter_period:]).all()
                for shorter_period in range(1, period)
            ):
                runs.append((match.start(), len(run), period))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def naive_collapse_runs(words: Sequence[bytes]) -> bytes:
    runs = naive_find_runs(words)
    dropped_positions = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    return b" ".join(
        word for pos, word in enumerate(words) if pos not in dropped_positions
    )


def naive_summarize_runs(words: Sequence[bytes]) -> tuple:
    runs = naive_find_runs(words)
    longest = min(runs, key=lambda run: (-run[1], run[0], run[2]), default=None)
    longest_stats = (*longest, 1000 * longest[1] // longest[2]) if runs else (None,) * 4
    serialized_runs = "".join(
        f"{start},{length},{period}\n" for start, length, period in runs
    ).encode()
    return (
        len(runs),
        *longest_stats,
        sha256(serialized_runs).hexdigest(),
        sha256(naive_collapse_runs(words)).hexdigest(),
    )
