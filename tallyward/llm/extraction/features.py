"""Extract model features for the leaves of a batch of pages: hashed tag paths, hashed words and dense features."""

import math
import zlib
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyward.llm.arrays import lengths_to_offsets, unique_per_segment
from tallyward.llm.extraction.layouts import BOILERPLATE_NAMES
from tallyward.llm.extraction.leaves import Leaf
from tallyward.llm.words import Words

NUM_HASH_SLOTS = 2**18
NUM_DENSE_FEATURES = 17


@dataclass(frozen=True)
class FeatureBags:
    """The distinct hash ``slots`` of each leaf, concatenated into one array with offsets in ``bounds``."""

    slots: np.ndarray
    bounds: np.ndarray


@dataclass(frozen=True)
class Features:
    """Leaf features for a batch of pages. ``bounds`` holds the leaf offsets of each page."""

    paths: FeatureBags
    words: FeatureBags
    measures: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, pages: list[list[Leaf]]) -> "Features":
        leaves = list(chain.from_iterable(pages))
        pages_with_wrappers = zip(pages, map(_find_wrapper_path, pages))
        path_keys = [
            (leaf.element.tag, leaf.path, wrapper_path)
            for page, wrapper_path in pages_with_wrappers
            for leaf in page
        ]
        slots_by_key = {key: _hash_path_features(*key) for key in set(path_keys)}
        path_slots = [slots_by_key[key] for key in path_keys]
        words = Words.of(
            pc.ascii_lower(pa.array([leaf.text for leaf in leaves], pa.string()))
        )
        return cls(
            FeatureBags(
                np.fromiter(chain.from_iterable(path_slots), np.int32),
                lengths_to_offsets([len(slots) for slots in path_slots]),
            ),
            FeatureBags(
                *unique_per_segment(
                    (words.hashes() % np.uint64(NUM_HASH_SLOTS)).astype(np.int32),
                    words.bounds,
                )
            ),
            np.array(
                [row for page in pages for row in _compute_dense_features(page)],
                np.float32,
            ).reshape(-1, NUM_DENSE_FEATURES),
            lengths_to_offsets([len(page) for page in pages]),
        )


def _find_wrapper_path(page: list[Leaf]) -> frozenset[str]:
    """Return the ancestor path of the element that contains a headline and most of the text.

    These wrappers are often forms, or are named after a sidebar they contain, so they carry no signal for the article.
    """
    half_text_length = sum(len(leaf.text) for leaf in page) / 2
    element = next(
        (leaf.element for leaf in reversed(page) if leaf.element.tag == "h1"), None
    )
    while element and element.characters < half_text_length:
        element = element.parent
    return (
        element.parent.path - {"<article>", "<main>"}
        if element and element.parent
        else frozenset()
    )


def _hash_path_features(
    tag: str, path: frozenset[str], wrapper_path: frozenset[str]
) -> list[int]:
    """Hash a leaf's tag and path. Boilerplate names also share a slot, so the model generalizes to the rare ones."""
    tokens = [
        f"leaf {tag}",
        *(path - wrapper_path),
        *(["[furniture]"] if (path - wrapper_path) & BOILERPLATE_NAMES else []),
    ]
    return sorted(zlib.crc32(token.encode()) % NUM_HASH_SLOTS for token in tokens)


def _compute_dense_features(page: list[Leaf]) -> list[tuple[float, ...]]:
    """Compute the text length and link density of each leaf and its ancestors, and its DOM distance to neighbours."""
    total_non_link_chars = 1 + sum(len(leaf.text) - leaf.linked for leaf in page)
    rows, previous_depth = [], 0
    for leaf, next_common_depth in zip(
        page, [*(leaf.joins_previous for leaf in page[1:]), 0]
    ):
        text_length = len(leaf.text)
        depth = leaf.element.depth
        parent = leaf.element.parent or leaf.element
        grandparent = parent.parent or parent
        levels_above_headline = leaf.headline_depth - leaf.joins_headline
        rows.append(
            (
                min(math.log(text_length), 7) / 3 - 1,
                leaf.linked / text_length,
                leaf.text[-1] in ".!?。",
                (text_length - leaf.linked) / total_non_link_chars,
                (parent.characters - parent.linked) / total_non_link_chars,
                parent.linked / parent.characters,
                text_length / parent.characters,
                (grandparent.characters - grandparent.linked) / total_non_link_chars,
                grandparent.linked / grandparent.characters,
                min(previous_depth - leaf.joins_previous, 4) / 2,
                min(depth - leaf.joins_previous, 4) / 2,
                min(depth - next_common_depth, 4) / 2,
                leaf.joins_previous >= depth - 1,
                leaf.headline_depth > 0,
                leaf.headline_depth > 0 and levels_above_headline <= 1,
                min(levels_above_headline, 4) / 2,
                min(depth - leaf.joins_headline, 4) / 2 if leaf.headline_depth else 0,
            )
        )
        previous_depth = depth
    return rows
