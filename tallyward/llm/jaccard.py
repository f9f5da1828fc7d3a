"""An exact Jaccard self-join on word n-grams, by vertical partitioning.

The method is that of Rong et al., "Fast and Scalable Distributed Set Similarity Joins for Big Data Analytics" (2017).
N-grams are ordered globally, rarest first, and pivots split that order into *fragments* of equal volume. A *segment*
is the part of a set that falls in one fragment. The overlap of a pair is computed per fragment and then summed.

Prefix filtering limits candidate pairs to sets that share an n-gram early in the order, with no false negatives.
Identical sets are deduplicated before the join. To find groups, each set is first compared with one representative set
per prefix n-gram, and then only with sets that are still in a different group. A million near-duplicates therefore
cost a million comparisons. If an n-gram is still a hot key after that, ``crowds`` gives its sets longer join keys.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from fractions import Fraction
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward.functions.sql import Sql
from tallyward.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    unique_per_segment,
    to_list_array,
    offsets_to_segment_ids,
    sort_segments,
    segment_sums,
)
from tallyward.llm.blocks import BLOCK_BYTES, MESSAGE_SCHEMA, Blocks, Tally
from tallyward.llm.columns import pack_rows
from tallyward.llm.crowds import KEYED_SETS, longer_keys, meets_threshold
from tallyward.llm.words import Words, mix64, window_hashes, window_starts
from tallyward.operators.components import find_connected_components
from tallyward.operators.joins import lookup_join
from tallyward.runtime import materialize, scratch_folder, written

FRAGMENTS = 8

# An n-gram's rank in the global order is its frequency class followed by this many bits of its hash.
_HASH_BITS = 56
# Each frequency up to this value has its own class; above it, there are two classes per doubling.
_EXACT_CLASSES = 32
_SKETCH_WORDS = 8
_PAIRS_PER_PIECE = 50
# An n-gram is a hot key if more than this many sets contain it outside the component of its representative set.
_CROWD = 32
_LINKS_PER_TASK = 1_000_000
_PROFILES = """doc_id bigint, text_hash bigint, size bigint, digest binary, lone bigint,
    ranks array<bigint>, sketch array<bigint>"""


def find_near_duplicate_groups(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    *,
    fragments: int = FRAGMENTS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    Each text becomes a set of shingles of ``width`` words, with ASCII letters lowercased; a shorter text is a single
    shingle. Two texts match when their Jaccard similarity is at least ``threshold``, compared in integer arithmetic.

    A null or wordless text has an empty set and matches nothing. Texts are never truncated. Each row is compared by
    its own text, even if ids are duplicated. A row with a null id matches like any other, and its component id is null
    only if every member's id is null. Other columns are ignored, and empty input gives an empty result.
    """
    with _prepare_join(docs, width, threshold, fragments, block_bytes) as join:
        grouped = join.grouped_rows().selectExpr(
            "doc_id", "size", "leader.doc_id AS component_id"
        )
        singletons = join.profiles.filter("digest IS NULL").selectExpr(
            "doc_id", "size", "doc_id AS component_id"
        )
        return materialize(
            grouped.union(singletons).withColumnRenamed("size", "n_shingles")
        )


def drop_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    *,
    fragments: int = FRAGMENTS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Keep only the row with the smallest id, unchanged, from each group of ``find_near_duplicate_groups``.

    Rows with the same id and text are deduplicated. Null and wordless texts belong to no group and are all kept.
    """
    with _prepare_join(docs, width, threshold, fragments, block_bytes) as join:
        duplicate_keys = materialize(
            join.grouped_rows()
            .groupBy(
                F.struct("doc_id", "text_hash").alias("key"),
                F.expr("place = leader AS leads"),
            )
            .count()
            .filter("count > 1 OR NOT leads")
        )
    keyed = pack_rows(docs, key=F.struct(*_doc_key_columns()))
    deduped_leaders = keyed.join(
        duplicate_keys.filter("leads"), "key", "left_semi"
    ).dropDuplicates(["key"])
    unique_rows = keyed.join(duplicate_keys, "key", "left_anti")
    return (
        unique_rows
        if duplicate_keys.filter("leads").isEmpty()
        else unique_rows.union(deduped_leaders)
    ).select("row.*")


def find_similar_pairs(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    *,
    fragments: int = FRAGMENTS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return matching pairs as ``doc_id``, ``other_id`` and the sizes of their ``intersection`` and ``union``.

    Texts match as in ``find_near_duplicate_groups``. Documents with identical sets are represented by their smallest
    id, and the others are paired only with that one. Unlike the groups, this result grows quadratically with the
    number of near-duplicates of a text.
    """
    with _prepare_join(docs, width, threshold, fragments, block_bytes) as join:
        leaders = join.sets.selectExpr("set_id", "digest", "leader.doc_id AS first")
        links = join.links(
            join.open_pairs(join.sets.selectExpr("set_id", "set_id AS component"))
        )
        for side in ("a", "b"):
            leader_ids = leaders.selectExpr(f"set_id AS {side}", f"first AS {side}_doc")
            links = lookup_join(
                links, leader_ids, [side], spread_by=["a", "b"], how="inner"
            )
        near_pairs = links.selectExpr(
            "array_sort(array(a_doc, b_doc)) AS ids", "overlap", "sizes"
        ).selectExpr(
            "ids[0] AS doc_id",
            "ids[1] AS other_id",
            "overlap AS intersection",
            "sizes - overlap AS `union`",
        )
        exact_pairs = lookup_join(
            join.profiles, leaders, ["digest"], spread_by=["doc_id"], how="inner"
        ).filter("doc_id > first")
        return materialize(
            near_pairs.union(exact_pairs.select("first", "doc_id", "size", "size"))
        )


def _doc_key_columns() -> list[Column]:
    text = F.col("text").cast("string")
    return [
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text).alias("text_hash"),
    ]


@contextmanager
def _prepare_join(
    docs: DataFrame, width: int, threshold: float, fragments: int, block_bytes: int
) -> Iterator["_Join"]:
    if width < 1 or fragments < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "Width and fragments must be positive, and the threshold must lie in (0, 1]."
        )
    share = Fraction(threshold).limit_denominator(10**6)
    blocks = Blocks.deal(
        docs.select(*_doc_key_columns(), F.col("text").cast("string").alias("text")),
        block_bytes,
    )
    holders = Tally.holders(blocks)
    requests = blocks.each(
        lambda block: holders.ask(
            block, _compute_shingle_sets(block["text"], width)[0]
        ),
        MESSAGE_SCHEMA,
    )
    profile_fn = partial(_profile_block, width=width, share=share, holders=holders)
    with scratch_folder(docs.sparkSession, "jaccard") as scratch_dir:
        yield _Join(
            blocks.each_with(blocks.answers(holders, requests), profile_fn, _PROFILES),
            share,
            fragments,
            scratch_dir,
        )


class _Join:
    """Intermediate tables of one join. Each is written to storage once to avoid recomputation and survive executor loss."""

    # Sort key that orders rows by id, nulls last.
    _PLACE = "named_struct('unnamed', doc_id IS NULL, 'doc_id', doc_id, 'text_hash', text_hash)"

    def __init__(
        self, profiles: DataFrame, share: Fraction, fragments: int, scratch_dir: str
    ) -> None:
        self._share = share
        self._paths = (f"{scratch_dir}/{step}" for step in count())
        self.profiles = self._stored(profiles)
        self.sets = self._stored(self._distinct_sets())
        self._linkable = self.sets.filter(
            self._suffices("size(ranks)", "size + size(ranks)")
        )
        self._segments = self._stored(self._cut_into(fragments))

    def grouped_rows(self) -> DataFrame:
        """Return the profiles that may have a match, with their own sort key (``place``) and their group's ``leader``."""
        singletons = self.sets.selectExpr("set_id", "set_id AS component")
        components = self._merged(
            singletons, self.links(self._central_pairs(singletons))
        )
        members = self.sets.join(
            self._merged(components, self.links(self.open_pairs(components))), "set_id"
        )
        leaders = members.groupBy("component").agg(F.min("leader").alias("leader"))
        digest_leaders = lookup_join(
            members.select("digest", "component"),
            leaders,
            ["component"],
            spread_by=["digest"],
            how="inner",
        )
        rows = self.profiles.filter("digest IS NOT NULL").withColumn(
            "place", F.expr(self._PLACE)
        )
        return lookup_join(
            rows, digest_leaders, ["digest"], spread_by=["doc_id"], how="inner"
        )

    def links(self, pairs: DataFrame) -> DataFrame:
        """Return the ``pairs`` of sets ``a`` and ``b`` whose overlap, summed over fragments, meets the threshold."""
        pairs = self._stored(pairs)
        if pairs.isEmpty():
            return pairs.withColumn("overlap", F.lit(0).cast("long"))
        for side, join_keys in (("b", ["b"]), ("a", ["a", "fragment"])):
            segments = self._segments.selectExpr(
                f"set_id AS {side}", "fragment", f"segment AS {side}_segment"
            )
            pairs = lookup_join(
                pairs,
                segments,
                join_keys,
                spread_by=["a", "b"],
                how="inner",
                rows_per_piece=_PAIRS_PER_PIECE,
            )
        partial_overlap = F.size(F.array_intersect("a_segment", "b_segment"))
        overlaps = pairs.groupBy("a", "b", "sizes").agg(
            F.sum(partial_overlap).alias("overlap")
        )
        return self._stored(overlaps.filter(self._suffices("overlap", "sizes")))

    def open_pairs(self, components: DataFrame) -> DataFrame:
        """Return all candidate pairs across components. Pairs within the representative's component are never generated."""
        postings = self.keyed_sets(components)
        outside_postings = postings.filter("is_outside").select(
            "rank", F.struct("*").alias("other")
        )
        # Each bit that differs between two sketches implies an n-gram that is in only one of the sets.
        hamming_distance = " + ".join(
            f"bit_count(sketch[{i}] ^ other.sketch[{i}])" for i in range(_SKETCH_WORDS)
        )
        sizes = "size + other.size"
        return (
            lookup_join(
                postings,
                outside_postings,
                ["rank"],
                spread_by=["set_id"],
                how="inner",
                rows_per_piece=_PAIRS_PER_PIECE,
            )
            .filter(
                "component != other.component AND (set_id < other.set_id OR NOT is_outside)"
            )
            .filter(self._suffices("least(remaining, other.remaining)", sizes))
            .filter(
                self._suffices(
                    f"({sizes} - lone - other.lone - ({hamming_distance})) div 2", sizes
                )
            )
            .selectExpr(
                "least(set_id, other.set_id) AS a",
                "greatest(set_id, other.set_id) AS b",
                f"{sizes} AS sizes",
            )
            .distinct()
        )

    def keyed_sets(self, components: DataFrame) -> DataFrame:
        """Return one row per set and join key: a prefix n-gram, or a longer key if that n-gram is a hot key.

        Building longer keys shuffles all n-grams of the affected sets, so it is only done when the hot keys would
        generate more pairs than there are n-grams to shuffle.
        """
        postings = self._contested_prefixes(components).selectExpr(
            "*", "component != centre.component AS is_outside"
        )
        postings = self._with_sketches(postings)
        key_counts = postings.groupBy("rank").agg(
            F.expr("count(*) AS holders"), F.expr("count_if(is_outside) AS outsiders")
        )
        hot_keys = self._stored(key_counts.filter(f"outsiders > {_CROWD}"))
        if not (
            num_pairs := hot_keys.agg(
                F.expr("sum(double(holders) * outsiders)")
            ).first()[0]
        ):
            return postings
        flagged = lookup_join(postings, hot_keys, ["rank"], spread_by=["set_id"])
        hot_set_ids = (
            flagged.filter("holders IS NOT NULL")
            .select("set_id", "component")
            .distinct()
        )
        hot_sets = self.sets.join(self._stored(hot_set_ids), "set_id")
        if num_pairs <= hot_sets.agg(F.sum("size")).first()[0]:
            return postings
        rekeyed = self._with_sketches(longer_keys(hot_sets, self._share, self._stored))
        return (
            flagged.filter("holders IS NULL")
            .select(*postings.columns)
            .unionByName(rekeyed)
        )

    def _with_sketches(self, postings: DataFrame) -> DataFrame:
        return self._stored(
            postings.select(*KEYED_SETS).join(
                self.sets.select("set_id", "lone", "sketch"), "set_id"
            )
        )

    def _central_pairs(self, components: DataFrame) -> DataFrame:
        return (
            self._contested_prefixes(components)
            .filter("component != centre.component")
            .filter(
                self._suffices(
                    "least(remaining, centre.remaining)", "size + centre.size"
                )
            )
            .selectExpr(
                "set_id AS a", "centre.set_id AS b", "size + centre.size AS sizes"
            )
            .distinct()
        )

    def _contested_prefixes(self, components: DataFrame) -> DataFrame:
        """Return one row per set and prefix n-gram that could be the first it shares with a match in another component.

        ``remaining`` counts the set's n-grams from that position on, so it is an upper bound on the overlap. ``centre``
        is the n-gram's representative set: the one with the smallest fraction of rarer n-grams, which is the least
        edited among near-duplicates.
        """
        min_overlap = f"(size * {self._share.numerator} + {self._share.denominator - 1}) div {self._share.denominator}"
        prefix = f"slice(ranks, 1, greatest(0, int(size(ranks) - {min_overlap} + 1)))"
        prefixes = (
            self._linkable.selectExpr(
                "set_id", "size", "size(ranks) AS shared", f"{prefix} AS prefix"
            )
            .join(components, "set_id")
            .selectExpr(
                "set_id",
                "component",
                "size",
                "shared",
                "posexplode(prefix) AS (skipped, rank)",
            )
            .selectExpr(
                "rank", "set_id", "component", "size", "shared - skipped AS remaining"
            )
        )
        cross_component_keys = (
            prefixes.groupBy("rank")
            .agg(
                F.expr(
                    "max(struct(remaining / size AS typicality, set_id, component, size, remaining)) AS centre"
                ),
                F.expr("min(size) AS smallest"),
                F.expr("min(component) < max(component) AS is_contested"),
            )
            .filter("is_contested")
        )
        postings = lookup_join(
            prefixes, cross_component_keys, ["rank"], spread_by=["set_id"], how="inner"
        )
        return postings.filter(self._suffices("remaining", "size + smallest")).drop(
            "smallest", "is_contested"
        )

    def _merged(self, components: DataFrame, links: DataFrame) -> DataFrame:
        if links.isEmpty():
            return components
        edges = links.select("a", "b").union(components.filter("set_id != component"))
        # Each task contracts its own edges locally, so coalescing into full partitions minimizes the number of passes.
        roots = find_connected_components(
            edges.coalesce(math.ceil(edges.count() / _LINKS_PER_TASK))
        )
        with_roots = components.join(
            roots.withColumnRenamed("node", "set_id"), "set_id", "left"
        )
        return self._stored(
            with_roots.selectExpr("set_id", "coalesce(root, set_id) AS component")
        )

    def _distinct_sets(self) -> DataFrame:
        """Deduplicate identical sets, dropping the n-grams that occur only in a set's own duplicates."""
        min_shared_rank = (
            f"shiftleft(least(copies + 1, {_EXACT_CLASSES}), {_HASH_BITS})"
        )
        return (
            self.profiles.filter("digest IS NOT NULL")
            .groupBy("digest")
            .agg(
                F.expr(f"min({self._PLACE}) AS leader"),
                F.expr("count(*) AS copies"),
                *(
                    F.first(name, ignorenulls=True).alias(name)
                    for name in ("size", "lone", "sketch", "ranks")
                ),
            )
            .withColumn(
                "ranks",
                F.expr(
                    f"IF(copies = 1, ranks, filter(ranks, rank -> rank >= {min_shared_rank}))"
                ),
            )
            .withColumn("set_id", F.monotonically_increasing_id())
        )

    def _cut_into(self, fragments: int) -> DataFrame:
        quantiles = [i / fragments for i in range(1, fragments)]
        ranks = self._linkable.select(F.explode("ranks").alias("rank"))
        pivots = (
            sorted(
                {int(pivot) for pivot in ranks.approxQuantile("rank", quantiles, 0.01)}
            )
            if quantiles
            else []
        )
        rank_ranges = pairwise([0, *pivots, np.iinfo(np.int64).max])
        segment_exprs = ", ".join(
            f"filter(ranks, rank -> rank >= {low}L AND rank < {high}L)"
            for low, high in rank_ranges
        )
        segments = self._linkable.selectExpr(
            "set_id", f"posexplode(array({segment_exprs})) AS (fragment, segment)"
        )
        return segments.filter("size(segment) > 0")

    def _suffices(self, overlap: Sql, sizes: Sql) -> Sql:
        return meets_threshold(overlap, sizes, self._share)

    def _stored(self, rows: DataFrame) -> DataFrame:
        return written(rows, next(self._paths))


def _compute_shingle_sets(
    texts: pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    words = Words.of(pc.ascii_lower(texts))
    word_counts = np.diff(words.bounds)
    padding = np.where(word_counts > 0, np.maximum(width - word_counts, 0), 0)
    hashes = np.insert(words.hashes(), np.repeat(words.bounds[1:], padding), 0)
    starts, offsets = window_starts(lengths_to_offsets(word_counts + padding), width)
    return unique_per_segment(window_hashes(hashes, width)[starts], offsets)


def _profile_block(
    docs: pa.Table, answers: pa.Table, width: int, share: Fraction, holders: Tally
) -> pa.Table:
    """Profile each document's shingle set. ``digest`` is null if too many n-grams are unique to it (``lone``) to match.

    Among identical sets in a block, only the first stores the ``ranks`` of its shared n-grams and their parity ``sketch``.
    """
    shingles, offsets = _compute_shingle_sets(docs["text"], width)
    frequencies = holders.read(answers, shingles)
    sizes = np.diff(offsets)
    shared_counts = segment_sums(frequencies > 1, offsets)
    is_candidate = (sizes > 0) & (
        shared_counts * share.denominator >= sizes * share.numerator
    )
    digests = np.column_stack(
        [segment_sums(shingles, offsets), segment_sums(mix64(shingles), offsets)]
    )
    has_ranks = np.zeros(len(sizes), bool)
    has_ranks[np.unique(digests, axis=0, return_index=True)[1]] = True
    has_ranks &= is_candidate

    shingle_mask = np.repeat(has_ranks, sizes) & (frequencies > 1)
    ranks = _ranks(shingles[shingle_mask], frequencies[shingle_mask])
    rank_offsets = lengths_to_offsets(shared_counts * has_ranks)
    sort_segments(ranks, rank_offsets)
    sketches = np.zeros((len(sizes), _SKETCH_WORDS), np.int64)
    np.bitwise_xor.at(
        sketches,
        (offsets_to_segment_ids(rank_offsets), ranks // 64 % _SKETCH_WORDS),
        1 << (ranks % 64),
    )
    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "text_hash": docs["text_hash"],
            "size": sizes,
            "digest": pc.if_else(
                is_candidate,
                to_binary_array(digests.ravel(), 2 * np.arange(len(sizes) + 1)),
                None,
            ),
            "lone": sizes - shared_counts,
            "ranks": to_list_array(ranks, rank_offsets, ~has_ranks),
            "sketch": to_list_array(
                sketches[has_ranks].ravel(),
                lengths_to_offsets(has_ranks * _SKETCH_WORDS),
                ~has_ranks,
            ),
        }
    )


def _ranks(shingles: np.ndarray, frequencies: np.ndarray) -> np.ndarray:
    doublings = np.log2(np.maximum(frequencies / _EXACT_CLASSES, 1))
    frequency_classes = np.minimum(frequencies, _EXACT_CLASSES) + (
        2 * doublings
    ).astype(np.int64)
    return frequency_classes << _HASH_BITS | (
        shingles >> np.uint64(64 - _HASH_BITS)
    ).view(np.int64)
