"""Approximate nearest neighbour search using multi-probe p-stable locality-sensitive hashing (LSH).

Each hash function quantises a Gaussian projection into slots (Datar et al., 2004), and a table's bucket is a tuple of
slots. A query also probes buckets that differ by one slot in some hashes, ordered by estimated success probability
(Lv et al., 2007). An extra coordinate maps vectors onto a sphere, reducing maximum inner product search to nearest
neighbour search (Neyshabur and Srebro, 2015). Each norm range is scaled separately (Yan et al., 2018); otherwise a
single large-norm vector would force all the others into one bucket.
"""

import logging
import math
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.llm.arrays import concat_ranges
from tallyward.llm.sampling import bounded_sample
from tallyward.llm.vectors import (
    SHARD_BYTES,
    SearchFn,
    Vectors,
    filter_finite_vectors,
    to_padded_matrix,
    deduplicate_queries,
    scan_all,
    search_shards,
)
from tallyward.runtime import materialize

_LOG = logging.getLogger(__name__)
# Candidate slot widths in ascending order. At the largest, the whole unit sphere falls into one slot.
_BUCKET_WIDTHS = [*(0.25 * 1.15**step for step in range(24)), 12.0, 30.0, 1e6]
_BAND_RATIO = 1.05
# Probe count multipliers to try when a query finds too few candidates, before falling back to a full scan.
_PROBE_FACTORS = (1, 4, 16)


@dataclass(frozen=True)
class HashFamily:
    """The hash functions of all LSH tables and the number of probes per query, shared by every shard."""

    projections: np.ndarray
    offsets: np.ndarray
    multipliers: np.ndarray
    radius: float
    width: float
    probes: int

    @classmethod
    def drawn(
        cls,
        tables: int,
        hashes: int,
        dimensions: int,
        radius: float,
        probes: int,
        seed: int,
    ) -> "HashFamily":
        rng = np.random.default_rng(seed)
        projections = rng.standard_normal((tables, hashes, dimensions + 1))
        multipliers = rng.integers(2**62, size=(tables, hashes + 1)) * 2 + 1
        return cls(
            projections,
            rng.random((tables, hashes)),
            multipliers,
            radius,
            _BUCKET_WIDTHS[-1],
            probes,
        )

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket key in each table. Keys differ between tables."""
        norms = np.hypot.reduce(vectors, axis=1, keepdims=True, initial=0)
        log_norm_ratio = np.nan_to_num(
            np.maximum(np.log(self.radius) - np.log(norms), 0)
        )
        scaled = vectors / norms / np.exp(log_norm_ratio % math.log(_BAND_RATIO))
        augmented = np.column_stack(
            [scaled, np.sqrt(np.maximum(1 - np.einsum("ij,ij->i", scaled, scaled), 0))]
        )
        tables = zip(self.projections, self.offsets, self.multipliers)
        return np.stack(
            [
                _bucket(augmented @ proj.T / self.width + offsets, mults)
                for proj, offsets, mults in tables
            ]
        )

    def probe_sequence(self, query: np.ndarray) -> np.ndarray:
        """Return the buckets to probe across all tables, in descending order of success probability.

        The probability that a perturbed bucket contains a neighbour decreases with the sum of squared distances from
        the query to the slot boundaries crossed. This cost is additive, so a beam search over the hashes is exact.
        """
        direction = query / np.abs(query).max()
        coords = (
            self.projections[..., :-1]
            @ (direction / np.linalg.norm(direction))
            / self.width
            + self.offsets
        )
        fractions = coords - np.floor(coords)
        penalties = np.stack(
            [np.zeros_like(fractions), fractions**2, (1 - fractions) ** 2]
        )
        key_deltas = np.multiply.outer([0, -1, 1], self.multipliers)

        tables = np.arange(len(coords))
        buckets = _bucket(coords, self.multipliers)
        costs = np.zeros(len(coords))
        for hash_idx in range(coords.shape[1]):
            candidate_costs = (
                costs + penalties[:, :, hash_idx].take(tables, axis=1)
            ).ravel()
            beam = np.argpartition(
                candidate_costs, min(self.probes, len(candidate_costs)) - 1
            )[: self.probes]
            perturbation, parent = np.divmod(beam, len(tables))
            tables = tables[parent]
            costs = candidate_costs[beam]
            buckets = buckets[parent] + key_deltas[perturbation, tables, hash_idx]
        return buckets[np.lexsort((tables, costs))]

    def index(self, shard: np.ndarray) -> SearchFn:
        """Index one shard as a single sorted list of buckets with their rows, and return its search function."""
        keys = self.buckets(shard).ravel()
        order = np.argsort(keys)
        buckets, starts, sizes = np.unique(
            keys[order], return_index=True, return_counts=True
        )
        row_indices = (order % len(shard)).astype(np.int32)

        def search(query: np.ndarray, min_candidates: int) -> np.ndarray:
            for factor in _PROBE_FACTORS:
                probe_keys = replace(self, probes=factor * self.probes).probe_sequence(
                    query
                )
                positions = np.minimum(
                    np.searchsorted(buckets, probe_keys), len(buckets) - 1
                )
                hits = positions[buckets[positions] == probe_keys]
                is_candidate = np.zeros(len(shard), bool)
                is_candidate[row_indices[concat_ranges(starts[hits], sizes[hits])]] = (
                    True
                )
                if np.count_nonzero(is_candidate) >= min_candidates:
                    return np.flatnonzero(is_candidate)
            return np.arange(len(shard))

        return search


def approximate_neighbours(
    corpus: DataFrame,
    queries: DataFrame,
    k: int = 10,
    *,
    recall: float = 0.96,
    tables: int = 32,
    hashes: int = 10,
    max_probes: int = 512,
    tuning_queries: int = 100,
    seed: int = 0,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return each query's approximate top ``k`` by inner product: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Every row is indexed. The slot width and
    probe count are tuned down as far as ``recall`` allows, measured against brute force on at most ``tuning_queries``
    queries. Candidates from all tables are merged and ranked by exact score, with ties broken by the smaller id.

    Rows with a null id are dropped, as are vectors that are null, zero or contain a null or non-finite component.
    Shorter vectors are zero-padded. A query never matches its own id, and returns all other rows if there are fewer
    than ``k``. Duplicate corpus rows produce duplicate matches; queries are deduplicated by id, keeping the greatest
    vector. Empty input returns an empty result.
    """
    nonzero_filter = "exists(vector, component -> component != 0)"
    corpus_vecs = Vectors.measured(filter_finite_vectors(corpus).filter(nonzero_filter))
    query_vecs = Vectors.measured(
        materialize(
            deduplicate_queries(filter_finite_vectors(queries).filter(nonzero_filter))
        )
    )
    dimensions = max(corpus_vecs.dimensions, query_vecs.dimensions, 1)
    family = HashFamily.drawn(
        tables, hashes, dimensions, corpus_vecs.radius, max_probes, seed
    )
    if corpus_vecs.count and query_vecs.count:
        sample_df = materialize(bounded_sample(query_vecs.rows, tuning_queries))
        sample_vecs = replace(
            query_vecs, rows=sample_df, count=min(query_vecs.count, tuning_queries)
        )
        family = _tune_hash_family(
            family,
            _find_exact_neighbours(
                corpus_vecs, sample_vecs, k, dimensions, shard_bytes
            ),
            recall,
        )
    return search_shards(corpus_vecs, query_vecs, k, family.index, shard_bytes)


def _bucket(coords: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Hash slots to a bucket key. The hash is linear, so shifting one slot adds or subtracts one multiplier."""
    return (np.floor(coords).astype(np.int64) * multipliers[..., :-1]).sum(
        axis=-1
    ) + multipliers[..., -1]


def _find_exact_neighbours(
    corpus: Vectors, sample: Vectors, k: int, dimensions: int, shard_bytes: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Pair each sampled query with its exact neighbours' vectors. Only ``k`` per query are collected to the driver."""
    ground_truth_df = search_shards(corpus, sample, k, scan_all, shard_bytes).select(
        "query_id", "vec_id"
    )
    grouped = corpus.rows.join(F.broadcast(ground_truth_df), "vec_id").groupBy(
        "query_id", "vec_id"
    )
    neighbours = grouped.agg(F.max("vector").alias("vector")).toArrow()
    queries = sample.rows.toArrow()
    query_ids = neighbours["query_id"].to_numpy()
    vectors = to_padded_matrix(neighbours["vector"], dimensions)
    queries_with_ids = zip(
        queries["vec_id"].to_numpy(), to_padded_matrix(queries["vector"], dimensions)
    )
    return [
        (query, vectors[query_ids == query_id])
        for query_id, query in queries_with_ids
        if query_id in query_ids
    ]


def _tune_hash_family(
    family: HashFamily, ground_truth: list[tuple[np.ndarray, np.ndarray]], recall: float
) -> HashFamily:
    """Binary search for the smallest width that reaches ``recall`` within the probe budget, then reduce the probes."""
    best = family
    low = 0
    high = len(_BUCKET_WIDTHS) - 1
    while ground_truth and low < high:
        mid = (low + high) // 2
        candidate = replace(family, width=_BUCKET_WIDTHS[mid])
        probe_counts = np.sort(
            np.concatenate(
                [_count_required_probes(candidate, *case) for case in ground_truth]
            )
        )
        required_probes = probe_counts[math.ceil(recall * len(probe_counts)) - 1]
        if required_probes <= family.probes:
            best = replace(
                candidate, probes=max(int(required_probes), family.probes // 2, 1)
            )
            high = mid
        else:
            low = mid + 1
    _LOG.info(
        "Slots of width %.2f and %d probes reach a recall of %.2f.",
        best.width,
        best.probes,
        recall,
    )
    return best


def _count_required_probes(
    family: HashFamily, query: np.ndarray, neighbours: np.ndarray
) -> np.ndarray:
    is_hit = (
        family.buckets(neighbours)[..., None] == family.probe_sequence(query)
    ).any(axis=0)
    return np.where(is_hit.any(axis=1), is_hit.argmax(axis=1) + 1, family.probes + 1)
