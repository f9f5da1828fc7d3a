"""Shared vector search utilities: input filtering, sharded search and exact ranking.

The corpus is hash-partitioned into *shards* of bounded size, so shards stay balanced even if a third of the vectors
fall in one cluster. Each task indexes its shard once, then streams query batches, scoring candidates exactly and
emitting only the top ``k`` per query. Additional queries never cause the corpus to be reshuffled or reindexed, and the
full set of query-row pairs is never shuffled. The corpus is replicated only when it has fewer shards than there are
cores, to keep every core busy.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.operators.ranking import top_n_per_group
from tallyward.runtime import map_batches

SHARD_BYTES = 16 * 2**20

# Takes a query vector and a neighbour count; returns the candidates' row indices in the shard, in ascending order.
SearchFn = Callable[[np.ndarray, int], np.ndarray]


@dataclass(frozen=True)
class Vectors:
    """A DataFrame of ``vec_id`` and ``vector``, with its row count, maximum dimension and maximum L2 norm."""

    rows: DataFrame
    count: int
    dimensions: int
    radius: float

    @classmethod
    def measured(cls, rows: DataFrame) -> "Vectors":
        norm_expr = (
            "aggregate(vector, 0D, (length, component) -> hypot(length, component))"
        )
        stat_exprs = [
            "count(*)",
            "nvl(max(size(vector)), 0)",
            f"nvl(max({norm_expr}), 0D)",
        ]
        return cls(rows, *rows.selectExpr(*stat_exprs).first())


def filter_finite_vectors(rows: DataFrame) -> DataFrame:
    """Select ``vec_id`` and ``embedding`` as a double ``vector``, dropping rows with nulls or non-finite components."""
    return rows.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(embedding AS ARRAY<DOUBLE>) AS vector"
    ).filter(
        "vec_id IS NOT NULL AND forall(vector, component -> abs(component) < double('inf'))"
    )


def deduplicate_queries(queries: DataFrame) -> DataFrame:
    """Deduplicate queries by ``vec_id``, keeping the lexicographically greatest vector."""
    return queries.groupBy("vec_id").agg(F.max("vector").alias("vector"))


def to_padded_matrix(
    vectors: pa.Array | pa.ChunkedArray, dimensions: int
) -> np.ndarray:
    """Stack vectors as the rows of a matrix, zero-padding shorter ones to ``dimensions``."""
    components = pc.list_flatten(vectors).to_numpy()
    matrix = np.zeros((len(vectors), dimensions), components.dtype)
    matrix[
        np.arange(dimensions) < pc.list_value_length(vectors).to_numpy()[:, None]
    ] = components
    return matrix


def scan_all(shard: np.ndarray) -> SearchFn:
    """Return a brute-force search function that treats every row as a candidate."""
    return lambda query, n_neighbours: np.arange(len(shard))


def inner_products(rows: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Compute inner products with ``query``. Unlike matmul, sums each row identically, so equal vectors tie exactly."""
    return np.einsum("ij,j->i", rows, query)


def search_shards(
    corpus: Vectors,
    queries: Vectors,
    k: int,
    build_index: Callable[[np.ndarray], SearchFn],
    shard_bytes: int = SHARD_BYTES,
    score_fn: Callable[[np.ndarray, np.ndarray], np.ndarray] = inner_products,
    score_type: str = "double",
) -> DataFrame:
    """Return each query's top ``k`` candidates by inner product as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    ``build_index`` creates the search function for one shard. Rows with the query's own id are excluded, and ties are
    broken by ascending id.
    """
    if k < 1:
        raise ValueError("At least one neighbour must be asked for.")
    dimensions = max(corpus.dimensions, queries.dimensions, 1)
    rows_per_shard = max(1, shard_bytes // (8 * max(dimensions, 64)))
    n_shards = max(1, math.ceil(corpus.count / rows_per_shard))
    n_cores = corpus.rows.sparkSession.sparkContext.defaultParallelism
    n_replicas = math.ceil(n_cores / n_shards)

    def assign_partitions(
        rows: DataFrame,
        n_buckets: int,
        n_copies: int,
        partition_expr: str,
        is_query: bool,
    ) -> DataFrame:
        bucket_expr = f"pmod(xxhash64(vec_id, vector), {n_buckets}) AS part"
        copy_expr = f"explode(sequence(0, {n_copies - 1})) AS copy"
        replicated = rows.selectExpr("vec_id", "vector", bucket_expr, copy_expr)
        return replicated.selectExpr(
            "vec_id",
            "vector",
            f"int({partition_expr}) AS cell",
            f"{is_query} AS is_query",
        )

    def build_searcher(shard: pa.Table) -> Callable[[pa.RecordBatch], pa.RecordBatch]:
        ids = shard["vec_id"].to_numpy()
        matrix = to_padded_matrix(shard["vector"], dimensions)
        search = build_index(matrix)

        def search_batch(query_batch: pa.RecordBatch) -> pa.RecordBatch:
            results = []
            for query_id, query in zip(
                query_batch["vec_id"].to_numpy(),
                to_padded_matrix(query_batch["vector"], dimensions),
            ):
                n_self_matches = np.searchsorted(
                    ids, query_id, "right"
                ) - np.searchsorted(ids, query_id)
                candidates = search(query, k + n_self_matches)
                candidates = candidates[ids[candidates] != query_id]
                scores = score_fn(matrix.take(candidates, axis=0), query)
                top_indices = _top_k_indices(scores, k)
                results.append(
                    (
                        np.full(len(top_indices), query_id),
                        ids[candidates[top_indices]],
                        scores[top_indices],
                    )
                )
            return pa.record_batch(
                [np.concatenate(column) for column in zip(*results)],
                ["query_id", "vec_id", "score"],
            )

        return search_batch

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard_batches, searcher = [], None
        for batch in batches:
            n_corpus_rows = batch["is_query"].false_count
            if n_corpus_rows:
                shard_batches.append(batch.slice(0, n_corpus_rows))
            for start in (
                range(n_corpus_rows, len(batch), rows_per_shard)
                if shard_batches
                else ()
            ):
                searcher = searcher or build_searcher(
                    pa.Table.from_batches(shard_batches).sort_by("vec_id")
                )
                yield searcher(batch.slice(start, rows_per_shard))

    partitioned = (
        assign_partitions(
            corpus.rows, n_shards, n_replicas, f"copy * {n_shards} + part", False
        )
        .union(
            assign_partitions(
                queries.rows, n_replicas, n_shards, f"part * {n_shards} + copy", True
            )
        )
        .repartitionById(n_shards * n_replicas, F.col("cell"))
        .sortWithinPartitions("is_query")
    )
    shard_top_k = map_batches(
        partitioned,
        search_partition,
        f"query_id bigint, vec_id bigint, score {score_type}",
    )
    ranked = top_n_per_group(shard_top_k, ["query_id"], "score DESC, vec_id", k, "rank")
    return ranked.select("query_id", "rank", "vec_id", "score")


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` highest scores, breaking ties by lowest index."""
    candidates = (
        np.arange(len(scores))
        if len(scores) <= k
        else np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    )
    return candidates[np.argsort(-scores[candidates], kind="stable")[:k]]
