import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyward.llm.impacts import ImpactIndex, exact_top_k
from tallyward.llm.multiprobe import (
    HashFamily,
    _tune_hash_family,
    approximate_neighbours,
)
from tallyward.llm.queries import nearest_embeddings, top_scoring_embeddings
from tallyward.llm.vectors import (
    Vectors,
    filter_finite_vectors,
    scan_all,
    search_shards,
)
from tests.llm.corpora import read_sample_rows, table, add_conflicting_columns

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_knn(matrix: np.ndarray, query_stride: int, k: int) -> list[tuple]:
    expected = []
    for query_id in range(0, len(matrix), query_stride):
        scores = (matrix * matrix[query_id]).sum(axis=1)
        top_k_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable").tolist()
            if vec_id != query_id
        ][:k]
        expected += [
            (query_id, rank, vec_id, scores[vec_id].item())
            for rank, vec_id in enumerate(top_k_ids, 1)
        ]
    return expected


def assert_high_recall(
    rows: list, matrix: np.ndarray, query_stride: int, k: int
) -> None:
    expected = brute_force_knn(matrix, query_stride, k)
    assert sorted(row[:2] for row in rows) == [row[:2] for row in expected]
    assert sorted(rows) == sorted(
        rows, key=lambda row: (row.query_id, -row.score, row.vec_id)
    )
    assert [row.score for row in rows] == pytest.approx(
        [matrix[row[0]] @ matrix[row[2]] for row in rows], abs=1e-12
    )
    assert len(
        {(row[0], row[2]) for row in rows} & {(row[0], row[2]) for row in expected}
    ) >= 0.9 * len(expected)


def make_clustered_vectors() -> np.ndarray:
    """Generate clustered vectors with widely varying norms, where a third of the rows are duplicates of one vector."""
    rng = np.random.default_rng(0)
    matrix = (
        rng.normal(size=(30, 24))[rng.integers(30, size=3000)]
        + rng.normal(size=(3000, 24)) / 2
    )
    matrix *= rng.lognormal(0, 0.5, (3000, 1))
    matrix[::3] = matrix[0]
    return matrix


def test_sample_embeddings_meet_recall_target(spark, medium_tables):
    rows = sorted(
        read_sample_rows(medium_tables, "embeddings"), key=lambda row: row["vec_id"]
    )
    matrix = np.array([row["embedding"] for row in rows])
    assert_high_recall(
        nearest_embeddings(spark, medium_tables).collect(), matrix, 20, 20
    )


def test_unnormalised_vectors_meet_recall_target_across_shards(spark):
    corpus_df = table(
        spark, enumerate(make_clustered_vectors().tolist()), VECTOR_SCHEMA
    )
    neighbours_df = approximate_neighbours(
        corpus_df, corpus_df.filter("vec_id % 7 = 0"), 10, shard_bytes=400_000
    )
    assert_high_recall(neighbours_df.collect(), make_clustered_vectors(), 7, 10)


def test_buckets_stay_selective_with_large_norm_outlier():
    rng = np.random.default_rng(1)
    matrix = (
        rng.normal(size=(256, 64))[rng.integers(256, size=16_384)]
        + rng.normal(size=(16_384, 64)) / 4
    )
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    matrix[-1] *= 100
    nearest = np.argsort(-matrix[:200] @ matrix.T)[:, :20]
    ground_truth = [(matrix[query], matrix[nearest[query]]) for query in range(100)]
    search = _tune_hash_family(
        HashFamily.drawn(32, 10, 64, 100.0, 512, seed=0), ground_truth, 0.96
    ).index(matrix)
    candidates = {query: search(matrix[query], 20) for query in range(100, 200)}
    assert np.mean([len(rows) for rows in candidates.values()]) < 0.05 * len(matrix)
    assert (
        np.mean(
            [np.isin(nearest[query], rows).mean() for query, rows in candidates.items()]
        )
        >= 0.9
    )


def test_buckets_are_probed_in_order_of_distance_to_slot_boundaries():
    family = HashFamily(
        **vars(HashFamily.drawn(3, 4, 5, 1.0, 40, seed=1)) | {"width": 1.5}
    )
    query = np.array([3.0, 0, 0, -4, 0])
    probes = []
    for projections, offsets, multipliers in zip(
        family.projections, family.offsets, family.multipliers
    ):
        positions = projections[:, :-1] @ query / 5 / 1.5 + offsets
        for perturbation in np.array(list(np.ndindex(3, 3, 3, 3))) - 1:
            cost = sum(
                {-1: position % 1, 0: 0, 1: 1 - position % 1}[delta] ** 2
                for position, delta in zip(positions, perturbation)
            )
            probes.append(
                (
                    cost,
                    np.append(np.floor(positions).astype(int) + perturbation, 1)
                    @ multipliers,
                )
            )
    assert family.probe_sequence(query).tolist() == [
        bucket for _, bucket in sorted(probes, key=lambda x: x[0])[:40]
    ]


def test_exact_search_matches_brute_force_across_shards(spark):
    corpus_df = table(
        spark, enumerate(make_clustered_vectors().tolist()), VECTOR_SCHEMA
    )
    result = exact_top_k(
        corpus_df, corpus_df.filter("vec_id % 20 = 0"), 5, shard_bytes=60_000
    ).collect()
    assert sorted(map(tuple, result)) == brute_force_knn(
        np.floor(256 * make_clustered_vectors()).astype(np.int64), 20, 5
    )


def test_each_row_is_indexed_once_regardless_of_query_count(spark):
    def spy_build_index(shard):
        indexed_row_count.add(len(shard))
        return scan_all(shard)

    indexed_row_count = spark.sparkContext.accumulator(0)
    rows_per_shard = 50
    matrix = (
        np.random.default_rng(2).integers(
            -9, 9, (rows_per_shard * spark.sparkContext.defaultParallelism, 4)
        )
        / 1
    )
    vectors = Vectors.measured(
        filter_finite_vectors(table(spark, enumerate(matrix.tolist()), VECTOR_SCHEMA))
    )
    result = search_shards(
        vectors, vectors, 3, spy_build_index, shard_bytes=rows_per_shard * 512
    ).collect()
    assert sorted(map(tuple, result)) == brute_force_knn(matrix, 1, 3)
    assert indexed_row_count.value == len(matrix)


def test_sample_embedding_top_scores_match_brute_force(spark, medium_tables):
    rows = sorted(
        read_sample_rows(medium_tables, "embeddings"), key=lambda row: row["vec_id"]
    )
    quantised = np.floor(256 * np.array([row["embedding"] for row in rows])).astype(
        np.int64
    )
    assert sorted(
        map(tuple, top_scoring_embeddings(spark, medium_tables).collect())
    ) == brute_force_knn(quantised, 50, 5)


def test_large_norm_vectors_are_scored_and_clamped_only_on_overflow(spark):
    corpus_df = table(
        spark,
        enumerate([[1.0, 0], [2e7, 0], [0.5, 0], [-1e308, 1], [1.0, 1e308]]),
        VECTOR_SCHEMA,
    )
    result = sorted(exact_top_k(corpus_df, corpus_df.filter("vec_id < 2"), 4).collect())
    assert [(row.vec_id, row.score) for row in result] == [
        *[(1, 1_310_720_000_000), (4, 65_536), (2, 32_768), (3, -(2**63))],
        *[
            (0, 1_310_720_000_000),
            (4, 1_310_720_000_000),
            (2, 655_360_000_000),
            (3, -(2**63)),
        ],
    ]


@settings(deadline=None, max_examples=200)
@given(
    st.integers(0, 10**6),
    st.sampled_from([1, 3, 200, 10**8]),
    st.sampled_from([1, 4, 64]),
    st.integers(1, 6),
)
def test_pruning_never_drops_a_true_top_k_result(seed, max_abs_value, levels, k):
    rng = np.random.default_rng(seed)
    shard = rng.integers(-max_abs_value, max_abs_value + 1, (300, 6)) * (
        rng.random((300, 6)) < rng.random()
    )
    query = rng.integers(-max_abs_value, max_abs_value + 1, 6)
    scores = shard @ query
    assert set(np.flatnonzero(scores >= np.sort(scores)[-k])) <= set(
        ImpactIndex(shard, levels)(query, k)
    )


def test_pruning_reduces_postings_read_and_candidates_rescored(monkeypatch):
    shard = np.random.default_rng(0).normal(0, 32, (5000, 64)).astype(np.int64)
    index, postings_read = ImpactIndex(shard, 64), []
    original_accumulate = index._accumulate
    monkeypatch.setattr(
        index,
        "_accumulate",
        lambda *args: postings_read.append(args[-1].sum())
        or original_accumulate(*args),
    )
    assert len(index(shard[0], 5)) <= 200 and postings_read[-1] < 0.9 * shard.size


@pytest.mark.parametrize(
    ("search", "unit"), [(approximate_neighbours, 1), (exact_top_k, 256**2)]
)
def test_edge_case_rows(spark, search, unit):
    invalid_rows = [
        (None, [9.0, 9]),
        (10, None),
        (11, [1.0, None]),
        (12, [math.nan, 1]),
        (13, [1, -math.inf]),
    ]
    rows = [(0, [1.0, 2]), (0, [1.0, 2]), (3, [1.0, 1]), (2, [3.0]), (2, [3.0])]
    rows += [(4, [-1.0, 0, 7]), (5, [0.0, 0]), (6, [])]
    corpus_df = add_conflicting_columns(
        table(spark, rows + invalid_rows, VECTOR_SCHEMA), "score", "query_id", "id"
    )
    result = sorted(
        map(
            tuple,
            search(
                corpus_df, corpus_df.filter("vec_id = 0 OR vec_id >= 10"), 8
            ).collect(),
        )
    )
    zero_vector_matches = [(5, 0), (6, 0)] if search is exact_top_k else []
    expected = [(2, 3), (2, 3), (3, 3), *zero_vector_matches, (4, -1)]
    assert result == [
        (0, rank, vec_id, score * unit)
        for rank, (vec_id, score) in enumerate(expected, 1)
    ]


@pytest.mark.parametrize("search", [approximate_neighbours, exact_top_k])
def test_empty_input_or_self_match_returns_no_rows(spark, search):
    empty_df = table(spark, [], VECTOR_SCHEMA)
    single_row_df = table(spark, [(1, [1.0] * 5000)], VECTOR_SCHEMA)
    assert (
        search(empty_df, single_row_df).collect()
        == search(single_row_df, empty_df).collect()
        == search(single_row_df, single_row_df).collect()
        == []
    )
