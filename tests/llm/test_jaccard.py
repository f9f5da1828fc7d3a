import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyward.llm import crowds, jaccard
from tallyward.llm.jaccard import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from tallyward.llm.queries import near_duplicate_components
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    read_sample_rows,
    split_words,
    table,
    add_conflicting_columns,
    words,
)


def get_shingles(text: str | None, width: int) -> frozenset:
    tokens = [word.lower() for word in split_words(text)]
    return frozenset(
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    )


def meets_jaccard_threshold(left: frozenset, right: frozenset, percent: int) -> bool:
    return bool(left) and 100 * len(left & right) >= percent * len(left | right)


def brute_force_clusters(rows: list[tuple], width: int, percent: int) -> Counter:
    shingle_sets = [get_shingles(text, width) for _, text in rows]
    groups = [{i} for i in range(len(rows))]
    for left, right in combinations(range(len(rows)), 2):
        if groups[left] is not groups[right] and meets_jaccard_threshold(
            shingle_sets[left], shingle_sets[right], percent
        ):
            merged = groups[left] | groups[right]
            for member in merged:
                groups[member] = merged
    component_ids = [
        min((rows[i][0] for i in group if rows[i][0] is not None), default=None)
        for group in groups
    ]
    return Counter(
        (doc_id, len(shingles), component_id)
        for (doc_id, _), shingles, component_id in zip(
            rows, shingle_sets, component_ids
        )
    )


def make_near_duplicate_texts(seed: int) -> list[tuple]:
    """Generate copies of texts with small edits, so that many pairs fall near any similarity threshold."""
    rng = random.Random(seed)
    vocabulary = words(seed, 25, "abAB")
    texts = [
        rng.choices(vocabulary, k=size) for size in (1, 2, 4, 12, 30, 60, 60, 90, 140)
    ]
    while len(texts) < 260:
        variant = list(rng.choice(texts))
        for _ in range(rng.choice([0, 1, 1, 2, 3])):
            position = rng.randint(0, len(variant))
            variant[position : position + rng.randint(0, 1)] = rng.choices(
                vocabulary, k=rng.randint(0, 2)
            )
        texts.append(variant)
    return list(zip(rng.sample(range(-50, 5000), len(texts)), map(" ".join, texts)))


@pytest.mark.parametrize(
    ("width", "percent", "fragments"), [(3, 90, 8), (5, 80, 3), (2, 70, 1)]
)
def test_groups_match_brute_force(spark, as_if_large, width, percent, fragments):
    rows = make_near_duplicate_texts(percent)
    groups_df = find_near_duplicate_groups(
        table(spark, rows), width, percent / 100, fragments=fragments, block_bytes=9000
    )
    assert Counter(map(tuple, groups_df.collect())) == brute_force_clusters(
        rows, width, percent
    )


def test_sample_documents_match_brute_force(spark, small_tables):
    rows = [
        (doc["doc_id"], doc["text"])
        for doc in read_sample_rows(small_tables, "documents")
    ]
    assert Counter(
        map(tuple, near_duplicate_components(spark, small_tables).collect())
    ) == brute_force_clusters(rows, 3, 90)


def test_pairs_match_brute_force(spark):
    rows = sorted(make_near_duplicate_texts(1))
    first_ids, expected = {}, set()
    for doc_id, text in rows:
        if (shingles := get_shingles(text, 3)) and first_ids.setdefault(
            shingles, doc_id
        ) != doc_id:
            expected.add((first_ids[shingles], doc_id, len(shingles), len(shingles)))
    similar_pairs = [
        (left, right)
        for left, right in combinations(first_ids, 2)
        if meets_jaccard_threshold(left, right, 80)
    ]
    expected |= {
        (first_ids[left], first_ids[right], len(left & right), len(left | right))
        for left, right in similar_pairs
    }
    assert sorted(
        map(tuple, find_similar_pairs(table(spark, rows), 3, 0.8).collect())
    ) == sorted(expected)


def test_large_near_duplicate_group_needs_few_comparisons(spark, monkeypatch):
    base_words = words(1, 200)
    comparison_counts = []
    original_links = jaccard._Join.links

    def spy_links(join, pairs_df):
        comparison_counts.append(pairs_df.count())
        return original_links(join, pairs_df)

    monkeypatch.setattr(jaccard._Join, "links", spy_links)
    rows = [
        (i, " ".join([*base_words[: i % 200], f"edit{i}", *base_words[i % 200 :]]))
        for i in range(1500)
    ]
    rows += [(doc_id, "an exact copy of this text") for doc_id in range(2000, 3500)]
    result = find_near_duplicate_groups(table(spark, rows), 3, 0.9).collect()
    assert Counter(row.component_id for row in result) == {0: 1500, 2000: 1500}
    assert sum(comparison_counts) < 5 * 1500


def make_templated_texts(slot_values: np.ndarray) -> list[tuple]:
    """Generate one text per row of ``slot_values`` by filling the twelve slots of a 300-word template."""
    template, texts = words(2, 300), []
    for values in slot_values:
        template[12::25] = [
            f"slot{slot}value{value}" for slot, value in enumerate(values)
        ]
        texts.append(" ".join(template))
    return list(enumerate(texts))


def test_templated_texts_have_full_recall_and_linear_candidate_growth(
    spark, monkeypatch
):
    candidate_counts = []
    original_keyed_sets = jaccard._Join.keyed_sets

    def spy_keyed_sets(join, components):
        keyed_df = original_keyed_sets(join, components)
        pairs_per_key_df = keyed_df.groupBy("rank").agg(
            F.expr("count(*) * count_if(is_outside) AS pairs")
        )
        candidate_counts.append(pairs_per_key_df.agg(F.sum("pairs")).first()[0])
        return keyed_df

    monkeypatch.setattr(jaccard._Join, "keyed_sets", spy_keyed_sets)
    for num_docs in (2000, 4000):
        slot_values = np.random.default_rng(0).integers(10, size=(num_docs, 12))
        # Each slot appears in 3 of the 298 shingles, so two texts match if at most five slots differ.
        hamming_distances = sum(
            np.not_equal.outer(slot, slot).astype(np.int8) for slot in slot_values.T
        )
        result = find_similar_pairs(
            table(spark, make_templated_texts(slot_values)), 3, 0.9
        ).collect()
        assert (
            sorted(list(row[:2]) for row in result)
            == np.argwhere(np.triu(hamming_distances <= 5, 1)).tolist()
        )
    assert (
        candidate_counts[0] < 1_000_000
        and candidate_counts[1] <= 2.5 * candidate_counts[0]
    )


def test_longer_join_keys_find_all_pairs_across_set_sizes(spark, monkeypatch):
    def spy_longer_keys(*args):
        calls.append(args)
        return crowds.longer_keys(*args)

    calls = []
    monkeypatch.setattr(jaccard, "longer_keys", spy_longer_keys)
    monkeypatch.setattr(jaccard, "_CROWD", 3)
    monkeypatch.setattr(crowds, "_FEW_OUTSIDERS", 1)
    rng = random.Random(3)
    phrases = [" ".join(words(seed, 1 + seed % 3)) for seed in range(16)]
    texts = sorted(
        {" ".join(sorted(rng.sample(phrases, rng.randint(1, 6)))) for _ in range(900)}
    )
    shingle_sets = [get_shingles(text, 1) for text in texts]
    expected = [
        pair
        for pair in combinations(range(len(shingle_sets)), 2)
        if meets_jaccard_threshold(shingle_sets[pair[0]], shingle_sets[pair[1]], 70)
    ]
    result = find_similar_pairs(table(spark, enumerate(texts)), 1, 0.7).collect()
    assert calls and sorted(row[:2] for row in result) == expected


def make_edge_case_rows() -> list[tuple]:
    long_words = words(5, 100_000)
    boundary_words = words(6, 12)
    texts = [
        None,
        "",
        " \t",
        "",
        "Solo",
        "SOLO\n",
        "É b",
        "é b",
        " ".join(long_words),
        " ".join(long_words[:-5000]),
    ]
    texts += [
        " ".join(long_words[:80_000]),
        " ".join(boundary_words),
        " ".join(boundary_words[:11]),
    ]
    duplicate_id_rows = [
        (20, "said twice"),
        (20, "said twice"),
        (20, "solo"),
        (None, "solo"),
        (None, "nameless"),
        (None, None),
    ]
    return [*enumerate(texts), *duplicate_id_rows]


def test_edge_case_rows(spark):
    result = find_near_duplicate_groups(
        add_conflicting_columns(
            table(spark, make_edge_case_rows()), "size", "component_id"
        ),
        3,
        0.9,
    ).collect()
    assert Counter(map(tuple, result)) == brute_force_clusters(
        make_edge_case_rows(), 3, 90
    )
    assert {
        (3, 0, 3),
        (5, 1, 4),
        (7, 1, 7),
        (12, 9, 11),
        (None, 1, 4),
        (None, 1, None),
    } <= set(map(tuple, result))


def test_deduplication_keeps_one_row_per_group(spark):
    deduplicated = drop_near_duplicates(
        add_conflicting_columns(table(spark, make_edge_case_rows())), 3, 0.9
    ).collect()
    assert Counter(row.doc_id for row in deduplicated) == Counter(
        [0, 1, 2, 3, 4, 6, 7, 8, 10, 11, 20, None, None]
    )
    assert {(row.doc_id, row.text) for row in deduplicated} <= set(
        make_edge_case_rows()
    )
    assert_conflicting_columns_preserved(deduplicated)


def test_empty_input(spark):
    assert find_near_duplicate_groups(table(spark, [])).collect() == []
