import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tallyward.llm.mixing import assign_cyclic_weights, mix_sources, plan_mix
from tallyward.llm.queries import source_mix
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    get_executed_plan,
    read_sample_rows,
    split_words,
    table,
    add_conflicting_columns,
)

DOCS = "doc_id bigint, text string, source string"
WEIGHTS = "source string, weight double"


def compute_water_filling_targets(
    sizes: dict, weights: dict, budget: float, max_epochs: float
) -> dict:
    targets, uncapped = {}, set(sizes)
    while uncapped:
        level = (budget - sum(targets.values())) / sum(
            weights[source] for source in uncapped
        )
        over_cap = {
            source
            for source in uncapped
            if level * weights[source] > max_epochs * sizes[source]
        }
        if not over_cap:
            return targets | {source: level * weights[source] for source in uncapped}
        targets, uncapped = (
            targets | {source: max_epochs * sizes[source] for source in over_cap},
            uncapped - over_cap,
        )
    return targets


def assert_near_targets(rows: list) -> None:
    by_source = defaultdict(list)
    for row in rows:
        by_source[row.source].append(row)
    for source_rows in by_source.values():
        assert (
            abs(sum(row.taken for row in source_rows) - source_rows[0].target)
            <= max(row.size for row in source_rows) / 2 + 1e-6
        )
        assert (
            max(row.repeats for row in source_rows)
            - min(row.repeats for row in source_rows)
            <= 1
        )


def test_sample_mix_matches_reference_water_filling(spark, medium_tables):
    docs = read_sample_rows(medium_tables, "documents")
    sizes = Counter()
    for doc in docs:
        sizes[doc["source"]] += len(split_words(doc["text"]))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted(sizes))}
    mix_df = source_mix(spark, medium_tables)
    rows = mix_df.collect()
    assert {row.doc_id: row.size for row in rows} == {
        doc["doc_id"]: len(split_words(doc["text"])) for doc in docs
    }
    assert {row.source: row.source_size for row in rows} == sizes
    expected = compute_water_filling_targets(sizes, weights, 1.5 * sizes.total(), 2)
    assert {row.source: row.target for row in rows} == pytest.approx(expected)
    assert {row.repeats for row in rows} == {0, 1, 2}
    assert_near_targets(rows)
    assert not re.search(
        "Python|Arrow|Pandas|hashpartitioning", get_executed_plan(mix_df)
    )


def test_small_documents_fill_remaining_budget_when_large_ones_would_overshoot(spark):
    sizes = [1000] * 4 + [2**power for power in range(9)] * 2
    rows = [
        (doc_id, "w " * size, source)
        for source in "abcdefgh"
        for doc_id, size in enumerate(sizes, ord(source))
    ]
    docs_df = table(spark, rows, DOCS)
    totals_df = (
        plan_mix(docs_df, assign_cyclic_weights(docs_df, (1,)), budget_share=1.09)
        .groupBy("source", "target")
        .sum("taken")
    )
    assert all(
        abs(taken - target) < 0.005 * target for _, target, taken in totals_df.collect()
    )


def test_excess_budget_is_redistributed_and_sampling_is_deterministic_per_seed(
    spark, as_if_large
):
    rng = random.Random(0)
    counts = {"tiny": 10, "small": 300, "hot": 9000, None: 700}
    sources = [source for source, count in counts.items() for _ in range(count)]
    docs_df = table(
        spark,
        [
            (doc_id, "w " * rng.randint(1, 9), source)
            for doc_id, source in enumerate(sources)
        ],
        DOCS,
    )
    weights = {"tiny": 50.0, "small": 3.0, "hot": 10.0, None: 1.0}
    weights_df = table(spark, weights.items(), WEIGHTS)

    def collect_plan(df, seed):
        return sorted(plan_mix(df, weights_df, max_epochs=2.5, seed=seed).collect())

    rows = collect_plan(docs_df, 1)
    sizes = {row.source: row.source_size for row in rows}
    targets = {row.source: row.target for row in rows}
    assert targets == pytest.approx(
        compute_water_filling_targets(sizes, weights, sum(sizes.values()), 2.5)
    )
    assert targets["small"] == 2.5 * sizes["small"] and targets["hot"] == pytest.approx(
        10 * targets[None]
    )
    assert_near_targets(rows)
    assert rows == collect_plan(docs_df.repartition(5), 1) != collect_plan(docs_df, 2)


def test_edge_case_rows(spark):
    rows = [
        (1, None, "empty"),
        (2, "", "empty"),
        (3, "a b", "twice"),
        (3, "a b", "twice"),
        (None, "c", None),
    ]
    rows += [(4, "w " * 400_000, "long"), (5, "no weight", "unknown")]
    weights = [
        ("empty", 9.0),
        ("twice", 1.0),
        ("twice", 1.0),
        (None, 1.0),
        ("long", 1.0),
        ("absent", 1.0),
    ]
    weights = table(spark, [*weights, ("unknown", None)], WEIGHTS)
    docs_df = add_conflicting_columns(
        table(spark, rows, DOCS), "SIZE", "target", "weight"
    )
    plan_rows = plan_mix(docs_df, weights, budget_share=3, max_epochs=2).collect()
    expected = [
        (1, 0, 0),
        (2, 0, 0),
        (3, 8, 4),
        (3, 8, 4),
        (None, 2, 2),
        (4, 800_000, 800_000),
        (5, 0, 0),
    ]
    assert Counter((row.doc_id, row.target, row.taken) for row in plan_rows) == Counter(
        expected
    )
    assert_conflicting_columns_preserved(plan_rows)

    mixed_df = mix_sources(
        docs_df, weights, budget_share=3, max_epochs=2, size=F.length("text")
    )
    assert mixed_df.columns == docs_df.columns
    copy_counts = Counter((row.doc_id, row.target) for row in mixed_df.collect())
    assert copy_counts == {(3, "mine"): 4, (None, "mine"): 2, (4, "mine"): 2}


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    sources = ["B", "a", "src10", "src2", "\uff5e", "\U0001f600", None]
    weights_df = assign_cyclic_weights(
        table(spark, [(0, "", source) for source in sources * 2], DOCS), (5, 2, 1)
    )
    assert dict(weights_df.collect()) == dict(zip(sources, [5, 2, 1, 5, 2, 1, 5]))


def test_empty_input(spark):
    docs_df = table(spark, [], DOCS)
    assert plan_mix(docs_df, assign_cyclic_weights(docs_df, (1,))).collect() == []
