"""Check the operators that distribute large and skewed data against brute-force implementations."""

import random

import pytest
from pyspark.sql import functions as F

from tallyward.operators.components import find_connected_components
from tallyward.operators.joins import lookup_join
from tallyward.operators.ranking import with_row_numbers
from tests.builders import frame, session_settings, values

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize("match_nulls", [False, True])
@pytest.mark.parametrize("broadcast_threshold", ["-1", "10m"])
def test_lookup_join_matches_nested_loop_join(
    spark, how, match_nulls, broadcast_threshold
):
    keys = (
        ["hot"] * 60
        + [None] * 30
        + ["hot but unknown"] * 20
        + ["cold", "cold and unknown"]
    )
    lookup_rows = [("hot", 1), ("hot", 2), (None, 3), ("cold", 4), ("unused", 5)]
    expected = []
    for row_id, key in enumerate(keys):
        matches = [
            value
            for lookup_key, value in lookup_rows
            if lookup_key == key and (match_nulls or key is not None)
        ]
        expected += [
            (row_id, key, value)
            for value in matches or ([None] if how == "left" else [])
        ]
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_threshold}
    ):
        df = frame(spark, "id int, key string", enumerate(keys))
        lookup_df = frame(spark, "key string, value int", lookup_rows)
        joined_df = lookup_join(
            df,
            lookup_df,
            ["key"],
            spread_by=["id"],
            how=how,
            match_nulls=match_nulls,
            rows_per_piece=5,
        )
        assert sorted(joined_df.columns) == ["id", "key", "value"]
        assert values(joined_df, "id", "key", "value") == expected


def test_lookup_join_distributes_hot_key_across_tasks(spark):
    df = spark.range(60_000).selectExpr("id", "IF(id < 40000, 0, id) AS key")
    joined_df = lookup_join(
        df,
        spark.range(60_000).selectExpr("id AS key", "-id AS value"),
        ["key"],
        spread_by=["id"],
    )
    rows_per_task = values(joined_df.groupBy(F.spark_partition_id()).count(), "count")
    assert sum(rows_per_task) == 60_000
    assert max(rows_per_task) < 20_000


def test_row_numbers_are_consecutive_across_range_partitions(spark):
    rng = random.Random(3)
    rows = [
        (rng.choice("aaaab"), rng.choice([None, 7, 7, rng.randrange(500)]))
        for _ in range(2_000)
    ]
    unsorted_df = frame(spark, "part string, score int", rows)
    numbered_df = with_row_numbers(
        unsorted_df, ["part"], [F.desc_nulls_last("score")], "place"
    )
    expected = []
    for part in "ab":
        scores = sorted(
            (score for key, score in rows if key == part),
            key=lambda score: 1 if score is None else -score,
        )
        expected += [(part, row_num, score) for row_num, score in enumerate(scores, 1)]
    assert values(numbered_df, "part", "place", "score") == expected


def test_connected_components_handles_long_chains_and_large_stars(spark):
    rng = random.Random(4)
    nodes = rng.sample(range(10**6), 1_500)
    chain_nodes = nodes[:600]
    star_nodes = nodes[600:1_100]
    other_nodes = nodes[1_100:]
    edges = [
        *zip(chain_nodes, chain_nodes[1:]),
        *((max(star_nodes), node) for node in star_nodes),
    ]
    edges += [
        (rng.choice(other_nodes), rng.choice(other_nodes)) for _ in range(200)
    ] * 2

    components = {node: {node} for node in nodes}
    for left, right in edges:
        merged = components[left] | components[right]
        components.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )
    roots_df = find_connected_components(
        frame(spark, "a bigint, b bigint", edges).repartition(8)
    )
    assert values(roots_df, "node", "root") == expected


def test_connected_components_is_empty_without_edges(spark):
    assert find_connected_components(frame(spark, "a bigint, b bigint", [])).isEmpty()
