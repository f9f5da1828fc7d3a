"""Test periodic runs and the longest common extension (LCE) index against naive references. All texts are synthetic."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyward.llm.extensions import DIFFERENCE_COVER, MODULUS, LceIndex
from tallyward.llm.periodic import find_periodic_runs, find_maximal_runs
from tallyward.llm.queries import periodic_run_summary
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    get_executed_plan,
    split_words,
    table,
    add_conflicting_columns,
    words,
)
from tests.llm.plain_runs import (
    naive_collapse_runs,
    naive_find_runs,
    naive_summarize_runs,
)

repetitive_sequences = st.lists(
    st.tuples(st.lists(st.integers(0, 2), min_size=1, max_size=40), st.integers(1, 9)),
    max_size=5,
)


def fibonacci_words(count):
    previous, current = ["a"], ["a", "b"]
    while len(current) < count:
        previous, current = current, current + previous
    return current[:count]


def test_difference_cover_is_complete_and_samples_under_a_fifth_of_positions():
    assert {
        (a - b) % MODULUS for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(MODULUS))
    assert len(LceIndex(np.zeros(10_000, np.int64)).samples) < 2_000


@settings(max_examples=60, deadline=None)
@given(repetitive_sequences)
def test_lce_index_matches_direct_comparison(segments):
    symbols = np.array(
        [symbol for pattern, repeats in segments for symbol in pattern * repeats],
        np.int64,
    )
    size = len(symbols)
    expected = np.zeros((size + 1, size + 1), np.int64)
    for position in reversed(range(size)):
        expected[position, :size] = (symbols == symbols[position]) * (
            expected[position + 1, 1:] + 1
        )
    left, right = np.nonzero(~np.eye(size + 1, dtype=bool))
    assert (LceIndex(symbols).extensions(left, right) == expected[left, right]).all()


@settings(max_examples=150, deadline=None)
@given(repetitive_sequences, st.sampled_from([2, 5, 12, 40]))
def test_runs_match_naive_reference(segments, min_length):
    symbols = [symbol for pattern, repeats in segments for symbol in pattern * repeats]
    runs = find_maximal_runs(
        np.array([8, *symbols, 9]), np.array([1]), np.array([len(symbols)]), min_length
    )
    assert [
        (start - 1, length, period) for start, length, period in runs
    ] == naive_find_runs(symbols, min_length)


def test_finds_and_collapses_runs_in_edge_case_texts(spark):
    rng = random.Random(3)
    texts = [
        *(
            None,
            "",
            " \t\r\n",
            "lone",
            "x " * 11,
            "x " * 12,
            "x " * 12,
            "X x " * 5 + "x x " * 3,
        ),
        "\vé 診\f😀\n" * 9 + "é",
        " ".join(fibonacci_words(700)),
        " ".join(words(1, 150) * 2 + words(2, 9) + (["la"] * 13 + ["di"]) * 4),
        *(" ".join(rng.choices("ab", k=rng.randint(1, 300))) for _ in range(40)),
    ]
    rows = [*enumerate(texts), (None, "y z " * 8)]
    result = find_periodic_runs(
        add_conflicting_columns(table(spark, rows), "runs", "collapsed")
    ).collect()
    assert_conflicting_columns_preserved(result)
    assert len(result) == len(rows)
    for row in result:
        tokens = split_words(row.text)
        assert (row.n_words, list(map(tuple, row.runs))) == (
            len(tokens),
            naive_find_runs(tokens),
        )
        assert row.collapsed.encode() == naive_collapse_runs(tokens)


def test_very_long_texts_are_not_truncated(spark):
    pattern = [f"w{i}" for i in range(70_000)]
    texts = [
        "same " * 300_000,
        " ".join(["start", *pattern, *pattern, *pattern[:5], *["end"] * 12]),
    ]
    result = (
        find_periodic_runs(table(spark, enumerate(texts)))
        .orderBy("doc_id")
        .select("runs", "collapsed")
        .collect()
    )
    assert [row.runs for row in result] == [
        [(0, 300_000, 1)],
        [(1, 140_005, 70_000), (140_006, 12, 1)],
    ]
    assert [row.collapsed for row in result] == [
        "same",
        " ".join(["start", *pattern, "end"]),
    ]


def test_summary_breaks_ties_by_start_and_includes_all_runs_in_digest(spark):
    rows = [
        (1, "a b " * 7 + "stop " + "c " * 14),
        (2, None),
        (3, "no run here"),
        (4, " ".join(fibonacci_words(200))),
    ]
    summary = sorted(map(tuple, periodic_run_summary(table(spark, rows)).collect()))
    assert summary == [
        (doc_id, *naive_summarize_runs(split_words(text))) for doc_id, text in rows
    ]
    assert summary[0][1:6] == (2, 0, 14, 2, 7_000)


def test_handles_empty_input_avoids_shuffle_and_validates_min_length(spark):
    assert find_periodic_runs(table(spark, [])).collect() == []
    assert "Exchange" not in get_executed_plan(
        find_periodic_runs(spark.range(3).selectExpr("'a a' AS text"))
    )
    with pytest.raises(ValueError, match="two words"):
        find_periodic_runs(table(spark, []), min_length=1)
