"""Test fill-in-the-middle (FIM) examples against a naive slicing implementation. All texts are synthetic."""

import re
from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tallyward.llm.infilling import (
    CHARACTER_PATTERN,
    LINE_PATTERN,
    WORD_OR_SYMBOL_PATTERN,
    Sentinels,
    fill_in_middle,
    restored,
)
from tallyward.llm.queries import infilling_examples
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    get_executed_plan,
    read_sample_rows,
    table,
    add_conflicting_columns,
)

EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        "word",
        "has <P> inside",
        "<S>",
        "ends in <M>",
        "<<P<S<M P> S> M>>",
        "<p><s><m>",
    ),
    "def f(x):\r\n\treturn '$1\\2'\n\n",
    "naïve 😀😀 診療 line\u0085end\x00é",
]


def naive_infill(
    doc_id, text, seed=0, unit=WORD_OR_SYMBOL_PATTERN, marks=("<P>", "<S>", "<M>")
):
    text = text or ""
    digest = sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    hash_values = [int(digest[start : start + 8], 16) for start in range(0, 32, 8)]
    units = re.findall(unit, text)
    if (
        not text
        or any(sentinel in text for sentinel in marks)
        or hash_values[2] % 100 >= 90
    ):
        return len(units), "plain", text, None, None, None
    low, high = sorted(value % (len(units) + 1) for value in hash_values[:2])
    prefix, middle, suffix = map("".join, (units[:low], units[low:high], units[high:]))
    context = [marks[0] + prefix, marks[1] + suffix]
    form, context = (
        ("spm", context[::-1]) if hash_values[3] % 100 < 20 else ("psm", context)
    )
    return (
        len(units),
        form,
        "".join(context) + marks[2] + middle,
        prefix,
        middle,
        suffix,
    )


def assert_matches_naive_infill(rows, **options):
    for row in rows:
        actual = (row.n_units, row.form, row.output, row.prefix, row.middle, row.suffix)
        assert actual == naive_infill(row.doc_id, row.text, **options)
        assert row.restored == (row.text or "")


@pytest.mark.parametrize(
    "unit", [WORD_OR_SYMBOL_PATTERN, CHARACTER_PATTERN, LINE_PATTERN]
)
def test_edge_case_texts_match_naive_infill_and_round_trip(spark, unit):
    rows = [
        (doc_id, text)
        for doc_id in [None, -7, 2**63 - 1, 5, *range(40)]
        for text in EDGE_CASE_TEXTS
    ]
    docs_df = add_conflicting_columns(table(spark, rows), "form", "output", "digest")
    actual = (
        fill_in_middle(docs_df, unit=unit)
        .withColumn("restored", restored(F.col("output"), F.col("form")))
        .collect()
    )
    assert len(actual) == len(rows)
    assert {row.form for row in actual} == {"plain", "psm", "spm"} and {
        row.digest for row in actual
    } == {"mine"}
    assert_conflicting_columns_preserved(actual)
    assert_matches_naive_infill(actual, unit=unit)


def test_long_texts_do_not_overflow_stack(spark):
    rows = [
        (doc_id, text)
        for doc_id in range(3)
        for text in ("ab 😀\n" * 300_000, "a" * 2_000_000)
    ]
    examples_df = fill_in_middle(table(spark, rows))
    assert_matches_naive_infill(
        examples_df.withColumn(
            "restored", restored(F.col("output"), F.col("form"))
        ).collect()
    )


def test_custom_sentinels_match_literally_and_must_not_overlap(spark):
    marks = ("<|fim_prefix|>", "1$\\suffix]", "😀mid.")
    examples_df = fill_in_middle(
        table(spark, enumerate(EDGE_CASE_TEXTS * 5)),
        seed=9,
        sentinels=Sentinels(*marks),
    )
    restored_col = restored(F.col("output"), F.col("form"), Sentinels(*marks))
    assert_matches_naive_infill(
        examples_df.withColumn("restored", restored_col).collect(), seed=9, marks=marks
    )
    for overlapping in (
        ("|P|", "<S>", "<M>"),
        ("<P>", "<P>", "<M>"),
        ("", "<S>", "<M>"),
    ):
        with pytest.raises(ValueError, match="overlap"):
            Sentinels(*overlapping)


def test_forms_match_configured_rates_without_shuffle_or_udf(spark):
    docs_df = spark.range(20_000).selectExpr("id AS doc_id", "'one two three' AS text")
    form_counts = Counter(
        row.form for row in fill_in_middle(docs_df, 4, 50, 30).select("form").collect()
    )
    assert form_counts == pytest.approx(
        {"plain": 10_000, "psm": 7_000, "spm": 3_000}, rel=0.05
    )
    plan = get_executed_plan(
        fill_in_middle(docs_df.withColumn("text", F.expr("concat(text, doc_id)")))
    )
    assert not re.search("Exchange|Python|Arrow", plan)
    assert (plan.count("regexp_replace("), plan.count("regexp_extract_all(")) == (1, 1)
    assert fill_in_middle(table(spark, [])).collect() == []


def test_query_returns_expected_digests_for_every_document(spark, medium_tables):
    expected = []
    for doc in read_sample_rows(medium_tables, "documents"):
        n_units, form, output, *parts, _ = naive_infill(
            doc["doc_id"], doc["text"], seed=1
        )
        digests = [
            sha256(text.encode()).hexdigest() for text in (output, doc["text"] or "")
        ]
        lengths = [None if part is None else len(part) for part in parts]
        expected.append((doc["doc_id"], n_units, form, *lengths, *digests))
    assert sorted(
        map(tuple, infilling_examples(spark, medium_tables).collect())
    ) == sorted(expected)
