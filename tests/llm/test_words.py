import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyward.llm.blocks import MESSAGE_SCHEMA, Blocks, Tally
from tallyward.llm.sampling import bounded_sample
from tallyward.llm.words import (
    Words,
    normalize_whitespace,
    window_hashes,
    window_starts,
    word_count,
)
from tests.llm.corpora import split_words, table

TEXTS = st.lists(st.none() | st.text("aab \t\n\x0b\x00é\xa0", max_size=60), max_size=6)


@settings(deadline=None)
@given(TEXTS, st.integers(1, 7))
def test_window_hashes_match_iff_words_match(texts, width):
    words = Words.of(pa.array(["skipped", *texts], pa.string()).slice(1))
    tokenized = [split_words(text) for text in texts]
    assert np.diff(words.bounds).tolist() == [len(tokens) for tokens in tokenized]

    windows = [
        tuple(tokens[i : i + width])
        for tokens in tokenized
        for i in range(len(tokens) - width + 1)
    ]
    fingerprints = window_hashes(words.hashes(), width)[
        window_starts(words.bounds, width)[0]
    ].tolist()
    assert (
        len(set(windows))
        == len(set(fingerprints))
        == len(set(zip(windows, fingerprints, strict=True)))
    )


def test_long_word_hash_depends_on_every_byte():
    variants = ["x" * i + "y" + "x" * (99 - i) for i in range(100)] + [
        "x" * 100,
        "x" * 100 + "\0",
    ]
    assert len(set(Words.of(pa.array(variants)).hashes().tolist())) == len(variants)


def test_spark_expressions_match_python_tokenization(spark):
    texts = [
        None,
        "",
        " ",
        "a",
        " a  b\t",
        "a\nb\x0b\x0cc\rd",
        "a\xa0b\u2003c\x1cd\x85e",
        "a \nb",
    ]
    df = table(spark, enumerate(texts)).select(
        "text", word_count(F.col("text")), normalize_whitespace(F.col("text"))
    )
    for text, count, normalized in df.collect():
        assert (count, normalized.encode()) == (
            len(split_words(text)),
            b" ".join(split_words(text)),
        )


def test_word_in_every_document_is_shuffled_once_per_block(spark):
    blocks = Blocks.deal(
        table(spark, [(doc_id, "everywhere") for doc_id in range(3000)]),
        block_bytes=5000,
    )
    doc_frequency = Tally.holders(blocks)
    requests_df = blocks.each(
        lambda docs: doc_frequency.ask(docs, Words.of(docs["text"]).hashes()),
        MESSAGE_SCHEMA,
    )
    assert requests_df.count() == blocks.count > 8

    def read_counts(docs, responses):
        return pa.table(
            {"holders": doc_frequency.read(responses, Words.of(docs["text"]).hashes())}
        )

    counts = blocks.each_with(
        blocks.answers(doc_frequency, requests_df), read_counts, "holders bigint"
    ).collect()
    assert [row.holders for row in counts] == [3000] * 3000


@pytest.mark.parametrize("common_id", [None, 0])
def test_duplicate_ids_and_texts_do_not_skew_blocks(spark, common_id):
    rows = [
        (i if i % 3 else common_id, "same text" if i % 3 == 1 else f"text {i}")
        for i in range(3000)
    ]
    blocks = Blocks.deal(table(spark, rows), block_bytes=5000)
    sizes = [
        row.size
        for row in blocks.each(
            lambda docs: pa.table({"size": [len(docs)]}), "size bigint"
        ).collect()
    ]
    assert sum(sizes) == 3000 and max(sizes) < 1.5 * 3000 / blocks.count


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    samples = [
        bounded_sample(spark.range(5000).repartition(num_partitions), 40).collect()
        for num_partitions in (1, 7)
    ]
    assert samples[0] == samples[1] and len(samples[0]) == 40
    assert (
        len(
            bounded_sample(
                spark.range(5000).select(F.lit("same").alias("text")), 3
            ).collect()
        )
        == 1
    )
    assert bounded_sample(spark.range(0), 3).collect() == []
