"""Test compression-based toxicity classification. Synthetic texts use nonsense words in place of insults."""

import os
import random
from zlib import crc32

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyward.llm.queries import document_toxicity
from tallyward.llm.toxicity import (
    make_compressor,
    fit_toxicity_model,
    framed,
    score_toxicity,
    join_labels,
)
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    read_sample_rows,
    table,
    add_conflicting_columns,
    words,
)

LABELLED_SCHEMA = "doc_id bigint, text string, toxic int"
TOXIC_WORDS = ["grubsnout", "zwargle", "dunkwit", "plonkhead"]
NON_TOXIC_WORDS = words(1, 600)


def corpus(seed, count, insults=TOXIC_WORDS, decoys=()):
    rng, rows = random.Random(seed), []
    for doc_id in range(count):
        is_toxic = doc_id % 6 == 0
        terms = rng.choices(NON_TOXIC_WORDS, k=rng.randint(20, 300)) + rng.choices(
            insults, k=3 * is_toxic
        )
        terms += [f"{decoy} {rng.choice(NON_TOXIC_WORDS)}" for decoy in decoys]
        rows.append((doc_id, " ".join(rng.sample(terms, len(terms))), int(is_toxic)))
    return rows


def compute_accuracy(spark, model, rows):
    scored = score_toxicity(table(spark, rows, LABELLED_SCHEMA), model).collect()
    return sum(row.predicted == row.toxic for row in scored) / len(rows)


@pytest.fixture(scope="module")
def model(spark):
    return fit_toxicity_model(table(spark, corpus(1, 300), LABELLED_SCHEMA))


def test_classifies_unseen_texts_accurately(spark, model):
    assert compute_accuracy(spark, model, corpus(2, 300)) >= 0.99


def test_hits_count_windows_that_compress_better_with_toxic_dictionary(spark, model):
    compress_toxic = make_compressor(model.toxic_dictionary)
    compress_non_toxic = make_compressor(model.ordinary_dictionary)
    for row in score_toxicity(
        table(spark, corpus(3, 30), LABELLED_SCHEMA), model
    ).collect():
        windows = list(map(framed, row.text.split()))
        sizes = [
            (
                len(compress_toxic(window)),
                min(len(compress_non_toxic(window)), len(window)),
            )
            for window in windows
        ]
        assert row.n_windows == len(sizes)
        assert row.n_hits == sum(
            20 * (baseline_size - toxic_size) >= model.least_saving * baseline_size
            for toxic_size, baseline_size in sizes
        )


def test_multi_word_windows_detect_toxic_phrases_of_benign_words(spark):
    options = {"insults": ["eat gravel"], "decoys": ["gravel", "eat"]}
    bigram_model = fit_toxicity_model(
        table(spark, corpus(4, 300, **options), LABELLED_SCHEMA), window_words=2
    )
    assert compute_accuracy(spark, bigram_model, corpus(5, 300, **options)) >= 0.97


def test_edge_case_rows_get_valid_scores(spark, model):
    long_text_with_toxic_suffix = (
        " ".join(NON_TOXIC_WORDS * 500) + " Grubsnout, ZWARGLE dunkwit!" * 5
    )
    texts = [
        None,
        "",
        "?! ...",
        "診" * 100_000,
        long_text_with_toxic_suffix,
        "grubsnout zwargle dunkwit",
        "grubsnout zwargle dunkwit",
    ]
    docs_df = add_conflicting_columns(
        table(spark, [*enumerate(texts), (None, "")]), "score", "hits"
    )
    scored = score_toxicity(docs_df, model).orderBy("doc_id").collect()[1:]
    assert_conflicting_columns_preserved(scored)
    assert [row.predicted for row in scored] == [0, 0, 0, 0, 1, 1, 1]
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in scored
    )
    assert (
        scored[0].score == scored[1].score == scored[2].score
        and scored[5].score == scored[6].score
    )
    assert (scored[0].worst_window, scored[4].n_windows) == (None, 300_015) and scored[
        4
    ].worst_window in TOXIC_WORDS
    assert score_toxicity(table(spark, []), model).collect() == []


def test_model_is_unaffected_by_duplicates_invalid_labels_and_partitioning(
    spark, model
):
    rows = corpus(1, 300)
    noise = [(None, "grubsnout", None), (7, "zwargle", 2), *[rows[0]] * 200]
    assert (
        fit_toxicity_model(
            add_conflicting_columns(
                table(spark, rows[::-1] + noise, LABELLED_SCHEMA).repartition(7), "hits"
            )
        )
        == model
    )


@pytest.mark.parametrize(
    ("rows", "predicted"),
    [([], 0), ([(1, None, 0)], 0), ([(1, text, 1) for text in "abc"], 1)],
)
def test_fit_handles_empty_or_single_class_training_set(spark, rows, predicted):
    scored_df = score_toxicity(
        table(spark, [(1, None), (2, "")]),
        fit_toxicity_model(table(spark, rows, LABELLED_SCHEMA)),
    )
    assert {row.predicted for row in scored_df.collect()} == {predicted}


@pytest.mark.parametrize("filter_bits", [64, 2**26])
def test_label_join_is_exact_regardless_of_bitmap_filter_saturation(
    spark, monkeypatch, filter_bits
):
    monkeypatch.setattr("tallyward.llm.toxicity._FILTER_BITS", filter_bits)
    docs_df = add_conflicting_columns(
        table(
            spark, [(doc_id, str(doc_id)) for doc_id in [None, 3, *range(-300, 300)]]
        ),
        "bit",
    )
    labels_df = table(
        spark,
        [(doc_id, 1) for doc_id in [None, *range(-300, 900, 3)]],
        "doc_id int, toxic int",
    )
    expected = [(doc_id, str(doc_id), 1) for doc_id in [3, *range(-300, 300, 3)]]
    assert sorted(join_labels(docs_df, labels_df).collect()) == sorted(expected)


def test_query_meets_per_class_recall_on_held_out_documents(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = {
        row["doc_id"]: row["toxic"] for row in read_sample_rows(data_dir, "labels")
    }
    scored = document_toxicity(spark, data_dir).collect()
    assert len(scored) == pq.read_metadata(f"{data_dir}/documents.parquet").num_rows
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 5 == 0) for row in scored
    )
    for label, min_recall in ((1, 0.88), (0, 0.98)):
        is_correct = [
            row.predicted == label
            for row in scored
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert sum(is_correct) >= min_recall * len(is_correct)


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    def collect_scores(flip_held_out):
        doc_ids, texts, labels = zip(*corpus(6, 120))
        labels = [
            label ^ (flip_held_out and crc32(str(doc_id).encode()) % 5 == 0)
            for doc_id, label in zip(doc_ids, labels)
        ]
        data_dir = tmp_path / str(flip_held_out)
        data_dir.mkdir()
        pq.write_table(
            pa.table({"doc_id": doc_ids, "text": texts}), data_dir / "documents.parquet"
        )
        pq.write_table(
            pa.table({"doc_id": doc_ids, "toxic": labels}), data_dir / "labels.parquet"
        )
        return sorted(document_toxicity(spark, str(data_dir)).collect())

    assert collect_scores(flip_held_out=False) == collect_scores(flip_held_out=True)
