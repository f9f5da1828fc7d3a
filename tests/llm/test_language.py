import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyward.llm.language import fit_language_model, identify_languages
from tallyward.llm.queries import document_languages
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    read_sample_rows,
    table,
    add_conflicting_columns,
    words,
)

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"
# Synthetic languages. One uses two scripts, which a single centroid cannot represent.
ALPHABETS = [
    ("north", "aeiklmnst"),
    ("south", "oubdgprvz"),
    ("east", "абвгдежзи"),
    ("east", "αβγδεζηθι"),
]


def generate_text(seed: int, num_words: int, alphabet: str) -> str:
    return " ".join(words(seed, num_words, alphabet))


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (
            seed,
            generate_text(seed, 3 + seed % 150, ALPHABETS[seed % 4][1]),
            ALPHABETS[seed % 4][0],
        )
        for seed in range(600)
    ]
    mislabelled = [
        (seed, generate_text(seed, 100, ALPHABETS[0][1]), "south")
        for seed in range(600, 620)
    ]
    return table(
        spark,
        [
            *rows,
            *mislabelled,
            (None, None, "north"),
            (1, "123", "digits"),
            (2, "abc", None),
        ],
        LABELLED_SCHEMA,
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(labelled, sample_size=100)


def test_sample_documents_have_high_held_out_accuracy_and_low_rejection_rate(
    spark, medium_tables
):
    true_labels = {
        doc["doc_id"]: doc["lang"]
        for doc in read_sample_rows(medium_tables, "documents")
    }
    rows = document_languages(spark, medium_tables).collect()
    assert sorted(row.doc_id for row in rows) == sorted(true_labels)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        and 0 <= row.score <= 1
        for row in rows
    )
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        >= 0.98
    )
    assert np.mean([row.rejected for row in rows]) <= 0.01


def test_held_out_labels_do_not_leak_into_training(spark, labelled, tmp_path):
    masked_lang = F.expr("IF(crc32(string(doc_id)) % 3 = 1, 'secret', lang)")
    labelled.withColumn("lang", masked_lang).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rows = document_languages(spark, str(tmp_path)).collect()
    assert {row.lang_pred for row in rows} == {"north", "south", "east", "und"}


def test_identifies_every_script_at_any_text_length(spark, model):
    rows = [
        (size, generate_text(-size, size, alphabet).upper(), lang)
        for lang, alphabet in ALPHABETS
        for size in (2, 20, 5000)
    ]
    for row in identify_languages(table(spark, rows, LABELLED_SCHEMA), model).collect():
        assert row.lang_pred == row.lang and not row.rejected


def test_out_of_distribution_texts_are_rejected_but_still_get_a_prediction(
    spark, model
):
    rows = enumerate(
        [
            generate_text(1, 200, "cfhjqwxy"),
            generate_text(2, 50, "あいうえお"),
            "a" * 5000,
        ]
    )
    for row in identify_languages(table(spark, rows), model).collect():
        assert row.rejected and row.lang_pred in model.languages


def test_model_is_independent_of_partitioning(labelled, model):
    refitted = fit_language_model(labelled.repartition(7), sample_size=100)
    assert refitted.languages == model.languages and all(
        map(np.array_equal, refitted.centroids, model.centroids)
    )
    assert all(
        np.array_equal(refitted.typical[lang], model.typical[lang])
        for lang in model.languages
    )


def test_scores_match_reference_tf_idf_cosine_similarity(spark):
    def count_ngrams(text):
        padded = f" {text} "
        return Counter(
            padded[i : i + size]
            for size in (1, 2, 3)
            for i in range(len(padded) - size + 1)
        )

    def l2_normalise(weights):
        return Counter(
            {
                ngram: weight / math.hypot(*weights.values())
                for ngram, weight in weights.items()
            }
        )

    def compute_tf_idf(text):
        return l2_normalise(
            {
                ngram: n * (math.log(13 / (1 + doc_freq[ngram])) + 1)
                for ngram, n in count_ngrams(text).items()
            }
        )

    rows = [
        (seed, generate_text(seed, 12, alphabet), alphabet)
        for seed, alphabet in enumerate(["abc", "bcd"] * 6)
    ]
    doc_freq = Counter(ngram for _, text, _ in rows for ngram in count_ngrams(text))
    centroids = {
        lang: l2_normalise(
            sum((compute_tf_idf(row[1]) for row in rows if row[2] == lang), Counter())
        )
        for lang in ("abc", "bcd")
    }
    model = fit_language_model(
        table(spark, rows, LABELLED_SCHEMA), centroids_per_language=1
    )
    test_rows = enumerate(
        generate_text(seed, 20, alphabet)
        for seed, alphabet in enumerate(["aabc", "bcdd"] * 3, 50)
    )
    for row in identify_languages(table(spark, test_rows), model).collect():
        similarities = {
            lang: sum(
                w * centroid[ngram] for ngram, w in compute_tf_idf(row.text).items()
            )
            for lang, centroid in centroids.items()
        }
        assert row.lang_pred == max(similarities, key=similarities.get)
        assert row.score == pytest.approx(max(similarities.values()), abs=0.01)


def test_supports_high_cardinality_labels(spark):
    rows = [
        (
            n,
            generate_text(n, 12, [chr(0x4E00 + 5 * n + offset) for offset in range(5)]),
            f"lang{n}",
        )
        for n in range(900)
    ]
    docs_df = table(spark, rows, LABELLED_SCHEMA)
    assert (
        identify_languages(docs_df, fit_language_model(docs_df))
        .filter("lang_pred = lang")
        .count()
        == 900
    )


def test_edge_case_rows(spark, model):
    north_text = generate_text(1, 30, ALPHABETS[0][1])
    mostly_south_text = f"{north_text} {generate_text(2, 200_000, ALPHABETS[1][1])}"
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ?! \u0301"),
        (None, north_text),
        (4, north_text),
        (4, north_text),
        (5, mostly_south_text),
    ]
    result = identify_languages(
        add_conflicting_columns(table(spark, rows), "Score", "rejected"), model
    ).collect()
    assert {
        (row.lang_pred, row.score, row.rejected)
        for row in result
        if row.doc_id in (1, 2, 3)
    } == {("und", 0, True)}
    assert len(
        {(row.lang_pred, row.score) for row in result if row.text == north_text}
    ) == 1 and len(result) == len(rows)
    assert [row.lang_pred for row in result if row.doc_id == 5] == ["south"]
    assert_conflicting_columns_preserved(result)


def test_empty_input_and_empty_training_set(spark, model):
    assert identify_languages(table(spark, []), model).collect() == []
    empty_model = fit_language_model(table(spark, [], LABELLED_SCHEMA))
    result = identify_languages(
        table(spark, [(1, "text"), (2, "1")]), empty_model
    ).collect()
    assert sorted((row.doc_id, row.lang_pred, row.rejected) for row in result) == [
        (1, "und", False),
        (2, "und", True),
    ]
