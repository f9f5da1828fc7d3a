from collections import Counter

import pytest

import corpus_pipeline
from tallyward.runtime import written
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    table,
    add_conflicting_columns,
    words,
)

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def generate_text(seed: int, num_words: int = 150) -> str:
    return " ".join(words(seed, num_words, "aeiklmnst"))


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    passage = generate_text(100, 60)
    texts = {doc_id: generate_text(doc_id) for doc_id in range(40)} | {
        40: " ".join(words(0, 150, "бвгджз")),
        41: None,
        42: "",
        43: generate_text(1).upper(),
        44: generate_text(2) + " tail",
        45: f"{generate_text(45)} {passage}",
        46: f"{passage} {generate_text(46)}",
        47: passage,
        48: generate_text(48, 60_000),
        None: generate_text(49),
    }
    rows = [
        (doc_id, text, None if doc_id in (5, 40) else "xx", "a", None)
        for doc_id, text in texts.items()
    ]
    rows += [rows[3], (50, generate_text(50), None, None, 7)]
    docs_df = add_conflicting_columns(
        table(spark, rows, DOCUMENT_SCHEMA), "score", "n_words", "size", "token_ids"
    )
    outputs = {}
    schema = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        docs_df = written(stage(spark, docs_df, str(tmp_path)), str(tmp_path / name))
        outputs[name] = docs_df.collect()
        if name != "sentencepiece":
            assert docs_df.dtypes == schema
            assert {(row.score, row.n_words, row.size) for row in outputs[name]} == {
                ("mine",) * 3
            }
            assert_conflicting_columns_preserved(outputs[name])

    id_counts = {
        name: Counter(row.doc_id for row in stage_rows)
        for name, stage_rows in outputs.items()
    }
    assert Counter(row[0] for row in rows) - id_counts["language_id"] == Counter(
        [40, 41, 42]
    )
    assert {row.lang for row in outputs["language_id"]} == {"xx"}
    assert id_counts["language_id"] - id_counts["near_duplicates"] == Counter(
        [3, 43, 44]
    )
    assert id_counts["near_duplicates"] - id_counts["substring_dedup"] == Counter([47])
    changed_rows = set(outputs["substring_dedup"]) - set(outputs["near_duplicates"])
    assert [(row.doc_id, row.text, row.n_chars) for row in changed_rows] == [
        (46, generate_text(46), len(generate_text(46)))
    ]
    assert set(outputs["source_mix"]) <= set(outputs["substring_dedup"]) and set(
        id_counts["source_mix"].values()
    ) == {1, 2}
    assert id_counts["sentencepiece"] == id_counts["source_mix"] and all(
        row.round_trips for row in outputs["sentencepiece"]
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[1:])
def test_downstream_stages_handle_null_and_empty_text(spark, tmp_path, name, stage):
    rows = [
        (1, None, None, "a", None),
        (2, "", "", "a", 0),
        (3, " ", "xx", "a", 1),
        (None, generate_text(1), None, "a", None),
    ]
    actual = stage(
        spark,
        add_conflicting_columns(table(spark, rows, DOCUMENT_SCHEMA)),
        str(tmp_path),
    ).collect()
    assert {row.doc_id for row in actual} == {1, 2, 3, None}
    assert name == "sentencepiece" or {row[:5] for row in actual} == set(rows)


def test_tokenizes_sample_documents(spark, small_tables):
    rows = corpus_pipeline.run(spark, small_tables).collect()
    assert len({row.doc_id for row in rows}) > 150 and all(
        row.round_trips and row.n_tokens for row in rows
    )


def test_empty_input(spark, tmp_path):
    table(spark, [], DOCUMENT_SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
