import os
import struct
from itertools import compress, pairwise, product
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tallyward.llm.pieces import Vocabulary, _Encoder, decode, encode
from tallyward.llm.queries import PIECE_MODEL, document_tokens, load_default_vocabulary
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    read_sample_rows,
    table,
    add_conflicting_columns,
    words,
)


@pytest.fixture(scope="module")
def vocabulary():
    return load_default_vocabulary()


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return _Encoder(vocabulary)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=str(Path(os.environ["TOKENIZER_DIR"], PIECE_MODEL))
    )


def make_unigram_model() -> bytes:
    """Build a synthetic unigram model that collapses spaces and whose best path differs from the longest match."""

    def serialize_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number * 8 + 2, len(payload)]) + payload

    def serialize_piece(text: str, score: float, piece_type: int = 1) -> bytes:
        return serialize_field(
            1,
            serialize_field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, piece_type]),
        )

    scores = {
        "▁": -2,
        "a": -3,
        "b": -3.25,
        "ab": -5.5,
        "ba": -4.125,
        "▁a": -3.75,
        "aba": -9,
        "bc": -4,
        "▁abab": -20,
    }
    return (
        serialize_piece("<unk>", 0, 2)
        + serialize_piece("<s>", 0, 3)
        + b"".join(serialize_piece(*entry) for entry in scores.items())
    )


def test_sample_document_token_ids_match_sentencepiece(spark, medium_tables, library):
    expected = {
        doc["doc_id"]: library.encode(doc["text"])
        for doc in read_sample_rows(medium_tables, "documents")
    }
    rows = document_tokens(spark, medium_tables).collect()
    assert {row.doc_id: row.token_ids for row in rows} == expected
    assert all(row.round_trips and row.n_tokens == len(row.token_ids) for row in rows)
    get_score = [
        library.get_score(token_id) for token_id in range(library.get_piece_size())
    ].__getitem__
    score_gains = [
        sum(map(get_score, row.best_token_ids)) - sum(map(get_score, row.token_ids))
        for row in rows
    ]
    assert min(score_gains) >= 0 < max(score_gains)
    assert all(
        row.best_round_trips and row.best_n_tokens == len(row.best_token_ids)
        for row in rows
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text("  aaethn=-.\n\té日本😀")
        | st.text(st.characters(codec="utf-8", exclude_characters="▁"))
    )
)
def test_bpe_model_matches_sentencepiece_on_arbitrary_text(encoder, library, texts):
    assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == [
        library.encode(text) for text in texts
    ]


def test_long_single_character_runs_match_sentencepiece(encoder, library):
    texts = [character * size + "x" for character in " =a" for size in range(1, 70)]
    assert encoder.encode(pa.array(texts)).to_pylist() == library.encode(texts)


@settings(deadline=None)
@given(st.lists(st.text("aabbc xé", max_size=30), max_size=5))
def test_unigram_model_matches_sentencepiece(texts):
    reference = SentencePieceProcessor(model_proto=make_unigram_model())
    result = _Encoder(Vocabulary.parse(make_unigram_model())).encode(
        pa.array(texts, pa.string())
    )
    assert result.to_pylist() == [reference.encode(text) for text in texts]


@pytest.mark.parametrize(
    "text", ["a", "unbearable", "in the end", "aaaaaaaaa", "x==1; y"]
)
def test_best_path_is_highest_scoring_segmentation(vocabulary, library, text):
    prefixed_text = f" {text}"
    segmentation_scores = []
    for split_mask in product((False, True), repeat=len(text)):
        segments = [
            prefixed_text[start:end]
            for start, end in pairwise(
                [0, *compress(range(1, 99), split_mask), len(prefixed_text)]
            )
        ]
        if all(segment in vocabulary.pieces for segment in segments):
            segmentation_scores.append(
                sum(vocabulary.pieces[segment][1] for segment in segments)
            )
    (token_ids,) = _Encoder(vocabulary.by_scores()).encode(pa.array([text])).to_pylist()
    assert (
        sum(map(library.get_score, token_ids)) == max(segmentation_scores)
        and library.decode(token_ids) == text
    )
    paths = _Encoder(vocabulary, with_best_path=True).paths(pa.array([text]))
    assert [path.to_pylist() for path in paths] == [[library.encode(text)], [token_ids]]


def test_full_caches_do_not_change_token_ids(vocabulary, library, monkeypatch):
    monkeypatch.setattr("tallyward.llm.pieces._CACHED_UNITS", 20)
    monkeypatch.setattr("tallyward.llm.pieces._CACHED_PAIRS", 20)
    encoder = _Encoder(vocabulary)
    for text in (" ".join(words(seed % 3, 30)) for seed in range(6)):
        assert encoder.encode(pa.array([text])).to_pylist() == [library.encode(text)]


def test_edge_case_rows_round_trip(spark, vocabulary):
    texts = [
        None,
        "",
        " ",
        "  lead and trail  ",
        "▁mark",
        "<s> <0x41> <unk>",
        "\0\r\n",
        "twice",
        "twice",
    ]
    texts += ["long text. " * 300_000, "ab" * 100_000]
    docs_df = add_conflicting_columns(
        table(
            spark,
            [(None, text, text) for text in texts],
            "doc_id int, text string, kept string",
        )
    )
    encoded_df = encode(
        add_conflicting_columns(docs_df, "N_Tokens", "best_token_ids"),
        vocabulary,
        with_best_path=True,
    )
    rows = decode(add_conflicting_columns(encoded_df, "text"), vocabulary).collect()
    assert len(rows) == len(texts) and all(
        row.text == row.kept and row.round_trips for row in rows
    )
    assert {
        row.kept: (row.token_ids, row.n_tokens) for row in rows if not row.kept
    } == {None: (None, 0), "": ([], 0)}
    assert all(
        row.best_round_trips and (row.kept or row.best_token_ids == row.token_ids)
        for row in rows
    )
    assert_conflicting_columns_preserved(rows)


def test_lossy_encodings_are_flagged(spark):
    rows = encode(
        table(spark, enumerate(["ab ba", "ab  ba", "ax"])),
        Vocabulary.parse(make_unigram_model()),
    ).collect()
    assert [row.round_trips for row in sorted(rows)] == [True, False, False]


def test_decode_handles_special_and_invalid_token_ids(spark, vocabulary, library):
    word_id = library.piece_to_id("▁word")
    lead_byte_id = library.piece_to_id("<0xC3>")
    sequences = [
        [1, word_id, word_id, 2],
        [word_id, 0],
        [word_id, None],
        [word_id, 10**6],
        [word_id, -5],
        [lead_byte_id],
    ]
    rows = decode(
        table(spark, enumerate(sequences), "number int, token_ids array<int>"),
        vocabulary,
    ).collect()
    assert [row.text for row in sorted(rows)] == [
        "word word",
        *[library.decode([word_id, 0])] * 4,
        "\ufffd",
    ]


def test_empty_input(spark, vocabulary):
    assert decode(encode(table(spark, []), vocabulary), vocabulary).collect() == []
