"""SentencePiece encoding and decoding, using a Viterbi pass driven by an Aho-Corasick automaton.

The automaton scans a text once. At each position its output links list the pieces that end there, and each piece
relaxes that position's best score. A unigram model scores pieces by log probability. A BPE model uses merge ranks
instead, so a piece may only follow another if running BPE on their concatenation reproduces the same two pieces.
Exactly one path satisfies this constraint throughout, and it is the standard BPE segmentation. Both model types
therefore produce the ids they were trained with, and the same pass also finds a BPE model's highest-scoring path.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import islice, pairwise
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tallyward.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    arrow_to_bytes,
    to_list_array,
)
from tallyward.llm.columns import cache_per_worker, with_arrow_columns

SPACE_MARK = "▁"

# Pieces are stored with plain spaces, so the space marker can be reused for out-of-vocabulary characters.
_OUT_OF_VOCAB_CHAR = SPACE_MARK
_UNKNOWN_PENALTY = 10.0
_CACHED_UNITS = 2**19
_CACHED_PAIRS = 2**19
_MAX_CACHED_UNIT_LENGTH = 64
_PATH_TERMINATOR = np.int32(-1).tobytes()
# Field numbers and enum values from the model file's protobuf schema.
_TRAINER, _MODEL_TYPE, _UNIGRAM, _BPE, _SPACE_AS_SUFFIX, _USER_SYMBOLS = (
    2,
    3,
    1,
    2,
    24,
    31,
)
_NORMALIZER, _CHARACTER_MAP, _ADDS_SPACE, _SQUEEZES_SPACES = 3, 2, 3, 4


@dataclass(frozen=True)
class Vocabulary:
    """The model data needed for encoding. ``pieces`` maps the text of each normal piece to its id and score."""

    pieces: dict[str, tuple[int, float]]
    surfaces: list[bytes]
    byte_ids: list[int]
    unknown_id: int
    is_merged: bool
    adds_space: bool
    normalizing_model: bytes | None

    @classmethod
    def read(cls, path: str | Path) -> "Vocabulary":
        """Load a ``.model`` file. The vocabulary is serialised with each task, so only the driver needs the file."""
        return cls.parse(Path(path).read_bytes())

    @classmethod
    def parse(cls, model: bytes) -> "Vocabulary":
        model_fields = dict(_fields(model))
        trainer, normalizer = (
            dict(_fields(model_fields.get(field, b"")))
            for field in (_TRAINER, _NORMALIZER)
        )
        model_type = trainer.get(_MODEL_TYPE, _UNIGRAM)
        if (
            model_type not in (_UNIGRAM, _BPE)
            or trainer.get(_SPACE_AS_SUFFIX)
            or trainer.get(_USER_SYMBOLS)
        ):
            raise ValueError(
                "Only unigram and BPE models with leading spaces and no user symbols are supported."
            )
        processor = SentencePieceProcessor(model_proto=model)
        pieces = {}
        surfaces = []
        byte_ids = {}
        for piece_id in range(processor.get_piece_size()):
            text = processor.id_to_piece(piece_id).replace(SPACE_MARK, " ")
            if processor.is_byte(piece_id):
                surfaces.append(bytes([int(text.strip("<>"), 16)]))
                byte_ids[surfaces[-1]] = piece_id
            elif (
                processor.is_control(piece_id)
                or processor.is_unknown(piece_id)
                or processor.is_unused(piece_id)
            ):
                surfaces.append(processor.decode([piece_id]).encode())
            else:
                surfaces.append(text.encode())
                pieces[text] = piece_id, processor.get_score(piece_id)
        needs_normalization = normalizer.get(_CHARACTER_MAP) or normalizer.get(
            _SQUEEZES_SPACES, True
        )
        return cls(
            pieces,
            surfaces,
            [piece_id for _, piece_id in sorted(byte_ids.items())],
            processor.unk_id(),
            is_merged=model_type == _BPE,
            adds_space=bool(normalizer.get(_ADDS_SPACE, True)),
            normalizing_model=model if needs_normalization else None,
        )

    def by_scores(self) -> "Vocabulary":
        """Return a copy that selects the highest-scoring path, even if BPE merges would not produce it."""
        return replace(self, is_merged=False)


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    with_best_path: bool = False,
    keep_cache: bool = False,
) -> DataFrame:
    """Tokenise each full ``text``, adding ``token_ids``, ``n_tokens`` and ``round_trips`` (whether decoding is exact).

    Out-of-vocabulary characters fall back to byte ids, or to the unknown id if the model has no byte fallback. So does
    a literal U+2581, which therefore survives decoding unless the model normalises it away. Null text gives null ids and
    empty text gives an empty array; both have 0 tokens and round-trip. Score ties are broken by the longer last piece,
    so duplicate rows get identical ids. Other columns pass through; those with the same name as an output column are
    replaced. No shuffle is needed, and empty input returns an empty result.

    ``with_best_path`` adds the same three columns for the highest-scoring path, prefixed with ``best_``. This can
    differ from the model's own path only for BPE models.

    With ``keep_cache``, each worker reuses its encoding cache across tasks. This saves time but retains memory after
    the job ends, so leave it disabled when other steps share the executors.
    """

    def make_encode_fn():
        encoder = _Encoder(vocabulary, with_best_path)
        decoder = _Decoder(vocabulary)

        def encode_slice(texts: pa.Array) -> list[pa.Array]:
            results = []
            for ids in encoder.paths(texts):
                round_trips = pc.equal(
                    decoder.to_bytes(ids), texts.cast(pa.binary())
                ).fill_null(True)
                results += [
                    ids,
                    pc.list_value_length(ids).fill_null(0).cast(pa.int64()),
                    round_trips,
                ]
            return results

        return encode_slice

    fields = ["token_ids array<int>", "n_tokens bigint", "round_trips boolean"]
    schema = ", ".join(fields + [f"best_{field}" for field in fields if with_best_path])
    factory = (
        cache_per_worker(docs.sparkSession, make_encode_fn)
        if keep_cache
        else make_encode_fn
    )
    return with_arrow_columns(
        docs, F.col("text").cast("string"), factory, schema, slice_size=2 * 2**20
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a ``text`` column, replacing any existing one.

    A null array decodes to null and an empty array to an empty string. Control ids produce no text. Null or
    out-of-vocabulary ids are treated as the unknown id, and byte ids that are not valid UTF-8 decode to U+FFFD. Other
    columns pass through, and empty input returns an empty result.
    """

    def make_decode_fn():
        decoder = _Decoder(vocabulary)
        return lambda ids: [decoder.to_text(ids)]

    return with_arrow_columns(
        df, F.col("token_ids").cast("array<bigint>"), make_decode_fn, "text string"
    )


class _Encoder:
    """Splits texts into *units* at byte boundaries that no piece spans, and encodes each distinct unit only once."""

    def __init__(self, vocabulary: Vocabulary, with_best_path: bool = False) -> None:
        self._vocabulary = vocabulary
        self._path_count = 1 + with_best_path
        self._scores = {piece: score for piece, (_, score) in vocabulary.pieces.items()}
        self._packed_ids = {
            piece: _pack_ids([piece_id])
            for piece, (piece_id, _) in vocabulary.pieces.items()
        }
        self._alphabet = set("".join(self._scores))
        self._units: dict[bytes, bytes] = {}
        self._judged_pairs = 0
        model = vocabulary.normalizing_model
        self._normalizer = SentencePieceProcessor(model_proto=model) if model else None

        unk_scores = dict.fromkeys(
            [*self._alphabet, _OUT_OF_VOCAB_CHAR],
            min(self._scores.values()) - _UNKNOWN_PENALTY,
        )
        self._automaton = ahocorasick.Automaton()
        for piece, score in (unk_scores | self._scores).items():
            # For BPE models, each piece caches which preceding pieces it may follow.
            self._automaton.add_word(
                piece, (piece, len(piece), score, {} if vocabulary.is_merged else None)
            )
        self._automaton.make_automaton()

        # 0xFF never occurs in UTF-8, so it is a safe separator. 0x80 to 0xBF are continuation bytes.
        piece_bytes = np.frombuffer(
            b"\xff".join(piece.encode() for piece in self._scores), np.uint8
        )
        can_split = np.ones((256, 256), bool)
        can_split[piece_bytes[:-1], piece_bytes[1:]] = can_split[:, 0x80:0xC0] = False
        self._is_gap = can_split.ravel()

    def encode(self, texts: pa.Array) -> pa.Array:
        return self.paths(texts)[0]

    def paths(self, texts: pa.Array) -> list[pa.Array]:
        """Return each text's token ids for the model's own path, followed by the highest-scoring path if requested."""
        data, text_bounds = arrow_to_bytes(self._normalized(texts))
        is_split = np.ones(len(data) + 1, bool)
        is_split[1:-1] = self._is_gap.take(data[:-1].astype(np.uint16) << 8 | data[1:])
        is_split[text_bounds] = True
        splits = np.flatnonzero(is_split)
        units = to_binary_array(data, splits).dictionary_encode()

        self._forget_surplus()
        get_cached = self._units.get
        encoded_units = [
            get_cached(unit) or self._encode_unit(unit)
            for unit in units.dictionary.to_numpy(False).tolist()
        ]
        flat_ids = np.frombuffer(b"".join(encoded_units), np.int32)
        ends = np.flatnonzero(flat_ids < 0)
        unit_paths = to_binary_array(
            flat_ids[flat_ids >= 0], np.append(0, ends - np.arange(len(ends)))
        ).cast(pa.large_binary())
        path_offsets = units.indices.to_numpy() * self._path_count
        results = []
        for path_idx in range(self._path_count):
            packed, unit_bounds = arrow_to_bytes(
                unit_paths.take(path_offsets + path_idx)
            )
            ids = packed.view(np.int32)
            bounds = unit_bounds[np.searchsorted(splits, text_bounds)] // 4
            if not self._vocabulary.byte_ids:
                ids, bounds = _merge_unknown_runs(
                    ids, bounds, self._vocabulary.unknown_id
                )
            results.append(to_list_array(ids, bounds, texts.is_null().to_numpy(False)))
        return results

    def _forget_surplus(self) -> None:
        """Evict from full caches. The unit cache keeps its oldest entries, since frequent units tend to appear first."""
        if len(self._units) > _CACHED_UNITS:
            self._units = dict(islice(self._units.items(), _CACHED_UNITS // 2))
        if self._judged_pairs > _CACHED_PAIRS:
            self._judged_pairs = 0
            for *_, pair_cache in self._automaton.values():
                pair_cache.clear()

    def _normalized(self, texts: pa.Array) -> pa.Array:
        texts = texts.cast(pa.binary()).fill_null(b"")
        if self._normalizer is not None:
            normalized = (
                self._normalizer.normalize(text.decode(errors="replace"))
                for text in texts.to_pylist()
            )
            return pa.array(
                [text.replace(SPACE_MARK, " ") for text in normalized], pa.string()
            )
        prefixed = pc.binary_join_element_wise(
            b"", texts, b" " * self._vocabulary.adds_space
        )
        return pc.if_else(pc.equal(texts, b""), texts, prefixed)

    def _encode_unit(self, unit: bytes) -> bytes:
        """Return the packed ids of each path through ``unit``, each followed by ``_PATH_TERMINATOR``."""
        text = unit.decode(errors="replace")
        parts = []
        get_packed_id = self._packed_ids.get
        for backpointers in reversed(self._viterbi(text)[: self._path_count]):
            parts.append(_PATH_TERMINATOR)
            end = len(text)
            while end:
                piece = backpointers[end - 1]
                end -= len(piece)
                parts.append(get_packed_id(piece) or self._fallback(text[end]))
        ids = b"".join(reversed(parts))
        if len(unit) <= _MAX_CACHED_UNIT_LENGTH:
            self._units[unit] = ids
        return ids

    def _viterbi(self, text: str) -> tuple[list, list]:
        """Return backpointers (the last piece at each character) for the model's own and the highest-scoring path."""
        if not self._alphabet.issuperset(text):
            text = "".join(
                character if character in self._alphabet else _OUT_OF_VOCAB_CHAR
                for character in text
            )
        # The sentinel at index -1 represents the empty path.
        best_scores = [-math.inf] * len(text) + [0.0]
        best_pieces = [None] * len(text) + [""]
        bpe_pieces = best_pieces.copy()
        for end, (piece, length, score, pair_cache) in self._automaton.iter(text):
            start = end - length
            if (total := best_scores[start] + score) > best_scores[end]:
                best_scores[end], best_pieces[end] = total, piece
            if (
                bpe_pieces[end] is None
                and pair_cache is not None
                and (prev_piece := bpe_pieces[start]) is not None
            ):
                if (is_allowed := pair_cache.get(prev_piece)) is None:
                    is_allowed = pair_cache[prev_piece] = self._survive_merging(
                        prev_piece, piece
                    )
                    self._judged_pairs += 1
                if is_allowed:
                    bpe_pieces[end] = piece
        return bpe_pieces if self._vocabulary.is_merged else best_pieces, best_pieces

    def _survive_merging(self, left: str, right: str) -> bool:
        """Return whether BPE on ``left + right`` yields exactly these pieces. Ties merge the leftmost pair first."""
        parts = list(left + right)
        get_score = self._scores.get
        scores = [
            get_score(first + second, -math.inf) for first, second in pairwise(parts)
        ]
        while scores and (max_score := max(scores)) > -math.inf:
            idx = scores.index(max_score)
            parts[idx] += parts.pop(idx + 1)
            del scores[idx]
            if idx:
                scores[idx - 1] = get_score(parts[idx - 1] + parts[idx], -math.inf)
            if idx < len(scores):
                scores[idx] = get_score(parts[idx] + parts[idx + 1], -math.inf)
        return parts == ([left, right] if left else [right])

    def _fallback(self, character: str) -> bytes:
        byte_ids = self._vocabulary.byte_ids
        return _pack_ids(
            [byte_ids[byte] for byte in character.encode()]
            if byte_ids
            else [self._vocabulary.unknown_id]
        )


class _Decoder:
    def __init__(self, vocabulary: Vocabulary) -> None:
        self._surfaces = pa.array(vocabulary.surfaces, pa.large_binary())
        self._vocabulary = vocabulary

    def to_bytes(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(self._surfaces)), ids, self._vocabulary.unknown_id
        )
        data, piece_bounds = arrow_to_bytes(self._surfaces.take(ids))
        texts = to_binary_array(
            data,
            piece_bounds[
                lengths_to_offsets(
                    pc.list_value_length(id_lists).fill_null(0).to_numpy()
                )
            ],
        )
        if self._vocabulary.adds_space:
            texts = pc.if_else(
                pc.starts_with(texts, " "),
                pc.binary_replace_slice(texts, 0, 1, b""),
                texts,
            )
        return pc.if_else(id_lists.is_valid(), texts, None)

    def to_text(self, id_lists: pa.Array) -> pa.Array:
        texts = self.to_bytes(id_lists).to_pylist()
        return pa.array(
            [None if text is None else text.decode(errors="replace") for text in texts],
            pa.string(),
        )


def _pack_ids(ids: list[int]) -> bytes:
    return b"".join(token_id.to_bytes(4, "little") for token_id in ids)


def _merge_unknown_runs(
    ids: np.ndarray, bounds: np.ndarray, unknown_id: int
) -> tuple[np.ndarray, np.ndarray]:
    keep_mask = np.ones(len(ids) + 1, bool)
    keep_mask[1:-1] = (ids[1:] != unknown_id) | (ids[:-1] != unknown_id)
    keep_mask[bounds] = True
    keep_indices = np.flatnonzero(keep_mask[:-1])
    return ids[keep_indices], np.searchsorted(keep_indices, bounds)


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield a protobuf message's (field number, value) pairs, to read settings that SentencePiece does not expose."""
    pos = 0

    def read_varint() -> int:
        nonlocal pos
        start = pos
        while message[pos] & 0x80:
            pos += 1
        pos += 1
        return sum((byte & 0x7F) << 7 * i for i, byte in enumerate(message[start:pos]))

    while pos < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = {1: 8, 5: 4}.get(wire_type) or read_varint()
            pos += size
            yield field_number, message[pos - size : pos]
