"""Substring deduplication with sharded Aho-Corasick automata over the passages that recur.

1. Every window of words has an *anchor*, the least hash among its short phrases. Equal windows have equal anchors and
   neighbouring windows mostly share theirs, so counting anchors rules out unrepeated text at a twentieth of the cost.
2. The remaining windows are confirmed by whole fingerprints, which also names each one's first document and block.
3. Each block of documents claims enough of those windows to cover all that it repeats.
4. The first document quotes each claimed passage once per *band* of blocks. There are as many bands as blocks in a
   band, so a passage that every block claims overloads neither its first document nor the join that delivers it.
5. A block's passages are its shard. They are compiled into automata, and all its documents stream through them.

Only the last step removes words, and it matches the first document's own text. A collision of fingerprints can
therefore never remove a word that is not repeated.
"""

import math
from collections.abc import Iterator
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType

from tallyward.llm.arrays import (
    lengths_to_offsets,
    unique_per_segment,
    offsets_to_segment_ids,
    lookup_indices,
    find_run_starts,
)
from tallyward.llm.blocks import BLOCK_BYTES, NO_DOC_ID, MESSAGE_SCHEMA, Blocks, Tally
from tallyward.llm.columns import flatten_struct, unique_column_name
from tallyward.llm.words import Words, mix64, window_hashes, window_starts

# An automaton takes about 70 bytes of memory for each byte of its passages.
AUTOMATON_BYTES = 2**20

_ANCHOR_WORDS = 12
_CANDIDATE_KEY_SCHEMA = "fingerprint bigint not null, first_doc bigint not null, origin int not null, band int not null"
_REMOVAL_SCHEMA = "n_words bigint, n_removed bigint, removed_spans array<struct<start: bigint, end: bigint>>"


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 50,
    *,
    block_bytes: int = BLOCK_BYTES,
    automaton_bytes: int = AUTOMATON_BYTES,
) -> DataFrame:
    """Cut from each ``text`` every word inside ``window`` consecutive words that a smaller ``doc_id`` also has.

    Windows are judged on the input, and words are compared exactly, whatever white space parts them. Every row is
    returned, with ``text`` cut and three more columns: ``n_words`` before the cut, ``n_removed``, and
    ``removed_spans``, half-open ranges of word numbers from 0. White space between kept neighbours stays as it was.

    A null, empty or shorter text is left alone, as is a repeat within one document. Rows that share an id do not cut
    each other, so repeated rows get equal results. A row without an id neither loses words nor makes others lose
    them. Texts of any length are read whole. Other columns pass through; those named like a result are replaced.
    No rows give no rows.
    """
    if window < 1:
        raise ValueError("A window needs at least one word.")
    names = [name.lower() for name in docs.columns]
    renamed = docs.toDF(
        *(
            name if name in ("doc_id", "text") else f"other{at}"
            for at, name in enumerate(names)
        )
    )
    blocks = Blocks.deal(
        renamed.withColumn("text", F.col("text").cast("string")), block_bytes
    )

    removal = StructType.fromDDL(_REMOVAL_SCHEMA)
    cut = partial(
        _remove_block_passages,
        window=window,
        automaton_bytes=automaton_bytes,
        removal_type=to_arrow_type(removal),
    )
    schema = StructType([*blocks.rows.schema.fields, StructField("removal", removal)])
    holder = unique_column_name(docs.columns)
    return flatten_struct(
        blocks.each_with(_build_passage_shards(blocks, window), cut, schema).toDF(
            *docs.columns, holder
        ),
        holder,
    )


def _build_passage_shards(blocks: Blocks, window: int) -> DataFrame:
    """For each ``block``, the recurring passages to look for in it, each with its ``first_doc``."""
    holders = Tally.holders(blocks)
    first_holder = Tally.first_holder(blocks)
    anchors = blocks.answers(
        holders,
        blocks.each(
            partial(_emit_anchor_lookups, window=window, holders=holders),
            MESSAGE_SCHEMA,
        ),
    )
    ask_windows = partial(
        _emit_window_lookups, window=window, holders=holders, first_holder=first_holder
    )
    confirmed = blocks.answers(
        first_holder, blocks.each_with(anchors, ask_windows, MESSAGE_SCHEMA)
    )

    claim = partial(
        _select_candidate_windows,
        window=window,
        first_holder=first_holder,
        bands=math.isqrt(blocks.count),
    )
    key = ["fingerprint", "first_doc", "origin", "band"]
    # Both readers of the claims use all their columns, so one shuffle serves both and the claims are made once.
    claims = blocks.each_with(
        confirmed, claim, f"{_CANDIDATE_KEY_SCHEMA}, shard int"
    ).repartition(*key)
    wanted = (
        claims.groupBy(*key)
        .agg(F.count("shard").alias("shards"))
        .selectExpr("*", "origin AS block")
    )
    passages = blocks.each_with(
        wanted,
        partial(_extract_passages, window=window),
        f"{_CANDIDATE_KEY_SCHEMA}, passage binary",
    )
    return claims.join(passages.hint("merge"), key).select(
        F.col("shard").alias("block"), "first_doc", "passage"
    )


def _get_doc_ids(docs: pa.Table, missing: int = NO_DOC_ID) -> np.ndarray:
    return docs["doc_id"].cast(pa.int64()).fill_null(missing).to_numpy()


def _find_anchor_runs(
    hashes: np.ndarray, starts: np.ndarray, bounds: np.ndarray, window: int
) -> tuple[np.ndarray, ...]:
    """The anchor of each run of windows that share one, and where among the windows each run begins."""
    phrase = min(_ANCHOR_WORDS, window)
    least = window_hashes(hashes, phrase)
    covered = 1
    phrases = window - phrase + 1
    while covered < phrases:
        step = min(covered, phrases - covered)
        least = np.minimum(least[:-step], least[step:])
        covered = covered + step
    anchors = least[starts]
    runs = find_run_starts(anchors, bounds)
    return mix64(anchors[runs]), runs


def _emit_anchor_lookups(docs: pa.Table, window: int, holders: Tally) -> pa.Table:
    words = Words.of(docs["text"])
    starts, bounds = window_starts(words.bounds, window)
    anchors, runs = _find_anchor_runs(words.hashes(), starts, bounds, window)
    return holders.ask(
        docs, unique_per_segment(anchors, np.searchsorted(runs, bounds))[0]
    )


def _emit_window_lookups(
    docs: pa.Table, answers: pa.Table, window: int, holders: Tally, first_holder: Tally
) -> pa.Table:
    words = Words.of(docs["text"])
    hashes, (starts, bounds) = words.hashes(), window_starts(words.bounds, window)
    anchors, runs = _find_anchor_runs(hashes, starts, bounds, window)
    may_recur = np.repeat(
        holders.read(answers, anchors) > 1, np.diff(runs, append=len(starts))
    )
    ids = np.repeat(_get_doc_ids(docs), np.diff(bounds))
    return first_holder.ask(
        docs, window_hashes(hashes, window)[starts[may_recur]], ids[may_recur]
    )


def _select_candidate_windows(
    docs: pa.Table, answers: pa.Table, window: int, first_holder: Tally, bands: int
) -> pa.Table:
    """Of each run of repeated windows, claim those that follow end to end, and the last."""
    words = Words.of(docs["text"])
    starts, bounds = window_starts(words.bounds, window)
    fingerprints = window_hashes(words.hashes(), window)[starts]
    first_docs = first_holder.read(answers, fingerprints)
    repeated = np.flatnonzero(
        first_docs < np.repeat(_get_doc_ids(docs, missing=~NO_DOC_ID), np.diff(bounds))
    )

    at = starts[repeated]
    opens = np.diff(at, prepend=-2) != 1
    closes = np.diff(at, append=-1) != 1
    into_run = at - np.maximum.accumulate(np.where(opens, at, 0))
    tiles = repeated[(into_run % window == 0) | closes]
    claimed, firsts = np.unique(fingerprints[tiles], return_index=True)
    shard = np.full(len(claimed), docs["block"][0].as_py(), np.int32)
    origins = first_holder.read(answers, claimed, "origins").astype(np.int32)
    passages = {
        "fingerprint": claimed.view(np.int64),
        "first_doc": first_docs[tiles[firsts]],
        "origin": origins,
    }
    return pa.table(passages | {"band": shard % bands, "shard": shard})


def _extract_passages(docs: pa.Table, wanted: pa.Table, window: int) -> pa.Table:
    docs = docs.filter(
        np.isin(_get_doc_ids(docs), wanted["first_doc"].to_numpy())
    ).sort_by("doc_id")
    words = Words.of(docs["text"])
    starts, bounds = window_starts(words.bounds, window)
    fingerprints = window_hashes(words.hashes(), window)[starts].view(np.int64)
    found = lookup_indices(wanted["fingerprint"].to_numpy(), fingerprints)
    spans = zip(words.starts[starts[found]], words.ends[starts[found] + window - 1])
    passages = pa.array(
        [_delimit_words(words.data[start:end].tobytes()) for start, end in spans],
        pa.binary(),
    )
    quoted = {
        "fingerprint": fingerprints[found],
        "first_doc": _get_doc_ids(docs)[offsets_to_segment_ids(bounds)[found]],
    }
    return pa.table(
        quoted
        | {"origin": wanted["origin"], "band": wanted["band"], "passage": passages}
    )


def _delimit_words(text: bytes) -> bytes:
    """The words with one space on either side of each, so that only whole words can match."""
    return b" ".join([b"", *text.split(), b""])


def _build_automata(
    shard: pa.Table, automaton_bytes: int
) -> Iterator[ahocorasick.Automaton]:
    """Automata over the shard's passages, one at a time. Each byte is a symbol, and a match gives its first doc."""
    parts = np.cumsum(pc.binary_length(shard["passage"]).to_numpy()) // automaton_bytes
    for part in np.unique(parts):
        automaton = ahocorasick.Automaton()
        passages = shard.filter(parts == part)
        for passage, first_doc in zip(
            passages["passage"].to_pylist(), passages["first_doc"].to_pylist()
        ):
            automaton.add_word(passage.decode("latin-1"), first_doc)
        automaton.make_automaton()
        yield automaton
        automaton.clear()


def _remove_block_passages(
    docs: pa.Table,
    shard: pa.Table,
    window: int,
    automaton_bytes: int,
    removal_type: pa.DataType,
) -> pa.Table:
    texts = docs["text"].cast(pa.binary()).to_pylist()
    ids = _get_doc_ids(docs, missing=~NO_DOC_ID).tolist()
    streams = [_delimit_words(text or b"").decode("latin-1") for text in texts]
    match_ends = [[] for _ in texts]
    for automaton in _build_automata(shard, automaton_bytes):
        for doc_id, stream, ends in zip(ids, streams, match_ends):
            ends += [
                end for end, first_doc in automaton.iter(stream) if first_doc < doc_id
            ]

    words, removals = Words.of(docs["text"]), []
    for row, ends in enumerate(match_ends):
        own, spans = slice(words.bounds[row], words.bounds[row + 1]), []
        if ends:
            word_starts, word_ends = words.starts[own], words.ends[own]
            spans = _merged(
                np.searchsorted(
                    lengths_to_offsets(word_ends - word_starts + 1), sorted(ends)
                ),
                window,
            )
            kept = np.array([0, *np.ravel(spans), len(word_starts)]).reshape(-1, 2)
            texts[row] = b" ".join(
                words.data[word_starts[a] : word_ends[b - 1]].tobytes()
                for a, b in kept
                if a < b
            )
        removals.append(
            (own.stop - own.start, sum(end - start for start, end in spans), spans)
        )

    cut_texts = pa.array(texts, pa.binary()).view(pa.string())
    cut = docs.set_column(
        docs.column_names.index("text"), "text", cut_texts
    ).drop_columns("block")
    return cut.append_column("removal", pa.array(removals, removal_type))


def _merged(window_ends: np.ndarray, window: int) -> list[tuple[int, int]]:
    """The spans that windows with these ascending ends cover together."""
    apart = np.diff(window_ends) > window
    starts = window_ends[np.append(True, apart)] - window
    ends = window_ends[np.append(apart, True)]
    return list(zip(starts.tolist(), ends.tolist()))
