"""Score text toxicity by comparing how well two Zstandard dictionaries compress sliding windows of words.

One dictionary is trained on toxic text and one on ordinary text. A window is a *hit* if the toxic dictionary reduces
its compressed size by a calibrated fraction relative to the ordinary one. A calibration curve maps hits to a score.
Windows are short because a few insults make a long text toxic, and in a long window random matches mask their saving.
"""

import math
import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    unique_per_segment,
    to_list_array,
    offsets_to_segment_ids,
    concat_ranges,
    segment_sums,
)
from tallyward.llm.columns import cache_per_worker, iter_slices, with_arrow_columns
from tallyward.llm.memory import release_freed_memory
from tallyward.runtime import map_batches, scratch_folder, spread, written

# Longer words are split into chunks so that scripts without spaces also get short windows.
_MAX_WORD_LENGTH = 24
_WINDOW_ENCODING = "utf-32-le"
_SLICE_BYTES = 2**20
# Savings are measured in units of 1/20 of the size under the ordinary dictionary.
_SAVING_SCALE = 20
# At this level and above Zstandard uses optimal parsing, so sizes depend on content rather than hash collisions.
_COMPRESSION_LEVEL = 19
# A window indicates toxicity if the lower confidence bound on its toxic odds exceeds this multiple of the base odds.
_SIGNIFICANT_ODDS = 3.5
_WINDOW_CACHE_SIZE = 2**19
_FILTER_BITS = 2**26
# Log-likelihood differences within this tolerance are not significant.
_LOSS_TOLERANCE = 2
_L2_PENALTY = 0.1
_NEWTON_STEPS = 40


@dataclass(frozen=True)
class ToxicityModel:
    """Both dictionaries, the hit threshold ``least_saving`` (in units of 1/20) and the calibration ``weights``."""

    toxic_dictionary: bytes
    ordinary_dictionary: bytes
    window_words: int
    least_saving: int = 1
    weights: tuple[float, ...] = ()


def join_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Inner-join documents to labels, returning ``doc_id``, ``text`` and ``toxic``. Null ids never match.

    Few documents are labelled, but the labels are often too large to broadcast. A bitmap of hashed label ids (at most
    8 MB) therefore filters out nearly all unlabelled documents before the shuffle. The subsequent join is exact.
    """
    hash_expr = f"pmod(xxhash64(string(doc_id)), {_FILTER_BITS}) + 1"
    bit_exprs = (
        f"bitmap_bucket_number({hash_expr}) AS bucket",
        f"int(bitmap_bit_position({hash_expr})) AS bit",
    )
    bitmaps = (
        labels.selectExpr(*bit_exprs)
        .groupBy("bucket")
        .agg(F.expr("bitmap_construct_agg(bit) AS bitmap"))
    )
    candidates = (
        docs.selectExpr("doc_id", "text", *bit_exprs)
        .join(F.broadcast(bitmaps), "bucket")
        .filter(
            "getbit(int(conv(hex(substr(bitmap, int(bit DIV 8) + 1, 1)), 16, 10)), bit % 8) = 1"
        )
    )
    return candidates.select("doc_id", "text").join(
        labels.select("doc_id", "toxic").hint("merge"), "doc_id"
    )


def fit_toxicity_model(
    labelled: DataFrame,
    window_words: int = 1,
    toxic_windows: int = 4_000,
    ordinary_windows: int = 16_000,
) -> ToxicityModel:
    """Fit a model on the full ``text`` of rows whose ``toxic`` label is 0 or 1, deduplicated on both columns.

    Windows of ``window_words`` words slide over the lower-cased text. Most windows in a toxic text are harmless, so
    document frequencies are first counted per label. The toxic dictionary is trained on up to ``toxic_windows`` windows
    most confidently associated with toxic texts, and the ordinary one on the ``ordinary_windows`` most frequent of the
    rest. These two limits bound the model size. The counts, hit threshold and calibration curve use every row.

    Rows with a null or invalid label are ignored, and null text is treated as empty. With no labelled rows, the model
    gives every text the same score, below 0.5.
    """
    if min(window_words, toxic_windows, ordinary_windows) < 1:
        raise ValueError("Windows and dictionaries need a size of at least one.")
    normalized = labelled.selectExpr(
        "nvl(string(text), '') AS text", "try_cast(toxic AS INT) AS toxic"
    )
    with scratch_folder(labelled.sparkSession, "toxicity") as scratch_dir:
        texts = written(
            normalized.filter("toxic IN (0, 1)").distinct(), f"{scratch_dir}/texts"
        )
        texts = spread(texts, "text", split_bytes=2**20)
        doc_freqs = written(
            _count_window_frequencies(texts, window_words), f"{scratch_dir}/holders"
        )
        toxic, ordinary = _select_training_windows(
            doc_freqs, toxic_windows, ordinary_windows
        )
        return _calibrate_model(
            ToxicityModel(
                _train_dictionary(toxic), _train_dictionary(ordinary), window_words
            ),
            texts,
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted`` (1 if score >= 0.5), ``n_windows``, ``n_hits`` and ``worst_window``.

    Results depend only on the full ``text``. ``worst_window`` is the first hit with the largest saving, or null.
    Texts with no hits, including null and empty ones, all get the same score: the toxic rate among training rows with
    no hits. Duplicate rows get identical results, and empty input gives empty output. Other columns pass through;
    any that share a name with an output column are overwritten.
    """
    get_savings_cache = cache_per_worker(
        docs.sparkSession, partial(_SavingsCache, model)
    )

    def score_batch(texts: pa.Array) -> list[pa.Array]:
        windows, savings, offsets = get_savings_cache().of_texts(texts)
        window_counts = np.diff(offsets)
        hit_counts = segment_sums(savings > 0, offsets)
        worst_windows = [
            (
                windows[start + savings[start:end].argmax()]
                .as_py()
                .decode(_WINDOW_ENCODING)
                if n_hits
                else None
            )
            for (start, end), n_hits in zip(pairwise(offsets), hit_counts)
        ]
        scores = _sigmoid(
            _build_features(np.log1p(hit_counts), np.log1p(window_counts))
            @ model.weights
        )
        return [
            *map(
                pa.array,
                (scores, (scores >= 0.5).astype(np.int32), window_counts, hit_counts),
            ),
            pa.array(worst_windows, pa.string()),
        ]

    schema = "score double, predicted int, n_windows bigint, n_hits bigint, worst_window string"
    return with_arrow_columns(
        docs, F.col("text").cast("string"), lambda: score_batch, schema, _SLICE_BYTES
    )


def extract_windows(
    texts: pa.Array, width: int
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return all ``width``-word windows as UTF-32, with per-text offsets. A shorter, non-empty text is one window."""
    words, offsets = _words(texts)
    if width > 1:
        word_counts = np.diff(offsets)
        window_counts = np.maximum(word_counts - width + 1, word_counts > 0)
        starts = concat_ranges(offsets[:-1], window_counts)
        text_ends = np.repeat(offsets[1:], window_counts)
        shifted_words = [
            words.take(pa.array(starts + shift, mask=starts + shift >= text_ends))
            for shift in range(width)
        ]
        words = pc.binary_join_element_wise(
            *shifted_words, " ".encode(_WINDOW_ENCODING), null_handling="skip"
        )
        offsets = lengths_to_offsets(window_counts)
    return words.dictionary_encode(), offsets


def framed(window: str) -> bytes:
    """Pad and encode a window for compression. Padding favours whole-window matches and avoids uncompressed storage."""
    return f"    {window}            ".encode()


def make_compressor(dictionary: bytes) -> Callable[[bytes], bytes]:
    """Return a function that compresses with ``dictionary``, using the smallest frame header the format allows."""
    parameters = zstandard.ZstdCompressionParameters.from_level(
        _COMPRESSION_LEVEL,
        source_size=64,
        dict_size=len(dictionary),
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False,
        write_dict_id=False,
    )
    zstd_dict = zstandard.ZstdCompressionDict(dictionary)
    zstd_dict.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(
        dict_data=zstd_dict, compression_params=parameters
    ).compress


class _SavingsCache(dict):
    """Bounded cache mapping each window to its saving under the toxic dictionary, or 0 if it is not a hit."""

    def __init__(self, model: ToxicityModel) -> None:
        self._toxic = make_compressor(model.toxic_dictionary)
        self._ordinary = make_compressor(model.ordinary_dictionary)
        self._width = model.window_words
        self._least = model.least_saving

    def __missing__(self, window: bytes) -> int:
        """Compute and cache a saving. Raw size caps the baseline, so clear non-hits skip the second compression."""
        if len(self) >= _WINDOW_CACHE_SIZE:
            self.clear()
        padded = framed(window.decode(_WINDOW_ENCODING))
        toxic_size = len(self._toxic(padded))
        ordinary_size = len(padded)
        if _SAVING_SCALE * (ordinary_size - toxic_size) >= self._least * ordinary_size:
            ordinary_size = min(ordinary_size, len(self._ordinary(padded)))
        saving = _SAVING_SCALE * (ordinary_size - toxic_size) // ordinary_size
        self[window] = saving = saving if saving >= self._least else 0
        return saving

    def of_texts(
        self, texts: pa.Array
    ) -> tuple[pa.DictionaryArray, np.ndarray, np.ndarray]:
        """Return all windows in ``texts``, the saving for each window, and per-text offsets."""
        windows, offsets = extract_windows(texts, self._width)
        unique_windows = windows.dictionary.to_numpy(zero_copy_only=False).tolist()
        return (
            windows,
            np.frombuffer(bytes(map(self.__getitem__, unique_windows)), np.uint8)[
                windows.indices
            ],
            offsets,
        )


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize texts into lower-cased runs of letters, marks and digits; return the tokens and per-text offsets."""
    raw_texts = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    lowercased = [f"{text.decode(errors='replace').lower()} " for text in raw_texts]
    code_points = np.frombuffer("".join(lowercased).encode(_WINDOW_ENCODING), "<u4")
    is_word_char = np.bincount(code_points) > 0
    is_word_char[is_word_char] = [
        unicodedata.category(chr(code_point))[0] in "LMN"
        for code_point in np.flatnonzero(is_word_char)
    ]
    in_word = is_word_char.take(code_points)
    starts, ends = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
    chunk_counts = (ends - starts - 1) // _MAX_WORD_LENGTH + 1
    starts = np.repeat(starts, chunk_counts) + _MAX_WORD_LENGTH * concat_ranges(
        np.zeros_like(chunk_counts), chunk_counts
    )
    lengths = np.minimum(np.repeat(ends, chunk_counts) - starts, _MAX_WORD_LENGTH)
    return to_binary_array(
        code_points[in_word], lengths_to_offsets(lengths)
    ), np.searchsorted(starts, lengths_to_offsets([*map(len, lowercased)]))


def _count_window_frequencies(texts: DataFrame, width: int) -> DataFrame:
    """Count the ``toxic`` and ``ordinary`` texts that contain each ``window``."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for label in (0, 1):
                for text_slice in iter_slices(
                    batch["text"].filter(pc.equal(batch["toxic"], label)), _SLICE_BYTES
                ):
                    windows, offsets = extract_windows(text_slice, width)
                    counts = np.bincount(
                        unique_per_segment(np.array(windows.indices), offsets)[0]
                    )
                    lines = (
                        "\n".encode(_WINDOW_ENCODING)
                        .join(windows.dictionary.to_numpy(zero_copy_only=False))
                        .decode(_WINDOW_ENCODING)
                    )
                    decoded_windows = pa.array(lines.splitlines(), pa.string())
                    yield pa.record_batch(
                        {
                            "window": decoded_windows,
                            "toxic": counts * label,
                            "ordinary": counts * (1 - label),
                        }
                    )
            release_freed_memory()

    partial_counts = map_batches(
        texts, count_partition, "window string, toxic bigint, ordinary bigint"
    )
    return partial_counts.groupBy("window").agg(
        F.expr("sum(toxic) AS toxic"), F.expr("sum(ordinary) AS ordinary")
    )


def _select_training_windows(
    holders: DataFrame, toxic_windows: int, ordinary_windows: int
) -> list[list[str]]:
    """Select training windows for each dictionary using the Wilson lower bound on each window's toxic rate.

    ``holders`` contains per-label document frequencies. The interval widens with the number of distinct windows to
    correct for multiple comparisons.
    """
    n_windows, toxic_total, ordinary_total = holders.selectExpr(
        "count(*)", "nvl(sum(toxic), 0)", "nvl(sum(ordinary), 0)"
    ).first()
    z_squared = math.log(n_windows + 2) / 2
    min_odds = _SIGNIFICANT_ODDS * (toxic_total + 1) / (ordinary_total + 1)
    margin = f"sqrt({z_squared}D * (toxic / (toxic + ordinary) * ordinary + {z_squared / 4}D))"
    lower_bound = F.expr(
        f"(toxic + {z_squared / 2}D - {margin}) / (toxic + ordinary + {z_squared}D)"
    )
    is_significant = lower_bound > min_odds / (1 + min_odds)
    selected_dfs = (
        holders.filter(is_significant)
        .orderBy(lower_bound.desc(), "window")
        .limit(toxic_windows),
        holders.filter(~is_significant)
        .filter("ordinary > 0")
        .orderBy(F.desc("ordinary"), "window")
        .limit(ordinary_windows),
    )
    return [[row.window for row in df.collect()] for df in selected_dfs]


def _train_dictionary(windows: list[str]) -> bytes:
    """Train a dictionary large enough for all ``windows``, repeating samples since the trainer rejects tiny inputs."""
    samples = [framed(window) for window in ["", *windows]]
    dict_size = max(1024, 2 * sum(map(len, samples)))
    repeated_samples = samples * max(2, math.ceil(64 / len(samples)))
    return zstandard.train_dictionary(
        dict_size,
        repeated_samples,
        k=256,
        d=8,
        level=_COMPRESSION_LEVEL,
        split_point=1.0,
    ).as_bytes()


def _calibrate_model(model: ToxicityModel, texts: DataFrame) -> ToxicityModel:
    """Return ``model`` with the hit threshold and calibration curve that best fit the labels of ``texts``.

    Among thresholds with comparable loss the strictest is chosen, since new texts contain windows that neither
    dictionary has seen. Hit and window counts are binned on a log scale, so the collected histogram stays small.
    """
    get_savings_cache = cache_per_worker(
        texts.sparkSession, partial(_SavingsCache, model)
    )

    def count_hits_by_threshold(text_batch: pa.Array) -> list[pa.Array]:
        _, savings, offsets = get_savings_cache().of_texts(text_batch)
        saving_counts = np.bincount(
            offsets_to_segment_ids(offsets) * _SAVING_SCALE + savings,
            minlength=len(text_batch) * _SAVING_SCALE,
        ).reshape(-1, _SAVING_SCALE)
        hit_counts = np.cumsum(saving_counts[:, ::-1], axis=1)[:, ::-1]
        return [
            to_list_array(
                hit_counts.ravel(), np.arange(len(saving_counts) + 1) * _SAVING_SCALE
            )
        ]

    with_hits = with_arrow_columns(
        texts,
        F.col("text"),
        lambda: count_hits_by_threshold,
        "hits array<bigint>",
        _SLICE_BYTES,
    )
    histogram_df = (
        with_hits.selectExpr(
            "toxic",
            "round(2 * log1p(hits[0])) / 2 AS log_size",
            "posexplode(hits) AS (saving, n)",
        )
        .groupBy("saving", F.expr("round(16 * log1p(n)) / 16"), "log_size", "toxic")
        .count()
    )
    histogram = np.array(sorted(histogram_df.collect()), float).reshape(-1, 5)
    curves = {
        threshold: _fit_calibration_curve(histogram[histogram[:, 0] == threshold, 1:])
        for threshold in range(1, _SAVING_SCALE)
    }
    min_loss, _ = min(curves.values())
    best_threshold = max(
        threshold
        for threshold, (loss, _) in curves.items()
        if loss <= min_loss + _LOSS_TOLERANCE
    )
    return replace(
        model, least_saving=best_threshold, weights=curves[best_threshold][1]
    )


def _fit_calibration_curve(bands: np.ndarray) -> tuple[float, tuple[float, ...]]:
    """Return the loss and weights of the best curve where extra hits never lower a score and length never raises it.

    One empty, non-toxic pseudo-observation is added to the histogram ``bands`` as a tie-breaking prior.
    """
    log_hits, log_sizes, labels, counts = np.vstack([bands, (0, 0, 0, 1)]).T
    features = _build_features(log_hits, log_sizes)
    fits = (
        _fit_logistic_regression(features * (1, 1, *feature_mask), labels, counts)
        for feature_mask in product((1, 0), repeat=2)
    )
    return min(
        (loss, weights) for loss, weights in fits if weights[2] >= 0 >= weights[3]
    )


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> tuple[float, tuple[float, ...]]:
    """Fit an L2-regularized logistic regression with damped Newton steps and return its loss and weights."""

    def compute_loss(weights: np.ndarray) -> float:
        return (
            counts @ np.logaddexp(0, (1 - 2 * labels) * (features @ weights))
            + _L2_PENALTY * (weights @ weights) / 2
        )

    weights = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        scores = _sigmoid(features @ weights)
        hessian = (
            features.T * (counts * scores * (1 - scores))
        ) @ features + _L2_PENALTY * np.eye(len(weights))
        step = np.linalg.solve(
            hessian, features.T @ (counts * (labels - scores)) - _L2_PENALTY * weights
        )
        if np.allclose(step, 0, atol=1e-4):
            break
        weights = min(
            (weights + step / 4**damping for damping in range(5)), key=compute_loss
        )
    return float(compute_loss(weights)), tuple(weights.tolist())


def _build_features(log_hits: np.ndarray, log_sizes: np.ndarray) -> np.ndarray:
    """Build the feature matrix. Length applies only to texts with hits, to discount chance hits in long texts."""
    return np.column_stack(
        [np.ones(len(log_hits)), log_hits > 0, log_hits, (log_hits > 0) * log_sizes]
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
