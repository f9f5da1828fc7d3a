"""Nearest-centroid language identification, with rejection of texts that are dissimilar to every language.

Each text is a unit vector of TF-IDF weights over its hashed character n-grams. Each language has several centroids,
fitted by spherical k-means, and a text is assigned the language of the centroid with the highest cosine similarity.
"""

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.llm.arrays import lengths_to_offsets, to_list_array
from tallyward.llm.columns import with_arrow_columns
from tallyward.llm.sampling import draw, sampling_threshold
from tallyward.operators.joins import lookup_join
from tallyward.operators.ranking import top_n_per_group
from tallyward.runtime import create_local_df, map_batches

UNDETERMINED = "und"

_FEATURE_BITS = 14
_NUM_FEATURES = 2**_FEATURE_BITS
_MAX_NGRAM_LENGTH = 3
# An odd multiplier near 2**32 divided by the golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_KMEANS_ITERATIONS = 10
# Clusters smaller than this fraction of an even split are dropped as noise.
_MIN_CLUSTER_FRACTION = 0.2
# Band b contains the texts with 2**(b - 1) to 2**b - 1 letters.
_NUM_LENGTH_BANDS = 33
_OTHER, _MARK, _LETTER = range(3)
_CENTROID_BATCH_SIZE = 128

# Indices of the nonzero features, and their weights.
SparseVector = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageModel:
    """Fitted ``centroids`` and the language of each. Centroids are sparse, so a rare label stores only its own n-grams.

    ``typical`` holds each language's mean cosine similarity per length band, since short texts score low against
    every centroid.
    """

    idf: np.ndarray
    centroids: list[SparseVector]
    languages: list[str]
    typical: dict[str, np.ndarray]


def fit_language_model(
    docs: DataFrame, centroids_per_language: int = 4, sample_size: int = 512
) -> LanguageModel:
    """Fit a model on the ``text`` and ``lang`` of all rows that have a language label and at least one letter.

    Document frequencies and mean similarities use all of these rows. Centroids are fitted on at most ``sample_size``
    untruncated texts per language, sampled by ``doc_id`` and ``text``. Any number of languages is supported. If no row
    qualifies, the model has no languages.
    """
    labelled = docs.selectExpr("doc_id", "string(lang) AS lang", "string(text) AS text")
    labelled = labelled.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    sample = _sample_per_language(labelled, sample_size)
    idf = _compute_idf(labelled)
    cluster_fn = partial(_cluster_language, idf=idf, clusters=centroids_per_language)
    schema = "lang string, features array<smallint>, total array<float>"
    clusters = sample.groupBy("lang").applyInArrow(
        lambda texts: cluster_fn(texts), schema
    )
    model = _drop_mislabelled_clusters(clusters.toArrow().sort_by("lang"), idf)
    return replace(model, typical=_compute_mean_cosines(labelled, model))


def identify_languages(
    docs: DataFrame, model: LanguageModel, reject_below: float = 0.4
) -> DataFrame:
    """Add ``lang_pred``, its cosine similarity ``score`` (0 to 1) and ``rejected``, using only the full ``text``.

    A text is rejected when its score is below ``reject_below`` times the mean for its language and length band. It is
    still assigned the nearest language, with ties broken by name. A null text or one with no letters is ``und``,
    scores 0 and is rejected. A model with no languages also labels all other texts ``und``, but does not reject them.
    Duplicate rows get identical results, and empty input gives an empty result. Other columns pass through, except
    that those with the same name as an output column are replaced.
    """

    def classify_batch(reader: _NgramVectorizer, texts: pa.Array) -> list[pa.Array]:
        languages, scores, bands = _predict_languages(model, reader, texts)
        rejected = [
            band == 0
            or (
                language in model.typical
                and bool(score < reject_below * model.typical[language][band])
            )
            for language, score, band in zip(
                languages.to_pylist(), scores.to_pylist(), bands.to_pylist()
            )
        ]
        return [languages, scores, pa.array(rejected)]

    schema = "lang_pred string, score double, rejected boolean"
    return with_arrow_columns(
        docs,
        F.col("text").cast("string"),
        lambda: partial(classify_batch, _NgramVectorizer()),
        schema,
    )


class _NgramVectorizer:
    """Converts texts to hashed n-gram counts, ignoring case and collapsing each run of separators to one space."""

    def __init__(self) -> None:
        all_chars = (
            np.arange(sys.maxunicode + 1, dtype="<u4")
            .tobytes()
            .decode("utf-32-le", "surrogatepass")
        )
        self._kinds = np.full(len(all_chars), _OTHER, np.uint8)
        for match in regex.finditer(r"(\p{L}+)|\p{M}+", all_chars):
            self._kinds[match.start() : match.end()] = _LETTER if match[1] else _MARK

    def counts(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
        """Yield each text's feature indices, their counts, and its number of letters."""
        for text in texts.cast(pa.binary()).fill_null(b"").to_pylist():
            code_points = np.frombuffer(
                f" {text.decode(errors='replace').lower()} ".encode("utf-32-le"), "<u4"
            )
            char_classes = self._kinds.take(code_points)
            in_word = char_classes != _OTHER
            code_points = (code_points * in_word + np.uint32(1))[
                np.append(True, in_word[1:] | in_word[:-1])
            ]
            ngram_hashes = [code_points * _HASH_MULTIPLIER]
            for length in range(1, _MAX_NGRAM_LENGTH):
                ngram_hashes.append(
                    (ngram_hashes[-1][:-1] ^ code_points[length:]) * _HASH_MULTIPLIER
                )
            counts = np.bincount(
                np.concatenate(ngram_hashes) >> np.uint32(32 - _FEATURE_BITS)
            )
            features = np.flatnonzero(counts > 0)
            yield features, counts[features], int(
                np.count_nonzero(char_classes == _LETTER)
            )

    def vectors(
        self, texts: pa.Array, idf: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
        """Like ``counts``, but yield unit TF-IDF vectors. TF is linear, so the main text outweighs quoted passages."""
        for features, counts, num_letters in self.counts(texts):
            weights = counts.astype(np.float32) * idf[features]
            yield features, weights / np.sqrt(weights @ weights), num_letters


def _sample_per_language(labelled: DataFrame, sample_size: int) -> DataFrame:
    hashed = labelled.withColumn("draw", draw("doc_id", "text"))
    by_language = hashed.groupBy("lang").agg(
        sampling_threshold(sample_size, F.col("draw")).alias("ceiling")
    )
    # Safe to collect: one threshold per label is far smaller than the model, which stores centroids for every label.
    thresholds = create_local_df(
        labelled.sparkSession,
        by_language.toArrow().to_pylist(),
        "lang string, ceiling bigint",
    )
    candidates = lookup_join(
        hashed, thresholds, ["lang"], spread_by=["draw"], how="inner"
    ).filter("draw <= ceiling")
    return top_n_per_group(
        candidates.groupBy("lang", "text").agg(F.min("draw").alias("draw")),
        ["lang"],
        "draw",
        sample_size,
        "place",
    )


def _compute_idf(labelled: DataFrame) -> np.ndarray:
    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectorizer = _NgramVectorizer()
        doc_freqs = np.zeros(_NUM_FEATURES, np.int64)
        for batch in batches:
            for features, _, _ in vectorizer.counts(batch["text"]):
                doc_freqs[features] += 1
        yield pa.record_batch(
            {"feature": np.flatnonzero(doc_freqs), "holders": doc_freqs[doc_freqs > 0]}
        )

    partial_counts = map_batches(
        labelled.select("text"), count_doc_freqs, "feature bigint, holders bigint"
    )
    totals = (
        partial_counts.groupBy("feature")
        .agg(F.sum("holders").alias("holders"))
        .toArrow()
    )
    doc_freqs = np.zeros(_NUM_FEATURES)
    doc_freqs[totals["feature"].to_numpy()] = totals["holders"].to_numpy()
    # Every text contains the space unigram, so the maximum document frequency equals the number of texts.
    return (np.log((1 + doc_freqs.max()) / (1 + doc_freqs)) + 1).astype(np.float32)


def _cluster_language(sample: pa.Table, idf: np.ndarray, clusters: int) -> pa.Table:
    """Run spherical k-means on one language's sample. Each cluster is returned as the sum (``total``) of its vectors."""
    vectors = np.zeros((len(sample), _NUM_FEATURES), np.float32)
    for vector, (features, weights, _) in zip(
        vectors, _NgramVectorizer().vectors(sample.sort_by("place")["text"], idf)
    ):
        vector[features] = weights
    cluster_sums = vectors[:clusters]
    for _ in range(_KMEANS_ITERATIONS):
        membership = np.eye(len(cluster_sums), dtype=np.float32)[
            (vectors @ _l2_normalize(cluster_sums).T).argmax(axis=1)
        ].T
        cluster_sums = (
            membership[
                membership.sum(axis=1)
                >= _MIN_CLUSTER_FRACTION * len(vectors) / clusters
            ]
            @ vectors
        )
    cluster_ids, features = np.nonzero(cluster_sums)
    columns = {
        "features": features.astype(np.int16),
        "total": cluster_sums[cluster_ids, features],
    }
    list_columns = {
        name: to_list_array(values, lengths_to_offsets(np.bincount(cluster_ids)))
        for name, values in columns.items()
    }
    return pa.table(
        {"lang": pa.repeat(sample["lang"][0], len(cluster_sums)), **list_columns}
    )


def _drop_mislabelled_clusters(clusters: pa.Table, idf: np.ndarray) -> LanguageModel:
    """Drop clusters that are closer to another language's mean than to their own, since they contain mislabelled texts."""
    languages = clusters["lang"].to_pylist()
    cluster_sums = list(
        zip(clusters["features"].to_numpy(), clusters["total"].to_numpy())
    )
    by_language = groupby(zip(languages, cluster_sums), itemgetter(0))
    means = {
        language: _normalized_sum([total for _, total in group])
        for language, group in by_language
    }
    centroids = [_normalized_sum([total]) for total in cluster_sums]
    labels = list(means)
    nearest_means = _find_nearest_centroids(lambda: centroids, list(means.values()))
    matches_label = [
        labels[nearest] == language
        for (_, nearest), language in zip(nearest_means, languages)
    ]
    matched_languages = {
        language for language, is_match in zip(languages, matches_label) if is_match
    }
    keep_indices = [
        i
        for i, language in enumerate(languages)
        if matches_label[i] or language not in matched_languages
    ]
    return LanguageModel(
        idf,
        [centroids[i] for i in keep_indices],
        [languages[i] for i in keep_indices],
        {},
    )


def _compute_mean_cosines(
    labelled: DataFrame, model: LanguageModel
) -> dict[str, np.ndarray]:
    """Compute the mean cosine similarity of correctly classified texts per language and length band.

    Bands with no such texts are interpolated, down to zero for texts with no letters.
    """
    schema = "nearest string, score double, band int"
    scored = with_arrow_columns(
        labelled,
        F.col("text"),
        lambda: partial(_predict_languages, model, _NgramVectorizer()),
        schema,
    )
    # Decimal sums do not depend on row order, so the thresholds are deterministic across runs.
    mean_score = F.expr(
        "double(avg(IF(nearest = lang, CAST(score AS DECIMAL(7, 6)), NULL))) AS mean"
    )
    band_means: dict[str, list[tuple[int, float]]] = {}
    for language, band, cosine in sorted(
        scored.groupBy("lang", "band").agg(mean_score).filter("mean > 0").collect()
    ):
        band_means.setdefault(language, [(0, 0.0)]).append((band, cosine))
    return {
        language: np.interp(range(_NUM_LENGTH_BANDS), *zip(*points))
        for language, points in band_means.items()
    }


def _predict_languages(
    model: LanguageModel, reader: _NgramVectorizer, texts: pa.Array
) -> list[pa.Array]:
    """Return each text's nearest language, its cosine similarity to that centroid, and its length band."""
    predictions = []
    for cosine, best_index, num_letters in _find_nearest_centroids(
        partial(reader.vectors, texts, model.idf), model.centroids
    ):
        prediction = (
            (model.languages[best_index], min(cosine, 1.0))
            if num_letters and model.languages
            else (UNDETERMINED, 0.0)
        )
        predictions.append((*prediction, num_letters.bit_length()))
    return [
        pa.array(column, dtype)
        for column, dtype in zip(
            zip(*predictions), (pa.string(), pa.float64(), pa.int32())
        )
    ]


def _find_nearest_centroids(
    get_vectors: Callable[[], Iterable[tuple]], centroids: Sequence[SparseVector]
) -> list[tuple]:
    """Return each sparse vector's highest cosine similarity, the first centroid index with it, and any extra fields.

    Centroids are densified in batches and ``get_vectors`` is called again for each batch, so neither the dense
    centroids nor the vectors need to be in memory all at once.
    """
    best_matches: dict[int, tuple] = {}
    for offset in range(0, len(centroids) or 1, _CENTROID_BATCH_SIZE):
        batch = centroids[offset : offset + _CENTROID_BATCH_SIZE]
        matrix = np.zeros((_NUM_FEATURES, len(batch) or 1), np.float32)
        for column, (features, weights) in zip(matrix.T, batch):
            column[features] = weights
        for i, (features, weights, *extra_fields) in enumerate(get_vectors()):
            cosines = weights @ matrix.take(features, axis=0)
            best_index = cosines.argmax()
            if not offset or cosines[best_index] > best_matches[i][0]:
                best_matches[i] = (
                    float(cosines[best_index]),
                    offset + best_index,
                    *extra_fields,
                )
    return list(best_matches.values())


def _normalized_sum(vectors: Sequence[SparseVector]) -> SparseVector:
    features, weights = map(np.concatenate, zip(*vectors))
    unique_features, inverse = np.unique(features, return_inverse=True)
    return unique_features, _l2_normalize(np.bincount(inverse, weights)[None])[
        0
    ].astype(np.float32)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
