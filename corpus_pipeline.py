"""Pipeline that cleans, deduplicates, mixes and tokenizes raw documents into training data.

Each stage takes ``(spark, docs, sf_dir)`` and processes the previous stage's full output. All but the last preserve the
columns of ``docs``, including extra ones. See each operator's docstring for how it handles nulls, duplicate rows and
empty tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.llm.columns import pack_rows, unpack_rows
from tallyward.llm.jaccard import drop_near_duplicates
from tallyward.llm.language import UNDETERMINED, fit_language_model, identify_languages
from tallyward.llm.memory import limit_batches
from tallyward.llm.mixing import assign_cyclic_weights, mix_sources
from tallyward.llm.passages import remove_repeated_passages
from tallyward.llm.pieces import encode
from tallyward.llm.queries import (
    MIX_LIMITS,
    WEIGHT_CYCLE,
    repartition_across_cores,
    read_corpus_table,
    load_default_vocabulary,
)
from tallyward.runtime import scratch_folder, scratch_path, shuffles_released, written


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters or matches no language learned from the ``lang`` labels.

    Unlabeled documents get the predicted language. If no document is labeled, only texts without letters are dropped.
    """
    limit_batches(spark)
    docs = repartition_across_cores(docs, "doc_id")
    predictions_df = identify_languages(
        pack_rows(docs, text=F.col("text")), fit_language_model(docs)
    )
    labeled_df = predictions_df.withColumn(
        "lang", F.expr(f"coalesce(row.lang, nullif(lang_pred, '{UNDETERMINED}'))")
    )
    return unpack_rows(labeled_df.filter("NOT rejected"), "lang")


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (0.8 Jaccard similarity on five-word shingles), keeping the smallest ID in each group.

    Documents with no words are always kept.
    """
    # Dropping rows may shuffle the texts again, so the join's shuffle files must be released.
    with shuffles_released(spark):
        return drop_near_duplicates(docs, width=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-word spans that appear in an earlier document and recompute ``n_chars``.

    Documents that lose all their words are dropped.
    """
    input_columns = {name: F.col(name) for name in ("doc_id", "text", "n_chars")}
    packed_df = pack_rows(docs, **input_columns).withColumn(
        "row", F.col("row").withField("text", F.lit(""))
    )
    deduped_df = remove_repeated_passages(packed_df, window=50).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    return unpack_rows(
        deduped_df.withColumn(
            "n_chars", F.expr("IF(n_removed = 0, n_chars, length(text))")
        ),
        "text",
        "n_chars",
    )


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample documents to the target source weights. Each document appears zero, one or two times."""
    return mix_sources(docs, assign_cyclic_weights(docs, WEIGHT_CYCLE), **MIX_LIMITS)


def encode_to_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and flag whether its token IDs decode back to the text. Null text yields null IDs."""
    limit_batches(spark)
    encoded_df = encode(
        repartition_across_cores(docs, "doc_id"), load_default_vocabulary()
    )
    return encoded_df.select(
        "doc_id", "lang", "source", "token_ids", "n_tokens", "round_trips"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("source_mix", mix_to_target_weights),
    ("sentencepiece", encode_to_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output to shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *cleaning_stages, (last_name, last_stage) = STAGES
    with scratch_folder(spark, "corpus") as scratch_dir:
        for name, stage in cleaning_stages:
            docs = written(stage(spark, docs, sf_dir), f"{scratch_dir}/{name}")
        return written(last_stage(spark, docs, sf_dir), scratch_path(spark, last_name))
