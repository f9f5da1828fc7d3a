"""Table-level queries that run each operator in this package with its production settings.

``folder`` contains ``documents.parquet``, ``labels.parquet``, ``pages.parquet`` and ``embeddings.parquet``.
Jobs that send full texts to Python workers first lower the session's Arrow batch size limit.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.llm.extraction.main_text import extract_main_text
from tallyward.llm.extraction.training import fit_block_labeller
from tallyward.llm.impacts import exact_top_k
from tallyward.llm.infilling import fill_in_middle, restored
from tallyward.llm.jaccard import find_near_duplicate_groups
from tallyward.llm.language import fit_language_model, identify_languages
from tallyward.llm.memory import limit_batches
from tallyward.llm.mixing import assign_cyclic_weights, plan_mix
from tallyward.llm.multiprobe import approximate_neighbours
from tallyward.llm.passages import remove_repeated_passages
from tallyward.llm.periodic import find_periodic_runs, longest_run
from tallyward.llm.pieces import Vocabulary, encode
from tallyward.llm.sharding import write_shards
from tallyward.llm.toxicity import fit_toxicity_model, score_toxicity, join_labels
from tallyward.llm.warc import read_archives, write_archives
from tallyward.llm.words import normalize_whitespace
from tallyward.runtime import scratch_path, spread

WEIGHT_CYCLE = (5, 2, 1)
MIX_LIMITS = {"budget_share": 1.5, "max_epochs": 2}
SHARDS = tuple(f"shard-{shard_index:03}" for shard_index in range(64))
PIECE_MODEL = "piece_bpe_32k.model"


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def repartition_across_cores(rows: DataFrame, key: str) -> DataFrame:
    """Repartition a table too small for Spark to split, so that otherwise shuffle-free work runs in parallel."""
    return spread(rows, key, split_bytes=2 * 2**20)


def load_default_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the SentencePiece model from ``tokenizer_dir``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return Vocabulary.read(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    )


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page, removing boilerplate."""
    limit_batches(spark)
    pages = read_corpus_table(spark, folder, "pages")
    extracted = extract_main_text(
        repartition_across_cores(pages, "page_id"), fit_block_labeller(pages)
    )
    return extracted.selectExpr(
        "page_id",
        "url",
        "text",
        "bigint(length(text)) AS n_chars",
        "n_blocks",
        "n_main_blocks",
    )


def document_tokens(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize each document with SentencePiece and report whether the ids decode back to its exact text.

    ``token_ids`` matches the model's own tokenizer; ``best_token_ids`` is the highest-scoring segmentation.
    """
    limit_batches(spark)
    docs = repartition_across_cores(
        read_corpus_table(spark, folder, "documents"), "doc_id"
    )
    vocabulary = load_default_vocabulary(tokenizer_dir)
    return encode(
        docs.select("doc_id", "text"), vocabulary, with_best_path=True, keep_cache=True
    ).drop("text")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Plan the words taken from each document for a 150% budget, source weights 5, 2, 1 and at most two epochs."""
    docs = read_corpus_table(spark, folder, "documents")
    mix_plan = plan_mix(docs, assign_cyclic_weights(docs, WEIGHT_CYCLE), **MIX_LIMITS)
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "repeats"
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the approximate top 20 neighbours by inner product for every 20th embedding, using LSH."""
    embeddings = read_corpus_table(spark, folder, "embeddings")
    return approximate_neighbours(
        embeddings, embeddings.filter("vec_id % 20 = 0"), k=20
    )


def top_scoring_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the exact top 5 neighbours by inner product for every 50th embedding, with vectors quantized to 1/256."""
    embeddings = read_corpus_table(spark, folder, "embeddings")
    return exact_top_k(embeddings, embeddings.filter("vec_id % 50 = 0"), k=5, scale=256)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives with deduplicated payloads, then read back the record metadata."""
    archive_path = scratch_path(spark, "archives")
    write_archives(
        repartition_across_cores(read_corpus_table(spark, folder, "pages"), "page_id"),
        archive_path,
    )
    records = read_archives(spark, archive_path, payloads=False)
    return records.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "problem",
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to 64 shards, then read back each document's shard assignment."""
    sharded = write_shards(
        read_corpus_table(spark, folder, "documents"),
        scratch_path(spark, "shards"),
        SHARDS,
    )
    return sharded.selectExpr(
        "doc_id", "slot", "shard", "bigint(nvl(octet_length(text), 0)) AS text_bytes"
    )


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents using three-word shingles and a Jaccard similarity threshold of 0.9."""
    return find_near_duplicate_groups(
        read_corpus_table(spark, folder, "documents"), width=3, threshold=0.9
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    limit_batches(spark)
    held_out = F.expr("coalesce(crc32(string(doc_id)) % 3 = 1, false)")
    docs = read_corpus_table(spark, folder, "documents").select(
        "doc_id", "text", "lang", held_out.alias("held_out")
    )
    docs = repartition_across_cores(docs, "doc_id")
    predictions = identify_languages(
        docs, fit_language_model(docs.filter("NOT held_out"))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-word passages that appear in an earlier document; return word counts and a hash of the remainder."""
    deduped = remove_repeated_passages(
        read_corpus_table(spark, folder, "documents").select("doc_id", "text"),
        window=50,
    )
    return deduped.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalize_whitespace(F.col("text")), 256).alias("kept_sha256"),
    )


def periodic_run_summary(docs: DataFrame) -> DataFrame:
    """Summarize each document's periodic runs of 12+ words: count, longest, and hashes of runs and collapsed text."""
    limit_batches(docs.sparkSession)
    with_runs = find_periodic_runs(
        repartition_across_cores(docs.select("doc_id", "text"), "doc_id"), min_length=12
    )
    run_lines_expr = r"transform(runs, run -> concat(run.start, ',', run.length, ',', run.period, '\n'))"
    return with_runs.selectExpr("*", f"{longest_run()} AS longest").selectExpr(
        "doc_id",
        "bigint(size(runs)) AS n_runs",
        "longest.*",
        "1000 * longest.length DIV longest.period AS exponent_milli",
        f"sha2(array_join({run_lines_expr}, ''), 256) AS runs_sha256",
        "sha2(collapsed, 256) AS collapsed_sha256",
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity, holding out a fifth of the documents from training."""
    limit_batches(spark)
    held_out = F.expr("coalesce(crc32(string(doc_id)) % 5 = 0, false)")
    docs = read_corpus_table(spark, folder, "documents").select(
        "doc_id", "text", held_out.alias("held_out")
    )
    model = fit_toxicity_model(
        join_labels(
            docs.filter("NOT held_out"), read_corpus_table(spark, folder, "labels")
        )
    )
    scored = score_toxicity(repartition_across_cores(docs, "doc_id"), model)
    return scored.select(
        "doc_id", "held_out", "score", "predicted", "n_windows", "n_hits"
    )


def infilling_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Build a fill-in-the-middle example per document; return its format, span lengths, and output/restored hashes."""
    examples = fill_in_middle(
        repartition_across_cores(
            read_corpus_table(spark, folder, "documents"), "doc_id"
        ),
        seed=1,
    )
    return examples.select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        *(
            F.length(part).cast("long").alias(f"{part}_chars")
            for part in ("prefix", "middle")
        ),
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
