"""Mix sources to target weights by capped water-filling, using only built-in DataFrame operations."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward.llm.columns import pack_rows, unpack_rows
from tallyward.llm.words import word_count
from tallyward.operators.joins import lookup_join
from tallyward.operators.ranking import top_n_per_group, with_row_numbers
from tallyward.runtime import scratch_folder, scratch_path, written

_FILLERS_PER_SIZE = 3


def assign_cyclic_weights(docs: DataFrame, cycle: tuple[float, ...]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle``, round-robin in code point order of the name, nulls last."""
    sources = docs.select(
        F.col("source").cast("string").alias("source"), F.lit(0).alias("corpus")
    ).distinct()
    ranked = with_row_numbers(
        sources, ["corpus"], [F.asc_nulls_last("source")], "place"
    )
    cycle_index = ((F.col("place") - 1) % len(cycle)).cast("int")
    return ranked.select(
        "source",
        F.array(*(F.lit(float(weight)) for weight in cycle))[cycle_index].alias(
            "weight"
        ),
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    *,
    budget_share: float = 1.0,
    max_epochs: float = 4.0,
    seed: int = 0,
    size: Column | None = None,
) -> DataFrame:
    """Compute how often each document appears in a mix whose total size is ``budget_share`` times that of the corpus.

    The budget is split across sources by their ``weight`` in ``weights``. Each source is capped at ``max_epochs`` times
    its own size, and the excess is redistributed to the others by weight. If all are capped, the mix stays below the
    budget. Every document of a source appears once per full epoch. For the final, partial epoch, documents are selected
    in order of a hash of ``seed``, ``doc_id`` and ``text``. The document that would exceed the target is either
    replaced by later ones or included in place of earlier ones, whichever comes closer to the target. A source
    therefore misses its target by at most half a document, and usually by far less.

    Every row is returned with ``size`` (word count by default), ``source_size``, ``target``, ``repeats`` and ``taken``.
    A null text has size 0, and a null source is treated like any other source. A source without a positive weight is
    not sampled, and multiple weights for one source are summed. Rows with the same id and text are selected together,
    as one document. Other columns pass through, except that those with the same name as an output column are replaced.
    Empty input gives an empty result.
    """
    if budget_share < 0 or max_epochs <= 0:
        raise ValueError(
            "The budget must not be negative, and the epoch cap must be positive."
        )
    spark = docs.sparkSession
    size = (
        word_count(F.col("text"))
        if size is None
        else F.greatest(size.cast("long"), F.lit(0))
    )
    sample_hash = F.xxhash64(F.lit(seed), "doc_id", "text")
    packed = pack_rows(
        docs, source=F.col("source").cast("string"), size=size, draw=sample_hash
    )

    with scratch_folder(spark, "mix") as scratch_dir:
        doc_sizes = written(packed.drop("row"), f"{scratch_dir}/sizes")
        sources = written(
            _aggregate_sources(doc_sizes, weights), f"{scratch_dir}/sources"
        )
        targets = _allocate_targets(sources, budget_share, max_epochs)
        # The result is evaluated lazily, so this table (one row per source) must outlive the scratch directory.
        quotas = written(
            _compute_quotas(doc_sizes, targets, scratch_dir), scratch_path(spark, "mix")
        )

    in_partial_epoch = (
        "coalesce((draw < last_draw) != array_contains(exceptions, draw), false)"
    )
    planned = lookup_join(
        packed, quotas, ["source"], spread_by=["draw"], match_nulls=True
    )
    planned = planned.selectExpr("*", f"epochs + int({in_partial_epoch}) AS repeats")
    planned = planned.selectExpr("*", "size * repeats AS taken")
    return unpack_rows(planned, "size", "source_size", "target", "repeats", "taken")


def mix_sources(docs: DataFrame, weights: DataFrame, **options) -> DataFrame:
    """Return each row of ``docs``, unchanged, as many times as ``plan_mix`` specifies for the same options."""
    input_columns = {name: F.col(name) for name in ("doc_id", "text", "source")}
    size = options.pop("size", None)
    packed = pack_rows(
        docs, **input_columns, size=word_count(F.col("text")) if size is None else size
    )
    planned = plan_mix(packed, weights, size=F.col("size"), **options)
    return planned.select(
        "row", F.explode(F.array_repeat(F.lit(True), F.col("repeats").cast("int")))
    ).select("row.*")


def _aggregate_sources(doc_sizes: DataFrame, weights: DataFrame) -> DataFrame:
    is_valid = "weight > 0 AND weight < double('inf')"
    valid_weights = weights.selectExpr(
        "string(source) AS source", "double(weight) AS weight"
    ).filter(is_valid)
    return (
        doc_sizes.unionByName(valid_weights, allowMissingColumns=True)
        .groupBy("source")
        .agg(
            *map(
                F.expr,
                [
                    "sum(size) AS source_size",
                    "count(size) AS documents",
                    "nvl(sum(weight), 0) AS weight",
                ],
            )
        )
        .filter("documents > 0")
    )


def _allocate_targets(
    sources: DataFrame, budget_share: float, max_epochs: float
) -> DataFrame:
    """Add each source's ``target`` by raising the size per unit of weight until no more sources reach their cap."""
    cap = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")
    size_per_weight, prev_num_capped = 0.0, None
    while True:
        is_capped = weight * size_per_weight >= cap
        num_capped, remaining_budget, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum("source_size") * float(budget_share)
            - F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return sources.withColumn("target", F.least(cap, weight * size_per_weight))
        size_per_weight = max(size_per_weight, remaining_budget / uncapped_weight)
        prev_num_capped = num_capped


def _compute_quotas(
    doc_sizes: DataFrame, sources: DataFrame, scratch_dir: str
) -> DataFrame:
    """Compute each source's number of full ``epochs`` and the cutoff hash (``last_draw``) of its partial epoch.

    To avoid sorting a whole source, sizes are first summed per hash range (``stratum``), and only the range containing
    the cutoff is then sorted. Both window partitions hold about sqrt(n) rows, for n documents in the largest source.
    """
    sources = sources.selectExpr(
        "*", "nvl(floor(try_divide(target, source_size)), 0) AS epochs"
    )
    max_doc_count = sources.agg(F.max("documents")).first()[0] or 1
    stratified = doc_sizes.withColumn(
        "stratum", F.shiftright("draw", 63 - math.ceil(math.log2(max_doc_count) / 2))
    )
    partial_targets = sources.selectExpr(
        "source", "target - epochs * source_size AS wanted"
    )
    cutoff_strata = _find_cumulative_cutoff(
        stratified, partial_targets, ["source"], "stratum"
    ).drop("size")
    raw_cutoffs = _find_cumulative_cutoff(
        stratified, cutoff_strata, ["source", "stratum"], "draw"
    )
    cutoffs = _resolve_cutoffs(
        doc_sizes, written(raw_cutoffs, f"{scratch_dir}/crossings")
    ).withColumnRenamed("source", "ended")
    joined = sources.join(cutoffs, F.expr("source <=> ended"), "left")
    return joined.select(
        "source", "source_size", "target", "epochs", "last_draw", "exceptions"
    )


def _resolve_cutoffs(doc_sizes: DataFrame, raw_cutoffs: DataFrame) -> DataFrame:
    """Return each source's cutoff hash ``last_draw`` and the ``exceptions`` to selecting only the hashes below it.

    Either later documents fill the shortfall, or the cutoff document is included and earlier ones are dropped to offset
    its excess. Both options pick greedily, largest first, from a few candidates in each of at most 252 size classes,
    regardless of the number of documents.
    """

    def build_greedy_fill_sql(gap: str, condition: str) -> str:
        return f"""aggregate(
            sort_array(collect_list(struct(size, draw)) FILTER (WHERE {condition}), false),
            struct({gap} AS missing, CAST(array() AS ARRAY<BIGINT>) AS draws),
            (rest, next) -> IF(next.size > rest.missing, rest,
                struct(rest.missing - next.size AS missing, array_append(rest.draws, next.draw) AS draws)))"""

    cutoffs = raw_cutoffs.selectExpr(
        "source", "draw AS last_draw", "size - wanted AS excess", "wanted"
    )
    candidates = (
        lookup_join(
            doc_sizes,
            cutoffs,
            ["source"],
            spread_by=["draw"],
            how="inner",
            match_nulls=True,
        )
        .groupBy(*cutoffs.columns, "draw")
        .agg(F.sum("size").alias("size"))
        .filter(
            "size BETWEEN 1 AND IF(draw < last_draw, excess, wanted) OR draw = last_draw"
        )
        .selectExpr(
            "*", "draw < last_draw AS is_early", "floor(4 * log2(size)) AS size_class"
        )
    )
    exceptions_expr = "IF(trimmed.missing < filled.missing, array_append(trimmed.draws, last_draw), filled.draws) AS exceptions"
    return (
        top_n_per_group(
            candidates,
            ["source", "is_early", "size_class"],
            "draw",
            _FILLERS_PER_SIZE,
            "turn",
        )
        .groupBy(*cutoffs.columns)
        .agg(
            F.expr(f"{build_greedy_fill_sql('wanted', 'NOT is_early')} AS filled"),
            F.expr(f"{build_greedy_fill_sql('excess', 'is_early')} AS trimmed"),
        )
        .selectExpr("source", "last_draw", exceptions_expr)
    )


def _find_cumulative_cutoff(
    df: DataFrame, targets: DataFrame, group_cols: list[str], order_col: str
) -> DataFrame:
    """Find the ``order_col`` value where each group's cumulative size reaches ``wanted``, and the shortfall before it."""
    step_sizes = df.groupBy(*group_cols, order_col).agg(F.sum("size").alias("size"))
    preceding_size = f"sum(size) OVER (PARTITION BY {', '.join(group_cols)} ORDER BY {order_col}) - size"
    return (
        lookup_join(
            step_sizes,
            targets,
            group_cols,
            spread_by=[order_col],
            how="inner",
            match_nulls=True,
        )
        .selectExpr(
            *group_cols, order_col, "size", f"wanted - ({preceding_size}) AS wanted"
        )
        .filter("wanted > 0 AND wanted <= size")
    )
