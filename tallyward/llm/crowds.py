"""Extend skewed join keys for sets that share the same few n-grams, such as texts generated from one template.

Even the rarest n-gram of such a text has a high document frequency, so joining on it is quadratic in the corpus size.
However, two matching sets also share a second and a third n-gram early in the sort order. A hot key is therefore
extended with each n-gram that could be the next shared one, level by level, for as long as that reduces the cost.
No matching pair is lost.

N-grams that occur in exactly the same sets, such as those around one template field, add no selectivity to each other.
They are merged into one *bundle*, weighted by the number of n-grams in it.
"""

from collections.abc import Callable
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.functions.sql import Sql
from tallyward.operators.joins import lookup_join

KEYED_SETS = ("rank", "set_id", "component", "size", "remaining", "is_outside")

# A key is not extended if at most this many of its sets are outside its largest component.
_FEW_OUTSIDERS = 16
# Extended keys are used only if their rows plus candidate pairs fall below this fraction of the parent key's pairs.
_WORTHWHILE = 0.9


def meets_threshold(overlap: Sql, sizes: Sql, share: Fraction) -> Sql:
    """Build a predicate for Jaccard similarity >= ``share``, given two sets' ``overlap`` and summed ``sizes``."""
    return f"({overlap}) * {share.numerator + share.denominator}L >= ({sizes}) * {share.numerator}L"


def longer_keys(
    sets_df: DataFrame, share: Fraction, stored: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return rows with the ``KEYED_SETS`` columns in which any two matching sets share a join key in ``rank``.

    ``sets_df`` has ``set_id``, ``component``, ``size`` and ``ranks``. ``remaining`` is an upper bound on the overlap of
    sets whose first common bundles are those of the key. ``is_outside`` flags sets outside the key's largest component.
    """
    bundles_df = stored(_bundle_shingles(sets_df))

    def extend_keys(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        extended_df = stored(
            _extend_prefixes(
                lookup_join(
                    rows, bundles_df, ["set_id"], spread_by=["rank"], how="inner"
                ),
                share,
            )
        )
        return extended_df, stored(_compute_key_stats(extended_df, share))

    def join_key_stats(rows: DataFrame, stats_df: DataFrame) -> DataFrame:
        joined_df = lookup_join(
            rows.drop("parent"),
            stats_df.drop("parent"),
            ["rank"],
            spread_by=["set_id"],
            how="inner",
        )
        return joined_df.filter(_can_meet_threshold("remaining", share)).selectExpr(
            "*", "component != centre AS is_outside"
        )

    empty_prefix_exprs = [
        f"0L AS {name}" for name in ("rank", "matched", "smallest", "pairs")
    ]
    rows, stats_df = extend_keys(
        sets_df.selectExpr(
            "set_id", "component", "size", "size AS remaining", *empty_prefix_exprs
        )
    )
    finished_levels = []
    while not (hot_keys_df := stats_df.filter("is_crowded")).isEmpty():
        extended_df, extended_stats_df = extend_keys(join_key_stats(rows, hot_keys_df))
        costs_df = extended_stats_df.groupBy("parent").agg(
            F.expr("sum(holders + pairs) AS cost")
        )
        replaced_keys_df = stored(
            costs_df.filter(f"cost < {_WORTHWHILE}D * parent.pairs").select("parent")
        )
        finished_levels.append(
            join_key_stats(
                rows,
                stats_df.join(
                    replaced_keys_df.select("parent.rank"), "rank", "left_anti"
                ),
            )
        )
        rows, stats_df = extended_df, extended_stats_df.join(
            replaced_keys_df, "parent", "left_semi"
        )
    return reduce(
        DataFrame.union,
        (
            level.select(*KEYED_SETS)
            for level in [*finished_levels, join_key_stats(rows, stats_df)]
        ),
    )


def _bundle_shingles(sets_df: DataFrame) -> DataFrame:
    """Collect each set's shared ``bundles``. In rarest-first order, ``rest`` is the suffix sum of their weights."""
    shingles_df = sets_df.selectExpr("set_id", "explode(ranks) AS rank")
    bundle_expr = (
        "struct(count(*) AS holders, bit_xor(xxhash64(set_id)) AS id) AS bundle"
    )
    shared_shingles_df = (
        shingles_df.groupBy("rank")
        .agg(F.expr(bundle_expr))
        .filter("bundle.holders > 1")
    )
    return (
        lookup_join(
            shingles_df, shared_shingles_df, ["rank"], spread_by=["set_id"], how="inner"
        )
        .groupBy("set_id", "bundle")
        .agg(F.expr("count(*) AS weight"))
        .selectExpr(
            "*", "sum(weight) OVER (PARTITION BY set_id ORDER BY bundle DESC) AS rest"
        )
        .groupBy("set_id")
        .agg(F.expr("collect_list(struct(bundle.id, weight, rest)) AS bundles"))
    )


def _extend_prefixes(rows: DataFrame, share: Fraction) -> DataFrame:
    """Emit a row for each bundle that a set could share next. An empty sentinel covers pairs that share no more."""
    bundles_with_sentinel = (
        "array_append(bundles, named_struct('id', 0L, 'weight', 0L, 'rest', 0L))"
    )
    is_candidate = f"matched + bundle.rest <= remaining AND {_can_meet_threshold('matched + bundle.rest', share)}"
    return rows.selectExpr(
        "*",
        f"explode(filter({bundles_with_sentinel}, bundle -> {is_candidate})) AS next",
    ).selectExpr(
        "struct(rank, pairs) AS parent",
        "xxhash64(rank, next.id) AS rank",
        "set_id",
        "component",
        "size",
        "matched + next.rest AS remaining",
        "matched + next.weight AS matched",
    )


def _compute_key_stats(rows: DataFrame, share: Fraction) -> DataFrame:
    """Estimate each key's join cost. ``is_crowded`` flags keys with more pairs than extending them could emit rows."""
    max_extensions = f"remaining + 1 - size * {share.numerator} div {share.denominator}"
    return (
        rows.groupBy("parent", "rank", "component")
        .agg(
            *map(
                F.expr,
                [
                    "count(*) AS members",
                    "min(size) AS smallest",
                    f"sum({max_extensions}) AS extensions",
                ],
            )
        )
        .groupBy("parent", "rank")
        .agg(
            F.expr("sum(members) AS holders"),
            F.expr("sum(members) - max(members) AS outsiders"),
            F.expr("max_by(component, members) AS centre"),
            F.expr("min(smallest) AS smallest"),
            F.expr("sum(extensions) AS extensions"),
        )
        .selectExpr("*", "double(holders) * outsiders AS pairs")
        .selectExpr(
            "*", f"outsiders > {_FEW_OUTSIDERS} AND pairs > extensions AS is_crowded"
        )
    )


def _can_meet_threshold(overlap: Sql, share: Fraction) -> Sql:
    """Build a predicate for whether ``overlap`` lets a set of ``size`` match another no smaller than ``smallest``."""
    meets_min_overlap = (
        f"({overlap}) * {share.denominator}L >= size * {share.numerator}L"
    )
    return (
        f"{meets_min_overlap} AND {meets_threshold(overlap, 'size + smallest', share)}"
    )
