"""Skew-resistant lookup joins that salt hot keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward.operators.hot_keys import ROWS_PER_SPLIT, KeySummary, summarize_keys
from tallyward.runtime import repartition_by, fits_broadcast


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    *,
    spread_by: Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
    rows_per_piece: int = ROWS_PER_SPLIT,
    summary: KeySummary | None = None,
    keep_piece: bool = False,
    partitions: int | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup table that has few rows per key. ``how`` is ``left`` or ``inner``.

    ``lookup_df`` is broadcast if it fits the session's broadcast threshold. Otherwise both sides are shuffled:
    the hot keys of ``rows`` are salted with a hash of the ``spread_by`` columns, and only their
    lookup rows are replicated, once per salt value. Detecting hot keys triggers an eager pass over ``rows``
    unless the caller supplies a ``summary`` that covers ``keys``. With ``keep_piece``, salted output retains
    the ``_piece`` column, so that a downstream aggregation on it and the join keys avoids another shuffle.
    If that step increases the row count, pass the number of ``partitions`` that it needs.
    """
    if how not in ("left", "inner"):
        raise ValueError(f"A lookup is a left or an inner join, not {how!r}.")
    if fits_broadcast(lookup_df):
        return equi_join(rows, F.broadcast(lookup_df), keys, how, match_nulls)
    if summary is None or tuple(keys) not in summary.hot:
        summary = summarize_keys(rows, [keys], rows_per_piece)
    hot_keys = summary.hot[tuple(keys)]
    if hot_keys.pieces:
        rows, lookup_df, keys = (
            hot_keys.split(rows, spread_by),
            hot_keys.copied(lookup_df, like=rows),
            [*keys, "_piece"],
        )
    if partitions:
        rows = repartition_by(rows, keys, partitions)
        lookup_df = repartition_by(lookup_df, keys, partitions)
    joined = equi_join(rows, lookup_df, keys, how, match_nulls)
    return joined.drop("_piece") if hot_keys.pieces and not keep_piece else joined


def lookup_join_exploded(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    *aggregates: Column,
    spread_by: Sequence[str],
) -> DataFrame:
    """Inner ``lookup_join`` for exploded rows. Neither side is broadcast, as Spark's size estimate ignores ``explode``.

    ``aggregates`` reduce the lookup table to one row per key, reusing the join's shuffle.
    """
    hot_keys = summarize_keys(rows, [[key]]).hot[key,]
    keys = [key]
    if hot_keys.pieces:
        rows, lookup_df, keys = (
            hot_keys.split(rows, spread_by),
            hot_keys.copied(lookup_df, like=rows),
            [key, "_piece"],
        )
    if aggregates:
        lookup_df = lookup_df.groupBy(*keys).agg(*aggregates)
    return rows.join(lookup_df.hint("merge"), keys).drop("_piece")


def equi_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str, match_nulls: bool
) -> DataFrame:
    """Join on ``keys``, keeping the left side's key columns. ``match_nulls`` enables null-safe equality."""
    if not match_nulls:
        return left.join(right, list(keys), how)
    right_aliases = {key: f"_other_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in right_aliases.items())
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )
