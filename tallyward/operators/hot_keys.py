"""Detect hot (skewed) keys in a single pass, without shuffling input rows or materializing per-key counts.

Each task keeps a bounded-size Misra-Gries sketch, and sketches are merged in two levels. A sketch has several
counters per shuffle partition, so it reports every key with about one partition's worth of rows. It reports only keys
whose guaranteed count exceeds the error bound, so an estimate is never more than twice the true count.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.functions.sql import Sql
from tallyward.runtime import create_local_df, get_shuffle_partitions

ROWS_PER_SPLIT = 2_000

_COUNTERS_PER_PARTITION = 8
# The upper bound also caps what is collected and broadcast: that many keys of at most 256 characters.
_LEAST_COUNTERS, _MOST_COUNTERS = 12_000, 400_000
_MAX_KEY_LENGTH = 256
_SUMMARIES_PER_MERGE = 256


@dataclass(frozen=True)
class HotKeys:
    """Hot values of the ``keys`` columns. ``pieces`` maps each serialized value to its number of salt buckets."""

    keys: Sequence[str]
    pieces: Mapping[str, int]

    def split(self, df: DataFrame, spread_by: Sequence[str]) -> DataFrame:
        """Add the salt column ``_piece``: 1 or higher for hot keys, else 0. Hashing keeps retries deterministic."""
        salt_expr = f"coalesce(pmod(xxhash64({', '.join(spread_by)}), _pieces) + 1, 0) AS _piece"
        return (
            self._with_pieces(df, self.keys).selectExpr("*", salt_expr).drop("_pieces")
        )

    def copied(self, lookup_df: DataFrame, like: DataFrame) -> DataFrame:
        """Replicate each row once per salt value (``_piece``) of its key. Keys are matched using ``like``'s types."""
        key_exprs = [
            f"try_cast({key} AS {like.schema[key].dataType.simpleString()})"
            for key in self.keys
        ]
        explode_salts = (
            "explode(IF(_pieces IS NULL, array(0L), sequence(1L, _pieces))) AS _piece"
        )
        return (
            self._with_pieces(lookup_df, key_exprs)
            .selectExpr("*", explode_salts)
            .drop("_pieces")
        )

    def _with_pieces(self, df: DataFrame, key_exprs: Sequence[Sql]) -> DataFrame:
        records = [
            {"_key": key, "_pieces": num_buckets}
            for key, num_buckets in self.pieces.items()
        ]
        hot_keys_df = F.broadcast(
            create_local_df(df.sparkSession, records, "_key string, _pieces bigint")
        )
        return df.join(
            hot_keys_df, F.expr(f"_key = {_serialize_key(key_exprs)}"), "left"
        ).drop("_key")


@dataclass(frozen=True)
class KeySummary:
    """Key statistics: ``hot`` keys per key set, distinct values collected (``noted``) and the row count (``rows``)."""

    hot: Mapping[tuple[str, ...], HotKeys]
    noted: Sequence
    rows: int = 0


def summarize_keys(
    df: DataFrame,
    key_sets: Sequence[Sequence[str]],
    rows_per_piece: int = ROWS_PER_SPLIT,
    note: Sql | None = None,
) -> KeySummary:
    """Find hot keys for several key sets in one pass. Null counts as a value, and a hot key always has duplicates.

    The same pass can collect the distinct values of ``note``, a low-cardinality expression such as a period.
    """
    spark, key_sets = df.sparkSession, list(map(tuple, key_sets))
    num_counters = min(
        max(_COUNTERS_PER_PARTITION * get_shuffle_partitions(spark), _LEAST_COUNTERS),
        _MOST_COUNTERS,
    )
    agg_specs = [
        (
            _serialize_key(keys),
            f"approx_top_k_accumulate({{}}, {num_counters})",
            f"filter(approx_top_k_estimate(approx_top_k_combine({{}}, {num_counters}), {num_counters}),"
            f" key -> key.count > {max(rows_per_piece, 2)})",
        )
        for keys in key_sets
    ]
    agg_specs.append(("true", "count({})", "sum({})"))
    if note is not None:
        agg_specs.append(
            (
                note,
                "collect_set({})",
                "sort_array(array_distinct(flatten(collect_list({}))))",
            )
        )
    results = _tree_aggregate(df, agg_specs)
    max_buckets = 4 * get_shuffle_partitions(spark)
    hot_keys = {
        keys: HotKeys(
            keys,
            {
                key: min(math.ceil(count / rows_per_piece), max_buckets)
                for key, count in estimates
            },
        )
        for keys, estimates in zip(key_sets, results)
    }
    return KeySummary(
        hot_keys, [] if note is None else results[-1], results[len(key_sets)] or 0
    )


def with_duplicate_flag(
    df: DataFrame, hot_keys: HotKeys, spread_by: Sequence[str], output_col: str
) -> DataFrame:
    """Flag rows with duplicate keys. Hot keys are known duplicates, so their rows need not be co-located."""
    keys = ", ".join(hot_keys.keys)
    if not hot_keys.pieces:
        return df.selectExpr(
            "*", f"count(*) OVER (PARTITION BY {keys}) > 1 AS {output_col}"
        )
    is_duplicate = (
        f"_piece > 0 OR count(*) OVER (PARTITION BY {keys}, _piece) > 1 AS {output_col}"
    )
    return hot_keys.split(df, spread_by).selectExpr("*", is_duplicate).drop("_piece")


def _tree_aggregate(
    df: DataFrame, agg_specs: Sequence[tuple[Sql, str, str]]
) -> Sequence[list]:
    """Aggregate within groups of partitions and then across groups, so that no task merges too many sketches."""
    specs_by_alias = {f"value_{index}": spec for index, spec in enumerate(agg_specs)}
    input_exprs = [
        f"{expr} AS {alias}" for alias, (expr, _, _) in specs_by_alias.items()
    ]
    merged = (
        df.selectExpr(*input_exprs)
        .selectExpr("*", f"spark_partition_id() DIV {_SUMMARIES_PER_MERGE} AS tasks")
        .groupBy("tasks")
        .agg(
            *(
                F.expr(f"{partial_agg.format(alias)} AS {alias}")
                for alias, (_, partial_agg, _) in specs_by_alias.items()
            )
        )
        .groupBy(F.lit(True))
        .agg(
            *(
                F.expr(final_agg.format(alias))
                for alias, (_, _, final_agg) in specs_by_alias.items()
            )
        )
        .collect()
    )
    return merged[0][1:] if merged else [[] for _ in agg_specs]


def _serialize_key(keys: Sequence[Sql]) -> Sql:
    """Serialize a composite key to a unique string, distinguishing null from the empty string."""
    serialized = (
        "concat_ws(',', "
        + ", ".join(f"coalesce(hex(string({key})), '-')" for key in keys)
        + ")"
    )
    return f"IF(octet_length({serialized}) > {_MAX_KEY_LENGTH}, sha2({serialized}, 256), {serialized})"
