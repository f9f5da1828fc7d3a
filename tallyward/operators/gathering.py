"""Group rows by item while minimizing shuffle size.

Aggregating structs sorts each task's entire input before the shuffle. That spills to disk and saves little when most
items have one row per feed, so only skewed items are pre-aggregated. All other rows are shuffled once, unsorted, and
only then replicated for each run that includes them. They are partitioned by month and a hash bucket of the item key,
so each task's output falls in few table partitions and can be written without a second shuffle.
"""

import math
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.functions.sql import Sql
from tallyward.keys import ITEM_KEY, PERIOD, get_scope_columns
from tallyward.operators.hot_keys import HotKeys, KeySummary, summarize_keys
from tallyward.runtime import repartition_by, fits_broadcast, get_shuffle_partitions

PerRunTransform = Callable[[DataFrame], DataFrame]

MONTHLY_ITEM_KEY = (*ITEM_KEY, PERIOD)

# A hot key counts as skewed once it needs this many splits. Below that, a single task can process all its rows.
_SKEW_THRESHOLD_SPLITS = 25
_BUCKETS_PER_PARTITION = 8
# Spark sizes tasks by compressed bytes, which are small before per-run replication. This many rows sort without spilling.
_ROWS_PER_TASK = 600_000


def uncopied(rows: DataFrame) -> DataFrame:
    """Return ``rows`` unchanged: the identity ``PerRunTransform`` for rows that already have a run or need none."""
    return rows


def may_be_skewed(rows: DataFrame) -> bool:
    """Check whether the keys are too large to broadcast. Smaller inputs cannot overload a task, even if skewed."""
    return not fits_broadcast(rows.select(*MONTHLY_ITEM_KEY))


def estimate_partition_count(spark: SparkSession, rows: int) -> int:
    """Return enough partitions to use all cores and to fit each task's share of ``rows`` in memory."""
    return max(spark.sparkContext.defaultParallelism, math.ceil(rows / _ROWS_PER_TASK))


def aggregate_max_by_item(
    df: DataFrame, columns: Iterable[str], *extra_keys: str
) -> DataFrame:
    """Return the maximum of each of ``columns`` per item."""
    # The aggregation sorts by its grouping keys, and putting the NPI first short-circuits most comparisons.
    return df.groupBy(*ITEM_KEY, *get_scope_columns(df), *extra_keys).agg(
        *(F.max(name).alias(name) for name in columns)
    )


@dataclass(frozen=True)
class ShuffleStrategy:
    """Shuffle plan for one input: its skewed keys (``crowded``) and the number of ``buckets`` per month for other keys.

    For large inputs, ``partitions`` is also set and scales with the row count.
    """

    crowded: HotKeys
    buckets: int
    partitions: int | None
    per_run: PerRunTransform

    @classmethod
    def of(cls, staged: DataFrame, per_run: PerRunTransform = uncopied) -> Self:
        """Build a strategy for ``staged``. Large inputs are scanned eagerly for size and skew, without shuffling rows."""
        summary = KeySummary({}, [])
        if may_be_skewed(staged):
            summary = summarize_keys(
                per_run(staged), [MONTHLY_ITEM_KEY], note=get_scope_columns(staged)[0]
            )
        return cls.from_summary(staged.sparkSession, summary, per_run)

    @classmethod
    def from_summary(
        cls, spark: SparkSession, summary: KeySummary, per_run: PerRunTransform
    ) -> Self:
        """Build a strategy from a summary of ``MONTHLY_ITEM_KEY`` that also recorded the distinct months or runs.

        A summary without that key indicates a small input.
        """
        if MONTHLY_ITEM_KEY not in summary.hot:
            return cls(HotKeys(MONTHLY_ITEM_KEY, {}), 1, None, per_run)
        min_splits = min(_SKEW_THRESHOLD_SPLITS, get_shuffle_partitions(spark))
        skewed_keys = {
            key: splits
            for key, splits in summary.hot[MONTHLY_ITEM_KEY].pieces.items()
            if splits >= min_splits
        }
        partitions = estimate_partition_count(spark, summary.rows)
        buckets = math.ceil(
            _BUCKETS_PER_PARTITION * partitions / (len(summary.noted) or 1)
        )
        return cls(HotKeys(MONTHLY_ITEM_KEY, skewed_keys), buckets, partitions, per_run)

    def divided(self, rows: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """Split ``rows`` into non-skewed and skewed rows. The latter is ``None`` if there are no skewed keys."""
        if not self.crowded.pieces:
            return rows, None
        salted = self.crowded.split(rows, ITEM_KEY)
        return salted.filter("_piece = 0").drop("_piece"), salted.filter(
            "_piece > 0"
        ).drop("_piece")

    def crowded_or(self, rows: DataFrame, condition: Sql) -> DataFrame:
        """Return the rows that have a skewed key or match ``condition``."""
        if not self.crowded.pieces:
            return rows.filter(condition)
        return (
            self.crowded.split(rows, ITEM_KEY)
            .filter(f"_piece > 0 OR {condition}")
            .drop("_piece")
        )

    def greatest(
        self,
        rows: DataFrame,
        columns: Iterable[str],
        build_columns: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> DataFrame:
        """Apply ``aggregate_max_by_item`` to each run's rows.

        Structs take more bytes than their fields, so use ``build_columns`` to create ``columns`` after the shuffle.
        """
        non_skewed, skewed = self.divided(rows)
        bucketed = non_skewed.selectExpr(
            "*", f"pmod(xxhash64({', '.join(ITEM_KEY)}), {self.buckets}) AS _bucket"
        )
        run_rows = self.per_run(
            repartition_by(
                bucketed, [*get_scope_columns(rows), "_bucket"], self.partitions
            )
        )
        aggregated = aggregate_max_by_item(
            build_columns(run_rows), columns, "_bucket"
        ).drop("_bucket")
        if skewed is None:
            return aggregated
        return aggregated.unionByName(
            aggregate_max_by_item(build_columns(self.per_run(skewed)), columns)
        )
