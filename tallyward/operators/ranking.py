"""Row numbering for groups that may be too large for one task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward.runtime import materialize


def top_n_per_group(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: str,
    limit: int,
    output_col: str,
) -> DataFrame:
    """Return the top ``limit`` rows per group, numbered. Spark applies the limit per partition before the shuffle."""
    row_number_expr = f"row_number() OVER (PARTITION BY {', '.join(partition_by)} ORDER BY {order_by}) AS {output_col}"
    return df.selectExpr("*", row_number_expr).filter(f"{output_col} <= {limit}")


def with_row_numbers(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
    materialize_fn: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Number all rows of each group from 1. The ``partition_by`` columns must not be null.

    A window would sort a whole group in one task. Instead, rows are range-partitioned, numbered within
    each partition and offset by the group's row count in earlier partitions. ``materialize_fn`` persists
    the sorted rows because range boundaries are sampled and could differ on recomputation.
    """
    sort_keys = [*partition_by, *order_by]
    sorted_df = materialize_fn(
        df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .selectExpr(
            "*",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _slot",
        )
    )
    cumulative_count = (
        f"sum(_rows) OVER (PARTITION BY {', '.join(partition_by)} ORDER BY _range)"
    )
    offsets = (
        sorted_df.groupBy(*partition_by, "_range")
        .agg(F.expr("count(*) AS _rows"), F.expr("max(_slot) AS _last_slot"))
        .selectExpr(
            *partition_by, "_range", f"{cumulative_count} - _last_slot AS _offset"
        )
    )
    # Safe to broadcast: ranges are contiguous, so there are fewer offsets than shuffle partitions plus groups.
    return sorted_df.join(F.broadcast(offsets), [*partition_by, "_range"]).selectExpr(
        *df.columns, f"_slot + _offset AS {output_col}"
    )
