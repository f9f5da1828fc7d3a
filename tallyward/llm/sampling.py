"""Deterministic, size-bounded sampling for model fitting and index tuning."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_HASH_RANGE = 2**62


def draw(*columns: str) -> Column:
    """Return a uniformly distributed, non-negative hash that depends only on ``columns``."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 2)


def sampling_threshold(size: int, row_hash: Column) -> Column:
    """Return an aggregate for the hash threshold that keeps about ``2 * size`` rows per group, and at least one.

    Pre-filtering on this threshold keeps the input to the final top-k from growing with the number of tasks.
    """
    fraction = F.least(F.try_divide(F.lit(2.0 * size), F.count("*")), F.lit(1.0))
    return F.greatest((fraction * _HASH_RANGE).cast("long"), F.min(row_hash))


def bounded_sample(df: DataFrame, size: int) -> DataFrame:
    """Sample at most ``size`` distinct rows. The result is independent of partitioning."""
    row_hash = draw(*df.columns)
    threshold = df.agg(sampling_threshold(size, row_hash)).first()[0]
    return df.filter(row_hash <= threshold).distinct().orderBy(row_hash).limit(size)
