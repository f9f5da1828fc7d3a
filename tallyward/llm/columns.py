"""Add result columns to a DataFrame while preserving its other columns, regardless of their names."""

from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyward.llm.memory import release_freed_memory
from tallyward.runtime import register_pickle_by_value

_ROW_OVERHEAD = 64


def unique_column_name(existing_names: list[str]) -> str:
    """Return a temporary column name that is not in ``existing_names``, compared case-insensitively."""
    lowercase_names = {name.lower() for name in existing_names}
    return next(
        name for index in count() if (name := f"_work{index}") not in lowercase_names
    )


def pack_rows(rows: DataFrame, **temp_columns: Column) -> DataFrame:
    """Nest all input columns in a ``row`` struct and add ``temp_columns`` alongside it, avoiding name collisions."""
    return rows.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in temp_columns.items()),
    )


def unpack_rows(rows: DataFrame, *result_columns: str) -> DataFrame:
    """Reverse ``pack_rows`` and keep ``result_columns``, overwriting any original columns with the same names."""
    struct_col = unique_column_name(rows.schema["row"].dataType.names)
    return flatten_struct(
        rows.select("row.*", F.struct(*result_columns).alias(struct_col)), struct_col
    )


def flatten_struct(rows: DataFrame, col_name: str) -> DataFrame:
    """Expand the struct column ``col_name`` into top-level columns, overwriting any with the same names."""
    return rows.withColumns(
        {name: F.col(col_name)[name] for name in rows.schema[col_name].dataType.names}
    ).drop(col_name)


def with_arrow_columns(
    rows: DataFrame,
    input_col: Column,
    transform_factory: Callable[[], Callable[[pa.Array], list]],
    schema: str,
    slice_size: int = 2**20,
) -> DataFrame:
    """Add the columns defined by ``schema``, computed with an Arrow UDF over a string, binary or array column.

    Only ``input_col`` is transferred from the JVM to Python. Each task calls ``transform_factory`` once. The returned
    function receives slices of about ``slice_size`` bytes or elements and returns one sequence per output column.
    A value larger than ``slice_size`` is passed in its own slice.
    """
    output_schema = StructType.fromDDL(schema)

    def transform_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transform = None
        for batch in batches:
            transform = transform or transform_factory()
            for values in iter_slices(batch, slice_size):
                yield pa.StructArray.from_arrays(transform(values), output_schema.names)
            release_freed_memory()

    register_pickle_by_value()
    struct_col = unique_column_name(rows.columns)
    return flatten_struct(
        rows.withColumn(
            struct_col, F.arrow_udf(transform_batches, output_schema)(input_col)
        ),
        struct_col,
    )


def cache_per_worker[Made](
    spark: SparkSession, factory: Callable[[], Made]
) -> Callable[[], Made]:
    """Memoize ``factory`` in a broadcast variable so consecutive tasks on a Python worker reuse the same result."""
    cache = spark.sparkContext.broadcast([])

    def get_or_create() -> Made:
        if not cache.value:
            cache.value.append(factory())
        return cache.value[0]

    return get_or_create


def iter_slices(values: pa.Array, target_size: int) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``target_size`` bytes or elements."""
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_nested(values.type)
        else pc.binary_length(values)
    )
    cumulative_sizes = np.cumsum(
        lengths.fill_null(0).to_numpy() + _ROW_OVERHEAD, dtype=np.int64
    )
    start = 0
    while start < len(values):
        end = max(
            start + 1,
            int(
                np.searchsorted(
                    cumulative_sizes,
                    (cumulative_sizes[start - 1] if start else 0) + target_size,
                )
            ),
        )
        yield values.slice(start, end - start)
        start = end
