"""Write part files with deterministic names and contents.

Each period's rows are assigned to numbered buckets (the ``slot`` column), each sorted and written by one task. A
bucket's first file is ``part-BUCKET``. Full files roll over to ``part-BUCKET_OFFSET``, where ``OFFSET`` counts the
bucket's preceding records, so file name order matches row order. A retried task writes the same bytes to the same
paths, so no rename or commit step is needed. Each file's record count and SHA-256 are computed at write time.
"""

import hashlib
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import accumulate, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructType

from tallyward.functions.sql import Sql, is_in, switch, string_array
from tallyward.keys import PERIOD, checked_period
from tallyward.runtime import map_batches
from tallyward.sinks.formats import FileFormat
from tallyward.storage import TaskFileSystem

PART_BYTES = 64 * 2**20
ROWS_PER_SLOT = 500_000
RECEIPT = f"{PERIOD} string, output string, file string, record_count bigint, byte_count bigint, sha256 string"

_SLOT = ("output", PERIOD, "slot")
_ONE_SLOT = "0"
_BY_CONTENT = "xxhash64(_record)"


@dataclass(frozen=True)
class OutputSpec:
    """The ``rows`` to write to each period's ``name`` directory, bucketed by ``slot``, sorted by ``order`` then content.

    If the row counts per period are known, pass them as ``sizes`` so that the number of write tasks scales with them.
    """

    name: str
    rows: DataFrame
    format: FileFormat
    slot: Sql = _ONE_SLOT
    order: Sql = _BY_CONTENT
    sizes: Mapping[str, int] | None = None


def hash_bucket_expr(
    sizes: Mapping[str, int],
    rows_per_bucket: int = ROWS_PER_SLOT,
    by: Sql = _BY_CONTENT,
) -> Sql:
    """Build a hash bucketing expression, deriving each period's bucket count from its row count in ``sizes``."""
    bucket_counts = {
        period: str(math.ceil(size / rows_per_bucket))
        for period, size in sizes.items()
        if size > rows_per_bucket
    }
    return (
        f"pmod({by}, coalesce({switch(PERIOD, bucket_counts)}, 1))"
        if bucket_counts
        else _ONE_SLOT
    )


def count_rows_by_period(rows: DataFrame) -> dict[str, int]:
    return dict(rows.groupBy(PERIOD).count().collect())


def write_part_files(
    outputs: Sequence[OutputSpec],
    periods: Sequence[str],
    folder: str,
    part_bytes: int = PART_BYTES,
    earlier: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return a lazy DataFrame of file metadata (``RECEIPT``). Evaluating it writes the files to ``folder/PERIOD/NAME``.

    ``folder`` must be fully qualified. Each output gets at least one file per period, even if empty. A file holds at
    most ``part_bytes`` of uncompressed records, or a single oversized record. Outputs with the same record and sort key
    types share a shuffle. So do all single-bucket outputs, which are small enough that null columns for the other types
    are cheap. A file identical to the one of the same name in the period's ``earlier`` directory is hard-linked to it
    where possible.
    """
    schema_ids, shuffle_groups, targets = {}, {}, []
    for output_id, output in enumerate(outputs):
        bucketed_df = output.rows.selectExpr(
            "*", f"{output.format.record} AS _record"
        ).selectExpr(
            str(output_id), PERIOD, f"bigint({output.slot})", output.order, "_record"
        )
        sort_by_hash = output.order == _BY_CONTENT
        schema_id = schema_ids.setdefault(
            (sort_by_hash, *(dtype for _, dtype in bucketed_df.dtypes)), len(schema_ids)
        )
        shuffle_group = shuffle_groups.setdefault(
            None if output.slot == _ONE_SLOT else schema_id, {}
        )
        renamed_df = bucketed_df.toDF(
            *_SLOT, f"place_{schema_id}", f"record_{schema_id}"
        )
        shuffle_group[output_id] = (
            renamed_df.drop(f"place_{schema_id}") if sort_by_hash else renamed_df
        )
        targets.append((output.name, output.format, f"record_{schema_id}"))
    write_partition = partial(
        _write_buckets, folder, dict(earlier or {}), targets, part_bytes
    )
    periods = list(map(checked_period, periods))
    row_counts = [output.sizes or {} for output in outputs]
    sorted_dfs = (
        _partition_and_sort_records(
            group, periods, {output_id: row_counts[output_id] for output_id in group}
        )
        for group in shuffle_groups.values()
    )
    return reduce(
        DataFrame.union,
        (map_batches(df, write_partition, RECEIPT) for df in sorted_dfs),
    )


def record_offset_expr(file: Sql, rows_per_bucket: int) -> Sql:
    """Build an expression for the offset of the first record in ``file``, assuming buckets are filled sequentially."""
    bucket, offset = (
        f"try_cast(regexp_extract({file}, 'part-([0-9]+)_?([0-9]*)[^/]*$', {n}) AS BIGINT)"
        for n in (1, 2)
    )
    return f"({bucket} * {rows_per_bucket} + coalesce({offset}, 0))"


def _partition_and_sort_records(
    outputs: Mapping[int, DataFrame],
    periods: Sequence[str],
    row_counts: Mapping[int, Mapping[str, int]],
) -> DataFrame:
    """Union, partition and sort the records of all ``outputs``, and add their byte ``size``.

    The first bucket of each output and period gets a placeholder row with a null ``size``. Records without a sort key
    are sorted by their hash, which is computed after the shuffle because hashes do not compress.
    """
    placeholders_df = next(iter(outputs.values())).sparkSession.sql(
        f"""SELECT *, explode({string_array(periods)}) AS {PERIOD}, 0L AS slot
        FROM explode(array({", ".join(map(str, outputs))})) AS outputs(output)"""
    )
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        outputs.values(),
        placeholders_df,
    )
    record_fields = [
        field for field in combined_df.schema if field.name.startswith("record_")
    ]
    size_exprs = [
        f"nvl2({field.name}, {_byte_size_expr(field.name, field.dataType)}, NULL)"
        for field in record_fields
    ]
    sort_key_to_record = {
        field.name.replace("record_", "place_"): field.name for field in record_fields
    }
    return (
        _repartition_by_bucket(
            combined_df.filter(is_in(PERIOD, periods)), periods, row_counts
        )
        .withColumns(
            {
                sort_key: F.xxhash64(record)
                for sort_key, record in sort_key_to_record.items()
                if sort_key not in combined_df.columns
            }
        )
        .sortWithinPartitions(*_SLOT, *sort_key_to_record, *sort_key_to_record.values())
        .selectExpr(
            *_SLOT,
            *(field.name for field in record_fields),
            f"coalesce({', '.join(size_exprs)}) AS size",
        )
    )


def _repartition_by_bucket(
    rows: DataFrame, periods: Sequence[str], row_counts: Mapping[int, Mapping[str, int]]
) -> DataFrame:
    """Repartition ``rows`` by bucket, using the known ``row_counts`` per output and period.

    Large inputs get round-robin bucket assignment. Hash partitioning would skew full buckets onto some tasks and spill.
    """
    total_rows = sum(
        sizes.get(period, 0) for sizes in row_counts.values() for period in periods
    )
    if total_rows <= ROWS_PER_SLOT:
        return rows.repartition(*_SLOT)
    bucket_counts = [
        math.ceil(sizes.get(period, 0) / ROWS_PER_SLOT) or 1
        for sizes in row_counts.values()
        for period in periods
    ]
    output_ids, bucket_offsets = (
        f"array({', '.join(map(str, values))})"
        for values in (row_counts, accumulate(bucket_counts, initial=0))
    )
    period_index = f"array_position({string_array(periods)}, {PERIOD})"
    offset_index = (
        f"(array_position({output_ids}, output) - 1) * {len(periods)} + {period_index}"
    )
    num_tasks = max(
        rows.sparkSession.sparkContext.defaultParallelism,
        math.ceil(2 * total_rows / ROWS_PER_SLOT),
    )
    return rows.repartitionById(
        min(num_tasks, sum(bucket_counts)),
        F.expr(f"int(element_at({bucket_offsets}, int({offset_index})) + slot)"),
    )


def _byte_size_expr(value: Sql, kind: DataType) -> Sql:
    if isinstance(kind, StructType):
        return " + ".join(
            _byte_size_expr(f"{value}.{field.name}", field.dataType) for field in kind
        )
    return (
        f"coalesce(octet_length({value}), 0L)" if isinstance(kind, StringType) else "8L"
    )


def _write_buckets(
    folder: str,
    earlier: Mapping[str, str],
    targets: Sequence[tuple[str, FileFormat, str]],
    part_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    file_system = TaskFileSystem()
    for (output_id, period, bucket), keyed_batches in groupby(
        _split_batches_by_bucket(batches), itemgetter(0)
    ):
        (name, file_format, column), offset = targets[output_id], 0
        for records in _split_into_part_files(
            map(itemgetter(1), keyed_batches),
            column,
            part_bytes,
            file_format.max_records,
        ):
            content = file_format.encode(records)
            relative_path = f"{period}/{name}/part-{bucket:08}{f'_{offset:010}' if offset else ''}.{file_format.extension}"
            path = f"{folder}/{relative_path}"
            if not (
                period in earlier
                and file_system.share(
                    path, content, earlier[period] + relative_path.removeprefix(period)
                )
            ):
                file_system.put(path, content)
            file_metadata = {
                PERIOD: period,
                "output": name,
                "file": relative_path,
                "record_count": len(records),
            }
            content_stats = {
                "byte_count": len(content),
                "sha256": hashlib.sha256(content).hexdigest(),
            }
            yield pa.RecordBatch.from_pylist([file_metadata | content_stats])
            offset += len(records)


def _split_batches_by_bucket(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Split batches at bucket boundaries and filter out placeholder rows."""
    for batch in batches:
        boundaries = {
            end
            for name in _SLOT
            for end in pc.run_end_encode(batch[name]).run_ends.to_pylist()
        }
        for start, end in pairwise([0, *sorted(boundaries)]):
            bucket_batch = batch.slice(start, end - start)
            yield tuple(
                bucket_batch[name][0].as_py() for name in _SLOT
            ), bucket_batch.filter(bucket_batch["size"].is_valid())


def _split_into_part_files(
    batches: Iterable[pa.RecordBatch], column: str, part_bytes: int, max_records: int
) -> Iterator[pa.Array]:
    """Yield a bucket's records as one array per part file. File boundaries are independent of batch boundaries."""
    buffer, buffered_count, buffered_bytes = [], 0, 0
    for batch in batches:
        while True:
            cumulative_bytes = buffered_bytes + np.cumsum(batch["size"].to_numpy())
            split_index = min(
                max(
                    int(np.searchsorted(cumulative_bytes, part_bytes, "right")),
                    1 - buffered_count,
                ),
                max_records - buffered_count,
            )
            buffer.append(batch[column][:split_index])
            if split_index >= len(batch):
                break
            yield pa.concat_arrays(buffer)
            batch = batch.slice(split_index)
            buffer = []
            buffered_count = 0
            buffered_bytes = 0
        buffered_count = buffered_count + len(batch)
        buffered_bytes = cumulative_bytes.max(initial=buffered_bytes)
    yield pa.concat_arrays(buffer)
