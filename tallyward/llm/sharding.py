"""Assign rows to shards using Maglev consistent hashing.

See Eisenbud et al., "Maglev: A Fast and Reliable Software Network Load Balancer" (2016). Slot counts differ by at most
one between shards, and adding or removing a shard moves few rows between the remaining shards.
"""

import hashlib
import math
from collections.abc import Iterable, Iterator
from itertools import count, cycle, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.llm.columns import pack_rows, unpack_rows

TABLE_SIZE = 65_537
# Caps the size of the broadcast lookup table, regardless of the input row count.
MAX_TABLE_SIZE = 2**21


def build_lookup_table(shards: Iterable[str], size: int = TABLE_SIZE) -> list[str]:
    """Return the shard for each slot. Shards claim their most preferred free slot round-robin, in name order.

    ``size`` must be prime and should be at least about 100 times the shard count. Keep it fixed when shards change.
    """
    shard_names = sorted(set(shards))
    if not 1 <= len(shard_names) <= size <= MAX_TABLE_SIZE:
        raise ValueError(
            f"A table needs a shard, a slot for every shard and at most {MAX_TABLE_SIZE} slots."
        )
    if size < 2 or any(
        size % divisor == 0 for divisor in range(2, math.isqrt(size) + 1)
    ):
        raise ValueError(f"The table size must be prime, and {size} is not.")
    slot_owners: list[str | None] = [None] * size
    for name, preferences in islice(
        cycle([(name, _iter_slot_preferences(name, size)) for name in shard_names]),
        size,
    ):
        slot_owners[next(slot for slot in preferences if slot_owners[slot] is None)] = (
            name
        )
    return slot_owners


def assign_shards(
    df: DataFrame, shards: Iterable[str], key: str = "doc_id", size: int = TABLE_SIZE
) -> DataFrame:
    """Add a ``slot`` column (a hash of ``key``) and the ``shard`` that owns the slot, without a shuffle.

    Rows with equal keys, including null keys and duplicate rows, go to the same shard. Other columns pass through
    unread, except that existing ``slot`` and ``shard`` columns are overwritten. Empty input gives empty output.
    """
    lookup = pa.table(
        {
            "slot": pa.array(range(size), pa.int64()),
            "shard": build_lookup_table(shards, size),
        }
    )
    with_slot = pack_rows(df, slot=F.pmod(F.xxhash64(key), F.lit(size)))
    return unpack_rows(
        with_slot.join(F.broadcast(df.sparkSession.createDataFrame(lookup)), "slot"),
        "slot",
        "shard",
    )


def write_shards(
    df: DataFrame,
    path: str,
    shards: Iterable[str],
    key: str = "doc_id",
    size: int = TABLE_SIZE,
) -> DataFrame:
    """Write ``df`` as Parquet partitioned by ``shard`` and read it back. ``path`` must not already exist.

    Large shards are written by multiple tasks. Spark's commit protocol prevents task retries from duplicating rows.
    """
    sharded = assign_shards(df, shards, key, size)
    sharded.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
    return df.sparkSession.read.schema(sharded.schema).parquet(path)


def _iter_slot_preferences(name: str, size: int) -> Iterator[int]:
    """Iterate over slots in an order derived from ``name``. Any step covers every slot because ``size`` is prime."""
    digest = hashlib.sha256(name.encode()).digest()
    offset = int.from_bytes(digest[:16]) % size
    step = int.from_bytes(digest[16:]) % (size - 1) + 1
    return (slot % size for slot in count(offset, step))
