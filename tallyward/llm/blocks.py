"""Corpus-wide fingerprint aggregation without shuffling one row per fingerprint.

Documents are hash-partitioned into *blocks* of a few megabytes, and the fingerprint space is split into the same number
of buckets, called *cells*. Each block sends each cell one packed request row with its distinct fingerprints. The cell
aggregates the requests from all blocks and responds to each in the same format. A fingerprint that occurs in a third
of all documents therefore costs only one entry per block, so hot keys do not skew any cell.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyward.llm.arrays import (
    to_binary_array,
    arrow_to_bytes,
    lookup_indices,
    find_run_starts,
)
from tallyward.llm.memory import release_freed_memory
from tallyward.runtime import register_pickle_by_value, get_shuffle_partitions

BLOCK_BYTES = 4 * 2**20
MESSAGE_SCHEMA = "block int, cell int, keys binary, values binary"
NO_DOC_ID = np.iinfo(np.int64).max

_MAX_BLOCKS_PER_TASK = 32
_HALF_BITS = np.uint64(32)


@dataclass(frozen=True)
class Blocks:
    """Rows with ``doc_id`` and ``text``, hash-partitioned on both columns into ``count`` blocks.

    All passes of a query reuse the same shuffle, so the texts are shuffled only once.
    Hashing both columns avoids skew from duplicate texts and from repeated ids, such as null or a placeholder.
    """

    rows: DataFrame
    count: int
    partitions: int

    @classmethod
    def deal(cls, docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> "Blocks":
        """Compute the total text size in one scan and choose a block count that gives about ``block_bytes`` each."""
        register_pickle_by_value()
        total_bytes = docs.agg(
            F.expr("coalesce(sum(octet_length(text)), 0) + 16 * count(*)")
        ).first()[0]
        min_blocks = max(1, math.ceil(total_bytes / block_bytes))
        partitions = max(
            get_shuffle_partitions(docs.sparkSession),
            math.ceil(min_blocks / _MAX_BLOCKS_PER_TASK),
        )
        return cls(docs, math.ceil(min_blocks / partitions) * partitions, partitions)

    def each(
        self, func: Callable[[pa.Table], pa.Table], schema: StructType | str
    ) -> DataFrame:
        """Apply ``func`` to the rows of each block. The ``block`` column holds the block id."""
        return self._documents().applyInArrow(
            lambda docs: _finalize_result(func(docs)), schema
        )

    def each_with(
        self,
        messages_df: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: StructType | str,
    ) -> DataFrame:
        """Like ``each``, but also pass ``func`` the rows of ``messages_df`` with the same block id."""
        cogrouped = self._documents().cogroup(self._grouped(messages_df, "block"))
        return cogrouped.applyInArrow(
            lambda docs, messages: _finalize_result(func(docs, messages)), schema
        )

    def answers(self, aggregator: "Tally", requests_df: DataFrame) -> DataFrame:
        """Aggregate the requests built by ``aggregator.ask`` per cell and return the responses."""
        schema = (
            f"{MESSAGE_SCHEMA}, origins binary"
            if aggregator.with_origins
            else MESSAGE_SCHEMA
        )
        return self._grouped(requests_df, "cell").applyInArrow(
            lambda requests: _finalize_result(aggregator.answer(requests)), schema
        )

    def _documents(self) -> GroupedData:
        block = F.expr(f"int(pmod(xxhash64(doc_id, text), {self.count})) AS block")
        # Fresh column ids stop Spark from treating two passes over the same rows as an ambiguous self-join.
        return self._grouped(
            self.rows.toDF(*self.rows.columns).select("*", block), "block"
        )

    def _grouped(self, df: DataFrame, partition_col: str) -> GroupedData:
        return df.repartitionById(self.partitions, F.col(partition_col)).groupBy(
            partition_col
        )


@dataclass(frozen=True)
class Tally:
    """An aggregation keyed by fingerprint: how its values are serialized, combined and looked up.

    Fingerprints whose aggregate equals the default, ``usual``, are omitted from responses. With 32-bit keys,
    fingerprints in the same cell collide if their lower 32 bits match; cell size is bounded, so collisions stay rare at
    any scale. If ``with_origins`` is set, responses also identify a block that sent the minimum value.
    """

    cells: int
    key_type: type
    combine: np.ufunc
    neutral: int
    usual: int
    with_origins: bool = False

    @classmethod
    def holders(cls, blocks: Blocks) -> "Tally":
        """Build a document frequency aggregation. It never undercounts, and overcounts about once in 5,000."""
        return cls(blocks.count, np.uint32, np.add, neutral=0, usual=1)

    @classmethod
    def first_holder(cls, blocks: Blocks) -> "Tally":
        """Build an aggregation for the minimum document id per fingerprint and the block of such a document."""
        return cls(
            blocks.count,
            np.uint64,
            np.minimum,
            neutral=NO_DOC_ID,
            usual=NO_DOC_ID,
            with_origins=True,
        )

    def ask(
        self, docs: pa.Table, fingerprints: np.ndarray, values: np.ndarray | None = None
    ) -> pa.Table:
        """Build the requests for the block ``docs``. Without ``values``, each ``fingerprints`` entry counts as one."""
        if values is None:
            keys, aggregates = np.unique(self._keys(fingerprints), return_counts=True)
        else:
            keys, codes = np.unique(self._keys(fingerprints), return_inverse=True)
            aggregates = self._combined(codes, values, len(keys))
        cells = keys >> _HALF_BITS if self.key_type is np.uint32 else self._cells(keys)
        starts = find_run_starts(cells, np.array([0]))
        block_ids = pa.repeat(docs["block"][0], len(starts))
        cell_ids = pa.array(cells[starts], pa.int32())
        return self._parcels(
            block_ids, cell_ids, keys, np.append(starts, len(keys)), values=aggregates
        )

    def answer(self, requests: pa.Table) -> pa.Table:
        """Respond to the requests of one cell with the values aggregated across all of them."""
        keys, values, offsets = self._opened(requests)
        encoded = pa.array(keys).dictionary_encode()
        codes = encoded.indices.to_numpy()
        num_keys = len(encoded.dictionary)
        aggregates = self._combined(codes, values, num_keys)[codes]
        non_default = np.flatnonzero(aggregates != self.usual)
        value_columns = {"values": aggregates[non_default]}
        if self.with_origins:
            block_ids = np.repeat(requests["block"].to_numpy(), np.diff(offsets))
            is_min = values == aggregates
            value_columns["origins"] = self._combined(
                codes[is_min], np.int64(block_ids[is_min]), num_keys
            )[codes[non_default]]
        offsets = np.searchsorted(non_default, offsets)
        responses = self._parcels(
            requests["block"],
            requests["cell"],
            keys[non_default],
            offsets,
            **value_columns,
        )
        return responses.filter(np.diff(offsets) > 0)

    def read(
        self, responses: pa.Table, fingerprints: np.ndarray, column: str = "values"
    ) -> np.ndarray:
        """Look up the corpus-wide ``values`` or ``origins`` of the fingerprints in a block's responses."""
        keys, values, offsets = self._opened(responses, column)
        if self.key_type is np.uint32:
            keys = (
                np.repeat(
                    responses["cell"].to_numpy().astype(np.uint64) << _HALF_BITS,
                    np.diff(offsets),
                )
                | keys
            )
        return np.append(values, self.usual)[
            lookup_indices(self._keys(fingerprints), keys)
        ]

    def _cells(self, fingerprints: np.ndarray) -> np.ndarray:
        return (fingerprints >> _HALF_BITS) * np.uint64(self.cells) >> _HALF_BITS

    def _keys(self, fingerprints: np.ndarray) -> np.ndarray:
        if self.key_type is np.uint32:
            return self._cells(fingerprints) << _HALF_BITS | fingerprints.astype(
                np.uint32
            )
        return fingerprints

    def _combined(
        self, codes: np.ndarray, values: np.ndarray, num_keys: int
    ) -> np.ndarray:
        aggregates = np.full(num_keys, self.neutral, np.int64)
        self.combine.at(aggregates, codes, values)
        return aggregates

    def _parcels(
        self,
        block_ids: pa.Array,
        cell_ids: pa.Array,
        keys: np.ndarray,
        offsets: np.ndarray,
        **numbers: np.ndarray,
    ) -> pa.Table:
        arrays = {"keys": keys.astype(self.key_type)} | {
            name: _downcast_integers(array) for name, array in numbers.items()
        }
        binary_columns = {
            name: to_binary_array(array, offsets) for name, array in arrays.items()
        }
        return pa.table({"block": block_ids, "cell": cell_ids, **binary_columns})

    def _opened(
        self, messages: pa.Table, column: str = "values"
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        data, byte_offsets = arrow_to_bytes(messages["keys"])
        keys = data.view(self.key_type)
        lengths = np.diff(byte_offsets) // keys.itemsize
        widths = pc.binary_length(messages[column]).to_numpy() // lengths
        values = np.empty(len(keys), np.int64)
        for width in np.unique(widths):
            data, _ = arrow_to_bytes(messages[column].filter(widths == width))
            values[np.repeat(widths == width, lengths)] = data.view(f"i{width}")
        return keys, values, byte_offsets // keys.itemsize


def _finalize_result(result: pa.Table) -> pa.Table:
    release_freed_memory()
    return result


def _downcast_integers(values: np.ndarray) -> np.ndarray:
    """Cast ``values`` to the narrowest signed integer type that can represent them all."""
    return values.astype(
        np.min_scalar_type(
            min(int(values.min(initial=-1)), ~int(values.max(initial=0)))
        )
    )
