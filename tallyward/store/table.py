"""Parquet-backed tables with a fixed schema."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyward.functions.sql import Sql, is_in, switch
from tallyward.keys import PERIOD, checked_period
from tallyward.runtime import create_local_df, get_hadoop_fs_and_path, path_exists

_COMPACTION_MARKER_PREFIX = "_compacted-"
# Estimated cost of opening a file, expressed as the equivalent number of bytes read.
_FILE_OPEN_COST_BYTES = 2**18
# A task reads a whole row group regardless of split size, and a writer buffers one row group per open file.
_ROW_GROUP_BYTES = 16 * 2**20


@dataclass(frozen=True)
class Table:
    """A Parquet table that casts rows to ``ddl`` on write. A table that was never written reads as empty.

    Partitioned writes rebalance first, so that not every task writes to every partition.
    Disable ``rebalance`` for data that is already clustered by partition or is too large to shuffle.
    Partition columns exist only in directory names; ``stamps`` copies them into the data files under other names.
    """

    spark: SparkSession
    path: str
    ddl: str
    partition_by: Sequence[str] = ()
    rebalance: bool = True
    stamps: Sequence[tuple[str, str]] = ()

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    def exists(self) -> bool:
        return path_exists(self.spark, self.path)

    def read(self, **partitions: Iterable[str | int]) -> DataFrame:
        """Read the table. If partition values are given, other partitions are pruned before file listing.

        Spark treats all reads of a path in one plan as identical, so do not combine reads from before and after a write.
        """
        path_glob = self._folders(partitions)
        if not path_exists(self.spark, path_glob):
            return create_local_df(self.spark, [], self.schema)
        df = (
            self.spark.read.schema(self.ddl)
            .option("basePath", self.path)
            .parquet(path_glob)
        )
        return df.to(self.schema) if self.partition_by else df

    def padded(self, df: DataFrame) -> DataFrame:
        """Add any schema columns missing from ``df`` as nulls. Writing with missing columns is otherwise an error."""
        existing_cols = df.columns
        return df.selectExpr(
            "*",
            *(
                f"NULL AS {name}"
                for name in self.schema.names
                if name not in existing_cols
            ),
        )

    def append(self, df: DataFrame) -> None:
        self._writer(df).mode("append").parquet(self.path)

    def add_to_partition(self, df: DataFrame, *values: str | int) -> None:
        """Append to the partition identified by ``values``. Unlike ``append``, this is safe with concurrent writers."""
        partition_dir = "/".join(
            f"{name}={value}"
            for name, value in zip(self.partition_by, values, strict=True)
        )
        self._typed(df).drop(*self.partition_by).write.mode("append").parquet(
            f"{self.path}/{partition_dir}"
        )

    def append_unseen(self, df: DataFrame, key: str) -> None:
        """Append rows whose ``key`` is not already stored. Idempotent; existing rows are never updated."""
        self.append(
            df.join(self.read().select(key), key, "left_anti") if self.exists() else df
        )

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df``, so that retries do not create duplicates."""
        if not self.partition_by:
            raise ValueError(f"{self.path} has no partitions to replace.")
        self._writer(df).mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).parquet(self.path)

    def replace_periods(self, df: DataFrame, periods: Sequence[str]) -> None:
        """Overwrite exactly these ``periods`` of a month-partitioned table, clearing any with no rows in ``df``."""
        (period_col,), observation = self.partition_by, Observation()
        writer = self._writer(
            df.filter(is_in(period_col, map(checked_period, periods))), observation
        )
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            self.path
        )
        empty_df = create_local_df(self.spark, [], self.schema).drop(period_col)
        for period in (
            set(periods) - set(observation.get["partitions"]) if periods else ()
        ):
            empty_df.write.mode("overwrite").parquet(
                f"{self.path}/{period_col}={period}"
            )

    def _folders(self, partitions: Mapping[str, Iterable[str | int]]) -> str:
        globs = {
            name: "{" + ",".join(map(str, values)) + "}"
            for name, values in partitions.items()
        }
        depth = max(
            (self.partition_by.index(name) + 1 for name in partitions), default=0
        )
        return "/".join(
            [
                self.path,
                *(
                    f"{name}={globs.get(name, '*')}"
                    for name in self.partition_by[:depth]
                ),
            ]
        )

    def _typed(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(
            *(
                f"CAST({field.name} AS {field.dataType.simpleString()}) AS {field.name}"
                for field in self.schema
            )
        )

    def _writer(
        self, df: DataFrame, observation: Observation | None = None
    ) -> DataFrameWriter:
        typed_df = self._typed(df).withColumns(
            {target_col: F.col(source_col) for source_col, target_col in self.stamps}
        )
        if not self.partition_by:
            return typed_df.write
        output_df = (
            typed_df.hint("rebalance", *self.partition_by)
            if self.rebalance
            else typed_df
        )
        if observation is not None:
            output_df = output_df.observe(
                observation, F.collect_set(self.partition_by[0]).alias("partitions")
            )
        writer = output_df.write.option("compression", "zstd").option(
            "parquet.block.size", _ROW_GROUP_BYTES
        )
        return writer.partitionBy(*self.partition_by)


@dataclass(frozen=True, kw_only=True)
class KeyedTable(Table):
    """A merge-on-read table that upserts by appending a higher ``version`` for the same ``key``.

    Upserts write only the incoming rows, do not affect concurrent readers, and are idempotent.
    """

    key: Sequence[str]
    version: str

    def upsert(self, df: DataFrame) -> None:
        self.append(df)

    def current(
        self, without: Sequence[str] = (), **partitions: Iterable[str | int]
    ) -> DataFrame:
        """Return the latest version of each key. Columns in ``without`` are excluded to avoid shuffling them."""
        columns = [name for name in self.schema.names if name not in without]
        value_cols = ", ".join(name for name in columns if name not in self.key)
        return (
            self.read(**partitions)
            .groupBy(*self.key)
            .agg(F.expr(f"max_by(struct({value_cols}), {self.version}) AS newest"))
            .selectExpr(
                *(name if name in self.key else f"newest.{name}" for name in columns)
            )
        )


@dataclass(frozen=True, kw_only=True)
class CompactedTable(KeyedTable):
    """A keyed table that compacts superseded versions. Its leading partition columns are period and ``generation``.

    Once a period's read cost exceeds both ``least_cost`` bytes and twice its cost after the last compaction, its
    latest versions are rewritten into the next generation. This keeps compaction work proportional to the data written.
    A generation becomes visible only once marked complete, and older ones are retained for in-flight readers.
    """

    least_cost: int = 64 * 2**20

    def read(self, **partitions: Iterable[str | int]) -> DataFrame:
        compactions = self._compactions()
        active_generations = {
            0,
            *(generation for generation, _ in compactions.values()),
        }
        return (
            super()
            .read(generation=active_generations, **partitions)
            .filter(f"generation = {_current_generation_expr(compactions)}")
        )

    def upsert(self, df: DataFrame) -> None:
        compactions = self._compactions()
        observation = Observation()
        output_df = df.withColumn(
            "generation", F.expr(_current_generation_expr(compactions))
        )
        self._writer(output_df, observation).mode("append").parquet(self.path)
        to_compact = {}
        for period in observation.get["partitions"]:
            generation, baseline_cost = compactions.get(period, (0, 0))
            if self._cost(period, generation) > max(2 * baseline_cost, self.least_cost):
                to_compact[period] = generation + 1
        if to_compact:
            self.append(
                self.current(reporting_period=to_compact).withColumn(
                    "generation", F.expr("generation + 1")
                )
            )
        for period, generation in to_compact.items():
            self._mark_complete(period, generation)

    def _compactions(self) -> dict[str, tuple[int, int]]:
        """Map each compacted period to its latest complete generation and that generation's initial read cost."""
        fs, pattern = get_hadoop_fs_and_path(
            self.spark, f"{self._folder('*', '*')}/{_COMPACTION_MARKER_PREFIX}*"
        )
        markers = []
        for status in fs.globStatus(pattern) or ():
            period, generation, marker = (
                name.rpartition("=")[2]
                for name in status.getPath().toString().split("/")[-3:]
            )
            markers.append(
                (
                    period,
                    (
                        int(generation),
                        int(marker.removeprefix(_COMPACTION_MARKER_PREFIX)),
                    ),
                )
            )
        return dict(sorted(markers))

    def _mark_complete(self, period: str, generation: int) -> None:
        """Create the completion marker as an empty directory, so that it does not add to the read cost."""
        marker_path = f"{self._folder(period, generation)}/{_COMPACTION_MARKER_PREFIX}{self._cost(period, generation)}"
        fs, hadoop_path = get_hadoop_fs_and_path(self.spark, marker_path)
        fs.mkdirs(hadoop_path)

    def _cost(self, period: str, generation: int) -> int:
        fs, hadoop_path = get_hadoop_fs_and_path(
            self.spark, self._folder(period, generation)
        )
        summary = fs.getContentSummary(hadoop_path)
        return summary.getLength() + summary.getFileCount() * _FILE_OPEN_COST_BYTES

    def _folder(self, period: str, generation: int | str) -> str:
        return f"{self.path}/{PERIOD}={period}/generation={generation}"


def _current_generation_expr(compactions: Mapping[str, tuple[int, int]]) -> Sql:
    """Build a SQL expression for the active generation of a row's period."""
    return f"coalesce({switch(PERIOD, {period: str(generation) for period, (generation, _) in compactions.items()})}, 0)"
