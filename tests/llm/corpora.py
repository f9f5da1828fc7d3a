"""Helpers for building small test corpora. All texts, addresses and vectors are synthetic."""

import random
import string
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyward.runtime import create_local_df

# Names that the operators use for temporary columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = [
    "row",
    "block",
    "key",
    "draw",
    "cell",
    "vector",
    "rank",
    "_work0",
    "_piece",
    "other0",
    "a.b",
]


def table(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    column_names = StructType.fromDDL(schema).names
    return create_local_df(
        spark, (dict(zip(column_names, row)) for row in rows), schema
    ).repartition(3)


def add_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.withColumns(
        {name: F.lit("mine") for name in [*CONFLICTING_COLUMN_NAMES, *extra_columns]}
    )


def assert_conflicting_columns_preserved(rows: list) -> None:
    assert {row[name] for row in rows for name in CONFLICTING_COLUMN_NAMES} == {"mine"}
    assert len({name.lower() for name in rows[0].__fields__}) == len(rows[0])


def words(seed: int, count: int, alphabet: str = string.ascii_lowercase) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 11))) for _ in range(count)]


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def read_sample_rows(folder: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def get_executed_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
