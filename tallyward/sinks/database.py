"""Publish tables to an SQL database over JDBC."""

import os
import uuid
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, closing, contextmanager
from dataclasses import dataclass, field
from functools import partial
from typing import Any, NamedTuple, Self

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType

from tallyward.keys import PERIOD
from tallyward.runtime import run_concurrently, is_local, scratch_folder, written

SETTINGS_PREFIX = "spark.tallyward.jdbc"
URL_SETTING = f"{SETTINGS_PREFIX}.url"

# Short codes generated by this library. They are used in filters, and some databases cannot compare unbounded text.
# They are never null, which matters because Spark cannot write a null to a Derby VARCHAR column.
_CODE_COLUMN_TYPES = dict.fromkeys(
    (PERIOD, "cut_type", "kpi_code", "issue_type", "severity"), "VARCHAR(255)"
)
_MAX_TRANSFER_ATTEMPTS = 3
# The SQLSTATE that Derby raises when a database is dropped successfully.
_CONNECTION_FAILURE_SQLSTATE = "08006"


class TableUpsert(NamedTuple):
    """The ``rows`` to upsert into one table, replacing existing rows with matching ``key`` values.

    If ``keys_from`` is set, the key values come from that table's upsert, so rows can be deleted without replacement.
    """

    rows: DataFrame
    key: str
    keys_from: str | None = None


@dataclass(frozen=True)
class JdbcDatabase:
    """A database accessible to all executors. Free-text columns use ``text_type``, or unbounded text by default."""

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    text_type: str | None = None
    max_connections: int = 8

    @classmethod
    def from_session(cls, spark: SparkSession) -> Self:
        """Create an instance from ``spark.tallyward.jdbc.url`` and the optional ``.user`` and ``.password`` keys."""
        credentials = {
            name: spark.conf.get(f"{SETTINGS_PREFIX}.{name}", None)
            for name in ("user", "password")
        }
        return cls(
            spark.conf.get(URL_SETTING),
            {name: value for name, value in credentials.items() if value},
        )

    @classmethod
    def in_memory(cls, spark: SparkSession) -> Self:
        """Create an embedded in-memory Derby database for testing. Requires local mode but no server."""
        if not is_local(spark):
            raise RuntimeError(
                f"Executors cannot share an in-memory database. Set {URL_SETTING}."
            )
        spark._jvm.System.setProperty("derby.stream.error.file", os.devnull)
        url = f"jdbc:derby:memory:{uuid.uuid4().hex}"
        spark._jvm.java.sql.DriverManager.getConnection(f"{url};create=true").close()
        return cls(url)

    def read(
        self, spark: SparkSession, table: str, partition_column: str | None = "run_id"
    ) -> DataFrame:
        """Read a table or view, using parallel connections if an integer ``partition_column`` is given."""
        if partition_column is None:
            return spark.read.jdbc(self.url, table, properties=dict(self.properties))
        with self._connect(spark) as connection:
            bounds = _execute_sql(
                connection,
                f'SELECT MIN("{partition_column}"), MAX("{partition_column}") FROM {table}',
            )
            bounds.next()
            lower_bound = bounds.getLong(1)
            upper_bound = bounds.getLong(2)
        return spark.read.option("fetchsize", 10_000).jdbc(
            self.url,
            table,
            partition_column,
            lower_bound,
            upper_bound,
            self.max_connections,
            properties=dict(self.properties),
        )

    def publish(self, spark: SparkSession, upserts: Mapping[str, TableUpsert]) -> None:
        """Upsert rows into the given tables, creating any that do not exist. Rows are not deduplicated.

        Executors load one staging table per upsert, in parallel. A single transaction then applies them all to
        the target tables, so the update is atomic across tables and idempotent.
        """
        with scratch_folder(spark, "transfer") as temp_dir, ExitStack() as stack:
            write_actions = [
                partial(written, upsert.rows, f"{temp_dir}/{table}")
                for table, upsert in upserts.items()
            ]
            staging_tables = {}
            for table, df in zip(
                upserts, run_concurrently(spark, *write_actions), strict=True
            ):
                self._append(df.limit(0), table)
                staging_tables[table] = stack.enter_context(
                    self._transferred(df, table)
                )
            with self._connect(spark) as connection:
                for table, (df, key, keys_from) in upserts.items():
                    columns = ", ".join(f'"{name}"' for name in df.columns)
                    keys_query = f'SELECT DISTINCT "{key}" FROM {staging_tables[keys_from or table]}'
                    _execute_sql(
                        connection,
                        f'DELETE FROM {table} WHERE "{key}" IN ({keys_query})',
                    )
                    _execute_sql(
                        connection,
                        f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {staging_tables[table]}",
                    )

    def publish_runs(self, df: DataFrame, table: str) -> None:
        """Deduplicate ``df`` and upsert it into ``table``, replacing all existing rows with the same ``run_id``."""
        self.publish(df.sparkSession, {table: TableUpsert(df.distinct(), "run_id")})

    def create_views(self, spark: SparkSession, views: Mapping[str, str]) -> None:
        """Create any of the given views that do not exist. Their queries must double-quote column names."""
        with self._connect(spark) as connection:
            result_set = connection.getMetaData().getTables(
                connection.getCatalog(), connection.getSchema(), "%", None
            )
            existing_views = set()
            while result_set.next():
                if result_set.getString("TABLE_TYPE") == "VIEW":
                    existing_views.add(result_set.getString("TABLE_NAME").lower())
            for name, query in views.items():
                if name not in existing_views:
                    _execute_sql(connection, f"CREATE VIEW {name} AS {query}")

    @contextmanager
    def _transferred(self, df: DataFrame, table: str) -> Iterator[str]:
        """Load ``df`` into a new staging table, yield its name, and drop it on exit.

        A task retried after committing inserts duplicate rows. A row count check detects this and retries the load.
        """
        for _ in range(_MAX_TRANSFER_ATTEMPTS):
            staging_table = f"{table}_{uuid.uuid4().hex[:12]}"
            self._append(df.limit(0), staging_table)
            try:
                self._append(df, staging_table)
                with self._connect(df.sparkSession) as connection:
                    count_result = _execute_sql(
                        connection, f"SELECT COUNT(*) FROM {staging_table}"
                    )
                    counts_match = (
                        count_result.next() and count_result.getLong(1) == df.count()
                    )
                if counts_match:
                    yield staging_table
                    return
            finally:
                with self._connect(df.sparkSession) as connection:
                    _execute_sql(connection, f"DROP TABLE {staging_table}")
        raise RuntimeError(
            f"Every transfer to {table} held repeated rows. Is speculative execution on?"
        )

    def _append(self, df: DataFrame, table: str) -> None:
        string_columns = [
            column.name for column in df.schema if column.dataType == StringType()
        ]
        column_types = [
            f"{name} {sql_type}"
            for name in string_columns
            if (sql_type := _CODE_COLUMN_TYPES.get(name, self.text_type))
        ]
        writer = df.write.options(numPartitions=self.max_connections, batchsize=10_000)
        if column_types:
            writer = writer.option("createTableColumnTypes", ", ".join(column_types))
        writer.jdbc(self.url, table, "append", dict(self.properties))

    @contextmanager
    def _connect(self, spark: SparkSession) -> Iterator[Any]:
        """Open a connection with a single transaction that commits on success and rolls back on error."""
        properties = spark._jvm.java.util.Properties()
        properties.putAll(dict(self.properties))
        with closing(
            spark._jvm.java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection
            except BaseException:
                connection.rollback()
                raise
            connection.commit()


@contextmanager
def given_or_trial(
    spark: SparkSession, database: JdbcDatabase | None
) -> Iterator[JdbcDatabase]:
    """Yield ``database``, falling back to the session's configured database, then an in-memory one dropped on exit."""
    if database or spark.conf.get(URL_SETTING, None):
        yield database or JdbcDatabase.from_session(spark)
        return
    temp_database = JdbcDatabase.in_memory(spark)
    try:
        yield temp_database
    finally:
        try:
            spark._jvm.java.sql.DriverManager.getConnection(
                f"{temp_database.url};drop=true"
            )
        except Py4JJavaError as error:
            if error.java_exception.getSQLState() != _CONNECTION_FAILURE_SQLSTATE:
                raise


def _execute_sql(connection: Any, sql: str) -> Any:
    """Execute ``sql`` with double quotes replaced by the database's identifier quote, and return any result set."""
    statement = connection.createStatement()
    statement.execute(
        sql.replace('"', connection.getMetaData().getIdentifierQuoteString())
    )
    return statement.getResultSet()
