"""Validate staged rows as they arrive, including duplicate detection across micro-batches."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.config import DEFAULTS, Settings
from tallyward.keys import PERIOD
from tallyward.operators import validation
from tallyward.operators.joins import equi_join
from tallyward.operators.validation import DUPLICATE_KEY
from tallyward.rules import ReferenceData
from tallyward.runtime import cached, materialize
from tallyward.store import schemas
from tallyward.store.table import Table
from tallyward.streaming.job import StreamJob, with_batch_id

_GROUP_KEY_COLUMNS = (*DUPLICATE_KEY, PERIOD)
_UNCHECKED_FIELDS = (
    "effective_date",
    "audit_date",
    "audit_result",
    "audit_issue_type",
    "phone_number",
    "address_line",
)


class RowValidation(StreamJob):
    """Validates a stream of staged rows. Cross-feed and backlog rules need a full month and run in the refresh.

    To detect duplicates, Spark's state store holds two values per group: the row count and the first
    row. That is enough to flag the first row retroactively once a second arrives, regardless of
    group size, and each micro-batch looks up state only for its own keys.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        reference: ReferenceData,
        settings: Settings = DEFAULTS,
    ) -> None:
        super().__init__(spark, root, settings)
        self.reference = reference
        self.issues = Table(
            spark,
            f"{root}/issues",
            f"{schemas.ROW_ISSUE}, batch_id bigint",
            [PERIOD, "batch_id"],
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Union the incoming rows with the updated aggregate state of their groups."""
        rows_df = stream.drop(*_UNCHECKED_FIELDS)
        group_state_df = (
            rows_df.withColumn("batch_time", F.current_timestamp())
            .groupBy(*_GROUP_KEY_COLUMNS)
            .agg(
                F.expr("count(*) AS group_size"),
                F.expr(
                    "min(struct(batch_time, source_file_name, source_row_num)) AS first_member"
                ),
            )
        )
        return rows_df.unionByName(group_state_df, allowMissingColumns=True)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as cached_df:
            rows_df = cached_df.filter("group_size IS NULL").drop(
                "group_size", "first_member"
            )
            duplicate_groups_df = cached_df.filter("group_size > 1").select(
                *_GROUP_KEY_COLUMNS, "group_size", "first_member"
            )
            self.issues.replace_partitions(
                with_batch_id(self._issues(rows_df, duplicate_groups_df), batch_id)
            )

    def _issues(self, rows_df: DataFrame, duplicate_groups_df: DataFrame) -> DataFrame:
        issue_dfs = [
            validation.find_single_row_issues(
                rows_df, self.reference.markets, self.reference.teams, self.settings
            ),
            validation.find_provider_conflict_issues(rows_df, self.reference.providers),
            _find_new_duplicates(rows_df, duplicate_groups_df).drop("group_size"),
        ]
        return reduce(DataFrame.unionByName, issue_dfs)


def _find_new_duplicates(
    rows_df: DataFrame, duplicate_groups_df: DataFrame
) -> DataFrame:
    batch_counts_df = rows_df.groupBy(*_GROUP_KEY_COLUMNS).agg(
        F.expr("count(*) AS arrived")
    )
    sizes_df = materialize(
        equi_join(
            duplicate_groups_df,
            batch_counts_df,
            _GROUP_KEY_COLUMNS,
            "inner",
            match_nulls=True,
        )
    )
    previously_unique_df = (
        sizes_df.filter("group_size - arrived = 1")
        .select(*_GROUP_KEY_COLUMNS, "first_member.*")
        .drop("batch_time")
    )
    candidates_df = rows_df.select(*previously_unique_df.columns).union(
        previously_unique_df
    )
    return validation.flag_duplicates(
        candidates_df, sizes_df.select(*_GROUP_KEY_COLUMNS, "group_size")
    )
