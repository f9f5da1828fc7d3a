"""Reconcile source row counts against reported events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.functions.sql import record, inline_records
from tallyward.keys import SOURCE_FILE_KEY, get_scope_columns
from tallyward.operators.events import FEED_RECORD_COLUMNS

_COUNT_COLUMNS = (
    "raw_input_count",
    "processed_event_count",
    "clean_completed_count",
    "exception_quarantine_count",
)


def reconcile_sources(staged: DataFrame, events: DataFrame) -> DataFrame:
    """Compare each file's row count with the number of events whose surviving record for that feed came from it."""
    scope_cols = get_scope_columns(staged)
    source_structs = [
        record(source_file_type=f"'{feed}'", source_file_name=f"{column}_file")
        for feed, column in FEED_RECORD_COLUMNS.items()
    ]
    input_rows = staged.selectExpr(*scope_cols, *SOURCE_FILE_KEY, "false AS is_event")
    event_sources = events.selectExpr(
        *scope_cols,
        inline_records(source_structs),
        "true AS is_event",
        "completion_flag",
        "qa_issue_flag",
    )
    return (
        input_rows.unionByName(
            event_sources.filter("source_file_name IS NOT NULL"),
            allowMissingColumns=True,
        )
        .groupBy(*scope_cols, *SOURCE_FILE_KEY)
        .agg(
            F.expr("count_if(NOT is_event) AS raw_input_count"),
            F.expr("count_if(is_event) AS processed_event_count"),
            F.expr("count_if(completion_flag) AS clean_completed_count"),
            F.expr("count_if(qa_issue_flag) AS exception_quarantine_count"),
        )
        .selectExpr(
            "*",
            "raw_input_count - processed_event_count AS reconciliation_variance",
            "IF(raw_input_count = processed_event_count, 'TIED_OUT', 'VARIANCE_FLAGGED') AS audit_tie_out_status",
        )
    )


def reconcile_population(reconciliation: DataFrame) -> DataFrame:
    """Sum ``reconcile_sources`` output per feed and in total. Raw rows should equal completed plus flagged events."""
    scope_cols = get_scope_columns(reconciliation)
    feed_keys = [*scope_cols, "source_file_type"]
    variance_expr = (
        "raw_input_count - clean_completed_count - exception_quarantine_count"
    )
    return (
        reconciliation.groupingSets([feed_keys, scope_cols], *feed_keys)
        .agg(*(F.expr(f"sum({name}) AS {name}") for name in _COUNT_COLUMNS))
        .selectExpr(
            *scope_cols,
            "coalesce(source_file_type, 'Total Portfolio Population') AS feed_name",
            *_COUNT_COLUMNS,
            "raw_input_count - processed_event_count AS processed_variance",
            f"{variance_expr} AS tie_out_variance",
            f"IF({variance_expr} = 0, 'TIED OUT (100%)', 'VARIANCE DETECTED') AS audit_status",
        )
    )
