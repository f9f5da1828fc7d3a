"""Publish the monthly audit report as XLSX workbooks for reviewers, and compute control totals from their cells."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.catalog import kpi_position
from tallyward.functions.sql import record, inline_records
from tallyward.keys import CUT_TYPE_ORDER, PERIOD, SERIES_KEY
from tallyward.operators.series import VARIANCE_COLUMNS
from tallyward.plans.publish import (
    EXCEPTION_COLUMNS,
    KPI_NAME,
    NOTES,
    SUMMARY_COLUMNS,
    TARGET,
    TIE_OUT_METRICS,
    PeriodFacts,
    build_commentary_lines,
    publish,
)
from tallyward.sinks.published import PublishedSnapshot, PublishedFolder
from tallyward.sinks.workbook import MAX_SHEET_ROWS, SheetTable, build_workbook_output
from tallyward.sources.workbook import read_sheet_rows

WORKBOOKS = "audit_workbook"

_CUT_NAME_EXPRS = (
    "IF(cut_type = 'market', cut_name, NULL) AS market_name",
    "IF(cut_type = 'team', cut_name, NULL) AS team_code",
)
_SERIES_ORDER = (CUT_TYPE_ORDER, "cut_name", f"lpad({kpi_position()}, 4)")
_FILE_COLUMNS = ("source_file_name", "source_file_type", "row_count")


def publish_workbooks(
    facts: PeriodFacts, folder: PublishedFolder, max_sheet_rows: int = MAX_SHEET_ROWS
) -> DataFrame:
    """Overwrite the periods of ``facts`` in ``folder`` with their workbooks, and list the files with their ``path``."""
    return publish(
        facts,
        folder,
        [build_workbook_output(WORKBOOKS, build_report_blocks(facts), max_sheet_rows)],
    ).files()


def build_report_blocks(facts: PeriodFacts) -> list[SheetTable]:
    """Build the tables for the six sections, with commentary below the summary and run metrics above source files."""
    comparison_columns = ("actual_value", TARGET, *VARIANCE_COLUMNS)
    detail_columns = (
        PERIOD,
        *SERIES_KEY,
        KPI_NAME,
        *comparison_columns,
        "numerator_value",
        "denominator_value",
        NOTES,
    )
    forecast_columns = (
        KPI_NAME,
        *_CUT_NAME_EXPRS,
        "forecast_value",
        "lower_bound",
        "upper_bound",
        "model_name",
    )
    issue_order = (
        "severity",
        "issue_type",
        "source_file_name",
        "lpad(source_row_num, 19)",
    )
    return [
        SheetTable(
            "summary",
            facts.snapshots.filter("cut_type = 'overall'"),
            SUMMARY_COLUMNS,
            _SERIES_ORDER,
        ),
        SheetTable(
            "summary",
            build_commentary_lines(facts),
            ["line AS commentary"],
            ["lpad(line_num, 10)"],
        ),
        SheetTable("kpi_detail", facts.snapshots, detail_columns, _SERIES_ORDER),
        SheetTable(
            "variance",
            facts.snapshots,
            (*_CUT_NAME_EXPRS, KPI_NAME, *comparison_columns),
            _SERIES_ORDER,
        ),
        SheetTable("forecast", facts.forecasts, forecast_columns, _SERIES_ORDER),
        SheetTable(
            "audit_tie_out",
            _build_run_metrics(facts.runs),
            ("metric", "value"),
            ["position"],
        ),
        SheetTable(
            "audit_tie_out",
            facts.source_files,
            _FILE_COLUMNS,
            _FILE_COLUMNS,
            facts.sizes("source_file_count"),
        ),
        SheetTable(
            "validation_exceptions",
            facts.issues,
            EXCEPTION_COLUMNS,
            issue_order,
            facts.sizes("validation_issue_count"),
        ),
    ]


def compute_section_totals(snapshot: PublishedSnapshot) -> DataFrame:
    """Return the header, row count, sum of absolute values and text length for each period and workbook section."""
    rows = read_sheet_rows(snapshot.contents(WORKBOOKS)).filter(
        "block = int(sheet = 'audit_tie_out')"
    )
    abs_sum_expr = (
        "aggregate(numbers, 0D, (total, number) -> total + coalesce(abs(number), 0))"
    )
    text_length_expr = (
        "aggregate(texts, 0L, (total, text) -> total + coalesce(length(text), 0))"
    )
    return rows.groupBy(PERIOD, F.expr("sheet AS section")).agg(
        # A plain max() over arrays would force a sort-based aggregation of every task's input rows.
        F.expr("array_max(collect_set(IF(row_num = 0, texts, NULL))) AS header"),
        F.expr("count_if(row_num > 0) AS row_count"),
        F.expr(f"sum({abs_sum_expr}) AS number_total"),
        F.expr(f"sum(IF(row_num > 0, {text_length_expr}, 0)) AS text_length"),
    )


def _build_run_metrics(runs: DataFrame) -> DataFrame:
    def value_expr(name: str) -> str:
        return (
            record(number="NULL", text=name)
            if name == PERIOD
            else record(number=name, text="NULL")
        )

    indexed_metrics = enumerate(TIE_OUT_METRICS)
    metrics = [
        record(position=str(position), metric=f"'{name}'", value=value_expr(name))
        for position, name in indexed_metrics
    ]
    return runs.selectExpr(PERIOD, inline_records(metrics))
