"""Publish periods as files: fact exports, evidence, commentary and the report pack.

Publishing is idempotent: it only reads stored facts and replaces each target period in full, leaving others untouched.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial
from typing import Self

from pyspark.sql import DataFrame, Row, SparkSession

from tallyward.catalog import kpi_attribute
from tallyward.functions.sql import is_in, record, inline_records
from tallyward.keys import PERIOD, SERIES_KEY, SOURCE_FILE_KEY
from tallyward.operators.commentary import monthly_commentary
from tallyward.operators.issue_reports import count_issues_by_type
from tallyward.operators.kpis import SNAPSHOT_NOTES
from tallyward.operators.runs import RUN_COUNT_COLUMNS
from tallyward.operators.series import FORECAST_COLUMNS, VARIANCE_COLUMNS
from tallyward.operators.validation import FINDING
from tallyward.runtime import run_concurrently, materialize
from tallyward.sinks import evidence
from tallyward.sinks.formats import csv_format, parquet_format, text_format
from tallyward.sinks.parts import OutputSpec, hash_bucket_expr
from tallyward.sinks.published import PublishedSnapshot, PublishedFolder
from tallyward.store.warehouse import Warehouse

COMMENTARY = "commentary_preview.txt"
KPI_NAME = f"{kpi_attribute('name')} AS kpi_name"
NOTES = f"{SNAPSHOT_NOTES} AS notes"
# Targets are managed separately from runs, so reports leave this column null for consumers to populate.
TARGET = "double(NULL) AS target_value"
TIE_OUT_METRICS = (
    "run_id",
    PERIOD,
    *(count for count in RUN_COUNT_COLUMNS if count != "source_file_count"),
)
_KPI_VALUES = ("actual_value", "numerator_value", "denominator_value")
SUMMARY_COLUMNS = (KPI_NAME, *_KPI_VALUES, NOTES)
EXCEPTION_COLUMNS = (PERIOD, *SOURCE_FILE_KEY, "row_identifier", *FINDING, "status")
# Maps each potentially large export or section to the ledger count column that gives its size.
_COUNTED_BY = {
    "fact_provider_ops_event": "event_row_count",
    "audit_tie_out": "source_file_count",
    **dict.fromkeys(
        ("fact_validation_issue", "validation_exceptions"), "validation_issue_count"
    ),
    **dict.fromkeys(
        ("fact_kpi_snapshot", "kpi_detail", "variance"), "kpi_snapshot_count"
    ),
    **dict.fromkeys(("fact_forecast", "forecast"), "forecast_count"),
}

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class PeriodFacts:
    """The ledger row, including row counts, and the fact tables of one run per period in ``ledger_rows``."""

    store_id: str | None
    ledger_rows: Mapping[str, Row]
    runs: DataFrame
    source_files: DataFrame
    events: DataFrame
    issues: DataFrame
    snapshots: DataFrame
    forecasts: DataFrame

    @property
    def periods(self) -> list[str]:
        return sorted(self.ledger_rows)

    @property
    def run_ids(self) -> dict[str, int]:
        return {period: run.run_id for period, run in self.ledger_rows.items()}

    def sizes(self, count: str) -> dict[str, int]:
        """Return the given ledger count for each period, which avoids recounting the rows."""
        return {period: run[count] or 0 for period, run in self.ledger_rows.items()}

    def only(self, periods: Sequence[str]) -> Self:
        """Return a copy filtered to the given periods."""
        tables = ("runs", "source_files", "events", "issues", "snapshots", "forecasts")
        filtered = {
            name: getattr(self, name).filter(is_in(PERIOD, periods)) for name in tables
        }
        return replace(
            self,
            ledger_rows={period: self.ledger_rows[period] for period in periods},
            **filtered,
        )

    @cached_property
    def commentary(self) -> DataFrame:
        return materialize(
            monthly_commentary(self.snapshots, count_issues_by_type(self.issues))
        )


def load_current_facts(
    warehouse: Warehouse, periods: Sequence[str] | None = None
) -> PeriodFacts:
    """Load the current runs' facts for the given periods (default: all). Raises if a run failed verification."""
    runs = warehouse.ledger.current()
    facts = load_run_facts(
        warehouse, runs if periods is None else runs.filter(is_in(PERIOD, periods))
    )
    warehouse.refuse_blocked(facts.run_ids.values())
    return facts


def load_run_facts(warehouse: Warehouse, runs: DataFrame) -> PeriodFacts:
    """Load the facts for the given ledger rows. Expects at most one run per period."""
    ledger_rows = {run[PERIOD]: run for run in runs.collect()}
    run_ids = [run.run_id for run in ledger_rows.values()]
    tables = (
        warehouse.source_files,
        warehouse.events,
        warehouse.issues,
        warehouse.snapshots,
        warehouse.forecasts,
    )
    facts = (
        table.read(reporting_period=ledger_rows, run_id=run_ids) for table in tables
    )
    return PeriodFacts(warehouse.ledger.table.table_id(), ledger_rows, runs, *facts)


def publish(
    facts: PeriodFacts,
    folder: PublishedFolder,
    outputs: Sequence[OutputSpec] | None = None,
) -> PublishedSnapshot:
    """Publish successful runs and return the current snapshot. ``outputs`` defaults to ``build_all_outputs``."""
    with folder.publishing(
        build_all_outputs(facts) if outputs is None else outputs,
        facts.run_ids,
        facts.store_id,
    ):
        logger.info("Publishing %s to %s", ", ".join(facts.periods), folder.root)
    return folder.current(facts.periods)


def complete_pending_publications(
    warehouse: Warehouse, folder: PublishedFolder
) -> None:
    """Complete refreshes interrupted after succeeding but before writing their manifest. No output is rewritten."""
    store_id = warehouse.ledger.table.table_id()
    if versions := [
        version for version in folder.pending() if version.store_id == store_id
    ]:
        current_run_ids = {
            run.run_id for run in warehouse.ledger.current().select("run_id").collect()
        }
        for version in versions:
            folder.complete(version, current_run_ids)


def build_all_outputs(facts: PeriodFacts) -> list[OutputSpec]:
    """Build the specs for every output that a refresh publishes."""
    build_evidence = partial(evidence_outputs, facts)
    build_exports = partial(export_outputs, facts)
    evidence_files, exports = run_concurrently(
        facts.runs.sparkSession, build_evidence, build_exports
    )
    return [*exports, *evidence_files, *build_report_pack_outputs(facts)]


def evidence_outputs(facts: PeriodFacts) -> list[OutputSpec]:
    return [
        evidence.kpi_evidence(facts.snapshots),
        evidence.forecast_evidence(facts.forecasts),
        evidence.validation_evidence(
            facts.issues, facts.sizes("validation_issue_count")
        ),
    ]


def build_fact_exports(facts: PeriodFacts) -> dict[str, DataFrame]:
    """Return the four fact tables exported as CSV for analysts, including run id and dimension keys."""
    return {
        "fact_provider_ops_event": facts.events,
        "fact_kpi_snapshot": facts.snapshots,
        "fact_validation_issue": facts.issues,
        "fact_forecast": facts.forecasts,
    }


def export_outputs(facts: PeriodFacts) -> list[OutputSpec]:
    """Build CSV outputs from ``build_fact_exports``, plus a text output with each period's commentary."""
    exports = build_fact_exports(facts).items()
    return [
        *(
            _with_output_sizes(
                OutputSpec(f"{name}.csv", df, csv_format(df.schema)), facts, name
            )
            for name, df in exports
        ),
        build_commentary_output(facts.commentary),
    ]


def build_commentary_output(texts: DataFrame) -> OutputSpec:
    return OutputSpec(COMMENTARY, texts, text_format("commentary"))


def build_commentary_lines(facts: PeriodFacts) -> DataFrame:
    lines = facts.commentary.selectExpr(PERIOD, "posexplode(split(commentary, '\\n'))")
    return lines.selectExpr(PERIOD, "pos + 1 AS line_num", "col AS line")


def build_summary_section(snapshots: DataFrame) -> DataFrame:
    """Select the overall KPIs with their names. Parity checks compare this report section with the warehouse."""
    return snapshots.filter("cut_type = 'overall'").selectExpr(PERIOD, *SUMMARY_COLUMNS)


def build_report_sections(facts: PeriodFacts) -> dict[str, DataFrame]:
    """Build the six sections of the audit report."""
    metrics = [
        record(metric=f"'{name}'", value=f"CAST({name} AS STRING)")
        for name in TIE_OUT_METRICS
    ]
    tie_out = facts.runs.selectExpr(PERIOD, inline_records(metrics)).unionByName(
        facts.source_files.select(PERIOD, *SOURCE_FILE_KEY, "row_count"),
        allowMissingColumns=True,
    )
    return {
        "summary": build_summary_section(facts.snapshots),
        "kpi_detail": facts.snapshots.selectExpr(
            PERIOD, *SERIES_KEY, KPI_NAME, "snapshot_date", *_KPI_VALUES
        ),
        "variance": facts.snapshots.selectExpr(
            PERIOD,
            *SERIES_KEY,
            KPI_NAME,
            "actual_value",
            TARGET,
            "prior_period",
            *VARIANCE_COLUMNS,
            "variance_state",
        ),
        "forecast": facts.forecasts.selectExpr(
            PERIOD, *SERIES_KEY, KPI_NAME, *FORECAST_COLUMNS
        ),
        "audit_tie_out": tie_out,
        "validation_exceptions": facts.issues.select(*EXCEPTION_COLUMNS),
    }


def build_report_pack_outputs(facts: PeriodFacts) -> list[OutputSpec]:
    """Build Parquet outputs from ``build_report_sections``, plus the summary's commentary lines."""
    sections = build_report_sections(facts) | {
        "summary_commentary": build_commentary_lines(facts)
    }
    return [
        _with_output_sizes(build_section_output(name, df), facts, name)
        for name, df in sections.items()
    ]


def build_section_output(section: str, rows: DataFrame) -> OutputSpec:
    return OutputSpec(section_path(section), rows, parquet_format(rows.columns))


def section_path(section: str) -> str:
    return f"report_pack/{section}"


def read_exported_summary(
    spark: SparkSession, output_dir: str, periods: Sequence[str] | None = None
) -> DataFrame:
    """Read the published summary sections, or return an empty DataFrame if there are none."""
    schema = f"{PERIOD} string, kpi_name string, actual_value double"
    return (
        PublishedFolder(spark, output_dir)
        .current(periods)
        .read(section_path("summary"), "parquet", schema)
    )


def _with_output_sizes(output: OutputSpec, facts: PeriodFacts, name: str) -> OutputSpec:
    sizes = facts.sizes(_COUNTED_BY[name]) if name in _COUNTED_BY else {}
    return replace(output, slot=hash_bucket_expr(sizes), sizes=sizes)
