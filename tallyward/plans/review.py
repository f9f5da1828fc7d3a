"""Read the tables for a monthly operating review from the warehouse, without recomputing any KPI."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.keys import PERIOD, collect_periods
from tallyward.operators import controls, issue_reports, queues, scorecards, series
from tallyward.operators.commentary import for_display
from tallyward.operators.kpis import SNAPSHOT_NOTES
from tallyward.operators.reconciliation import reconcile_sources
from tallyward.operators.runs import with_row_counts
from tallyward.operators.staging import filter_by_feed
from tallyward.plans.publish import PeriodFacts, load_run_facts, read_exported_summary
from tallyward.store import marts
from tallyward.store.warehouse import BLOCKED, Warehouse

PAGES = (
    "trust",
    "metadata",
    "filters",
    "headlines",
    "scorecard",
    "definitions",
    "briefing",
    "trend",
    "segments",
    "forecast",
    "tie_out",
    "reconciliation",
    "source_files",
    "issue_breakdown",
    "issues",
    "work_items",
    "commentary",
    "draft",
)
_BLOCKED_STATUS = {
    "trust_label": BLOCKED,
    "tone": "not-ready",
    "detail": "The stored facts no longer follow from the stored rows.",
    "next_action": "Restore the run and verify it again, or refresh the period.",
}


class OperatingReview:
    """Review of a period's current run, optionally filtered by market, team or feed. Each method returns one page.

    A run that failed verification shows only its trust page.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        output_dir: str,
        period: str,
        market: str | None = None,
        team: str | None = None,
        feed: str | None = None,
    ) -> None:
        self.run_id = warehouse.ledger.current_run_id(period)
        if self.run_id is None:
            raise LookupError(f"Period {period} has no successful run.")
        self._warehouse = warehouse
        self._stored = load_run_facts(
            warehouse,
            warehouse.ledger.successful().filter(F.col("run_id") == self.run_id),
        )
        self._is_blocked = self.run_id in warehouse.blocked_run_ids()
        self._exported = read_exported_summary(warehouse.spark, output_dir, [period])
        self._period = period
        self._market = market
        self._team = team
        self._feed = feed

    def trust(self) -> DataFrame:
        trust = controls.assess_readiness(self._stored.runs, self._exported)
        return (
            trust.withColumns(
                {name: F.lit(text) for name, text in _BLOCKED_STATUS.items()}
            )
            if self._is_blocked
            else trust
        )

    def metadata(self) -> DataFrame:
        return controls.describe_current_runs(self._facts.runs)

    def filters(self) -> DataFrame:
        return scorecards.get_filter_options(
            self._facts.events, self._facts.source_files
        )

    def headlines(self) -> DataFrame:
        cards = scorecards.build_headline_cards(
            self.trend(), collect_periods(self._warehouse.ledger.successful())
        )
        return cards.filter(F.col(PERIOD) == self._period)

    def scorecard(self) -> DataFrame:
        return scorecards.scorecard(self._in_cut(self._facts.snapshots)).select(
            *scorecards.SCORECARD_COLUMNS
        )

    def definitions(self) -> DataFrame:
        """Return each stored KPI definition joined to its values for the selected cut."""
        value_columns = [
            "numerator_value",
            "denominator_value",
            "actual_value",
            f"{SNAPSHOT_NOTES} AS notes",
        ]
        cut_values = self._in_cut(self._facts.snapshots).selectExpr(
            "kpi_code", *value_columns
        )
        kpis = self._warehouse.kpis.read().drop("kpi_id", "kpi_description")
        return kpis.join(cut_values, "kpi_code", "left").orderBy("kpi_order")

    def briefing(self) -> DataFrame:
        return scorecards.build_operating_briefings(
            self._in_cut(self._facts.snapshots), self.trust()
        )

    def trend(self) -> DataFrame:
        return self._in_cut(marts.kpi_trend(self._warehouse))

    def segments(self) -> DataFrame:
        return scorecards.compare_segments(self._facts.snapshots)

    def forecast(self) -> DataFrame:
        actuals_to_date = self.trend().filter(F.col(PERIOD) <= self._period)
        return series.join_last_actuals(
            self._in_cut(self._facts.forecasts), actuals_to_date
        )

    def tie_out(self) -> DataFrame:
        """Reconcile the control stages for the selected filters. Staging and export always cover the whole run."""
        market = self._market or queues.NO_FILTER
        team = self._team or queues.NO_FILTER
        filtered_tables = {
            "event_row_count": queues.filter_events(self._facts.events, market, team),
            "kpi_snapshot_count": self._in_cut(self._facts.snapshots),
            "validation_issue_count": self.issues(),
        }
        runs = with_row_counts(self._facts.runs.drop(*filtered_tables), filtered_tables)
        parity = controls.check_export_parity(
            self._facts.runs, self._facts.snapshots, self._exported
        )
        if self._market is not None or self._team is not None:
            parity = parity.withColumn("overall_kpi_count", F.lit(0))
        return controls.reconcile_control_stages(runs, parity, self.source_files())

    def reconciliation(self) -> DataFrame:
        staged = self._warehouse.staged.read(reporting_period=[self._period]).filter(
            F.col("run_id") == self.run_id
        )
        return self._in_feed(reconcile_sources(staged, self._facts.events))

    def source_files(self) -> DataFrame:
        return self._in_feed(self._facts.source_files)

    def issue_breakdown(self) -> DataFrame:
        breakdown = issue_reports.summarize_open_issues(self._facts.issues)
        return breakdown.filter(
            F.col("source_filter") == (self._feed or queues.NO_FILTER)
        )

    def issues(self) -> DataFrame:
        return self._in_feed(self._facts.issues)

    def work_items(self) -> DataFrame:
        return queues.build_drilldown(
            self._facts.events,
            self._market or queues.NO_FILTER,
            self._team or queues.NO_FILTER,
        )

    def commentary(self) -> DataFrame:
        return for_display(self._facts.commentary)

    def draft(self) -> DataFrame:
        drafts = self._warehouse.drafts.current().filter(F.col("run_id") == self.run_id)
        return drafts.orderBy(F.desc("draft_id")).limit(1)

    @property
    def _facts(self) -> PeriodFacts:
        if self._is_blocked:
            self._warehouse.refuse_blocked([self.run_id])
        return self._stored

    def _in_cut(self, df: DataFrame) -> DataFrame:
        return scorecards.select_cut(df, self._market, self._team)

    def _in_feed(self, df: DataFrame) -> DataFrame:
        return df if self._feed is None else filter_by_feed(df, self._feed)
