"""Data marts for analysts: facts from successful runs, exposed under business names."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.catalog import kpi_attribute
from tallyward.keys import PERIOD, SERIES_KEY
from tallyward.operators.drafts import build_review_overview
from tallyward.operators.events import EVENT_STATE_COLUMNS
from tallyward.operators.issue_reports import summarize_across_runs
from tallyward.operators.joins import lookup_join
from tallyward.operators.series import VARIANCE_COLUMNS, with_kpi_definitions
from tallyward.store.warehouse import RUN_STAMP_COLUMN, IntegrityError, Warehouse


def read_events_with_dimensions(warehouse: Warehouse) -> DataFrame:
    """Return published events joined to the date, market and team dimensions."""
    dates_df = warehouse.dates.read()
    dimensions = {
        "event_date_key": dates_df.selectExpr(
            "date_key AS event_date_key", "calendar_date AS event_date"
        ),
        "market_id": warehouse.markets.read().select(
            "market_id", "market_name", "state_code", "region_name"
        ),
        "team_id": warehouse.teams.read().select("team_id", "team_code", "team_name"),
    }
    events_df = warehouse.published(warehouse.events).drop(
        "event_date", "market_name", "team_code"
    )
    for join_key, dimension_df in dimensions.items():
        events_df = lookup_join(
            events_df, dimension_df, [join_key], spread_by=["roster_file", "roster_row"]
        )
    return events_df


def read_snapshots_with_dimensions(warehouse: Warehouse) -> DataFrame:
    """Return published snapshots joined to the KPI, market and team dimensions."""
    return _join_series_dimensions(warehouse.published(warehouse.snapshots), warehouse)


def read_forecasts_with_dimensions(warehouse: Warehouse) -> DataFrame:
    """Return published forecasts joined to the KPI, market and team dimensions."""
    return _join_series_dimensions(warehouse.published(warehouse.forecasts), warehouse)


def validate_series_dimensions(warehouse: Warehouse) -> None:
    """Check that the foreign keys of stored snapshots and forecasts resolve to the expected KPI, market and team."""
    columns = [*SERIES_KEY, "kpi_name", "market_name", "team_code"]
    series_df = (
        read_snapshots_with_dimensions(warehouse)
        .select(*columns)
        .union(read_forecasts_with_dimensions(warehouse).select(*columns))
    )
    names_match = f"kpi_name <=> {kpi_attribute('name')} AND cut_name <=> coalesce(market_name, team_code, 'All')"
    if mismatched_row := series_df.filter(f"NOT ({names_match})").first():
        raise IntegrityError(
            f"A stored series reads back under other names: {mismatched_row}."
        )


def read_run_extracts(
    warehouse: Warehouse, run_id: int | None = None
) -> dict[str, DataFrame]:
    """Return the six extract datasets for one successful run, or for all of them if ``run_id`` is None.

    ``extract_run_id`` identifies the run directory a row was read from, and ``run_id`` is the value stored in the row.
    """
    warehouse = Warehouse(warehouse.spark, warehouse.root, with_stamps=True)
    runs_df = warehouse.usable(warehouse.ledger.successful()).selectExpr(
        "run_id AS extract_run_id"
    )
    if run_id is not None:
        runs_df = runs_df.filter(F.col("extract_run_id") == run_id)
    datasets = {
        "events": read_events_with_dimensions(warehouse),
        "snapshots": read_snapshots_with_dimensions(warehouse),
        "issues": warehouse.issues.read(),
        "forecasts": read_forecasts_with_dimensions(warehouse),
        "source_files": warehouse.source_files.read(),
        "drafts": warehouse.drafts.current().withColumn(
            RUN_STAMP_COLUMN, F.col("run_id")
        ),
    }
    # Safe to broadcast: there is one run ID per refresh, regardless of data volume.
    extracts = {
        name: df.join(F.broadcast(runs_df), F.expr("run_id = extract_run_id"))
        for name, df in datasets.items()
    }
    return {
        name: df.withColumn("run_id", F.col(RUN_STAMP_COLUMN)).drop(RUN_STAMP_COLUMN)
        for name, df in extracts.items()
    }


def provider_ops_base(warehouse: Warehouse) -> DataFrame:
    """Return one denormalized row per event for every successful run."""
    return read_events_with_dimensions(warehouse).select(
        "run_id",
        PERIOD,
        *EVENT_STATE_COLUMNS,
        "team_name",
        "event_type",
        "source_system",
    )


def validation_summary(warehouse: Warehouse) -> DataFrame:
    """Return issue counts by period, file and rule."""
    return summarize_across_runs(
        warehouse.issues.read(), warehouse.usable(warehouse.ledger.successful())
    )


def kpi_snapshots(warehouse: Warehouse) -> DataFrame:
    """Return the snapshots of every successful run, with prior values as of publication."""
    snapshots_df = warehouse.published(warehouse.snapshots).join(
        warehouse.kpis.read().select("kpi_id", "kpi_name"), "kpi_id"
    )
    return snapshots_df.select(
        "run_id",
        PERIOD,
        *SERIES_KEY,
        "kpi_name",
        "actual_value",
        *VARIANCE_COLUMNS,
        "numerator_value",
        "denominator_value",
    )


def kpi_trend(warehouse: Warehouse) -> DataFrame:
    """Return every monthly KPI series, using the current run of each period."""
    return with_kpi_definitions(warehouse.current(warehouse.snapshots))


def draft_reviews(warehouse: Warehouse) -> DataFrame:
    """Return the review state of the drafts from successful runs."""
    return build_review_overview(
        warehouse.drafts.current(with_texts=False), warehouse.ledger.successful()
    )


VIEWS: dict[str, Callable[[Warehouse], DataFrame]] = {
    "mart_provider_ops_base": provider_ops_base,
    "mart_validation_summary": validation_summary,
    "mart_kpi_snapshots": kpi_snapshots,
    "mart_kpi_trend": kpi_trend,
    "mart_draft_reviews": draft_reviews,
}


def create_view(warehouse: Warehouse, name: str) -> DataFrame:
    """Register one of ``VIEWS`` as a temp view and return it. It is a point-in-time snapshot until recreated."""
    VIEWS[name](warehouse).createOrReplaceTempView(name)
    return warehouse.spark.table(name)


def _join_series_dimensions(facts_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    kpis_df = warehouse.kpis.read().select(
        "kpi_id", "kpi_name", "display_format", "target_direction"
    )
    return (
        facts_df.join(kpis_df, "kpi_id", "left")
        .join(
            warehouse.markets.read().select("market_id", "market_name"),
            "market_id",
            "left",
        )
        .join(
            warehouse.teams.read().select("team_id", "team_code", "team_name"),
            "team_id",
            "left",
        )
    )
