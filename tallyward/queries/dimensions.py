"""Reports that load the dimensions and the star schema incrementally into an empty warehouse."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyward.functions.sql import is_in
from tallyward.keys import PERIOD
from tallyward.plans.load import RunLoader
from tallyward.queries.inputs import Inputs, empty_warehouse
from tallyward.runtime import run_concurrently, materialize
from tallyward.store.marts import (
    validate_series_dimensions,
    read_events_with_dimensions,
)


def dim_market_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Return the market dimension after upserting the history and then the latest month twice."""
    inputs = Inputs(spark, folder)
    warehouse = empty_warehouse(spark)
    _load_incrementally(
        inputs,
        "market_name",
        lambda events: warehouse.add_markets(events, inputs.table("ref_markets")),
    )
    return warehouse.markets.read()


def dim_team_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Return the team dimension after upserting the history and then the latest month twice."""
    inputs = Inputs(spark, folder)
    warehouse = empty_warehouse(spark)
    _load_incrementally(
        inputs,
        "team_code",
        lambda events: warehouse.add_teams(events, inputs.table("ref_teams")),
    )
    return warehouse.teams.read()


def dim_date_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Return the date dimension after upserting the history and then the latest month twice."""
    warehouse = empty_warehouse(spark)
    _load_incrementally(Inputs(spark, folder), "event_date", warehouse.add_dates)
    return warehouse.dates.read()


def kpi_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored KPI definitions joined to their overall values for the latest period."""
    inputs = Inputs(spark, folder)
    warehouse = empty_warehouse(spark)
    warehouse.add_kpis()
    latest_snapshots = inputs.snapshots.filter(
        f"cut_type = 'overall' AND {is_in(PERIOD, inputs.periods[-1:])}"
    )
    values = latest_snapshots.select(
        "kpi_code", "actual_value", "numerator_value", "denominator_value"
    )
    return (
        warehouse.kpis.read()
        .drop("kpi_id", "kpi_description")
        .join(values, "kpi_code", "left")
    )


def star_schema_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the event, snapshot and forecast fact tables, and return the events joined to their dimensions."""
    inputs = Inputs(spark, folder)
    warehouse = empty_warehouse(spark)
    with warehouse.ledger.attempt(inputs.periods) as attempt:
        loader = RunLoader(warehouse, attempt.open_runs)
        staged = attempt.assign(inputs.staged)
        events, history = run_concurrently(
            spark, lambda: loader.store_events(staged), loader.history
        )
        (snapshots, forecasts), _ = run_concurrently(
            spark,
            lambda: loader.store_kpis(events, history),
            lambda: loader.extend_dimensions(
                events, inputs.table("ref_markets"), inputs.table("ref_teams")
            ),
        )
        attempt.succeed(
            {
                "event_row_count": events,
                "kpi_snapshot_count": snapshots,
                "forecast_count": forecasts,
            }
        )
    run_concurrently(
        spark, warehouse.check_integrity, lambda: validate_series_dimensions(warehouse)
    )
    return read_events_with_dimensions(warehouse).select(
        PERIOD,
        "roster_file",
        "roster_row",
        "provider_npi",
        "event_date_key",
        "event_date",
        "market_id",
        "market_name",
        "region_name",
        "team_id",
        "team_code",
        "team_name",
    )


def _load_incrementally(
    inputs: Inputs, column: str, load: Callable[[DataFrame], None]
) -> None:
    distinct_values = materialize(inputs.lean_events.select(PERIOD, column).distinct())
    history = inputs.periods[:-1]
    latest = inputs.periods[-1:]
    for periods in (history, latest, latest):
        load(distinct_values.filter(is_in(PERIOD, periods)))
