"""Build the four dimension tables and add their foreign keys to fact tables.

Each surrogate key is a hash of the business key, so facts get their keys without a join and the keys
are stable across loads and stores. ``Warehouse.check_integrity`` would detect a hash collision.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.catalog import KPIS
from tallyward.functions.dates import date_key, next_period_end, period_end
from tallyward.functions.sql import Sql
from tallyward.keys import PERIOD
from tallyward.runtime import create_local_df

_KPI_SCHEMA = """kpi_code string, kpi_order int, kpi_name string, display_format string, target_direction string,
    owner_role string, formula_text string, kpi_description string"""


def member_id(business_key: Sql) -> Sql:
    """Return SQL for a dimension member's surrogate key, which is null for a blank business key."""
    return f"IF({business_key} != '', xxhash64({business_key}), NULL)"


def build_market_dimension(events: DataFrame, markets: DataFrame | None) -> DataFrame:
    """Return the markets that have events, with state and region from the reference data where available."""
    members = _build_dimension_members(events, "market_name", "market_id")
    if markets is None:
        return members.selectExpr(
            "*", "string(NULL) AS state_code", "string(NULL) AS region_name"
        )
    return members.join(
        markets.select("market_name", "state_code", "region_name"),
        "market_name",
        "left",
    )


def build_team_dimension(events: DataFrame, teams: DataFrame) -> DataFrame:
    """Return the teams that have events, with their name and manager."""
    return with_team_names(
        _build_dimension_members(events, "team_code", "team_id"), teams
    )


def with_team_names(df: DataFrame, teams: DataFrame) -> DataFrame:
    """Add ``team_name`` and ``manager_name`` to pre-aggregated rows. ``team_name`` defaults to the team code."""
    joined = df.join(
        teams.select("team_code", "team_name", "manager_name"), "team_code", "left"
    )
    return joined.withColumn("team_name", F.expr("coalesce(team_name, team_code)"))


def build_date_dimension(events: DataFrame) -> DataFrame:
    """Return one row per date referenced by facts: event dates, period ends and forecast month ends."""
    return (
        events.selectExpr(PERIOD, "event_date")
        .distinct()
        .selectExpr(
            f"explode(array(event_date, {period_end(PERIOD)}, {next_period_end(PERIOD)})) AS calendar_date"
        )
        .filter("calendar_date IS NOT NULL")
        .distinct()
        .selectExpr(
            f"{date_key('calendar_date')} AS date_key",
            "calendar_date",
            "year(calendar_date) AS year_num",
            "quarter(calendar_date) AS quarter_num",
            "month(calendar_date) AS month_num",
            "date_format(calendar_date, 'MMMM') AS month_name",
            "weekofyear(calendar_date) AS week_num",
            "calendar_date = last_day(calendar_date) AS is_month_end",
        )
    )


def build_kpi_dimension(spark: SparkSession) -> DataFrame:
    """Return the KPI catalog as a dimension table."""
    definitions = [
        dict(
            vars(kpi),
            kpi_code=kpi.code,
            kpi_name=kpi.name,
            kpi_description=kpi.description,
            kpi_order=order,
        )
        for order, kpi in enumerate(KPIS, 1)
    ]
    return create_local_df(spark, definitions, _KPI_SCHEMA).selectExpr(
        f"{member_id('kpi_code')} AS kpi_id", "*"
    )


def with_event_keys(events: DataFrame) -> DataFrame:
    """Add the date, market and team foreign keys to events."""
    return events.selectExpr(
        "*",
        f"{date_key('event_date')} AS event_date_key",
        f"{member_id('market_name')} AS market_id",
        f"{member_id('team_code')} AS team_id",
    )


def with_snapshot_keys(snapshots: DataFrame) -> DataFrame:
    """Add the date, KPI, market and team foreign keys to snapshots."""
    return snapshots.selectExpr(
        "*", f"{date_key('snapshot_date')} AS snapshot_date_key", *_series_key_exprs()
    )


def with_forecast_keys(forecasts: DataFrame) -> DataFrame:
    """Add the date, KPI, market and team foreign keys to forecasts."""
    return forecasts.selectExpr(
        "*", f"{date_key('forecast_period')} AS forecast_date_key", *_series_key_exprs()
    )


def _series_key_exprs() -> list[Sql]:
    return [
        f"{member_id('kpi_code')} AS kpi_id",
        f"IF(cut_type = 'market', {member_id('cut_name')}, NULL) AS market_id",
        f"IF(cut_type = 'team', {member_id('cut_name')}, NULL) AS team_id",
    ]


def _build_dimension_members(
    events: DataFrame, key_column: str, id_column: str
) -> DataFrame:
    return (
        events.filter(f"{key_column} != ''")
        .groupBy(key_column)
        .agg(F.expr(f"min({PERIOD}) AS first_period"))
        .selectExpr(
            f"{member_id(key_column)} AS {id_column}", "*", "true AS active_flag"
        )
    )
