"""The star schema warehouse, stored under a single root directory."""

from collections.abc import Iterable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyward.functions.sql import is_in, record, inline_records
from tallyward.keys import PERIOD
from tallyward.operators import dimensions
from tallyward.operators.runs import filter_by_runs
from tallyward.store import schemas
from tallyward.store.drafts import DraftStore
from tallyward.store.journal import MultiWriterTable
from tallyward.store.ledger import RunLedger
from tallyward.store.table import Table

RUN_STAMP_COLUMN = "written_by_run"
VERIFIED = "Verified"
BLOCKED = "Blocked: Reconciliation Failure"


class IntegrityError(RuntimeError):
    """Raised for a duplicate dimension key, an orphaned foreign key, or a run that failed verification."""


class Warehouse:
    """Fact and dimension tables. Facts are partitioned by period and run; read them via ``published`` or ``current``.

    Each fact row also stores the id of the run that wrote it. Set ``with_stamps`` to expose it as ``RUN_STAMP_COLUMN``.
    """

    def __init__(
        self, spark: SparkSession, root: str, with_stamps: bool = False
    ) -> None:
        def make_table(name: str, ddl: str) -> MultiWriterTable:
            return MultiWriterTable(spark, f"{root}/{name}", ddl)

        def make_run_table(name: str, ddl: str, rebalance: bool = True) -> Table:
            ddl = f"run_id bigint, {ddl}" + f", {RUN_STAMP_COLUMN} bigint" * with_stamps
            return Table(
                spark,
                f"{root}/{name}",
                ddl,
                (PERIOD, "run_id"),
                rebalance,
                [("run_id", RUN_STAMP_COLUMN)],
            )

        self.spark = spark
        self.root = root
        self.ledger = RunLedger(make_table("etl_run", schemas.RUN_LEDGER))
        self.source_files = make_run_table("dim_source_file", schemas.SOURCE_FILE)
        self.staged = make_run_table(
            "stg_provider_ops_record", schemas.STAGED, rebalance=False
        )
        self.events = make_run_table(
            "fact_provider_ops_event", schemas.EVENT, rebalance=False
        )
        self.issues = make_run_table(
            "fact_validation_issue", schemas.ISSUE, rebalance=False
        )
        self.snapshots = make_run_table("fact_kpi_snapshot", schemas.SNAPSHOT)
        self.forecasts = make_run_table("fact_forecast", schemas.FORECAST)
        self.markets = make_table("dim_market", schemas.DIM_MARKET)
        self.teams = make_table("dim_team", schemas.DIM_TEAM)
        self.dates = make_table("dim_date", schemas.DIM_DATE)
        self.kpis = make_table("dim_kpi", schemas.DIM_KPI)
        self.drafts = DraftStore(spark, root)
        self.verifications = make_table("run_verification", schemas.VERIFICATION)
        self.unmatched = Table(
            spark,
            f"{root}/unmatched_row",
            schemas.UNMATCHED_ROW,
            ("verification_id", "table_name"),
            rebalance=False,
        )

    def published(self, fact_table: Table) -> DataFrame:
        """Return rows from all successful runs that are not blocked."""
        return filter_by_runs(fact_table.read(), self.usable(self.ledger.successful()))

    def current(self, fact_table: Table) -> DataFrame:
        """Return rows from each period's latest successful run. A blocked run does not fall back to an older one."""
        return filter_by_runs(fact_table.read(), self.usable(self.ledger.current()))

    def trust(self) -> DataFrame:
        """Return the latest ``trust_status`` and verification time for each run that has been checked."""
        latest = F.expr(
            "max_by(struct(trust_status, verified_at, verification_id), verified_at) AS newest"
        )
        return (
            self.verifications.read()
            .groupBy("run_id", PERIOD)
            .agg(latest)
            .select("run_id", PERIOD, "newest.*")
        )

    def blocked_run_ids(self) -> list[int]:
        if not self.verifications.exists():
            return []
        return sorted(
            run.run_id
            for run in self.trust().filter(F.col("trust_status") == BLOCKED).collect()
        )

    def usable(self, runs_df: DataFrame) -> DataFrame:
        """Filter out blocked runs. Runs that were never verified remain available for reporting."""
        return runs_df.filter(f"NOT {is_in('run_id', self.blocked_run_ids())}")

    def refuse_blocked(self, run_ids: Iterable[int]) -> None:
        if blocked_ids := sorted(set(run_ids).intersection(self.blocked_run_ids())):
            raise IntegrityError(
                f"The stored facts of runs {blocked_ids} failed verification; refresh their periods."
            )

    def add_markets(self, events_df: DataFrame, markets_df: DataFrame | None) -> None:
        self.markets.append_unseen(
            dimensions.build_market_dimension(events_df, markets_df), "market_name"
        )

    def add_teams(self, events_df: DataFrame, teams_df: DataFrame) -> None:
        self.teams.append_unseen(
            dimensions.build_team_dimension(events_df, teams_df), "team_code"
        )

    def add_dates(self, events_df: DataFrame) -> None:
        self.dates.append_unseen(dimensions.build_date_dimension(events_df), "date_key")

    def add_kpis(self) -> None:
        self.kpis.append_unseen(
            dimensions.build_kpi_dimension(self.spark).hint("rebalance"), "kpi_code"
        )

    def check_integrity(self) -> None:
        """Validate primary and foreign key constraints in a single pass, since Parquet cannot enforce them."""
        series_keys = {"kpi": "kpi_id", "market": "market_id", "team": "team_id"}
        primary_keys = partial(_build_key_counts, definitions=1)
        foreign_keys = partial(_build_key_counts, definitions=0)
        key_count_dfs = [
            primary_keys(self.markets.read(), market="market_id"),
            primary_keys(self.teams.read(), team="team_id"),
            primary_keys(self.dates.read(), date="date_key"),
            primary_keys(self.kpis.read(), kpi="kpi_id"),
            foreign_keys(
                self.published(self.events),
                market="market_id",
                team="team_id",
                date="event_date_key",
            ),
            foreign_keys(
                self.published(self.snapshots), date="snapshot_date_key", **series_keys
            ),
            foreign_keys(
                self.published(self.forecasts), date="forecast_date_key", **series_keys
            ),
        ]
        violation = (
            reduce(DataFrame.union, key_count_dfs)
            .filter("key IS NOT NULL")
            .groupBy("dimension", "key")
            .agg(F.expr("sum(definitions) AS definitions"))
            .filter("definitions != 1")
            .first()
        )
        if violation:
            raise IntegrityError(
                f"The {violation.dimension} key {violation.key} has {violation.definitions} dimension rows."
            )


def _build_key_counts(rows: DataFrame, definitions: int, **columns: str) -> DataFrame:
    key_structs = [
        record(dimension=f"'{name}'", key=f"CAST({column} AS BIGINT)")
        for name, column in columns.items()
    ]
    return rows.selectExpr(inline_records(key_structs), f"{definitions} AS definitions")
