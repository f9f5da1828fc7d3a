"""Quarantine rows with validation errors and measure the impact of excluding them on the KPIs."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from tallyward.config import DEFAULTS, Settings
from tallyward.keys import PERIOD
from tallyward.operators.events import build_events, mask_free_text
from tallyward.operators.kpis import compute_kpi_snapshots
from tallyward.operators.runs import with_row_counts
from tallyward.operators.validation import with_error_types


class QuarantineResult(NamedTuple):
    quarantined: DataFrame
    passed: DataFrame


def quarantine_errors(
    staged: DataFrame,
    markets: DataFrame,
    teams: DataFrame,
    path: str,
    settings: Settings = DEFAULTS,
) -> QuarantineResult:
    """Write staged rows in one pass to ``verdict=quarantined`` and ``verdict=passed`` partitions under a new ``path``.

    Rows keep their lineage columns and gain ``error_types``. Warnings do not quarantine a row.
    """
    validated = with_error_types(staged, markets, teams, settings).selectExpr(
        "*", "IF(size(error_types) > 0, 'quarantined', 'passed') AS verdict"
    )
    validated.write.partitionBy("verdict").parquet(path)
    stored = staged.sparkSession.read.schema(validated.schema).parquet(path)
    return QuarantineResult(
        *(
            stored.filter(f"verdict = '{verdict}'").drop("verdict")
            for verdict in QuarantineResult._fields
        )
    )


def compute_quarantine_impact(
    result: QuarantineResult, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each overall KPI computed from all rows with its value from the passed rows only.

    Once quarantined rows are excluded, a previously superseded row may survive deduplication.
    """

    def compute_overall_kpis(staged: DataFrame, alias: str) -> DataFrame:
        snapshots = compute_kpi_snapshots(
            build_events(mask_free_text(staged), settings)
        )
        return snapshots.filter("cut_type = 'overall'").selectExpr(
            PERIOD, "kpi_code", f"actual_value AS {alias}"
        )

    baseline = compute_overall_kpis(
        result.passed.union(result.quarantined), "value_all"
    )
    comparison = baseline.join(
        compute_overall_kpis(result.passed, "value_clean"), [PERIOD, "kpi_code"], "left"
    )
    dfs_to_count = {
        "quarantined_rows": result.quarantined,
        "passed_rows": result.passed,
    }
    return with_row_counts(comparison, dfs_to_count, PERIOD)
