"""Compare KPI values with the targets set by managers.

A target is an upper bound: a value at or below it is on target, regardless of the KPI's target direction.
"""

from pyspark.sql import DataFrame

from tallyward.catalog import kpi_attribute
from tallyward.functions.sql import literal
from tallyward.keys import CUT_KEY, CUT_TYPE_ORDER, PERIOD, SERIES_KEY
from tallyward.operators.ranking import top_n_per_group


def with_targets(snapshots: DataFrame, targets: DataFrame) -> DataFrame:
    """Add each series' effective ``target_value``, using the latest ``from_period`` at or before the row's period.

    The highest ``target_id`` breaks ties, and a null or NaN value clears the target. This as-of join runs as a
    single window over the union of snapshots and targets, which avoids join fan-out.
    """
    target_entries = targets.selectExpr(
        *SERIES_KEY,
        f"from_period AS {PERIOD}",
        "target_id",
        "struct(nanvl(target_value, NULL) AS value) AS target",
    )
    effective_target = f"""last(target) IGNORE NULLS
        OVER (PARTITION BY {", ".join(SERIES_KEY)} ORDER BY {PERIOD}, target_id NULLS LAST ROWS UNBOUNDED PRECEDING)"""
    return (
        snapshots.unionByName(target_entries, allowMissingColumns=True)
        .selectExpr("*", f"({effective_target}).value AS target_value")
        .filter("target_id IS NULL")
        .drop("target_id", "target")
    )


def with_health_status(
    variance: DataFrame, targets: DataFrame, tolerance: float = 0.05
) -> DataFrame:
    """Add a health status. An above-target value is within tolerance if ``variance_pct`` is at most ``tolerance``."""
    return with_targets(variance, targets).selectExpr(
        "*",
        f"""CASE
            WHEN actual_value <= target_value THEN 'ON_TARGET'
            WHEN actual_value > target_value AND variance_pct <= {literal(tolerance)} THEN 'WITHIN_TOLERANCE'
            ELSE 'SLA_RISK_ACTION_REQUIRED'
        END AS operational_health_status""",
    )


def executive_summary(
    variance: DataFrame, targets: DataFrame, max_lines: int = 15
) -> DataFrame:
    """Return the first ``max_lines`` rows of each period's executive summary, ordered by KPI code and cut."""
    order_by = f"kpi_code, {CUT_TYPE_ORDER}, cut_name"
    return with_targets(
        top_n_per_group(variance, [PERIOD], order_by, max_lines, "line_num"), targets
    ).selectExpr(
        PERIOD,
        "line_num",
        "kpi_code",
        f"{kpi_attribute('name')} AS kpi_name",
        *CUT_KEY,
        "IF(cut_type = 'market', cut_name, 'All Markets') AS market_label",
        "actual_value",
        "target_value",
        "prior_period_value",
        "variance_pct",
        """CASE
            WHEN target_value IS NULL THEN 'INFORMATIONAL'
            WHEN actual_value <= target_value THEN 'ON TARGET'
            ELSE 'SLA RISK'
        END AS operational_status""",
    )
