"""Approximate aggregations using mergeable sketches. Only bounded-size sketches are shuffled, regardless of cut size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.functions.dates import period_to_month_index
from tallyward.keys import CUT_KEY, PERIOD
from tallyward.operators.kpis import explode_by_cut

_PERCENTILES = {"p50": 0.5, "p90": 0.9, "p95": 0.95}


def estimate_distinct_providers(
    events: DataFrame, log2_registers: int = 14
) -> DataFrame:
    """Estimate distinct NPIs per cut for each month and the trailing twelve months using HyperLogLog.

    The default sketch size has a standard error of about 0.8%. Each event is added to one sketch; the
    per-cut and trailing-year estimates come from unions of those sketches.
    """
    # Hash NPIs first because the sketch would ignore empty strings.
    npi_hash = "IF(provider_npi IS NULL, NULL, xxhash64(provider_npi))"
    trailing_year_window = f"OVER (PARTITION BY {', '.join(CUT_KEY)} ORDER BY {period_to_month_index(PERIOD)} RANGE 11 PRECEDING)"
    segment_sketches = events.groupBy("market_name", "team_code", PERIOD).agg(
        F.expr("count(*) AS events"),
        F.expr(f"hll_sketch_agg({npi_hash}, {log2_registers}) AS npis"),
    )
    return (
        explode_by_cut(segment_sketches)
        .groupBy(PERIOD, *CUT_KEY)
        .agg(
            F.expr("sum(events) AS event_count"), F.expr("hll_union_agg(npis) AS npis")
        )
        .selectExpr(
            PERIOD,
            *CUT_KEY,
            "event_count",
            "least(hll_sketch_estimate(npis), event_count) AS npis_in_period",
            f"hll_sketch_estimate(hll_union_agg(npis) {trailing_year_window}) AS npis_trailing_year",
        )
        .selectExpr("*", "npis_in_period / event_count AS unique_npi_rate")
    )


def estimate_duration_percentiles(
    events: DataFrame, accuracy: int = 1_000
) -> DataFrame:
    """Estimate p50, p90 and p95 of completed turnaround and backlog age per cut, with a rank error of ``1 / accuracy``."""
    percentiles = f"percentile_approx(days, array({', '.join(map(str, _PERCENTILES.values()))}), {accuracy})"
    durations = events.selectExpr(
        "*",
        "IF(completion_flag, 'turnaround_days', 'backlog_age_days') AS measure",
        "IF(completion_flag, turnaround_days, backlog_age_days) AS days",
    )
    return (
        explode_by_cut(durations.filter("days IS NOT NULL"))
        .groupBy(PERIOD, *CUT_KEY, "measure")
        .agg(
            F.expr("count(*) AS value_count"),
            F.expr("min(days) AS min_days"),
            F.expr("max(days) AS max_days"),
            *(
                F.expr(f"{percentiles}[{index}] AS {name}")
                for index, name in enumerate(_PERCENTILES)
            ),
        )
    )
