"""Monthly KPIs for the whole portfolio, each market and each team."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.catalog import KPIS, Kpi, kpi_attribute
from tallyward.functions.dates import period_end
from tallyward.functions.sql import Sql, record, inline_records
from tallyward.functions.text import format_template
from tallyward.keys import CUT_KEY, PERIOD, get_scope_columns
from tallyward.operators.gathering import may_be_skewed, estimate_partition_count
from tallyward.runtime import repartition_by

SNAPSHOT_NOTES = format_template(
    "Computed for {reporting_period} cut `{cut}`.",
    cut="IF(cut_type = 'overall', 'overall', concat(cut_type, '::', cut_name))",
)
NPI_REFERENCE_KEY = ("provider_npi", PERIOD, *CUT_KEY)

_UNIQUE_NPI_KPI = "unique_npi_rate"
_MARKET_NPI_COUNT = "count(IF(cut_type = 'market', provider_npi, NULL))"


def explode_by_cut(events: DataFrame) -> DataFrame:
    """Emit one row per event and cut (overall, market, team), skipping blank markets and teams."""
    stack_expr = "stack(3, 'overall', 'All', 'market', market_name, 'team', team_code) AS (cut_type, cut_name)"
    return events.selectExpr("*", stack_expr).filter("cut_name != ''")


def compute_kpi_snapshots(
    events: DataFrame, kpis: Sequence[Kpi] = KPIS, stored: bool = False
) -> DataFrame:
    """Compute one row per period, cut and KPI in a single aggregation over the events.

    Events are partially aggregated before the shuffle, and distinct NPIs are shuffled by NPI, so no
    task processes all of a large cut. Requesting only the ``kpis`` needed can avoid that second shuffle.
    Large ``stored`` inputs are scanned twice instead, so that NPIs are shuffled once, without the other aggregates.
    """
    measures = {"events": "count(*)", **{kpi.code: kpi.measure for kpi in kpis}}
    if stored and _UNIQUE_NPI_KPI in measures and may_be_skewed(events):
        base_totals = _aggregate_by_cut(
            explode_by_cut(events), measures | {_UNIQUE_NPI_KPI: _MARKET_NPI_COUNT}
        )
        partial_totals = base_totals.unionByName(
            _count_distinct_npis(events), allowMissingColumns=True
        )
        totals = _aggregate_by_cut(
            partial_totals, {name: f"sum({name})" for name in measures}
        )
    else:
        totals = _aggregate_by_cut(explode_by_cut(events), measures)
    return totals.selectExpr(
        *get_scope_columns(events),
        *CUT_KEY,
        inline_records(map(_snapshot_struct, kpis)),
    )


def _aggregate_by_cut(df: DataFrame, measures: Mapping[str, Sql]) -> DataFrame:
    aggregates = [
        F.expr(f"CAST({measure} AS DOUBLE) AS {name}")
        for name, measure in measures.items()
    ]
    return df.groupBy(*get_scope_columns(df), *CUT_KEY).agg(*aggregates)


def _count_distinct_npis(events: DataFrame) -> DataFrame:
    """Count distinct NPIs per overall and team cut. An NPI has one event per market, so the shuffle is not skewed."""
    npis = events.filter("provider_npi IS NOT NULL").select(
        *get_scope_columns(events), "provider_npi", "team_code"
    )
    repartitioned = repartition_by(
        npis,
        ["provider_npi", PERIOD],
        estimate_partition_count(events.sparkSession, events.count()),
    )
    references = get_npi_references(
        repartitioned.withColumn("market_name", F.expr("string(NULL)"))
    )
    return _aggregate_by_cut(
        references.select(
            *get_scope_columns(events), *CUT_KEY, "provider_npi"
        ).distinct(),
        {_UNIQUE_NPI_KPI: "count(*)"},
    )


def _snapshot_struct(kpi: Kpi) -> Sql:
    return record(
        kpi_code=f"'{kpi.code}'",
        snapshot_date=period_end(PERIOD),
        actual_value=f"{kpi.code} / events" if kpi.is_rate else kpi.code,
        numerator_value=kpi.code,
        denominator_value="events" if kpi.is_rate else "CAST(NULL AS DOUBLE)",
    )


def get_npi_references(events: DataFrame) -> DataFrame:
    """Explode events by the cuts in which an NPI can repeat. Market cuts are excluded: they have one event per NPI."""
    return explode_by_cut(events).filter(
        "cut_type != 'market' AND provider_npi IS NOT NULL"
    )


def compute_kpi_deltas(changes: DataFrame, reference_counts: DataFrame) -> DataFrame:
    """Compute each KPI's ``amount`` and ``weight`` deltas from inserted (``sign`` 1) and deleted (-1) events.

    ``reference_counts`` holds the number of ``get_npi_references`` rows per affected ``NPI_REFERENCE_KEY`` after
    the changes. A distinct count changes only when a reference count moves to or from zero.
    """

    def build_delta_struct(kpi: Kpi) -> Sql:
        amount = kpi.measure
        weight = "count(*)" if kpi.is_rate else "NULL"
        if kpi.averaged:
            amount = f"sum({kpi.averaged})"
            weight = f"count({kpi.averaged})"
        if kpi.code == _UNIQUE_NPI_KPI:
            amount = _MARKET_NPI_COUNT
        return record(
            kpi_code=f"'{kpi.code}'",
            amount=f"double(sign * {amount})",
            weight=f"double(sign * {weight})",
        )

    additive_deltas = (
        explode_by_cut(changes)
        .groupBy(PERIOD, *CUT_KEY, "sign")
        .agg(F.expr(inline_records(map(build_delta_struct, KPIS))))
        .drop("sign")
    )
    distinct_deltas = (
        get_npi_references(changes)
        .selectExpr(*NPI_REFERENCE_KEY, "bigint(sign) AS moved", "0L AS after")
        .union(reference_counts.selectExpr(*NPI_REFERENCE_KEY, "0L", "reference_count"))
        .groupBy(*NPI_REFERENCE_KEY)
        .agg(
            F.expr(
                "double(int(sum(after) > 0) - int(sum(after - moved) > 0)) AS amount"
            )
        )
    )
    return additive_deltas.union(
        distinct_deltas.selectExpr(
            PERIOD, *CUT_KEY, f"'{_UNIQUE_NPI_KPI}'", "amount", "0D"
        )
    )


def compute_snapshots_from_totals(totals: DataFrame) -> DataFrame:
    """Add the ``compute_kpi_snapshots`` value columns to ``compute_kpi_deltas`` output summed by period and series."""
    actual_value = "IF(weight IS NULL, amount, coalesce(try_divide(amount, weight), 0))"
    is_rate = kpi_attribute("is_rate")
    return totals.selectExpr(
        "*",
        f"{period_end(PERIOD)} AS snapshot_date",
        f"{actual_value} AS actual_value",
        f"IF({is_rate}, amount, {actual_value}) AS numerator_value",
        f"IF({is_rate}, weight, NULL) AS denominator_value",
    )
