"""Tests for KPI snapshots by cut (overall, market or team), time series and targets."""

from collections import defaultdict
from datetime import date

from tallyward import Settings
from tallyward.operators import scorecards, series, sketches, targets
from tallyward.operators.events import build_events
from tallyward.operators.kpis import compute_kpi_snapshots
from tallyward.queries.kpis import (
    approx_distinct_providers,
    approx_turnaround_percentiles,
)
from tests.builders import frame, roster, stage, table, values

MONTHS = [f"2025-{month:02}" for month in range(1, 7)]
SNAPSHOT_SCHEMA = "reporting_period string, cut_type string, cut_name string, kpi_code string, actual_value double"


def make_backlog_series(spark, *counts):
    """Build monthly backlog snapshots for one market, starting in January. None marks a month without events."""
    rows = [
        (month, "market", "North", "open_backlog_count", count)
        for month, count in zip(MONTHS, counts)
    ]
    return frame(spark, SNAPSHOT_SCHEMA, [row for row in rows if row[-1] is not None])


def test_blank_segments_count_toward_overall_without_their_own_cut(spark):
    staged_df = stage(
        spark,
        roster(),
        roster(market_name="All"),
        roster(market_name=None, team_code=" "),
        roster(market_name=" ", provider_npi=" "),
        roster(provider_npi=None),
    )
    snapshots_df = compute_kpi_snapshots(build_events(staged_df))
    unique_npi_df = snapshots_df.filter("kpi_code = 'unique_npi_rate'")
    assert values(
        unique_npi_df, "cut_type", "cut_name", "numerator_value", "denominator_value"
    ) == [
        ("market", "All", 1, 1),
        ("market", "North", 1, 2),
        ("overall", "All", 2, 5),
        ("team", "T1", 2, 4),
    ]
    assert (
        values(snapshots_df.filter("kpi_code = 'avg_turnaround_days'"), "actual_value")
        == [0.0] * 4
    )
    cut_filters = [
        {},
        {"market": "All"},
        {"team": "T1"},
        {"market": "North", "team": "T1"},
    ]
    denominators = [
        values(scorecards.select_cut(unique_npi_df, **cut), "denominator_value")
        for cut in cut_filters
    ]
    assert denominators == [[5], [1], [4], []]


def test_variance_skips_missing_months_but_month_over_month_delta_does_not(spark):
    snapshots_df = make_backlog_series(spark, 0, 4, None, 2, 2)
    variance_df = series.with_variance(snapshots_df)
    assert values(
        variance_df,
        "reporting_period",
        "prior_period",
        "variance_pct",
        "variance_state",
    ) == [
        ("2025-01", None, None, "no_prior"),
        ("2025-02", "2025-01", None, "unfavorable"),
        ("2025-04", "2025-02", -0.5, "favorable"),
        ("2025-05", "2025-04", 0.0, "neutral"),
    ]
    deltas = values(
        series.compute_month_over_month_deltas(snapshots_df),
        "reporting_period",
        "prior_month_value",
    )
    assert deltas == [
        ("2025-01", None),
        ("2025-02", 0),
        ("2025-04", None),
        ("2025-05", 2),
    ]
    assert [
        text
        for _, text in values(
            scorecards.scorecard(variance_df), "reporting_period", "interpretation"
        )
    ] == [
        "No prior period",
        "Needs attention · +4",
        "Favorable · -2",
        "No material change · +0",
    ]


def test_forecasts_use_row_based_window_and_continue_through_missing_months(spark):
    snapshots_df = make_backlog_series(spark, 1, None, 2, 6, None, 10)
    forecasts_df = series.compute_rolling_forecasts(snapshots_df, MONTHS)
    assert values(
        forecasts_df, "forecast_period", "forecast_value", "lower_bound", "upper_bound"
    ) == [
        (date(2025, 5, 31), 3, 1, 6),
        (date(2025, 6, 30), 3, 1, 6),
        (date(2025, 7, 31), 6, 2, 10),
    ]
    assert tuple(series.compute_forecast_accuracy(snapshots_df, MONTHS).first())[
        3:
    ] == (1, 7.0, 4.0, 0.7, 0.0)
    longer_window_df = series.compute_rolling_forecasts(
        snapshots_df, MONTHS, Settings(forecast_window=4)
    )
    assert values(longer_window_df, "model_name", "forecast_value") == [
        ("rolling_avg_4", 4.75)
    ]


def test_headline_cards_show_unavailable_for_months_without_data(spark):
    cards_df = scorecards.build_headline_cards(
        series.with_variance(make_backlog_series(spark, None, 1234, None, 5)),
        MONTHS[:5],
    )
    card_texts = [
        text for _, text in values(cards_df, "reporting_period", "current_text")
    ]
    assert card_texts == ["Unavailable", "1,234", "Unavailable", "5", "Unavailable"]


def test_latest_target_applies_and_null_or_nan_clears_it(spark):
    entries = [
        (2, "2025-02", 100.0),
        (1, "2025-02", 1.0),
        (3, "2025-05", None),
        (4, "2025-06", float("nan")),
    ]
    series_key = {
        "kpi_code": "open_backlog_count",
        "cut_type": "market",
        "cut_name": "North",
    }
    target_rows = [
        series_key | dict(zip(("target_id", "from_period", "target_value"), entry))
        for entry in entries
    ]
    variance_df = series.with_variance(
        make_backlog_series(spark, 1, 100, 105, 120, 1, 1)
    )
    health_df = targets.with_health_status(
        variance_df, table(spark, "kpi_targets", target_rows)
    )
    assert [
        row[1:]
        for row in values(
            health_df, "reporting_period", "target_value", "operational_health_status"
        )
    ] == [
        (None, "SLA_RISK_ACTION_REQUIRED"),
        (100, "ON_TARGET"),
        (100, "WITHIN_TOLERANCE"),
        (100, "SLA_RISK_ACTION_REQUIRED"),
        (None, "SLA_RISK_ACTION_REQUIRED"),
        (None, "SLA_RISK_ACTION_REQUIRED"),
    ]


def test_sketches_count_empty_npis_but_not_null_ones(spark):
    rows = [
        roster(provider_npi=" "),
        roster("2025-12", provider_npi=None),
        roster("2026-01"),
    ]
    events_df = build_events(stage(spark, *rows))
    overall_df = sketches.estimate_distinct_providers(events_df).filter(
        "cut_type = 'overall'"
    )
    estimates = values(
        overall_df, "reporting_period", "npis_in_period", "npis_trailing_year"
    )
    assert estimates == [("2025-01", 1, 1), ("2025-12", 0, 1), ("2026-01", 1, 1)]


def events_by_cut(expected):
    cuts = defaultdict(list)
    for event in expected.rows("event_fact"):
        for cut in (
            ("overall", "All"),
            ("market", event["market_name"]),
            ("team", event["team_code"]),
        ):
            if cut[1]:
                cuts[event["reporting_period"], *cut].append(event)
    return dict(cuts)


def test_distinct_estimates_are_close_to_exact_counts(
    spark, medium_tables, medium_expected
):
    cuts = events_by_cut(medium_expected)
    periods = {key[0] for key in cuts}
    estimates = approx_distinct_providers(spark, medium_tables).collect()
    assert {row[:3]: row.event_count for row in estimates} == {
        key: len(events) for key, events in cuts.items()
    }
    for row in estimates:
        prior_year_period = (
            f"{int(row.reporting_period[:4]) - 1}{row.reporting_period[4:]}"
        )
        trailing_year = [
            period
            for period in periods
            if prior_year_period < period <= row.reporting_period
        ]
        for estimate, months in (
            (row.npis_in_period, [row.reporting_period]),
            (row.npis_trailing_year, trailing_year),
        ):
            npis = {
                event["provider_npi"]
                for month in months
                for event in cuts.get((month, *row[1:3]), [])
            } - {None}
            assert abs(estimate - len(npis)) <= max(2, 0.05 * len(npis))


def test_percentile_rank_error_is_within_one_percent(
    spark, medium_tables, medium_expected
):
    durations = {}
    for key, events in events_by_cut(medium_expected).items():
        for measure, flag in (
            ("turnaround_days", "completion_flag"),
            ("backlog_age_days", "backlog_flag"),
        ):
            if days := [
                event[measure]
                for event in events
                if event[flag] and event[measure] is not None
            ]:
                durations[*key, measure] = days
    estimates = approx_turnaround_percentiles(spark, medium_tables).collect()
    assert sorted(row[:4] for row in estimates) == sorted(durations)
    for row in estimates:
        days = durations[row[:4]]
        assert (row.value_count, row.min_days, row.max_days) == (
            len(days),
            min(days),
            max(days),
        )
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.95, row.p95)):
            assert estimate in days
            assert sum(day <= estimate for day in days) >= (quantile - 0.01) * len(days)
            assert sum(day < estimate for day in days) <= (quantile + 0.01) * len(days)
