"""Tests for model accuracy on held-out months, data leakage and cold-start behaviour."""

import math
import statistics

import pandas as pd
import pytest
from pyspark.ml import PipelineModel

from tallyward.models import cases
from tallyward.operators.events import build_events
from tallyward.plans.training import link_providers, train_and_score
from tallyward.queries import predictions
from tallyward.queries.inputs import Inputs
from tests.builders import audit, onboarding, roster, stage, table, values


def area_under_roc(labels, scores):
    num_positives = sum(labels)
    rank_sum = pd.Series(scores).rank()[list(labels)].sum()
    return (rank_sum - num_positives * (num_positives + 1) / 2) / (
        num_positives * (len(labels) - num_positives)
    )


@pytest.mark.parametrize(
    ("report", "label", "least_area"),
    [
        (predictions.sla_breach_risk, "breached_next", 0.75),
        (predictions.audit_failure_risk, "audit_flagged", 0.63),
    ],
)
def test_risk_models_meet_minimum_holdout_auc_and_are_calibrated(
    spark, medium_tables, tmp_path, report, label, least_area
):
    scored_cases = report(spark, medium_tables, str(tmp_path)).collect()
    assert all(0 <= case.risk <= 1 for case in scored_cases)
    labels, scores = zip(
        *((case[label], case.risk) for case in scored_cases if case[label] is not None)
    )
    assert area_under_roc(labels, scores) >= least_area
    assert abs(statistics.mean(scores) - statistics.mean(labels)) <= 0.1
    metrics = spark.read.json(str(tmp_path / "quality")).first()
    assert metrics.area_under_roc == pytest.approx(
        area_under_roc(labels, scores), abs=0.01
    )


def test_turnaround_model_beats_median_baseline_and_scores_identically_after_reload(
    spark, medium_tables, tmp_path
):
    scored_pdf = predictions.turnaround_estimate(
        spark, medium_tables, str(tmp_path)
    ).toPandas()
    cases_df = cases.build_turnaround_cases(Inputs(spark, medium_tables).events)
    is_holdout = f"reporting_period >= '{scored_pdf.reporting_period.min()}'"
    median = statistics.median(
        values(cases_df.where(f"NOT {is_holdout}"), "turnaround_days")
    )
    mae = (scored_pdf.predicted_days - scored_pdf.turnaround_days).abs().mean()
    assert mae <= 0.85 * (scored_pdf.turnaround_days - median).abs().mean()
    rescored_df = cases.TURNAROUND_MODEL.score(
        PipelineModel.load(str(tmp_path / "model")), cases_df.where(is_holdout)
    )
    assert values(rescored_df, "predicted_days") == sorted(scored_pdf.predicted_days)


def test_audit_features_use_only_earlier_audits(spark):
    rows = [
        roster(),
        audit(audit_result="fail"),
        roster("2025-02"),
        roster("2025-03"),
        audit("2025-03"),
    ]
    staged_df = stage(spark, *rows)
    cases_df = cases.build_audit_cases(build_events(staged_df), staged_df)
    feature_columns = ("flagged_last_time", "times_flagged", "times_passed")
    assert values(cases_df, "reporting_period", "audit_flagged", *feature_columns) == [
        ("2025-01", True, None, 0, 0),
        ("2025-02", None, True, 1, 0),
        ("2025-03", False, True, 1, 0),
    ]


def test_breach_observed_in_scoring_month_does_not_leak_into_training(spark, tmp_path):
    rows = []
    items = [
        ("2025-01", "a", "1/9/2025"),
        ("2025-02", "a", "1/9/2025"),
        ("2025-02", "b", "2/9/2025"),
    ]
    for period, npi, received_date in items:
        rows.append(roster(period, provider_npi=npi))
        rows.append(
            onboarding(
                period,
                provider_npi=npi,
                workflow_status="pending",
                received_date=received_date,
            )
        )
    open_cases_df = cases.build_sla_breach_cases(build_events(stage(spark, *rows)))
    assert values(open_cases_df, "provider_npi", "breached_next") == [
        ("a", True),
        ("b", None),
    ]
    scored_df = train_and_score(
        cases.SLA_BREACH_MODEL, open_cases_df, ["2025-02"], str(tmp_path)
    )
    assert values(scored_df, "provider_npi", "risk") == [("b", pytest.approx(0.5))]


def test_turnaround_is_estimated_without_any_history(spark, tmp_path):
    case = onboarding(
        received_date="2025-01-02", completed_date="2025-01-09", owner_name=None
    )
    staged_df = stage(spark, roster(), case)
    scored_df = train_and_score(
        cases.TURNAROUND_MODEL,
        cases.build_turnaround_cases(build_events(staged_df)),
        ["2025-01"],
        str(tmp_path),
    )
    assert 0 <= scored_df.first().predicted_days < math.inf


def test_linkage_matches_held_out_providers(spark, medium_tables, tmp_path):
    inputs = Inputs(spark, medium_tables)
    name_by_npi = dict(
        values(inputs.table("ref_providers"), "provider_npi", "provider_name")
    )
    suggestions_df = predictions.provider_record_linkage(
        spark, medium_tables, str(tmp_path)
    )
    rows = suggestions_df.join(
        inputs.roster, ["reporting_period", "source_file_name", "source_row_num"]
    ).collect()
    assert all(
        (
            (row.confidence is None)
            if row.suggested_npi is None
            else (0 <= row.confidence <= 1)
        )
        for row in rows
    )
    labeled_rows = [row for row in rows if row.known_npi]
    name_variant_rows = [
        row
        for row in labeled_rows
        if row.provider_name != name_by_npi[row.known_npi].strip()
    ]
    accuracy = statistics.mean(
        row.suggested_npi == row.known_npi for row in labeled_rows
    )
    assert accuracy >= 0.95
    assert (
        statistics.mean(row.suggested_npi == row.known_npi for row in name_variant_rows)
        >= 0.7
    )
    assert spark.read.json(
        str(tmp_path / "quality")
    ).first().share_right == pytest.approx(accuracy)


@pytest.mark.usefixtures("as_if_large")
def test_linkage_disambiguates_same_name_providers_without_using_npi(spark, tmp_path):
    providers = [
        {"provider_npi": f"n{i}", "provider_name": "Ada Quill", "market_name": f"M{i}"}
        for i in range(300)
    ]
    providers.append(
        {"provider_npi": "bo", "provider_name": " Bo Réed, MD ", "market_name": "North"}
    )
    providers.append(
        {
            "provider_npi": "li",
            "provider_name": "Li Wu",
            "market_name": "North",
            "team_code": "T1",
        }
    )
    providers += [
        {
            "provider_npi": team,
            "provider_name": "Cy Marsh",
            "market_name": "North",
            "team_code": team,
        }
        for team in ("T1", "T2", "T3")
    ]
    staged_df = stage(
        spark,
        roster(provider_name="DR. ADA  QUILL", market_name="M77", provider_npi="n1"),
        roster(provider_name="Ada Qiull", market_name="M78", provider_npi=None),
        roster(provider_name="Bo Reed"),
        roster(provider_name="Bo Réed, MD and the night staff"),
        roster(provider_name="Nobody Known", provider_npi="bo"),
        roster(provider_name="???"),
        roster(provider_name="Cy Marsh", team_code="T2"),
        roster(provider_name="Li Wu and the night staff"),
        roster(provider_name=" "),
    )
    suggestions_df = link_providers(
        staged_df, table(spark, "ref_providers", providers), ["2025-01"], str(tmp_path)
    )
    expected = ["n77", "n78", "bo", "bo", None, None, "T2", "li"]
    assert values(suggestions_df, "source_row_num", "suggested_npi") == list(
        enumerate(expected, 1)
    )
