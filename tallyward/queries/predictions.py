"""Predictions for the six most recent months, from models trained on earlier months."""

from pyspark.sql import DataFrame, SparkSession

from tallyward.keys import ITEM_KEY, PERIOD
from tallyward.models import cases
from tallyward.models.linear import LinearModel
from tallyward.operators.staging import list_event_periods
from tallyward.plans.training import link_providers, train_and_score
from tallyward.queries.inputs import Inputs
from tallyward.runtime import scratch_path

SCORED_MONTHS = 6


def sla_breach_risk(
    spark: SparkSession, folder: str, model_dir: str | None = None
) -> DataFrame:
    """Predict the risk that open work items still within the SLA will be in breach at the next month end."""
    inputs = Inputs(spark, folder)
    predictions = _score(
        inputs,
        cases.SLA_BREACH_MODEL,
        cases.build_sla_breach_cases(inputs.events),
        model_dir,
    )
    return predictions.select(
        PERIOD, *ITEM_KEY, "backlog_age_days", "breached_next", "risk"
    )


def turnaround_estimate(
    spark: SparkSession, folder: str, model_dir: str | None = None
) -> DataFrame:
    """Return predicted and actual turnaround days for recently completed onboarding cases."""
    inputs = Inputs(spark, folder)
    predictions = _score(
        inputs,
        cases.TURNAROUND_MODEL,
        cases.build_turnaround_cases(inputs.events),
        model_dir,
    )
    return predictions.select(PERIOD, *ITEM_KEY, "turnaround_days", "predicted_days")


def audit_failure_risk(
    spark: SparkSession, folder: str, model_dir: str | None = None
) -> DataFrame:
    """Predict each listing's probability of failing an audit, so the riskiest can be prioritized."""
    inputs = Inputs(spark, folder)
    predictions = _score(
        inputs,
        cases.AUDIT_FAILURE_MODEL,
        cases.build_audit_cases(inputs.lean_events, inputs.staged),
        model_dir,
    )
    return predictions.select(PERIOD, *ITEM_KEY, "audit_flagged", "risk")


def provider_record_linkage(
    spark: SparkSession, folder: str, model_dir: str | None = None
) -> DataFrame:
    """Link recent roster rows to known providers to recover missing or incorrect NPIs."""
    inputs = Inputs(spark, folder)
    scored_periods = list_event_periods(inputs.roster)[-SCORED_MONTHS:]
    model_dir = model_dir or scratch_path(spark, "model")
    suggestions = link_providers(
        inputs.roster, inputs.table("ref_providers"), scored_periods, model_dir
    )
    return suggestions.select(
        PERIOD,
        "source_file_name",
        "source_row_num",
        "known_npi",
        "suggested_npi",
        "confidence",
    )


def _score(
    inputs: Inputs, model: LinearModel, dataset: DataFrame, model_dir: str | None
) -> DataFrame:
    model_dir = model_dir or scratch_path(inputs.spark, "model")
    return train_and_score(model, dataset, inputs.periods[-SCORED_MONTHS:], model_dir)
