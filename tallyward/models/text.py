"""Text models that draft commentary."""

import json
from collections.abc import Callable
from dataclasses import dataclass

from tallyward.catalog import KPIS, LOWER_IS_BETTER

_LOWER_IS_BETTER = {kpi.name for kpi in KPIS if kpi.target_direction == LOWER_IS_BETTER}


@dataclass(frozen=True)
class TextModel:
    """A text generation model.

    ``complete(instructions, payload_json)`` returns the model's response. It runs on executors and must be picklable.
    """

    provider: str
    name: str
    complete: Callable[[str, str], str]


def _render_template(instructions: str, payload_json: str) -> str:
    payload = json.loads(payload_json)
    improved, worsened = [], []
    for kpi in payload["overall_kpis"]:
        if change := kpi["variance_value"]:
            callouts = (
                improved
                if (change < 0) == (kpi["kpi_name"] in _LOWER_IS_BETTER)
                else worsened
            )
            previous, current = (
                f"{round(kpi[name], 3):,.15g}"
                for name in ("prior_period_value", "actual_value")
            )
            callouts.append(f"{kpi['kpi_name']} went from {previous} to {current}.")
    actions = [
        f"Check the listings in {market['market_name']}, where {market['qa_issue_rate']:.0%} have a QA issue."
        for market in payload["top_market_outliers"]
        if market["qa_issue_rate"] > 0
    ]
    issue_count = sum(rule["issue_count"] for rule in payload["validation_counts"])
    return json.dumps(
        {
            "executive_summary": payload["deterministic_commentary"].replace("\n", " "),
            "positive_callouts": improved,
            "risks": worsened,
            "actions": actions,
            "review_cautions": (
                [f"{issue_count:,} validation issue(s) are still open."]
                if issue_count
                else []
            ),
        }
    )


# A rule-based fallback for deployments that are not allowed to send data to a hosted model.
TEMPLATE_MODEL = TextModel("built_in", "template", _render_template)
