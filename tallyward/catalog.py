"""KPI catalog. Each definition includes the SQL that computes it, which keeps metadata and logic in sync."""

from dataclasses import dataclass

from tallyward.functions.sql import Sql, literal, switch

HIGHER_IS_BETTER = "higher_is_better"
LOWER_IS_BETTER = "lower_is_better"
MANAGER = "provider_operations_manager"
ANALYST = "provider_data_analyst"
_COMPLETED_TURNAROUND = "IF(completion_flag, turnaround_days, NULL)"


@dataclass(frozen=True)
class Kpi:
    """A KPI definition.

    ``measure`` aggregates the events in one cut (overall, market or team). Percent KPIs divide it by the event count.
    Measures are additive across disjoint sets of NPIs, except for means, which set ``averaged`` to their input expression.
    """

    code: str
    name: str
    description: str
    display_format: str
    target_direction: str
    owner_role: str
    formula_text: str
    measure: Sql
    averaged: Sql | None = None

    @property
    def is_rate(self) -> bool:
        return self.display_format == "percent"


KPIS = (
    Kpi(
        code="total_records_received",
        name="Total Records Received",
        description="How much provider work the month brought.",
        display_format="integer",
        target_direction=HIGHER_IS_BETTER,
        owner_role=MANAGER,
        formula_text="Number of work items",
        measure="count(*)",
    ),
    Kpi(
        code="completed_records",
        name="Completed Records",
        description="How much of the month's work is finished.",
        display_format="integer",
        target_direction=HIGHER_IS_BETTER,
        owner_role=MANAGER,
        formula_text="Number of completed work items",
        measure="count_if(completion_flag)",
    ),
    Kpi(
        code="completion_rate",
        name="Completion Rate",
        description="Whether finished work keeps pace with the volume.",
        display_format="percent",
        target_direction=HIGHER_IS_BETTER,
        owner_role=MANAGER,
        formula_text="Completed work items divided by all work items",
        measure="count_if(completion_flag)",
    ),
    Kpi(
        code="avg_turnaround_days",
        name="Average Turnaround Days",
        description="How long a provider waits for onboarding to finish.",
        display_format="days",
        target_direction=LOWER_IS_BETTER,
        owner_role=ANALYST,
        formula_text="Mean days from receipt to completion of completed work items, 0 without any",
        measure=f"coalesce(avg({_COMPLETED_TURNAROUND}), 0)",
        averaged=_COMPLETED_TURNAROUND,
    ),
    Kpi(
        code="open_backlog_count",
        name="Open Backlog Count",
        description="How much work carries over into the next month.",
        display_format="integer",
        target_direction=LOWER_IS_BETTER,
        owner_role=MANAGER,
        formula_text="Number of work items that are not completed",
        measure="count_if(backlog_flag)",
    ),
    Kpi(
        code="backlog_over_sla_count",
        name="Backlog Over SLA Count",
        description="How much open work has waited longer than promised.",
        display_format="integer",
        target_direction=LOWER_IS_BETTER,
        owner_role=MANAGER,
        formula_text="Number of open work items older than the SLA at month end",
        measure="count_if(backlog_over_sla_flag)",
    ),
    Kpi(
        code="qa_issue_rate",
        name="QA Issue Rate",
        description="How often audits find the directory to be wrong.",
        display_format="percent",
        target_direction=LOWER_IS_BETTER,
        owner_role=ANALYST,
        formula_text="Work items with a failed audit or an audit finding divided by all work items",
        measure="count_if(qa_issue_flag)",
    ),
    Kpi(
        code="required_field_completeness_rate",
        name="Required Field Completeness Rate",
        description="How much work arrives with the details needed to act on it.",
        display_format="percent",
        target_direction=HIGHER_IS_BETTER,
        owner_role=ANALYST,
        formula_text="Work items with a name, NPI, market and status divided by all work items",
        measure="count_if(required_field_complete_flag)",
    ),
    Kpi(
        code="unique_npi_rate",
        name="Unique NPI Rate",
        description="How far work items stand for different providers.",
        display_format="percent",
        target_direction=HIGHER_IS_BETTER,
        owner_role=ANALYST,
        formula_text="Distinct NPIs divided by all work items",
        # NPIs are unique within a market, so only the other cuts need to shuffle them for a distinct count.
        measure="""count(IF(cut_type = 'market', provider_npi, NULL))
            + count(DISTINCT IF(cut_type = 'market', NULL, provider_npi))""",
    ),
)
KPI_BY_CODE = {kpi.code: kpi for kpi in KPIS}

# Work item counts. These are additive across markets and teams, and are the KPIs that get forecast.
COUNT_KPIS = tuple(kpi for kpi in KPIS if kpi.display_format == "integer")
# KPI cards at the top of the executive summary, in left-to-right order.
HEADLINE_KPIS = tuple(
    KPI_BY_CODE[code]
    for code in (
        "total_records_received",
        "completion_rate",
        "open_backlog_count",
        "qa_issue_rate",
    )
)


def kpi_attribute(attribute: str) -> Sql:
    """Build an expression that looks up ``attribute`` in the catalog by the row's ``kpi_code``."""
    return switch(
        "kpi_code", {kpi.code: literal(getattr(kpi, attribute)) for kpi in KPIS}
    )


def kpi_position(kpis: tuple[Kpi, ...] = KPIS) -> Sql:
    """Build an expression for the 1-based position of the row's ``kpi_code`` in ``kpis``."""
    return switch(
        "kpi_code", {kpi.code: str(position) for position, kpi in enumerate(kpis, 1)}
    )
