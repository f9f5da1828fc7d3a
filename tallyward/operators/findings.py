"""Track each failed directory audit until the listing next passes.

Rows are pre-aggregated by listing and date, so each window partition has at most one row per day even for a skewed NPI.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.config import AUDIT, DEFAULTS, Settings
from tallyward.functions.dates import period_end
from tallyward.functions.sql import literal
from tallyward.functions.text import all_non_blank
from tallyward.keys import ITEM_KEY, PERIOD
from tallyward.operators.events import fails_audit
from tallyward.operators.staging import filter_by_feed

_PRECEDING_AUDITS_WINDOW = f"""OVER (PARTITION BY {", ".join(ITEM_KEY)} ORDER BY audit_date
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""


def build_audit_findings(staged: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return one row per *finding*: a sequence of failing audit dates for a listing with no passing date between them.

    A date fails if any of its rows fails, including superseded and duplicate rows. The next passing date closes the
    finding. For an open finding, ``days_open`` is measured to the end of the latest period with audit rows, and is
    negative if the audit is dated after that. Rows missing an NPI, market or date are ignored, as are rows that
    neither fail nor pass.
    """
    audits = filter_by_feed(staged, AUDIT)
    as_of_date = period_end(literal(audits.agg(F.max(PERIOD)).first()[0]))
    daily_audits = (
        audits.filter(f"{all_non_blank(*ITEM_KEY)} AND audit_date IS NOT NULL")
        .withColumn("fails", F.expr(fails_audit(settings)))
        .filter("fails OR lower(audit_result) = 'pass'")
        .groupBy(*ITEM_KEY, "audit_date")
        .agg(F.expr("count_if(fails) AS failures"))
    )
    # Gaps and islands: a finding's failing dates and its closing date share the same count of preceding passes.
    return (
        daily_audits.withColumn(
            "passes", F.expr(f"count_if(failures = 0) {_PRECEDING_AUDITS_WINDOW}")
        )
        .groupBy(*ITEM_KEY, "passes")
        .agg(
            F.expr("min(audit_date) AS opened_date"),
            F.expr("max(IF(failures > 0, audit_date, NULL)) AS last_failed_date"),
            F.expr("max(IF(failures = 0, audit_date, NULL)) AS closed_date"),
            F.expr("sum(failures) AS failed_rows"),
        )
        .filter("failed_rows > 0")
        .drop("passes")
        .withColumn(
            "days_open",
            F.expr(f"datediff(coalesce(closed_date, {as_of_date}), opened_date)"),
        )
        .withColumn("over_sla", F.expr(f"days_open > {settings.sla_days}"))
    )
