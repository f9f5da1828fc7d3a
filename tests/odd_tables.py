"""Synthetic input tables sampled from a small set of edge-case values, so that rare combinations occur often."""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyward.config import AUDIT, DATE_FIELDS, ONBOARDING, ROSTER, STANDARD_FEEDS
from tallyward.sources.tables import SCHEMAS
from tests.builders import NPI, OTHER_NPI, THIRD_NPI

BLANKS = [None, "", " ", "N/A"]
# The last two values sort differently by code point than by UTF-16 code unit.
MARKETS = [
    "North",
    "North",
    "north",
    "All",
    'O\'Neil, "Upper"\nSide',
    "\N{FULLWIDTH LATIN CAPITAL LETTER A}",
    "𝐀",
]
TEAMS = ["T1", "T1", "T2", "T3", "t1"]
DATES = [
    "2024-10-31",
    "2024-12-01 08:00:00",
    "1/2/2025",
    "2025-03-20",
    "2025-02-30",
    "0001-01-01",
    "9999-12-31",
]
VALUES_BY_FIELD = {
    "provider_name": ["Ada Quill", "ADA QUILL", "Bo\\Reed"],
    "provider_npi": [
        NPI,
        NPI,
        f" {NPI}\t",
        OTHER_NPI,
        THIRD_NPI,
        "0000000006",
        "1234567839",
        "123456789",
        "x,%s",
    ],
    "specialty_name": ["Urology", "None "],
    "market_name": MARKETS,
    "team_code": TEAMS,
    "workflow_status": [
        "pending",
        "received",
        "in_review",
        "completed",
        "published",
        "published",
        "qa-sla_2nd",
    ],
    "audit_result": ["pass", "PASS", "Fail", "skipped"],
    "audit_issue_type": [None, None, "address"],
    "owner_name": ["Kim", "Lee"],
    "phone_number": ["615-555-0101", "+1 615 555 0102", "1111111111", "555"],
    "address_line": ["1 Elm Way", "1  elm\nway", "2 Oak Way"],
    **dict.fromkeys(DATE_FIELDS, DATES),
}
# Some months lack a feed, two lack the roster, and 2025-02 is missing altogether.
FEEDS_BY_PERIOD = {
    "2024-09": [ROSTER, ONBOARDING, AUDIT],
    "2024-10": [ROSTER, AUDIT],
    "2024-11": [ROSTER, ONBOARDING],
    "2024-12": [ROSTER, ONBOARDING, AUDIT],
    "2025-01": [ROSTER, ONBOARDING, AUDIT],
    "2025-03": [ONBOARDING, AUDIT],
    "2025-04": [ROSTER, ONBOARDING, AUDIT],
    "2025-05": [ONBOARDING, AUDIT],
}
TIMESTAMPS = [datetime(2025, 6, 1) + timedelta(days=days) for days in range(4)]


def write_edge_case_tables(output_dir: Path, seed: int = 0) -> None:
    choice = random.Random(seed).choice
    periods = list(FEEDS_BY_PERIOD)

    def sample_value(field):
        return choice(VALUES_BY_FIELD[field] * 3 + BLANKS)

    tables = {
        feed.name: [
            {
                "reporting_period": period,
                "source_file_name": choice(["a", "B", "é,:"]),
                "source_row_num": row_num,
            }
            | {
                "landed_at": choice(
                    TIMESTAMPS[2:] if feed.name == ROSTER else TIMESTAMPS[1:]
                )
            }
            | {field: sample_value(field) for field in feed.aliases}
            for period in periods
            for row_num in range(1, choice([12, 60, 90]))
            if feed.name in FEEDS_BY_PERIOD[period]
        ]
        for feed in STANDARD_FEEDS
    }
    tables["ref_markets"] = [
        {"market_name": name, "allowed_teams": teams}
        for name, teams in {
            "North": ["T1", None, "T1"],
            "All": [],
            "": ["T2"],
            "𝐀": None,
        }.items()
    ]
    tables["ref_teams"] = [
        {"team_code": code, "team_name": name}
        for code, name in {"T1": "T3", "T2": None, "": "Nobody"}.items()
    ]
    tables["ref_providers"] = [
        {
            field: sample_value(field)
            for field in ("provider_name", "market_name", "team_code", "specialty_name")
        }
        | {"provider_npi": npi}
        for npi in (NPI, OTHER_NPI, "123456789", "")
    ]
    tables["refresh_runs"] = [
        {
            "run_id": run_id,
            "reporting_period": choice(periods),
            "run_started_at": choice(TIMESTAMPS + TIMESTAMPS[2:]),
        }
        | {"run_finished_at": choice([None, *TIMESTAMPS])}
        | {"run_status": choice(["success"] * 6 + ["failed", "running", "Success"])}
        for run_id in range(990, 1_050, 2)
    ]
    tables["kpi_targets"] = [
        {
            "target_id": target_id,
            "kpi_code": choice(["avg_turnaround_days", "completed_records", "unknown"]),
        }
        | {
            "cut_type": choice(["overall", "market"]),
            "cut_name": choice(["All", "North"]),
            "from_period": choice(periods),
        }
        | {"target_value": choice([None, float("nan"), float("inf"), -1.0, 0.0, 3.0])}
        for target_id in range(60)
    ]
    responses = [
        {"executive_summary": "Fine.", "risks": risks}
        for risks in ([], ["a\nb", "é"], [None], None, "a")
    ]
    tables["draft_responses"] = [
        {
            "draft_id": draft_id,
            "run_id": choice(range(990, 1_000)),
            "model_provider": "acme",
            "model_name": "scribe",
        }
        | {
            "response_json": choice(
                [None, "{", *map(json.dumps, responses + responses[:2] * 3)]
            ),
            "created_at": choice(TIMESTAMPS),
        }
        for draft_id in range(40)
    ]
    tables["draft_reviews"] = 2 * [
        {
            "review_id": review_id,
            "draft_id": choice(range(45)),
            "reviewer_name": sample_value("owner_name"),
        }
        | {
            "review_status": choice(["approved", "rejected", "approved ", None]),
            "reviewed_at": choice(TIMESTAMPS),
        }
        for review_id in range(200)
    ]
    write_tables(output_dir, tables)


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> None:
    """Write every input table as Parquet. Tables missing from ``tables`` are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
