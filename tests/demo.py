"""Three months of landing files for a small provider network, using the fictional demo rows in FIXTURES.md."""

from pathlib import Path

from pyspark.sql import SparkSession

from tests.builders import make_csv_bytes, table, make_workbook_bytes

PERIODS = ("2026-02", "2026-03", "2026-04")

# A tuple holds a cell's February, March and April values. An integer is a day of the month in the period.
PROVIDERS = [
    ["Allied Cardiology Group", "1234567893", "Cardiology", "Nashville", "TEAM_A"],
    ["Children's Primary Partners", "1234567802", "Pediatrics", "Nashville", "TEAM_A"],
    ["Volunteer Orthopedics", "12345", "Orthopedics", "Knoxville", "TEAM_B"],
    ["Memphis Oncology Center", None, "Oncology", "Memphis", "TEAM_B"],
    [
        "Chattanooga Family Care",
        "1234567890",
        "Family Medicine",
        "Chattanooga",
        "TEAM_C",
    ],
]
ROSTER = [
    [
        "Provider Name",
        "NPI",
        "Specialty",
        "Market",
        "Team",
        "Roster Status",
        "Effective Date",
        "Phone",
        "Address",
    ],
    [
        *PROVIDERS[0],
        ("in_review", "ready_for_directory", "ready_for_directory"),
        5,
        "615-555-0101",
        "100 Market St",
    ],
    [
        *PROVIDERS[1],
        ("pending", "in_review", "in_review"),
        8,
        "615-555-0102",
        "200 Oak St",
    ],
    [
        *PROVIDERS[1],
        ("pending", "in_review", "in_review"),
        8,
        "615-555-0102",
        "200 Oak St",
    ],
    [*PROVIDERS[2], "pending", 12, "865-555-0110", "10 Summit Rd"],
    [*PROVIDERS[3], "onboarding", 15, "901-555-0111", "50 River Ave"],
    [
        *PROVIDERS[4],
        ("pending", "ready_for_directory", "mystery_status"),
        18,
        "423-555-0112",
        "75 Walnut St",
    ],
]
ONBOARDING = [
    [
        "NPI",
        "Market",
        "Team",
        "Owner",
        "Intake Date",
        "Completion Date",
        "Onboarding Stage",
    ],
    [
        "1234567893",
        "Nashville",
        "TEAM_A",
        "Alex Carter",
        1,
        (None, 7, 6),
        ("in_review", "completed", "completed"),
    ],
    [
        "1234567802",
        "Nashville",
        "TEAM_A",
        "Alex Carter",
        ("2026-01-03", "2026-02-05", "2026-03-01"),
        None,
    ]
    + [("pending", "in_review", "in_review")],
    ["12345", "Knoxville", "TEAM_B", "Jordan Lee", 10, 8, "pending"],
    [
        "1234567890",
        "Chattanooga",
        "TEAM_C",
        ("Riley Morgan", "Riley Morgan", None),
        16,
        (None, 20, None),
    ]
    + [("pending", "completed", "mystery_status")],
]
AUDIT = [
    ["NPI", "Market", "Audit Date", "Audit Result", "Issue Type", "Directory Status"],
    ["1234567893", "Nashville", 20, ("fail", "pass", "pass"), None, "published"],
    ["1234567802", "Nashville", 20, "fail", "missing_phone", "in_review"],
    [
        "1234567890",
        "Chattanooga",
        21,
        ("fail", "pass", "pass"),
        ("bad_address", None, None),
    ]
    + [("in_review", "published", "published")],
]
TEAM_BY_MARKET = {
    "Nashville": "TEAM_A",
    "Knoxville": "TEAM_B",
    "Memphis": "TEAM_B",
    "Chattanooga": "TEAM_C",
}


def write_landing_files(root: Path) -> None:
    for period_index, period in enumerate(PERIODS):
        folder = root / period
        suffix = period.replace("-", "_")
        folder.mkdir(parents=True)
        (folder / f"provider_roster_{suffix}.csv").write_bytes(
            make_csv_bytes(_render_sheet_rows(ROSTER, period_index))
        )
        (folder / f"onboarding_tracker_{suffix}.xlsx").write_bytes(
            make_workbook_bytes(_render_sheet_rows(ONBOARDING, period_index))
        )
        (folder / f"directory_audit_{suffix}.csv").write_bytes(
            make_csv_bytes(_render_sheet_rows(AUDIT, period_index))
        )


def write_reference_tables(spark: SparkSession, folder: Path) -> None:
    fields = (
        "provider_name",
        "provider_npi",
        "specialty_name",
        "market_name",
        "team_code",
    )
    tables = {
        "ref_markets": [
            {"market_name": market, "allowed_teams": [team]}
            for market, team in TEAM_BY_MARKET.items()
        ],
        "ref_teams": [{"team_code": team} for team in set(TEAM_BY_MARKET.values())],
        "ref_providers": [dict(zip(fields, PROVIDERS[i])) for i in (0, 1, 4)],
    }
    for name, rows in tables.items():
        table(spark, name, rows).write.parquet(str(folder / f"{name}.parquet"))


def _render_sheet_rows(rows: list[list], period_index: int) -> list[list[str | None]]:
    def render_cell(cell):
        value = cell[period_index] if isinstance(cell, tuple) else cell
        return (
            f"{PERIODS[period_index]}-{value:02}" if isinstance(value, int) else value
        )

    return [[render_cell(cell) for cell in row] for row in rows]
