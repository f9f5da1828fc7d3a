"""End-to-end CLI tests over three months, from landing files to published outputs and the operating review."""

import json

import pytest

from tallyward.cli import main
from tallyward.operators.runs import RUN_COUNT_COLUMNS
from tallyward.plans.review import OperatingReview
from tallyward.store import marts
from tallyward.store.warehouse import Warehouse
from tests import demo
from tests.builders import list_published_folders, values, read_published_files

EVIDENCE_FILES = (
    "evidence_kpi_snapshot.csv",
    "evidence_forecast.csv",
    "evidence_validation_issue.csv",
)
# Expected April values by cut, ordered by KPI code. Rates are (numerator, denominator) tuples.
APRIL_KPIS = {
    "All": [5, 1, 1, (1, 5), 4, (1, 5), (4, 5), 5, (4, 5)],
    "Chattanooga": [0, 0, 0, (0, 1), 1, (0, 1), (1, 1), 1, (1, 1)],
    "Knoxville": [0, 0, 0, (0, 1), 1, (0, 1), (1, 1), 1, (1, 1)],
    "Memphis": [0, 0, 0, (0, 1), 1, (0, 1), (0, 1), 1, (0, 1)],
    "Nashville": [5, 1, 1, (1, 2), 1, (1, 2), (2, 2), 2, (2, 2)],
    "TEAM_A": [5, 1, 1, (1, 2), 1, (1, 2), (2, 2), 2, (2, 2)],
    "TEAM_B": [0, 0, 0, (0, 2), 2, (0, 2), (1, 2), 2, (1, 2)],
    "TEAM_C": [0, 0, 0, (0, 1), 1, (0, 1), (1, 1), 1, (1, 1)],
}
APRIL_PRIORS = {
    "All": [5, 1, 2, 0.4, 3, 0.2, 0.8, 5, 0.8],
    "Chattanooga": [4, 0, 1, 1, 0, 0, 1, 1, 1],
    "Knoxville": [0, 0, 0, 0, 1, 0, 1, 1, 1],
    "Memphis": [0, 0, 0, 0, 1, 0, 0, 1, 0],
    "Nashville": [6, 1, 1, 0.5, 1, 0.5, 1, 2, 1],
    "TEAM_A": [6, 1, 1, 0.5, 1, 0.5, 1, 2, 1],
    "TEAM_B": [0, 0, 0, 0, 2, 0, 0.5, 2, 0.5],
    "TEAM_C": [4, 0, 1, 1, 0, 0, 1, 1, 1],
}
# Each tuple is (forecast, lower bound, upper bound).
APRIL_FORECASTS = {
    "All": [(1, 1, 1), (1, 0, 2), (4, 3, 5), (5, 5, 5)],
    "Chattanooga": [(0, 0, 0), (1 / 3, 0, 1), (2 / 3, 0, 1), (1, 1, 1)],
    "Knoxville": [(0, 0, 0), (0, 0, 0), (1, 1, 1), (1, 1, 1)],
    "Memphis": [(0, 0, 0), (0, 0, 0), (1, 1, 1), (1, 1, 1)],
    "Nashville": [(1, 1, 1), (2 / 3, 0, 1), (4 / 3, 1, 2), (2, 2, 2)],
    "TEAM_A": [(1, 1, 1), (2 / 3, 0, 1), (4 / 3, 1, 2), (2, 2, 2)],
    "TEAM_B": [(0, 0, 0), (0, 0, 0), (2, 2, 2), (2, 2, 2)],
    "TEAM_C": [(0, 0, 0), (1 / 3, 0, 1), (2 / 3, 0, 1), (1, 1, 1)],
}


def run_cli(site, command, *options):
    path_args = ["--store", str(site / "store"), "--published", str(site / "published")]
    if command == "refresh":
        path_args += ["--drops", str(site / "drops"), "--tables", str(site / "tables")]
    return main([command, *options, *path_args])


@pytest.fixture(scope="module")
def site(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("site")
    demo.write_landing_files(root / "drops")
    demo.write_reference_tables(spark, root / "tables")
    assert run_cli(root, "refresh", "--operator", "scheduler") == 0
    return root


@pytest.fixture
def warehouse(spark, site):
    return Warehouse(spark, str(site / "store"))


def read_april_lines(site, file_name, folder=""):
    (content,) = read_published_files(site / "published" / folder, "2026-04", file_name)
    return content.decode().splitlines()


def test_ledger_records_row_counts_for_each_month(warehouse):
    assert values(
        warehouse.ledger.current(), "reporting_period", *RUN_COUNT_COLUMNS
    ) == [
        ("2026-02", 3, 13, 5, 12, 72, 0),
        ("2026-03", 3, 13, 5, 10, 72, 0),
        ("2026-04", 3, 13, 5, 14, 72, 32),
    ]
    warehouse.check_integrity()


def test_commentary(site):
    assert read_april_lines(site, "commentary_preview.txt") == [
        "2026-04 operations summary:",
        "Processed 5 records with a 20% completion rate.",
        "Completion rate changed by -20% versus the prior period.",
        "Open backlog closed the month at 4 records, with 1 over SLA.",
        "Open backlog changed by +1 versus the prior period.",
        "QA issue rate was 20%; top logged issue type was `invalid_npi_checksum` (3 occurrence(s)).",
        "Nashville had the highest QA issue rate at 50%.",
    ]


def test_kpi_evidence(site):
    header, *records = (
        line.split(",") for line in read_april_lines(site, "evidence_kpi_snapshot.csv")
    )
    assert header[5:8] == ["actual_value", "target_value", "prior_period_value"]
    assert {record[3]: record[5:12] for record in records[:9]} == {
        "total_records_received": ["5", "", "5", "0", "0", "5", ""],
        "completed_records": ["1", "", "2", "-1", "-0.5", "1", ""],
        "completion_rate": ["0.2", "", "0.4", "-0.2", "-0.5", "1", "5"],
        "avg_turnaround_days": ["5", "", "5", "0", "0", "5", ""],
        "open_backlog_count": ["4", "", "3", "1", "0.333333333333", "4", ""],
        "backlog_over_sla_count": ["1", "", "1", "0", "0", "1", ""],
        "qa_issue_rate": ["0.2", "", "0.2", "0", "0", "1", "5"],
        "required_field_completeness_rate": ["0.8", "", "0.8", "0", "0", "4", "5"],
        "unique_npi_rate": ["0.8", "", "0.8", "0", "0", "4", "5"],
    }
    assert [record[2] for record in records[::9]] == [
        "All",
        *sorted(demo.TEAM_BY_MARKET),
        "TEAM_A",
        "TEAM_B",
        "TEAM_C",
    ]
    assert records[9][-1] == "Computed for 2026-04 cut `market::Chattanooga`."


def test_april_kpis_and_forecasts_match_expected_values(site):
    def format_numbers(*numbers):
        return ["" if number is None else f"{number:.12g}" for number in numbers]

    expected = []
    for cut, kpi_values in APRIL_KPIS.items():
        for kpi_value, prior in zip(kpi_values, APRIL_PRIORS[cut], strict=True):
            numerator, denominator = (
                kpi_value if isinstance(kpi_value, tuple) else (kpi_value, None)
            )
            actual = numerator / (denominator or 1)
            variance_pct = (actual - prior) / prior if prior else None
            expected.append(
                [
                    cut,
                    *format_numbers(
                        actual,
                        None,
                        prior,
                        actual - prior,
                        variance_pct,
                        numerator,
                        denominator,
                    ),
                ]
            )
    kpis, forecasts = (
        [line.split(",") for line in read_april_lines(site, name)[1:]]
        for name in EVIDENCE_FILES[:2]
    )
    assert [[record[2], *record[5:12]] for record in kpis] == expected
    expected = [
        [cut, *format_numbers(*forecast)]
        for cut, cut_forecasts in APRIL_FORECASTS.items()
        for forecast in cut_forecasts
    ]
    assert [[record[3], *record[7:]] for record in forecasts] == expected


def test_forecast_evidence(site):
    header, *records = read_april_lines(site, "evidence_forecast.csv")
    assert [record.split(",", 7)[-1] for record in records[:4]] == [
        "1,1,1",
        "1,0,2",
        "4,3,5",
        "5,5,5",
    ]
    assert read_published_files(
        site / "published", "2026-03", "evidence_forecast.csv"
    ) == [f"{header}\n".encode()]


def test_validation_evidence(site):
    records = [
        line.split(",")[1:3]
        for line in read_april_lines(site, "evidence_validation_issue.csv")[1:]
    ]
    assert [
        (location.replace("_2026_04", ""), issue_type)
        for location, issue_type in records
    ] == [
        ("onboarding_tracker.xlsx:3", "invalid_date_sequence"),
        ("onboarding_tracker.xlsx:3", "invalid_npi_format"),
        ("provider_roster.csv:4", "invalid_npi_format"),
        ("provider_roster.csv:5", "missing_required_field"),
        ("directory_audit.csv:3", "audit_onboarding_mismatch"),
        ("directory_audit.csv:3", "audit_onboarding_mismatch"),
        ("provider_roster.csv:2", "duplicate_provider_market"),
        ("provider_roster.csv:3", "duplicate_provider_market"),
        ("directory_audit.csv:3", "invalid_npi_checksum"),
        ("onboarding_tracker.xlsx:4", "invalid_npi_checksum"),
        ("provider_roster.csv:6", "invalid_npi_checksum"),
        ("onboarding_tracker.xlsx:4", "invalid_status_value"),
        ("provider_roster.csv:6", "invalid_status_value"),
        ("1234567802", "stale_backlog_record"),
    ]


def test_second_refresh_adds_version_and_publishes_same_evidence(
    spark, site, warehouse
):
    def read_evidence():
        return [
            read_published_files(site / "published", "2026-04", name)
            for name in EVIDENCE_FILES
        ]

    original_evidence = read_evidence()
    march_files = sorted(site.glob("published/**/2026-03/*"))
    assert run_cli(site, "refresh", "--periods", "2026-04") == 0
    assert (
        read_evidence() == original_evidence
        and len(list_published_folders(site / "published", "2026-04")) == 2
    )
    assert sorted(site.glob("published/**/2026-03/*")) == march_files
    for command in ("files", "verify-files"):
        assert main([command, "--published", str(site / "published")]) == 0
    assert (
        main(
            [
                "verify",
                "--store",
                str(site / "store"),
                "--tables",
                str(site / "tables"),
                "--run-id",
                "4",
            ]
        )
        == 0
    )
    assert warehouse.current(warehouse.events).count() == 15
    marts.create_view(warehouse, "mart_validation_summary")
    april_df = spark.sql(
        "SELECT * FROM mart_validation_summary WHERE reporting_period = '2026-04'"
    )
    assert values(april_df, "sum(issue_count)", "sum(current_issue_count)") == [
        (28, 14)
    ]


def test_run_extracts_include_business_names(warehouse):
    extracts = marts.read_run_extracts(warehouse, run_id=3)
    row_counts = {name: df.count() for name, df in extracts.items()}
    assert row_counts == {
        "events": 5,
        "snapshots": 72,
        "issues": 14,
        "forecasts": 32,
        "source_files": 3,
        "drafts": 0,
    }
    memphis_df = extracts["forecasts"].filter(
        "market_name = 'Memphis' AND kpi_name = 'Open Backlog Count'"
    )
    assert values(memphis_df, "forecast_value") == [1.0]


def test_review_filters_by_market_and_feed(site, warehouse):
    review = OperatingReview(
        warehouse,
        str(site / "published"),
        "2026-04",
        market="Nashville",
        feed="directory_audit",
    )
    assert values(
        review.scorecard().filter("kpi_code = 'qa_issue_rate'"), "current_text"
    ) == ["50%"]
    assert [
        df.count()
        for df in (review.work_items(), review.issues(), review.source_files())
    ] == [2, 3, 1]
    assert values(review.tie_out(), "stage_num", "stage_value", "status", "detail") == [
        (1, "1 file(s)", "Filtered", "3 source row(s) received"),
        (2, "13 rows", "Passed", "Persisted refresh staging count"),
        (3, "2 events", "Passed", "Selected market and team context"),
        (4, "9 rows", "Passed", "0 overall KPI row(s) available"),
        (
            5,
            "3 logged",
            "Passed with exceptions",
            "Reviewable exceptions remain visible",
        ),
        (6, "Exported", "Passed", "Summary values match persisted overall KPIs"),
    ]
    definitions = review.definitions().collect()
    assert len(definitions) == 9
    assert definitions[2] == (
        *(
            "completion_rate",
            3,
            "Completion Rate",
            "percent",
            "higher_is_better",
            "provider_operations_manager",
        ),
        *(
            "Completed work items divided by all work items",
            1,
            2,
            0.5,
            "Computed for 2026-04 cut `market::Nashville`.",
        ),
    )
    with pytest.raises(LookupError, match="no successful run"):
        OperatingReview(warehouse, str(site / "published"), "2026-05")


def test_period_without_export_is_not_ready(site, warehouse):
    trust = (
        OperatingReview(warehouse, str(site / "elsewhere"), "2026-04").trust().first()
    )
    assert (trust.trust_label, trust.detail) == (
        "Not ready",
        "The expected workbook is unavailable.",
    )


def test_drafting_and_approving_commentary(site, warehouse):
    run_cli(site, "draft", "--periods", "2026-04")
    (draft,) = warehouse.drafts.current().collect()
    assert (
        json.loads(draft.prompt_payload_json)["validation_counts"][0]["issue_type"]
        == "invalid_npi_checksum"
    )
    assert "- Open Backlog Count went from 3 to 4." in read_april_lines(
        site, "commentary_draft.txt", "drafts"
    )
    run_cli(
        site,
        "review-draft",
        "--draft-id",
        str(draft.draft_id),
        "--by",
        "Kim",
        "--status",
        "approved",
    )
    (state,) = map(
        json.loads, read_april_lines(site, "commentary_review.json", "reviews")
    )
    assert (state["review_status"], state["reviewer_name"], state["review_count"]) == (
        "approved",
        "Kim",
        1,
    )


def test_refresh_fails_for_month_without_files(site, warehouse):
    assert run_cli(site, "refresh", "--periods", "2026-06") == 1
    assert values(
        warehouse.ledger.runs().filter("reporting_period = '2026-06'"), "reason"
    ) == ["missing_feed"]


def test_rejects_malformed_period(site):
    with pytest.raises(SystemExit):
        run_cli(site, "refresh", "--periods", "2026-13")
