"""Tests for provider master data and work item history."""

import random

import pytest

from tallyward.operators import history, providers
from tallyward.operators.events import build_events
from tallyward.operators.outlook import project_backlog
from tallyward.store.spells import StatusIntervalHistory
from tests.builders import NPI, OTHER_NPI, THIRD_NPI, roster, stage, table, values


def test_sites_are_deduplicated_by_normalized_address_and_phone(spark):
    staged_df = stage(
        spark,
        roster(address_line="1 Elm\n Way", phone_number="1-615-555-0101"),
        roster("2025-03", address_line="1 ELM WAY", phone_number="(615) 555 0101"),
        roster(address_line=" ", phone_number="6155550101"),
        roster(address_line=" ", phone_number="555"),
        roster(provider_npi="123", address_line="2 Oak Way"),
    )
    sites_df = providers.build_provider_sites(staged_df)
    assert values(
        sites_df, "address", "phone", "last_period", "row_count", "address_count"
    ) == [
        (None, "6155550101", "2025-01", 1, 1),
        ("1 ELM WAY", "6155550101", "2025-03", 2, 1),
    ]


def test_phone_networks_link_only_valid_npis(spark):
    leading_zeros_npi = "0000000006"
    bad_checksum_npi = "1234567890"
    npi_phones = [(NPI, 1), (OTHER_NPI, 1), (OTHER_NPI, 2), (leading_zeros_npi, 2)]
    npi_phones += [(bad_checksum_npi, 2), (bad_checksum_npi, 3), (THIRD_NPI, 3)]
    rows = [
        roster(
            provider_npi=npi, phone_number=f"615555010{digit}", address_line="1 Elm Way"
        )
        for npi, digit in npi_phones
    ]
    assert sorted(providers.find_phone_networks(stage(spark, *rows)).collect()) == [
        (leading_zeros_npi, leading_zeros_npi, 3),
        (THIRD_NPI, THIRD_NPI, 1),
        (OTHER_NPI, leading_zeros_npi, 3),
        (NPI, leading_zeros_npi, 3),
    ]


def test_npi_repair_candidates_match_brute_force_single_edits(spark):
    alphabet = "01x\N{MATHEMATICAL BOLD DIGIT ONE}"
    rng = random.Random(5)
    random_npis = sorted(
        {"".join(rng.choices(alphabet, k=rng.randint(1, 4))) for _ in range(300)}
    )
    bad_npis = rng.sample(random_npis, 60) + ["0" * 500]
    known_npis = rng.sample(random_npis, 80) + [""]

    expected = set()
    for bad_npi in bad_npis:
        for head, tail in ((bad_npi[:i], bad_npi[i:]) for i in range(len(bad_npi) + 1)):
            edits = [("insert", head + char + tail) for char in alphabet]
            edits += [
                ("substitute", head + char + tail[1:]) for char in alphabet if tail
            ]
            edits += [
                ("delete", head + tail[1:]),
                ("swap", head + tail[:2][::-1] + tail[2:]),
            ]
            expected |= {
                (bad_npi, edited, edit_type)
                for edit_type, edited in edits
                if edited in known_npis and edited != bad_npi
            }

    staged_df = stage(spark, *(roster(provider_npi=bad_npi) for bad_npi in bad_npis))
    candidates_df = providers.find_npi_repair_candidates(
        staged_df,
        table(spark, "ref_providers", [{"provider_npi": npi} for npi in known_npis]),
    )
    assert values(candidates_df, "bad_npi", "candidate_npi", "edit_type") == sorted(
        expected
    )


def test_roster_changes_compare_against_previous_period_with_events(spark):
    rows = [
        roster(),
        roster("2025-03", team_code=" ", workflow_status="pending"),
        roster("2025-05"),
    ]
    events_df = build_events(stage(spark, *rows, roster("2025-04", provider_npi=None)))
    changes_df = history.detect_listing_changes(
        events_df, ["2025-01", "2025-03", "2025-04", "2025-05"]
    )
    assert values(
        changes_df,
        "reporting_period",
        "previous_period",
        "change_type",
        "changed_fields",
    ) == [
        ("2025-03", "2025-01", "changed", "team_code,event_status"),
        ("2025-04", "2025-03", "removed", None),
        ("2025-05", "2025-04", "added", None),
    ]


def test_incremental_merge_extends_and_closes_status_intervals(spark, tmp_path):
    team_by_period = {
        "2024-12": None,
        "2025-01": None,
        "2025-02": " ",
        "2025-04": " ",
        "2025-05": " ",
    }
    events_df = build_events(
        stage(
            spark,
            *(
                roster(period, team_code=team)
                for period, team in team_by_period.items()
            ),
        )
    )
    status_history = StatusIntervalHistory(spark, str(tmp_path / "spells"))
    for period in [*team_by_period, "2025-05"]:
        status_history.merge_month(events_df, period)
    assert values(
        status_history.read("2025-05"),
        "first_period",
        "last_period",
        "team_code",
        "month_count",
        "is_current",
    ) == [
        ("2024-12", "2025-01", None, 2, False),
        ("2025-02", "2025-02", "", 1, False),
        ("2025-04", "2025-05", "", 2, True),
    ]


def test_backlog_projection_applies_historical_transition_rates_monthly(spark):
    january_rows = [
        roster(provider_npi=npi, workflow_status="pending") for npi in "abcd"
    ]
    february_statuses = {
        "a": "pending",
        "b": "pending",
        "c": "completed",
        "e": "on_hold",
    }
    rows = january_rows + [
        roster("2025-02", provider_npi=npi, workflow_status=status)
        for npi, status in february_statuses.items()
    ]
    projection = sorted(
        project_backlog(build_events(stage(spark, *rows)), "2025-02").collect()
    )
    expected_pending = [2 * 0.5**month for month in range(1, 13)]
    assert [row.expected_open for row in projection] == pytest.approx(
        [1 + pending for pending in expected_pending]
    )
    assert [row.expected_done for row in projection] == pytest.approx(
        [1 - pending / 2 for pending in expected_pending]
    )
    assert [sum(row[3:]) for row in projection] == pytest.approx([3] * 12)
