"""Tests for data movement in record linkage candidate generation. All provider names are fictional."""

from tallyward.models import linkage
from tallyward.operators.hot_keys import summarize_keys
from tests.builders import NPI, OTHER_NPI, make_reference_data, roster, stage, values


def test_matches_misspelled_names_without_materializing_all_variants(
    spark, monkeypatch
):
    name_by_npi = {NPI: "Anna Quillon", OTHER_NPI: "Borro Reedman"}
    npi_by_roster_name = {
        "Ana Quillon": NPI,
        "Anna Quilllon": NPI,
        "Anna Quillo": NPI,
        "Borro Reedman away": OTHER_NPI,
    }
    reference = make_reference_data(
        spark,
        [
            {"provider_npi": npi, "provider_name": name}
            for npi, name in name_by_npi.items()
        ],
    )
    roster_df = linkage.get_named_roster_rows(
        stage(spark, *(roster(provider_name=name) for name in npi_by_roster_name)),
        reference.providers,
    )
    monkeypatch.setattr(type(roster_df), "write", None)
    monkeypatch.setattr(
        "tallyward.operators.joins.summarize_keys",
        lambda df, keys, *_: summarize_keys(df, keys, 1),
    )
    candidates_df = linkage.find_candidates(roster_df, reference.providers).join(
        roster_df, "profile_id"
    )
    assert values(candidates_df, "provider_name", "candidate_npi") == sorted(
        npi_by_roster_name.items()
    )
