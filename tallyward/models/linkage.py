"""Record linkage: match roster rows to known providers by name, market, team and specialty, without using the NPI.

Blocking avoids pairwise comparison. Both sides are expanded into blocking keys (a name key plus a subset
of attributes, in the ``signature`` column) and providers are deduplicated to one per key, so even a very
common name costs one lookup per key. Each candidate has an agreement pattern that records which fields
matched, and its confidence is the smoothed precision of that pattern in earlier months.
"""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.config import ROSTER
from tallyward.functions.names import base_name_key, normalize_name, full_name_key
from tallyward.functions.sql import Sql, literal, record, inline_records
from tallyward.functions.text import strip_whitespace, remove_char_at
from tallyward.keys import PERIOD, SOURCE_ROW_KEY
from tallyward.operators.joins import lookup_join_exploded, lookup_join
from tallyward.operators.staging import filter_by_feed
from tallyward.runtime import run_concurrently, materialize, spread

_MATCH_ATTRIBUTES = ("market_name", "team_code", "specialty_name")
_PROFILE_COLUMNS = ("provider_name", *_MATCH_ATTRIBUTES)
# Blocking keys combine the name with every attribute subset, so any attribute can disambiguate identical names.
_ATTRIBUTE_SUBSETS = [
    subset
    for size in range(len(_MATCH_ATTRIBUTES) + 1)
    for subset in combinations(_MATCH_ATTRIBUTES, size)
]
_EVIDENCE_COLUMNS = ("agreements", "misspelt", "ambiguous")
# The ``agreements`` bitmask has one bit for each of the two name keys and one for each attribute.
_AGREEMENT_BITS = 2 + len(_MATCH_ATTRIBUTES)
# Weight of the heuristic prior for an agreement pattern, as a number of historical cases.
_PRIOR_CASES = 5


def get_named_roster_rows(staged: DataFrame, providers: DataFrame) -> DataFrame:
    """Return roster rows that have a name, adding ``profile_id`` and, for known providers, ``known_npi``."""
    known_npis_df = _get_named_providers(providers).selectExpr(
        "provider_npi", "provider_npi AS known_npi"
    )
    roster_df = filter_by_feed(staged, ROSTER).filter("provider_name != ''")
    profile_id_expr = (
        "xxhash64("
        + ", ".join(f"coalesce({name}, '')" for name in _PROFILE_COLUMNS)
        + ")"
    )
    return lookup_join(
        roster_df, known_npis_df, ["provider_npi"], spread_by=SOURCE_ROW_KEY
    ).selectExpr(
        PERIOD,
        *SOURCE_ROW_KEY,
        *_PROFILE_COLUMNS,
        "known_npi",
        f"{profile_id_expr} AS profile_id",
    )


def find_candidates(roster_df: DataFrame, providers: DataFrame) -> DataFrame:
    """Return candidate providers and their agreement patterns for each profile from ``get_named_roster_rows``."""
    profiles_df = roster_df.select("profile_id", *_PROFILE_COLUMNS).distinct()
    roster_keys_df, provider_keys_df = run_concurrently(
        roster_df.sparkSession,
        lambda: materialize(_build_name_keys(profiles_df, "profile_id")),
        lambda: materialize(
            _build_name_keys(
                spread(_get_named_providers(providers), "provider_npi"), "provider_npi"
            )
        ),
    )
    candidate_aggs = F.expr("min(provider_npi) AS candidate_npi"), F.expr(
        "count(*) > 1 AS ambiguous"
    )
    corrected_keys_df = lookup_join(
        roster_keys_df,
        _find_fuzzy_name_matches(roster_keys_df, provider_keys_df),
        ["name_id"],
        spread_by=["profile_id"],
    ).withColumns(
        {
            "name_id": F.expr("coalesce(known_name_id, name_id)"),
            "misspelt": F.expr("known_name_id IS NOT NULL"),
        }
    )
    roster_blocks_df = _with_blocking_keys(corrected_keys_df)
    provider_blocks_df = _with_blocking_keys(provider_keys_df)
    return (
        lookup_join_exploded(
            roster_blocks_df,
            provider_blocks_df,
            "signature",
            *candidate_aggs,
            spread_by=["profile_id"],
        )
        .groupBy("profile_id", "candidate_npi")
        .agg(
            F.expr(
                "bit_or(shiftleft(1, key_form) + shiftleft(attribute_bits, 2)) AS agreements"
            ),
            F.expr("every(misspelt) AS misspelt"),
            F.expr("every(ambiguous) AS ambiguous"),
        )
    )


def fit_match_statistics(candidates_df: DataFrame, training_df: DataFrame) -> DataFrame:
    """Fit the model by counting candidates and correct matches per agreement pattern, on profiles with a known NPI."""
    labelled_df = training_df.filter("known_npi IS NOT NULL")
    true_matches_df = labelled_df.selectExpr(
        "profile_id", "known_npi AS candidate_npi", "true AS is_match"
    ).distinct()
    return (
        candidates_df.join(labelled_df.select("profile_id").distinct(), "profile_id")
        .join(true_matches_df, ["profile_id", "candidate_npi"], "left")
        .groupBy(*_EVIDENCE_COLUMNS)
        .agg(F.expr("count(*) AS tried"), F.expr("count(is_match) AS correct"))
    )


def suggest_npis(
    roster_df: DataFrame,
    candidates_df: DataFrame,
    match_stats_df: DataFrame,
    min_confidence: float = 0.2,
) -> DataFrame:
    """Add each row's highest-confidence candidate as ``suggested_npi`` and ``confidence``; null if none qualifies."""
    agreement_ratio = f"bit_count(agreements) / {_AGREEMENT_BITS}"
    heuristic_prior = (
        f"(IF(misspelt, 0.05D, 0.4D) + 0.55D * {agreement_ratio}) / IF(ambiguous, 2, 1)"
    )
    confidence = f"(coalesce(correct, 0) + {_PRIOR_CASES} * {heuristic_prior}) / (coalesce(tried, 0) + {_PRIOR_CASES})"
    # An agreement pattern is seven bits, so the match statistics have at most 128 rows and are safe to broadcast.
    best_matches_df = (
        candidates_df.join(F.broadcast(match_stats_df), list(_EVIDENCE_COLUMNS), "left")
        .selectExpr("profile_id", "candidate_npi", f"{confidence} AS confidence")
        .filter(f"confidence >= {literal(min_confidence)}")
        .groupBy("profile_id")
        .agg(F.expr("max(struct(confidence, candidate_npi AS suggested_npi)) AS best"))
        .select("profile_id", "best.*")
    )
    return lookup_join(
        roster_df, best_matches_df, ["profile_id"], spread_by=SOURCE_ROW_KEY
    )


def compute_accuracy(suggestions_df: DataFrame) -> dict[str, float | None]:
    """Compute the accuracy of the suggestions on rows with a known NPI."""
    labelled_df = suggestions_df.filter("known_npi IS NOT NULL")
    accuracy_expr = "avg(int(suggested_npi <=> known_npi)) AS share_right"
    return (
        labelled_df.selectExpr("double(count(*)) AS rows_with_known_npi", accuracy_expr)
        .first()
        .asDict()
    )


def _get_named_providers(providers: DataFrame) -> DataFrame:
    cleaned_df = providers.selectExpr(
        "provider_npi",
        *(f"{strip_whitespace(name)} AS {name}" for name in _PROFILE_COLUMNS),
    )
    return cleaned_df.filter("provider_name != ''")


def _build_name_keys(profiles_df: DataFrame, id_column: str) -> DataFrame:
    return (
        profiles_df.selectExpr("*", f"{normalize_name('provider_name')} AS folded_name")
        .selectExpr(
            id_column,
            *(f"upper(nullif({name}, '')) AS {name}" for name in _MATCH_ATTRIBUTES),
            f"posexplode(array({base_name_key('folded_name')}, {full_name_key('folded_name')})) AS (key_form, name_key)",
        )
        .filter("name_key != ''")
        .selectExpr("*", "xxhash64(name_key) AS name_id")
    )


def _with_blocking_keys(keys_df: DataFrame) -> DataFrame:
    def build_blocking_key(attributes: tuple[str, ...]) -> Sql:
        bitmask = str(sum(1 << _MATCH_ATTRIBUTES.index(name) for name in attributes))
        all_not_null = " AND ".join(
            f"{name} IS NOT NULL" for name in ("name_id", *attributes)
        )
        hash_expr = (
            f"xxhash64({', '.join([bitmask, 'key_form', 'name_id', *attributes])})"
        )
        return record(
            attribute_bits=bitmask, signature=f"IF({all_not_null}, {hash_expr}, NULL)"
        )

    return keys_df.selectExpr(
        "*", inline_records(map(build_blocking_key, _ATTRIBUTE_SUBSETS))
    ).filter("signature IS NOT NULL")


def _find_fuzzy_name_matches(
    roster_keys_df: DataFrame, provider_keys_df: DataFrame
) -> DataFrame:
    """Map each unmatched roster name key to the provider keys it differs from by a typo or an added suffix.

    Typos are found by symmetric deletion: two keys match if they are equal after deleting at most one character
    from each. The alphabet size and key length bound how many provider keys can share a variant.
    """

    def generate_variants(keys_df: DataFrame, *variant_exprs: Sql) -> DataFrame:
        positions_df = keys_df.selectExpr(
            "*", "explode(sequence(0, length(name_key))) AS position"
        )
        variants_df = positions_df.selectExpr(
            "name_id", f"explode(array({', '.join(variant_exprs)})) AS variant"
        )
        return variants_df.filter("variant != ''").selectExpr(
            "name_id", "xxhash64(variant) AS variant"
        )

    # Deleting any character in a run of equal characters gives the same variant, so delete only the first.
    is_run_start = "position < 2 OR substr(name_key, position, 1) != substr(name_key, position - 1, 1)"
    deletion_expr = (
        f"IF({is_run_start}, {remove_char_at('name_key', 'position')}, NULL)"
    )
    known_df = provider_keys_df.select("name_id", "name_key").distinct()
    unmatched_df = (
        roster_keys_df.select("name_id", "name_key")
        .distinct()
        .join(known_df, "name_id", "left_anti")
    )
    prefix_expr = "IF(position + 1 < length(name_key), left(name_key, position), NULL)"
    unmatched_variants_df = generate_variants(unmatched_df, deletion_expr, prefix_expr)
    known_variants_df = generate_variants(known_df, deletion_expr).toDF(
        "known_name_id", "variant"
    )
    matches_df = lookup_join_exploded(
        unmatched_variants_df, known_variants_df, "variant", spread_by=["name_id"]
    )
    return materialize(matches_df.select("name_id", "known_name_id").distinct())
