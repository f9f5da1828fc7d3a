"""Provider master data: practice sites, networks and identifier quality."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.config import ROSTER
from tallyward.functions.identifiers import (
    has_valid_check_digit,
    is_ten_digits,
    npi_number,
    normalize_phone,
)
from tallyward.functions.sql import literal, record
from tallyward.functions.text import (
    collapse_whitespace,
    strip_whitespace,
    remove_char_at,
)
from tallyward.keys import PERIOD
from tallyward.operators.components import find_connected_components
from tallyward.operators.joins import lookup_join
from tallyward.operators.staging import filter_by_feed
from tallyward.runtime import materialize

# Phones and NPIs are nodes of one graph. Phone IDs are offset above all NPIs, so a component's minimum ID is an NPI.
_PHONE_NODE_OFFSET = 10**10


def build_provider_sites(staged: DataFrame) -> DataFrame:
    """Return each provider's distinct normalized (address, phone) pairs, with first and last period and row count."""
    sites = materialize(
        _get_roster_sites(staged)
        .groupBy("provider_npi", "address", "phone")
        .agg(
            F.expr(f"min({PERIOD}) AS first_period"),
            F.expr(f"max({PERIOD}) AS last_period"),
            F.expr("count(*) AS row_count"),
        )
    )
    # A window would be skewed here: one health system can have a large share of all sites.
    address_counts = sites.groupBy("provider_npi").agg(
        F.expr("count(DISTINCT address) AS address_count")
    )
    return lookup_join(
        sites, address_counts, ["provider_npi"], spread_by=["address", "phone"]
    )


def find_phone_networks(staged: DataFrame) -> DataFrame:
    """Group valid NPIs into connected components linked by shared phone numbers.

    The graph is bipartite (providers to phones), so a widely shared number adds only one edge per provider.
    """
    edges = materialize(
        _get_roster_sites(staged)
        .selectExpr(
            "bigint(provider_npi) AS node",
            f"{_PHONE_NODE_OFFSET} + bigint(phone) AS phone_node",
        )
        .distinct()
    ).filter(has_valid_check_digit("node"))
    components = find_connected_components(
        edges.filter("phone_node IS NOT NULL")
    ).filter(f"node < {_PHONE_NODE_OFFSET}")
    network_sizes = components.groupBy("root").agg(
        F.expr("count(*) + 1 AS network_size")
    )
    members = edges.select("node").distinct().join(components, "node", "left")
    node_roots = members.selectExpr("node", "coalesce(root, node) AS root")
    return lookup_join(
        node_roots, network_sizes, ["root"], spread_by=["node"]
    ).selectExpr(
        "lpad(string(node), 10, '0') AS provider_npi",
        "lpad(string(root), 10, '0') AS network_id",
        "coalesce(network_size, 1) AS network_size",
    )


def find_npi_repair_candidates(staged: DataFrame, providers: DataFrame) -> DataFrame:
    """Match each invalid NPI to every known NPI one substitution, insertion, deletion or transposition away.

    Both sides are expanded into patterns with at most one wildcard position. An equi-join on the
    patterns yields exactly the matching pairs, so no pairwise comparison is needed.
    """
    invalid_npis = materialize(
        staged.filter("provider_npi != ''")
        .selectExpr(
            "provider_npi AS bad_npi",
            "provider_name",
            f"{npi_number('provider_npi')} AS number",
        )
        .groupBy("bad_npi", "number", "provider_name")
        .agg(F.expr("count(*) AS row_count"))
    ).filter(f"{has_valid_check_digit('number')} IS NOT TRUE")
    max_known_length = providers.selectExpr("max(length(provider_npi))").scalar()
    edits = [
        record(
            edit_type="'substitute'",
            open_at="i",
            pattern=remove_char_at("bad_npi", "i"),
        ),
        record(edit_type="'insert'", open_at="i + 1", pattern="bad_npi"),
        record(
            edit_type="'delete'", open_at="0", pattern=remove_char_at("bad_npi", "i")
        ),
        record(
            edit_type="'swap'",
            open_at="0",
            pattern="overlay(bad_npi, reverse(substr(bad_npi, i + 1, 2)), i + 1)",
        ),
    ]
    invalid_patterns = (
        invalid_npis.groupBy("bad_npi")
        .agg(F.expr("sum(row_count) AS row_count"))
        .filter(F.length("bad_npi") <= max_known_length + 1)
        .selectExpr("*", "explode(sequence(0, length(bad_npi))) AS i")
        .selectExpr("bad_npi", "row_count", f"inline(array({', '.join(edits)}))")
    )
    known_patterns = providers.selectExpr(
        "provider_npi AS candidate_npi",
        f"{strip_whitespace('provider_name')} AS provider_name",
        "explode(sequence(0, length(provider_npi))) AS open_at",
    ).selectExpr("*", f"{remove_char_at('candidate_npi', 'open_at')} AS pattern")
    # Force a sort-merge join: Spark's size estimate ignores the explode and would choose a broadcast.
    candidates = invalid_patterns.join(
        known_patterns.hint("merge"), ["pattern", "open_at"]
    ).filter("bad_npi != candidate_npi")
    submitted_names = invalid_npis.filter("provider_name != ''").selectExpr(
        "bad_npi", "provider_name", "true AS name_matches"
    )
    return (
        candidates.drop("pattern", "open_at")
        .distinct()
        .join(submitted_names, ["bad_npi", "provider_name"], "left")
        .selectExpr(
            "bad_npi",
            "candidate_npi",
            "edit_type",
            "row_count",
            "name_matches IS NOT NULL AS name_matches",
        )
    )


def find_frequent_npis(staged: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find NPIs that appear on at least ``min_share`` of a feed's rows with a non-blank NPI. Counts are exact."""
    rows_with_npi = staged.filter("provider_npi != ''")
    npi_counts = rows_with_npi.groupBy("source_file_type", "provider_npi").agg(
        F.expr("count(*) AS estimated_rows")
    )
    # Safe to broadcast: one row per feed.
    feed_totals = F.broadcast(
        npi_counts.groupBy("source_file_type").agg(
            F.expr("sum(estimated_rows) AS feed_rows")
        )
    )
    return npi_counts.join(feed_totals, "source_file_type").filter(
        f"estimated_rows / feed_rows >= {literal(min_share)}"
    )


def _get_roster_sites(staged: DataFrame) -> DataFrame:
    address = f"nullif(upper({collapse_whitespace('address_line')}), '')"
    return (
        filter_by_feed(staged, ROSTER)
        .filter(is_ten_digits("provider_npi"))
        .filter(f"address_line != '' OR {normalize_phone('phone_number')} IS NOT NULL")
        .selectExpr(
            PERIOD,
            "provider_npi",
            f"{address} AS address",
            f"{normalize_phone('phone_number')} AS phone",
        )
    )
