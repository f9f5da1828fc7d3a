"""Normalized keys for matching variants of a provider name."""

import unicodedata

from tallyward.functions.sql import Sql, literal

# Titles, credentials and legal suffixes, which sources include inconsistently.
_TITLES = (
    "DR",
    "PROF",
    "MR",
    "MRS",
    "MS",
    "MD",
    "DO",
    "NP",
    "PA-C",
    "PA",
    "RN",
    "DDS",
    "PHD",
    "LLC",
    "PLLC",
    "INC",
)


def _build_accent_table() -> tuple[str, str]:
    """Return the decomposable uppercase Latin letters and their base letters as two aligned strings."""
    latin_chars = map(
        chr, (*range(0xC0, 0x250), *range(0x1E00, 0x1F00), *range(0xFF21, 0xFF3B))
    )
    base_by_letter = {
        letter: unicodedata.normalize("NFKD", letter)[0]
        for letter in latin_chars
        if letter.isupper()
    }
    accented = [letter for letter, base in base_by_letter.items() if base != letter]
    return "".join(accented), "".join(map(base_by_letter.get, accented))


def normalize_name(name: Sql) -> Sql:
    """Uppercase ``name`` and strip precomposed accents. The key functions below remove combining marks."""
    accented, unaccented = _build_accent_table()
    without_accents = (
        f"translate(upper({name}), {literal(accented)}, {literal(unaccented)})"
    )
    return (
        f"IF(octet_length({name}) = length({name}), upper({name}), {without_accents})"
    )


def full_name_key(normalized_name: Sql) -> Sql:
    """Build a match key from the output of ``normalize_name``, keeping only letters and digits."""
    return f"regexp_replace({normalized_name}, {literal(r'[^\p{L}\p{N}]+')}, '')"


def base_name_key(normalized_name: Sql) -> Sql:
    """Like ``full_name_key``, but also strip titles, parenthesized text and anything after a backslash."""
    noise_pattern = rf"\([^)]*\)?|\\.*|(?<![\p{{L}}\p{{M}}])({'|'.join(_TITLES)})(?![\p{{L}}\p{{M}}])"
    return full_name_key(
        f"regexp_replace({normalized_name}, {literal(noise_pattern)}, '')"
    )
