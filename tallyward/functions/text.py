"""SQL expressions for cleaning strings and formatting labels."""

from string import Formatter

from tallyward.functions.sql import Sql, literal

# Characters with the Unicode White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \N{NEXT LINE}\N{NO-BREAK SPACE}\N{OGHAM SPACE MARK}\N{EN QUAD}\N{EM QUAD}\N{EN SPACE}\N{EM SPACE}"
    "\N{THREE-PER-EM SPACE}\N{FOUR-PER-EM SPACE}\N{SIX-PER-EM SPACE}\N{FIGURE SPACE}\N{PUNCTUATION SPACE}"
    "\N{THIN SPACE}\N{HAIR SPACE}\N{LINE SEPARATOR}\N{PARAGRAPH SEPARATOR}\N{NARROW NO-BREAK SPACE}"
    "\N{MEDIUM MATHEMATICAL SPACE}\N{IDEOGRAPHIC SPACE}"
)
# Acronyms that stay uppercase in labels.
ACRONYMS = ("NPI", "QA", "SLA")


def strip_whitespace(text: Sql) -> Sql:
    """Strip leading and trailing Unicode whitespace from ``text``.

    Trimming by a character set is slow, so it is skipped when both ends are visible ASCII characters.
    """
    has_visible_ascii_ends = f"{text} >= '!' AND {text} < '~' AND substr(CAST({text} AS BINARY), -1) BETWEEN X'21' AND X'7E'"
    return f"IF({has_visible_ascii_ends}, {text}, btrim({text}, {literal(WHITESPACE)}))"


def collapse_whitespace(text: Sql) -> Sql:
    """Replace each run of whitespace in ``text`` with a single space."""
    return f"regexp_replace({text}, {literal(f'[{WHITESPACE}]+')}, ' ')"


def remove_char_at(text: Sql, position: Sql) -> Sql:
    """Remove the character at the 1-based ``position``. Position 0 leaves ``text`` unchanged."""
    return f"concat(left({text}, {position} - 1), substr({text}, {position} + 1))"


def is_blank(text: Sql) -> Sql:
    """Check whether ``text`` is null or empty. The result is never null."""
    return f"(coalesce({text}, '') = '')"


def all_non_blank(*texts: Sql) -> Sql:
    """Check that none of ``texts`` is null or empty. The result is never null."""
    return "(" + " AND ".join(f"coalesce({text}, '') != ''" for text in texts) + ")"


def format_template(template: str, **values: Sql) -> Sql:
    """Substitute the ``{placeholders}`` in ``template``. The result is null if any substituted value is null.

    Placeholders missing from ``values`` resolve to the column of the same name.
    """
    parts = []
    for literal_text, field_name, _, _ in Formatter().parse(template):
        if literal_text:
            parts.append(literal(literal_text))
        if field_name:
            parts.append(f"CAST({values.get(field_name, field_name)} AS STRING)")
    return f"concat({', '.join(parts)})"


def humanize_code(code: Sql) -> Sql:
    """A code as words for readers: ``awaiting-npi`` becomes ``Awaiting NPI``."""
    word_start_pattern = literal(r"(?<=\P{L})(?=\p{L})")
    words = f"split(translate({code}, '_-', '  '), {word_start_pattern})"
    label = f"array_join(transform({words}, word -> initcap(word)), '')"
    for acronym in ACRONYMS:
        label = f"replace({label}, '{acronym.capitalize()}', '{acronym}')"
    return label
