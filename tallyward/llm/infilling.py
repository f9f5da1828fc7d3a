"""Apply the fill-in-the-middle (FIM) transformation to documents so that a left-to-right model learns infilling.

Follows Bavarian et al., "Efficient Training of Language Models to Fill in the Middle" (2022). Each row gets its own
regular expression, with counted quantifiers that consume the units of the prefix and the middle. A single match
captures all three parts, and the replacement string reorders them. The quantifiers are possessive, so matching needs no
backtracking stack regardless of text length. The whole transformation is one projection of built-in functions.
"""

import re
from dataclasses import astuple, dataclass
from itertools import permutations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward.llm.columns import pack_rows, unpack_rows

WORD_OR_SYMBOL_PATTERN = "[A-Za-z]+|[^A-Za-z]"
CHARACTER_PATTERN = "(?s:.)"
LINE_PATTERN = r"[^\n]*\n|[^\n]+"

PLAIN = "plain"
PREFIX_FIRST = "psm"
SUFFIX_FIRST = "spm"


@dataclass(frozen=True)
class Sentinels:
    """The sentinel tokens that precede each part.

    They must not overlap, or the end of a part could be mistaken for the start of a sentinel.
    """

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self) -> None:
        tokens = astuple(self)
        has_substring = any(left in right for left, right in permutations(tokens, 2))
        has_overlap = any(
            right.startswith(left[i:])
            for left, right in product(tokens, tokens)
            for i in range(1, len(left))
        )
        if has_substring or has_overlap:
            raise ValueError(
                f"The sentinels {tokens} overlap, so texts could not be restored."
            )


def fill_in_middle(
    docs_df: DataFrame,
    seed: int = 0,
    rearranged_percent: int = 90,
    suffix_first_percent: int = 20,
    unit: str = WORD_OR_SYMBOL_PATTERN,
    sentinels: Sentinels = Sentinels(),
) -> DataFrame:
    """Add ``n_units``, ``form``, the training text ``output``, and its ``prefix``, ``middle`` and ``suffix``.

    ``unit`` is a Java regex without capturing groups whose matches are non-empty and cover any text. The form and two
    split points between units are derived from the SHA-256 of ``seed`` and ``doc_id``, so results are deterministic
    across reruns and task retries. Equal split points give an empty middle. ``rearranged_percent`` of the texts are
    transformed; of those, ``suffix_first_percent`` use the ``spm`` form and the others use ``psm``. The remaining texts
    stay ``plain``: their output is the original text, and their parts are null.

    Texts that are empty or contain a sentinel stay plain; null text is treated as empty. A null id is hashed as an
    empty string. Duplicate rows get identical results, and an empty input returns an empty DataFrame. Other columns
    pass through, except that any with the same name as an output column are overwritten.
    """
    if not (0 <= rearranged_percent <= 100 and 0 <= suffix_first_percent <= 100):
        raise ValueError("Percentages lie between 0 and 100.")
    text = F.col("text")
    output = F.col("output")
    form = F.col("form")
    hash_key = F.concat_ws("", F.lit(f"{seed}:"), F.col("doc_id").cast("string"))
    packed_df = pack_rows(
        docs_df,
        text=F.coalesce(text.cast("string"), F.lit("")),
        digest=F.sha2(hash_key, 256),
    )

    is_plain = (text == "") | (_uint_from_digest(2) % 100 >= rearranged_percent)
    for sentinel in astuple(sentinels):
        is_plain |= text.contains(sentinel)
    form_expr = (
        F.when(is_plain, PLAIN)
        .when(_uint_from_digest(3) % 100 < suffix_first_percent, SUFFIX_FIRST)
        .otherwise(PREFIX_FIRST)
    )
    packed_df = packed_df.withColumns(
        {"n_units": F.regexp_count(text, F.lit(unit)).cast("long"), "form": form_expr}
    )

    split_points = [_uint_from_digest(i) % (F.col("n_units") + 1) for i in (0, 1)]
    pattern = _build_split_pattern(
        unit, F.least(*split_points), F.abs(split_points[0] - split_points[1])
    )
    fim_text = F.regexp_replace(text, pattern, _build_replacement(form, sentinels))
    packed_df = packed_df.withColumn(
        "output", F.when(form == PLAIN, text).otherwise(fim_text)
    )
    parts = _extract_parts(output, form, sentinels)
    return unpack_rows(
        packed_df.withColumns(parts), "n_units", "form", "output", *parts
    )


def restored(
    output: Column, form: Column, sentinels: Sentinels = Sentinels()
) -> Column:
    """Reconstruct the exact original text from the ``output`` and ``form`` produced by ``fill_in_middle``."""
    return F.when(form == PLAIN, output).otherwise(
        F.concat(*_extract_parts(output, form, sentinels).values())
    )


def _uint_from_digest(index: int) -> Column:
    """Parse the group of eight hex digits at ``index`` in the row's ``digest`` as an unsigned integer."""
    return F.conv(F.substring("digest", 8 * index + 1, 8), 16, 10).cast("long")


def _build_split_pattern(
    unit: str, prefix_units: Column, middle_units: Column
) -> Column:
    def build_capture_group(num_units: Column) -> Column:
        return F.concat(F.lit(f"((?>{unit}){{"), num_units.cast("string"), F.lit("}+)"))

    return F.concat(
        F.lit(r"\A"),
        build_capture_group(prefix_units),
        build_capture_group(middle_units),
        F.lit(r"(?s)(.*+)"),
    )


def _build_replacement(form: Column, sentinels: Sentinels) -> Column:
    prefix, suffix, middle = (
        re.sub(r"(\W|\d)", r"\\\1", sentinel) for sentinel in astuple(sentinels)
    )
    return F.when(form == SUFFIX_FIRST, f"{suffix}$3{prefix}$1{middle}$2").otherwise(
        f"{prefix}$1{suffix}$3{middle}$2"
    )


def _extract_parts(
    output: Column, form: Column, sentinels: Sentinels
) -> dict[str, Column]:
    """Return the parts of a FIM ``output`` in original text order. Each sentinel occurs in it exactly once."""

    def extract_after(sentinel: str, *terminators: str) -> Column:
        part = F.substring_index(output, sentinel, -1)
        for terminator in terminators:
            part = F.substring_index(part, terminator, 1)
        return F.when(form != PLAIN, part)

    return {
        "prefix": extract_after(sentinels.prefix, sentinels.suffix, sentinels.middle),
        "middle": extract_after(sentinels.middle),
        "suffix": extract_after(sentinels.suffix, sentinels.prefix, sentinels.middle),
    }
