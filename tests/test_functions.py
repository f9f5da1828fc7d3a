"""Tests for scalar expressions, compared against plain Python where an equivalent exists."""

import random
from datetime import date

import pytest

from tallyward.functions import dates, identifiers, names, numbers, text
from tallyward.functions.sql import is_in, is_in_null_safe, literal
from tests.builders import frame, session_settings


def evaluate(spark, expression, inputs, input_type="string"):
    df = frame(spark, f"value {input_type}", [(value,) for value in inputs])
    return dict(df.selectExpr("value", expression).collect())


def test_literal_escapes_quotes_backslashes_and_variables(spark):
    texts = ["O'Neil", "a\\b", "\\'", "${spark.master}", "50%", "line\nbreak", ""]
    assert list(spark.range(1).selectExpr(*map(literal, texts)).first()) == texts


def test_membership_checks_handle_null_and_empty_list(spark):
    assert evaluate(spark, is_in_null_safe("value", ["a"]), ["a", "A", None]) == {
        "a": True,
        "A": False,
        None: False,
    }
    assert evaluate(spark, is_in("value", []), ["a"]) == {"a": False}


def test_strip_whitespace_matches_python(spark):
    affixes = ["", "a", "~", "é", "\x00", "\N{ZERO WIDTH SPACE}", *text.WHITESPACE]
    samples = [
        f"{prefix}{body}{suffix}"
        for prefix in affixes
        for suffix in affixes
        for body in ("", "x y")
    ]
    assert evaluate(spark, text.strip_whitespace("value"), samples) == {
        sample: sample.strip() for sample in samples
    }


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_date_accepts_only_supported_formats(spark, ansi):
    valid = ["2025-03-07", "2025-03-07 23:59:59", "03/07/2025", "3/7/2025"]
    invalid = [
        "2025-02-30",
        "13/1/2025",
        "2025-3-7",
        "2025-03",
        "2025-03-07T00:00:00",
        "2025-03-07 24:00:00",
        "3/7/25",
    ]
    invalid += ["0000-01-01", "2025-03-07\n", "２０２５-03-07", "TBD", "", None]
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        parsed = evaluate(spark, dates.parse_date("value"), valid + invalid)
    assert parsed == dict.fromkeys(valid, date(2025, 3, 7)) | dict.fromkeys(invalid)


def test_period_arithmetic_handles_year_boundaries_and_leap_days(spark):
    next_period_expr = dates.month_index_to_period(
        f"{dates.period_to_month_index('value')} + 1"
    )
    assert evaluate(spark, next_period_expr, ["2024-01", "2024-12"]) == {
        "2024-01": "2024-02",
        "2024-12": "2025-01",
    }
    assert evaluate(spark, dates.next_period_end("value"), ["2024-01"]) == {
        "2024-01": date(2024, 2, 29)
    }


def test_check_digit_matches_reference_luhn_implementation(spark):
    def is_luhn_valid(npi):
        digits = [int(digit) for digit in reversed("80840" + npi)]
        return (
            sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
        ) % 10 == 0

    rng = random.Random(1)
    npis = [
        "1234567893",
        "1234567890",
        "0000000006",
        *(f"{rng.randrange(10**10):010}" for _ in range(2_000)),
    ]
    malformed = [
        "12345abcde",
        "+123456789",
        "１234567893",
        "123456789",
        "1234567893\n",
        None,
    ]
    actual = evaluate(
        spark,
        identifiers.has_valid_check_digit(identifiers.npi_number("value")),
        npis + malformed,
    )
    assert actual == {npi: is_luhn_valid(npi) for npi in npis} | dict.fromkeys(
        malformed
    )
    assert actual["1234567893"] and not actual["1234567890"]


def test_phone_numbers_are_normalized_to_ten_digits(spark):
    expected = {
        "+1 (615) 555-0101": "6155550101",
        "115.555.0101": "1155550101",
        "2 615 555 0101": None,
        "555-0101": None,
        "000-000-0000": None,
        "1-111-111-1111": None,
        "615-555-0101 x12": None,
    }
    assert evaluate(spark, identifiers.normalize_phone("value"), expected) == expected


def test_humanize_code_capitalizes_each_letter_sequence(spark):
    expected = {
        "awaiting-npi": "Awaiting NPI",
        "QA_HOLD": "QA Hold",
        "2nd_o'clock": "2Nd O'Clock",
        "slated": "SLAted",
        "été__x": "Été  X",
        "": "",
        None: None,
    }
    assert evaluate(spark, text.humanize_code("value"), expected) == expected


def test_name_keys_ignore_case_accents_spacing_and_titles(spark):
    spellings = [
        "Émile Doe, MD",
        "Dr. E\N{COMBINING ACUTE ACCENT}MILE  DOE",
        "emile doe ,md (locum)",
    ]
    keys = evaluate(
        spark, names.base_name_key(names.normalize_name("value")), spellings
    )
    assert set(keys.values()) == {"EMILEDOE"}


@pytest.fixture(scope="module")
def awkward_numbers():
    rng = random.Random(2)
    ties = [
        0.125,
        0.135,
        0.005,
        0.05,
        0.15,
        0.25,
        0.35,
        2.5,
        1001 / 8192,
        1003 / 8192,
        1 / 3,
        0.004,
        1234.0,
    ]
    boundaries = [
        1e-4,
        9.99999999999949e-5,
        9.9999999999996e-5,
        2.5e-5,
        1e-17,
        999999999999.4,
        999999999999.5,
        1e12,
        3e15,
    ]
    ratios = [
        rng.randrange(1, 20_000) / rng.choice([200, 4096, 10_240, 20_480, 7_919])
        for _ in range(3_000)
    ]
    return [
        0.0,
        *(sign * number for number in ties + boundaries + ratios for sign in (1, -1)),
    ]


@pytest.mark.parametrize(
    ("expression", "in_python"),
    [
        (numbers.format_significant_digits("value"), "{:.12g}".format),
        (numbers.format_kpi("value", "'percent'"), "{:.0%}".format),
        (
            numbers.format_kpi("value", "'percent'", change=True),
            lambda value: f"{value * 100:+.0f} pp",
        ),
        (numbers.format_kpi("value", "'days'", change=True), "{:+.1f} days".format),
        (numbers.format_kpi("value", "'integer'"), "{:,.0f}".format),
    ],
    ids=["twelve_digits", "percent", "percent_change", "days_change", "integer"],
)
def test_number_formatting_matches_python_rounding(
    spark, awkward_numbers, expression, in_python
):
    expected = {number: in_python(number) for number in awkward_numbers}
    assert evaluate(spark, expression, awkward_numbers, "double") == expected


def test_percentage_rounds_half_up(spark):
    assert evaluate(
        spark, numbers.percentage("value", "20000L"), [1, 201, 20_000], "bigint"
    ) == {
        1: 0.01,
        201: 1.01,
        20_000: 100.0,
    }
