"""Validation and normalization of National Provider Identifiers (NPIs) and phone numbers."""

from tallyward.functions.sql import Sql, literal

_TEN_DIGITS_PATTERN = literal(r"^[0-9]{10}\z")
# Contribution of the implicit NPI issuer prefix 80840 to the Luhn checksum.
_LUHN_PREFIX_SUM = 24


def is_ten_digits(text: Sql) -> Sql:
    """Check whether ``text`` is exactly ten ASCII digits."""
    return f"({text} RLIKE {_TEN_DIGITS_PATTERN})"


def npi_number(npi: Sql) -> Sql:
    """Cast an NPI to BIGINT, or return null if it is malformed."""
    return f"IF({is_ten_digits(npi)}, try_cast({npi} AS BIGINT), NULL)"


def has_valid_check_digit(number: Sql) -> Sql:
    """Check whether a result of ``npi_number`` passes the Luhn check, using only integer arithmetic."""
    digits = [f"mod({number} DIV {10**place}, 10)" for place in range(10)]
    doubled_digits = [f"2 * {digit} - 9 * ({digit} DIV 5)" for digit in digits[1::2]]
    return f"(mod({_LUHN_PREFIX_SUM} + {' + '.join(digits[::2] + doubled_digits)}, 10) = 0)"


def normalize_phone(phone: Sql) -> Sql:
    """Normalize a phone number to ten digits without the country code, or return null if it is invalid."""
    digits = f"regexp_replace({phone}, '[^0-9]+', '')"
    ten_digits_not_all_equal = literal(r"^1?(([0-9])(?!\2{9})[0-9]{9})$")
    return f"nullif(regexp_extract({digits}, {ten_digits_not_all_equal}, 1), '')"
