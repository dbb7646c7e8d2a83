"""Expressions that parse exported strings into typed values. Unparseable input returns null."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from truetally.schemas import DATE, MONEY, TIMESTAMP

_YEAR_PATTERN = "((?!0000)[0-9]{4})"
_DAY_FIRST_PATTERN = "([0-9]{1,2})/([0-9]{1,2})/" + _YEAR_PATTERN
_DECIMAL_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)"
_EXPONENT_PATTERN = "[eE][+-]?[0-9]++"


def _reformat_match(text: Column | str, pattern: str, template: str) -> Column:
    """Fill `template` with the capture groups of a full match; groups are empty on no match."""
    return F.regexp_replace(text, rf"(?s)\A(?:{pattern}\z|.*)", template)


def day_first_timestamp(text: Column | str) -> Column:
    """Parse `day/month/year hour:minute` as a timestamp without time zone.

    Spark's pattern parser uses the session time zone and would shift times that fall in a
    daylight-saving gap, so the fields are rearranged into ISO order and cast instead.
    """
    return _reformat_match(
        text, _DAY_FIRST_PATTERN + " ([0-9]{1,2}:[0-9]{1,2})", "$3-$2-$1 $4"
    ).try_cast(TIMESTAMP)


def day_first_date(text: Column | str) -> Column:
    """Parse `day/month/year`, with or without leading zeros."""
    return _reformat_match(text, _DAY_FIRST_PATTERN, "$3-$2-$1").try_cast(DATE)


def iso_date(text: Column | str) -> Column:
    """Parse strict `yyyy-MM-dd`; a plain cast would also accept `2024` or a trailing time."""
    return _reformat_match(
        text, _YEAR_PATTERN + "-([0-9]{2})-([0-9]{2})", "$1-$2-$3"
    ).try_cast(DATE)


def _is_decimal(text: Column, suffix: str = "") -> Column:
    return text.rlike(rf"\A{_DECIMAL_PATTERN}{suffix}\z")


def money(text: Column) -> Column:
    """Parse a decimal amount, rounding half away from zero to the cent; null on overflow.

    A sign and an exponent are allowed. Currency symbols, separators and whitespace are not.
    """
    amount = text.try_cast(MONEY)
    # An extreme exponent makes even `try_cast` throw, so check the magnitude as a double first.
    magnitude = F.abs(text.try_cast("double"))
    bounded = F.when(magnitude < 0.001, F.lit(0).cast(MONEY)).when(
        magnitude < 1e9, amount
    )
    return F.when(_is_decimal(text), amount).when(
        _is_decimal(text, _EXPONENT_PATTERN), bounded
    )


def lenient_number(text: Column) -> Column:
    """Parse a finite number after stripping everything except digits, `.` and `-`.

    This handles `$1,234.50` but parses `12,50` as 1250, so use it for validation, never loading.
    """
    # Each failed cast incurs a Java exception, so only cast well-formed numbers.
    cleaned = F.regexp_replace(text, "[^0-9.-]", "")
    number = (
        F.when(_is_decimal(text), text)
        .when(_is_decimal(cleaned), cleaned)
        .try_cast("double")
    )
    return F.when(F.abs(number) < float("inf"), number)


def yes_flag(text: Column | str) -> Column:
    """Return 1 for `yes`, ignoring case and outer spaces; 0 for anything else, including null."""
    return F.lower(F.trim(text)).eqNullSafe("yes").cast("tinyint")


def match_canonical_name(text: Column | str, names: Iterable[str]) -> Column:
    """Return the entry in `names` that matches the text case-insensitively, or null."""
    lookup = F.create_map(
        *[F.lit(part) for name in names for part in (name.lower(), name)]
    )
    return F.try_element_at(lookup, F.lower(text))
