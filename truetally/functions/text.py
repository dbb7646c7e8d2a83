"""Expressions for cleaning, comparing and formatting strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_UNCASED_PATTERN = r"([^\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}])"


def strip_white_space(text: Column | str) -> Column:
    """Strip all leading and trailing Unicode whitespace; `trim` removes only spaces."""
    value = F.col(text) if isinstance(text, str) else text
    # Fast path: `btrim` is slow, and most values begin and end with a visible ASCII character.
    last_byte = F.substring(value.cast("binary"), -1, 1)
    is_trimmed = value.between("!", "~") & last_byte.between(F.lit(b"!"), F.lit(b"~"))
    return F.when(is_trimmed, value).otherwise(F.btrim(value, F.lit(WHITE_SPACE)))


def title_case(text: Column | str) -> Column:
    """Capitalize each run of cased letters, so that `google_ads` becomes `Google_Ads`."""
    # `initcap` only starts a word after a space, so temporarily add one after each separator.
    spaced = F.regexp_replace(text, _UNCASED_PATTERN, "$1 ")
    return F.regexp_replace(F.initcap(spaced), _UNCASED_PATTERN + " ", "$1")


def is_blank(text: Column | str) -> Column:
    """Check whether a string is null, empty or only spaces. Never returns null."""
    return F.isnull(text) | (F.trim(text) == "")


def is_missing_or_too_long(text: Column | str, max_length: int) -> Column:
    """Check whether a string is null or exceeds `max_length` characters. Never returns null."""
    return F.isnull(text) | (F.length(text) > max_length)


def normalized_id(text: Column | str) -> Column:
    """Trim and uppercase a customer or transaction id for comparison."""
    return F.upper(F.trim(text))


def value_shape(text: Column | str) -> Column:
    """Reduce a value to its format pattern: `$1,204.50 USD` becomes `$9,9.9 A`."""
    return F.regexp_replace(F.regexp_replace(text, "[0-9]+", "9"), "[A-Za-z]+", "A")


def to_display_string(text: Column | str) -> Column:
    """Replace null with the string `None` for use in messages."""
    return F.coalesce(text, F.lit("None"))


def format_message(*parts: Column | str) -> Column:
    """Concatenate string literals and column values into a non-null message."""
    return F.concat(
        *[
            F.lit(part) if isinstance(part, str) else to_display_string(part)
            for part in parts
        ]
    )


def plain_decimal(number: Column) -> Column:
    """Format a double in its shortest form with a fractional digit and no exponent: `310.0`."""
    # Java emits the significant digits, then pads with zeros; 340 places covers every double.
    fixed_point = F.regexp_replace(
        F.format_string("%.340f", number), r"(?<=[0-9])0++\z", ""
    )
    # Above 2**53 Java may emit extra digits, so use the shortest candidate that round-trips.
    candidates = [
        F.format_string(f"%.{precision}e", number) for precision in (14, 15, 16)
    ]
    shortest = F.coalesce(
        *[F.when(text.try_cast("double") == number, text) for text in candidates]
    )
    large_value = F.when(
        F.abs(number) > 2.0**53, shortest.try_cast("decimal(38,1)").cast("string")
    )
    return F.when(number.isNotNull(), F.coalesce(large_value, fixed_point))
