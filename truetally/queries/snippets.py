"""DuckDB SQL fragments shared across queries."""

from truetally.domain import CHANNEL_NAMES, PAID_CHANNEL_NAMES
from truetally.queries.defaults import AS_OF

NOW = f"TIMESTAMP '{AS_OF}'"

# Fact tables inner-joined to the channel dimension, with day and month columns.
ORDERS_WITH_CHANNEL = """(
    SELECT *, order_timestamp::DATE AS day, strftime(order_timestamp, '%Y-%m') AS month
    FROM warehouse_orders JOIN channels USING (channel_id)
)"""
SPEND_WITH_CHANNEL = """(
    SELECT *, spend_date AS day, strftime(spend_date, '%Y-%m') AS month
    FROM warehouse_spend JOIN channels USING (channel_id)
)"""

# One row per channel and day with orders or spend. `spend` is null if there are no spend rows.
CHANNEL_DAYS = f"""(
    SELECT day, channel_name, coalesce(orders, 0) AS orders, revenue, spend
    FROM (
        SELECT day, channel_name, count(*) AS orders, sum(revenue) AS revenue
        FROM {ORDERS_WITH_CHANNEL} GROUP BY ALL
    )
    FULL JOIN (
        SELECT day, channel_name, sum(net_spend) AS spend FROM {SPEND_WITH_CHANNEL} GROUP BY ALL
    ) USING (day, channel_name)
)"""


def total(expr: str) -> str:
    """Sum an amount, defaulting to 0 if there are no non-null values."""
    return f"coalesce(sum({expr}), 0)::DECIMAL(20, 2)"


def ratio(dividend: str, divisor: str) -> str:
    """Divide and round half away from zero, using integers because DuckDB divides in doubles."""
    numerator = f"(({dividend}) * 100)::HUGEINT"
    denominator = f"(({divisor}) * 100)::HUGEINT"
    hundredths = f"(200 * abs({numerator}) + abs({denominator})) // nullif(2 * abs({denominator}), 0)"
    signed_hundredths = f"sign({numerator}) * sign({denominator}) * ({hundredths})"
    return f"(({signed_hundredths})::DECIMAL(30, 0) * 0.01)::DECIMAL(20, 2)"


def parse_money(expr: str) -> str:
    """Trim spaces and parse a decimal amount, or return null if invalid."""
    number_regex = "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"
    return (
        f"CASE WHEN regexp_full_match(trim({expr}, ' '), '{number_regex}') "
        f"THEN TRY_CAST(TRY_CAST(trim({expr}, ' ') AS DECIMAL(38, 2)) AS DECIMAL(10, 2)) END"
    )


def _parse_datetime(expr: str, regex: str, datetime_format: str) -> str:
    parsed = f"try_strptime({expr}, '{datetime_format}')"
    return f"if(regexp_full_match({expr}, '{regex}') AND year({parsed}) > 0, {parsed}, NULL)"


def parse_day_first_timestamp(expr: str) -> str:
    """Parse `day/month/year hour:minute` without trimming, or return null if invalid."""
    return _parse_datetime(expr, r"\d\d?/\d\d?/\d{4} \d\d?:\d\d?", "%d/%m/%Y %H:%M")


def parse_day_first_date(expr: str) -> str:
    """Trim and parse a `day/month/year` date, or return null if invalid."""
    return (
        _parse_datetime(f"trim({expr}, ' ')", r"\d\d?/\d\d?/\d{4}", "%d/%m/%Y")
        + "::DATE"
    )


def alert_date(expr: str) -> str:
    """Trim and parse a day-first or ISO date, or return null if invalid."""
    iso_date = _parse_datetime(f"trim({expr}, ' ')", r"\d{4}-\d\d-\d\d", "%Y-%m-%d")
    return f"coalesce({parse_day_first_date(expr)}, {iso_date}::DATE)"


def _match_name(expr: str, names: tuple[str, ...]) -> str:
    return f"list_filter({list(names)}, lambda name: lower(name) = lower({expr}))[1]"


def channel_name(expr: str) -> str:
    """Map an order or alert channel to its canonical name, or null if unrecognized."""
    return _match_name(f"trim({expr}, ' ')", CHANNEL_NAMES)


def paid_channel_name(expr: str) -> str:
    """Map a spend channel to its canonical name, or null if unrecognized."""
    return _match_name(f"replace(trim({expr}, ' '), '_', ' ')", PAID_CHANNEL_NAMES)


def stripped(expr: str) -> str:
    """Strip leading and trailing Unicode whitespace."""
    whitespace_regex = r"[\pZ\t-\r\x{85}]+"
    return f"regexp_replace({expr}, '^{whitespace_regex}|{whitespace_regex}$', '', 'g')"


def title_case(expr: str) -> str:
    """Convert to title case by capitalizing each sequence of cased letters."""
    cased_letters = r"\p{Lu}\p{Ll}\p{Lt}"
    tokens = f"regexp_extract_all({expr}, '[{cased_letters}]+|[^{cased_letters}]+')"
    capitalized = (
        f"list_transform({tokens}, lambda run: upper(run[1]) || lower(run[2:]))"
    )
    return f"array_to_string({capitalized}, '')"


def parse_lenient_number(expr: str) -> str:
    """Keep only digits, periods and minus signs, then parse a finite number or return null."""
    number = f"TRY_CAST(regexp_replace({expr}, '[^0-9.-]', '', 'g') AS DOUBLE)"
    return f"CASE WHEN isfinite({number}) THEN {number} END"


def yes_flag(expr: str) -> str:
    """Map "yes" (trimmed, case-insensitive) to 1 and anything else to 0."""
    return f"(lower(trim({expr}, ' ')) IS NOT DISTINCT FROM 'yes')::TINYINT"


def normalize_id(expr: str) -> str:
    """Trim spaces from an ID and convert it to uppercase."""
    return f"upper(trim({expr}, ' '))"


def rank_duplicates(table: str, columns: list[str]) -> str:
    """Add the row number (`copy_no`) and size (`copies`) of each case-insensitive duplicate group."""
    partition_clause = "PARTITION BY " + ", ".join(
        f"lower({column})" for column in columns
    )
    return f"""(
        SELECT *, count(*) OVER ({partition_clause}) AS copies,
               row_number() OVER ({partition_clause} ORDER BY {", ".join(columns)}) AS copy_no
        FROM {table}
    )"""
