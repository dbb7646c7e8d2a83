"""Quality report rules and the lenient order parsing that prepares their input."""

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from truetally.domain import CHANNEL_NAMES, OUTLIER_STDDEVS
from truetally.functions.parsing import (
    day_first_timestamp,
    lenient_number,
    match_canonical_name,
)
from truetally.functions.text import (
    is_blank,
    format_message,
    plain_decimal,
    strip_white_space,
    title_case,
)
from truetally.schemas import STAGING_ORDERS, TEXT, TIMESTAMP

SCHEMA = "schema"
STANDARDIZATION = "standardization"
VALIDATION = "validation"

# Maps Spark types to the SQL type names shown in the report. Other types keep their Spark name.
_TYPE_NAMES = {
    "string": "varchar",
    "timestamp": "datetime",
    "timestamp_ntz": "datetime",
}


@dataclass(frozen=True, eq=False)
class RowRule:
    """A row-level check on the output of `standardize_orders`.

    Attributes:
        needs: the required staging column; the rule is skipped if it is missing.
        applies: true for rows that violate the rule.
        text: the issue message, which the report prefixes with the row's transaction id.
    """

    stage: str
    issue_type: str
    needs: str
    applies: Column
    text: Column


def standardize_orders(staged: DataFrame) -> DataFrame:
    """Parse staged orders leniently to avoid false positives in the rules.

    Missing columns are filled with nulls. Timestamps and amounts already typed keep their values.
    """
    missing_cols = [name for name in STAGING_ORDERS.names if name not in staged.columns]
    staged = staged.withColumns({name: F.lit(None).cast(TEXT) for name in missing_cols})
    dtypes = dict(staged.dtypes)
    string_cols = {name: F.col(name).cast(TEXT) for name in STAGING_ORDERS.names}

    timestamp = day_first_timestamp(string_cols["order_timestamp"])
    if dtypes["order_timestamp"].startswith(("timestamp", "date")):
        timestamp = F.col("order_timestamp").cast(TIMESTAMP)
    amount = string_cols["revenue"]
    if dtypes["revenue"] in ("float", "double"):
        amount = plain_decimal(F.col("revenue"))

    channel = strip_white_space(string_cols["channel"])
    return staged.select(
        strip_white_space(string_cols["transaction_id"]).alias("transaction_id"),
        strip_white_space(string_cols["customer_id"]).alias("customer_id"),
        string_cols["order_timestamp"].alias("order_timestamp"),
        # Canonical names are already title-cased, so most rows skip the slower `title_case`.
        F.coalesce(
            match_canonical_name(channel, CHANNEL_NAMES), title_case(channel)
        ).alias("channel"),
        string_cols["revenue"].alias("revenue"),
        strip_white_space(string_cols["product"]).alias("product"),
        timestamp.alias("order_timestamp_clean"),
        lenient_number(amount).alias("revenue_clean"),
    )


def with_revenue_stats(standardized: DataFrame) -> DataFrame:
    """Add a `spread` struct with table-wide revenue `mean` and sample standard deviation `std`."""
    stats = F.struct(
        F.avg("revenue_clean").alias("mean"),
        F.stddev_samp("revenue_clean").alias("std"),
    )
    return standardized.withColumn("spread", standardized.agg(stats).scalar())


def row_rules(now: Column) -> list[RowRule]:
    """Return the built-in row rules in report order. Only `revenue_outlier` reads `spread`."""
    timestamp = F.col("order_timestamp_clean")
    amount = F.col("revenue_clean")
    channel = F.col("channel")
    mean = F.col("spread.mean")
    std = F.col("spread.std")
    return [
        RowRule(
            STANDARDIZATION,
            "unparseable_timestamp",
            needs="order_timestamp",
            applies=timestamp.isNull(),
            text=format_message(
                "unparseable order_timestamp '", F.col("order_timestamp"), "'"
            ),
        ),
        RowRule(
            STANDARDIZATION,
            "unparseable_revenue",
            needs="revenue",
            applies=amount.isNull(),
            text=format_message("unparseable revenue '", F.col("revenue"), "'"),
        ),
        RowRule(
            STANDARDIZATION,
            "non_positive_revenue",
            needs="revenue",
            applies=amount <= 0,
            text=format_message("non-positive revenue ", plain_decimal(amount)),
        ),
        RowRule(
            VALIDATION,
            "unexpected_channel",
            needs="channel",
            applies=channel.isNull() | ~channel.isin(*CHANNEL_NAMES),
            text=format_message("unexpected channel '", channel, "'"),
        ),
        RowRule(
            VALIDATION,
            "future_order",
            needs="order_timestamp",
            applies=timestamp > now,
            text=format_message("future-dated order ", timestamp.cast(TEXT)),
        ),
        RowRule(
            VALIDATION,
            "revenue_outlier",
            needs="revenue",
            # Require std > 0: the mean of identical doubles can round to just below their value.
            applies=(std > 0) & (amount > mean + OUTLIER_STDDEVS * std),
            text=F.format_string(
                "revenue outlier %s (mean=%.2f, std=%.2f)",
                plain_decimal(amount),
                mean,
                std,
            ),
        ),
        _missing_value_rule(
            "customer_id", needs="customer_id", applies=is_blank("customer_id")
        ),
        _missing_value_rule("channel", needs="channel", applies=is_blank(channel)),
        _missing_value_rule("revenue_clean", needs="revenue", applies=amount.isNull()),
    ]


def _missing_value_rule(name: str, needs: str, applies: Column) -> RowRule:
    return RowRule(
        VALIDATION, f"missing_{name}", needs, applies, F.lit(f"missing {name}")
    )


def compare_schemas(
    actual: StructType, expected: StructType
) -> Iterator[tuple[str, str]]:
    """Yield an (issue type, message) pair for each mismatch between the two schemas."""
    for expected_field in expected:
        if expected_field.name in actual.names:
            yield from _field_mismatches(expected_field, actual[expected_field.name])
        else:
            yield "missing_column", f"Missing column: {expected_field.name}"
    for name in actual.names:
        if name not in expected.names:
            yield "unexpected_column", f"Unexpected column found: {name}"


def _field_mismatches(
    expected_field: StructField, actual_field: StructField
) -> Iterator[tuple[str, str]]:
    expected = _type_name(expected_field)
    actual = _type_name(actual_field)
    if expected != actual:
        yield "type_mismatch", f"{expected_field.name}: expected type '{expected}', found '{actual}'"
    expected, actual = (
        "YES" if field.nullable else "NO" for field in (expected_field, actual_field)
    )
    if expected != actual:
        yield "nullability_mismatch", f"{expected_field.name}: expected nullable='{expected}', found '{actual}'"


def _type_name(field: StructField) -> str:
    base_type = field.dataType.simpleString().partition("(")[0]
    return _TYPE_NAMES.get(base_type, base_type)
