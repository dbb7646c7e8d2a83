"""Exact monetary aggregates and the marketing ratios derived from them."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from truetally.schemas import MONEY_TOTAL


def total(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning null if there are none."""
    return F.sum(amount).cast(MONEY_TOTAL)


def coalesce_zero(amount: Column | str) -> Column:
    """Replace a null amount with 0 and cast to `MONEY_TOTAL`."""
    return F.coalesce(amount, F.lit(0)).cast(MONEY_TOTAL)


def sum_or_zero(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning 0 if there are none."""
    return coalesce_zero(F.sum(amount))


def count_or_zero(count: Column | str) -> Column:
    """Sum partial counts, returning 0 if there are none."""
    return F.coalesce(F.sum(count), F.lit(0))


def _ratio(numerator: Column | str, denominator: Column | str) -> Column:
    return F.round(F.try_divide(numerator, denominator), 2).cast(MONEY_TOTAL)


def roas(revenue: Column | str, spend: Column | str) -> Column:
    """Return revenue / spend, rounded half up to two decimals; null if spend is 0 or null."""
    return _ratio(revenue, spend)


def cost_per(spend: Column | str, count: Column | str) -> Column:
    """Return spend per order or customer; null rather than 0 for a channel with no spend."""
    return _ratio(F.nullif(spend, F.lit(0)), count)
