"""Date and time expressions whose results do not depend on the session time zone."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from truetally.schemas import TIMESTAMP

SECONDS_PER_DAY = 86_400


def timestamp_ntz_literal(moment: date | datetime) -> Column:
    """Return a timestamp literal (midnight for a date) without the time zone `F.lit` applies."""
    return F.lit(moment.isoformat()).cast(TIMESTAMP)


def month_start(moment: Column | str) -> Column:
    """Truncate a date or timestamp to the first of the month, a cheap monthly grouping key."""
    return F.trunc(F.to_date(moment), "month")


def month_label(day: Column | str) -> Column:
    """Format a date as `yyyy-MM`."""
    return F.substring_index(F.to_date(day).cast("string"), "-", 2)


def clock_seconds(moment: Column) -> Column:
    """Return exact wall-clock seconds since 1970-01-01, treating every day as 24 hours."""
    return (moment - timestamp_ntz_literal(datetime(1970, 1, 1))).cast("decimal(18,6)")
