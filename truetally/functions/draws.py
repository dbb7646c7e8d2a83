"""Pseudorandom numbers hashed from row values, deterministic across reordering and task retries."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def exponential_variate(*cols: Column | str) -> Column:
    """Return a standard exponential variate. Minimize variate / weight for weighted sampling."""
    uniform = (F.shiftrightunsigned(F.xxhash64(*cols), 12) + 0.5) / 2**52
    return -F.log(uniform)
