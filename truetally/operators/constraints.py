"""Pre-write validation of table constraints, since Parquet does not enforce them."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class ConstraintViolation(ValueError):
    """Raised by a strict load. `counts` maps each violated rule to its row count."""

    def __init__(self, counts: Mapping[str, int]):
        self.counts = dict(sorted(counts.items()))
        summary = ", ".join(
            f"{reason}: {row_count}" for reason, row_count in self.counts.items()
        )
        super().__init__(f"rows break the table's constraints ({summary})")


def check(
    df: DataFrame,
    raw: Sequence[str],
    typed: Mapping[str, Column],
    rules: Mapping[str, Column],
) -> DataFrame:
    """Convert rows to the target schema and validate them, without dropping any.

    Args:
        raw: the source columns to report for a rejected row.
        typed: the target table's columns, as expressions over `df`.
        rules: maps each rejection reason, in reporting order, to its violation condition.
            Conditions can reference columns of `df`, and converted columns as `typed.<name>`.

    Returns:
        The structs `raw` and `typed`, and `reasons`, a comma-separated list of violated rules.
    """
    typed_struct = F.struct(*[value.alias(name) for name, value in typed.items()])
    reasons = F.concat_ws(
        ",", *[F.when(is_violated, reason) for reason, is_violated in rules.items()]
    )
    return df.withColumn("typed", typed_struct).select(
        F.struct(*raw).alias("raw"), "typed", reasons.alias("reasons")
    )


def is_valid() -> Column:
    """Return a condition that is true for checked rows with no violations."""
    return F.col("reasons") == ""


def compact_checked_rows(checked_df: DataFrame) -> DataFrame:
    """Null out `raw` for valid rows and `typed` for rejected rows, roughly halving their size."""
    return checked_df.withColumns(
        {
            "raw": F.when(~is_valid(), F.col("raw")),
            "typed": F.when(is_valid(), F.col("typed")),
        }
    )


def select_valid_rows(checked_df: DataFrame, *leading_cols: str) -> DataFrame:
    """Return the typed columns of valid rows, preceded by any `leading_cols`."""
    return checked_df.filter(is_valid()).select(*leading_cols, "typed.*")


def rejected(checked_df: DataFrame) -> DataFrame:
    """Return the raw columns of invalid rows, with their rejection `reasons`."""
    return checked_df.filter(~is_valid()).select("raw.*", "reasons")


def violation_counts(checked_df: DataFrame) -> DataFrame:
    """Count the rows that violate each rule. A row may count towards several rules."""
    reasons = rejected(checked_df).select(
        F.explode(F.split("reasons", ",")).alias("reason")
    )
    return reasons.groupBy("reason").agg(F.count("*").alias("row_count"))


def require_valid(checked_df: DataFrame) -> None:
    """Raise `ConstraintViolation` if any row violates a rule."""
    counts_by_rule = violation_counts(checked_df).collect()
    if counts_by_rule:
        raise ConstraintViolation(dict(counts_by_rule))
