"""Helpers for building DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def any_of(conditions: Iterable[Column]) -> Column:
    """Return the logical OR of the conditions, treating null as false."""
    combined = reduce(lambda left, right: left | right, conditions, F.lit(False))
    return F.coalesce(combined, F.lit(False))


def literal_rows(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType
) -> DataFrame:
    """Create a small DataFrame of literal rows, via Arrow so executors need no Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    table = pyarrow.Table.from_pylist(records, to_arrow_schema(schema))
    return spark.createDataFrame(table, schema)


def explode_matches(
    df: DataFrame, output_col: str, cases: Sequence[tuple[Column, Column]]
) -> DataFrame:
    """Emit a row per input row and matching (condition, value) case, with the value in `output_col`.

    All cases are evaluated in a single pass, and no values are built for rows that match none.
    """
    values = F.array(*[F.when(condition, value) for condition, value in cases])
    matches = F.when(any_of(condition for condition, _ in cases), values)
    return df.withColumn(output_col, F.explode(matches)).where(
        F.col(output_col).isNotNull()
    )
