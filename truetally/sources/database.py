"""Readers for staging tables in a Spark catalog or a relational database."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession


class Database(NamedTuple):
    """JDBC connection and partitioning options; see `read_database_table`."""

    url: str
    spread: str
    slices: int = 8
    properties: Mapping[str, str] | None = None


def read_named_table(
    spark: SparkSession, table_name: str, jdbc_config: Database | None = None
) -> DataFrame:
    """Read a table from the session catalog, or over JDBC if `jdbc_config` is given."""
    if jdbc_config is None:
        return spark.table(table_name)
    return read_database_table(spark, table=table_name, **jdbc_config._asdict())


def build_partition_predicates(spread: str, slices: int) -> list[str]:
    """Build WHERE predicates that together match each row exactly once, even if `spread` is null."""
    if slices < 1:
        raise ValueError("a table is read in at least one slice")
    return [
        f"ABS(MOD(COALESCE({spread}, 0), {slices})) = {index}"
        for index in range(slices)
    ]


def read_database_table(
    spark: SparkSession,
    url: str,
    table: str,
    spread: str,
    slices: int = 8,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a full table over JDBC in `slices` parallel partitions.

    Staging tables have no numeric partition column, so `spread` is an integer expression in the
    database's SQL dialect, such as `CRC32(CONCAT_WS('|', transaction_id, order_timestamp))`. The
    JDBC driver JAR must be on Spark's classpath; pass credentials in `properties`.
    """
    predicates = build_partition_predicates(spread, slices)
    return spark.read.jdbc(
        url, table, predicates=predicates, properties=dict(properties or {})
    )
