"""Helpers for building small tables and comparing results."""

import sys
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow
import pyarrow.parquet
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from truetally.operators.frames import literal_rows
from truetally.queries import catalog
from truetally.sources.warehouse import LAYOUTS

INPUT_TABLES = (
    "channels",
    "export_lines",
    "staging_orders",
    "staging_spend",
    "staging_alerts",
    "warehouse_orders",
    "warehouse_spend",
    "warehouse_alerts",
    "data_quality_log",
)


def create_df(
    spark: SparkSession, schema: StructType | str, values: Sequence[tuple]
) -> DataFrame:
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return literal_rows(spark, list(values), struct_type)


def rows(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def row_multiset(df: DataFrame) -> Counter:
    return Counter(rows(df))


def append_parquet_file(data_dir: Path, table: str, values: Sequence[tuple]) -> None:
    """Append rows to a table as a new Parquet file."""
    schema = LAYOUTS[table].schema
    records = [dict(zip(schema.names, row, strict=True)) for row in values]
    table_dir = Path(data_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    # Write to a hidden path and rename so a running stream never reads a partial file.
    temp_path = table_dir / "_incoming"
    pyarrow.parquet.write_table(
        pyarrow.Table.from_pylist(records, to_arrow_schema(schema)), temp_path
    )
    temp_path.rename(table_dir / f"{uuid4().hex}.parquet")


def write_tables(data_dir: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    for name, values in tables.items():
        append_parquet_file(data_dir, name, values)
    return str(data_dir)


def get_reference_sql(query_name: str) -> str | None:
    """Return the reference SQL for a named query, or None if it has none."""
    return getattr(
        sys.modules[catalog()[query_name].__module__], f"{query_name.upper()}_SQL", None
    )


def run_sql(sql: str, data_dir: str | Path) -> tuple[list[str], list[tuple]]:
    """Run SQL in DuckDB over the tables in `data_dir` and return the column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(path.stem)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def assert_same_rows(actual: Sequence[tuple], expected: Sequence[tuple]) -> None:
    """Assert that rows match in any order: floats within a tolerance, other values exactly."""

    def sort_key(row: tuple) -> tuple:
        non_floats = [str(value) for value in row if not isinstance(value, float)]
        floats = [value for value in row if isinstance(value, float)]
        return [value is None for value in row], non_floats, floats

    if Counter(actual) == Counter(expected):
        return
    assert len(actual) == len(expected), (
        Counter(actual) - Counter(expected),
        Counter(expected) - Counter(actual),
    )
    pairs = zip(sorted(actual, key=sort_key), sorted(expected, key=sort_key))
    for actual_row, expected_row in pairs:
        approx_row = [
            (
                pytest.approx(value, rel=1e-9, abs=1e-7)
                if isinstance(value, float)
                else value
            )
            for value in expected_row
        ]
        assert list(actual_row) == approx_row, (actual_row, expected_row)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str | Path) -> None:
    columns, expected = run_sql(sql, data_dir)
    assert_same_rows(rows(df.select(columns)), expected)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def task_totals(spark: SparkSession) -> Iterator[Counter]:
    """Yield `shuffled_bytes` and `shuffled_rows` totals for the block's jobs, populated on exit."""
    context = spark._jsc.sc()
    tag = uuid4().hex
    totals = Counter()
    spark.sparkContext.addJobTag(tag)
    try:
        yield totals
    finally:
        spark.sparkContext.removeJobTag(tag)
    context.listenerBus().waitUntilEmpty()
    tracker = context.statusTracker()
    jobs = [tracker.getJobInfo(job_id).get() for job_id in tracker.getJobIdsForTag(tag)]
    for stage_id in {stage for job in jobs for stage in job.stageIds()}:
        if tracker.getStageInfo(stage_id).isDefined():
            stage = context.statusStore().lastStageAttempt(stage_id)
            totals["shuffled_bytes"] += stage.shuffleWriteBytes()
            totals["shuffled_rows"] += stage.shuffleWriteRecords()


def generate_bulk_orders(spark: SparkSession, start: int, end: int) -> DataFrame:
    """Generate same-month orders in two partitions, with incompressible 64-byte product values."""
    return spark.range(start, end, 1, 2).selectExpr(
        "concat('T', id) AS transaction_id",
        "'C1' AS customer_id",
        "TIMESTAMP_NTZ '2024-05-01 09:05:00' AS order_timestamp",
        "1L AS channel_id",
        "CAST(10 AS DECIMAL(10, 2)) AS revenue",
        "sha2(string(id), 256) AS product",
    )


def staged_order(
    transaction_id="T1",
    customer_id="C1",
    order_timestamp="01/05/2024 09:05",
    channel="Google Ads",
    revenue="10.00",
    product="Mug",
) -> tuple:
    return transaction_id, customer_id, order_timestamp, channel, revenue, product


def staged_spend(
    spend_date="01/05/2024",
    channel="Google Ads",
    campaign_name="Spring",
    raw_spend="10.00",
    net_spend="9.00",
) -> tuple:
    return spend_date, channel, campaign_name, raw_spend, net_spend


def order(
    transaction_id="T1",
    customer_id="C1",
    at="2024-05-01 09:05",
    channel_id=1,
    revenue="10.00",
    product="Mug",
) -> tuple:
    amount = None if revenue is None else Decimal(revenue)
    return (
        transaction_id,
        customer_id,
        datetime.fromisoformat(str(at)),
        channel_id,
        amount,
        product,
    )


def spend(
    spend_id=1, on="2024-05-01", channel_id=1, campaign="Spring", net="9.00"
) -> tuple:
    spend_date = date.fromisoformat(str(on))
    return spend_id, spend_date, channel_id, campaign, Decimal(net), Decimal(net)
