"""Shared job helpers for generating load IDs, running steps concurrently and recording counts."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from truetally.functions.calendar import timestamp_ntz_literal
from truetally.operators.fingerprints import fingerprint
from truetally.sources.table import Table


def load_id_for(*inputs: DataFrame) -> str:
    """Return a content-based load ID: identical inputs resume a load, others start a new one."""
    return f"load_{fingerprint(*inputs)}"


def run_concurrently(
    spark: SparkSession, steps: Iterable[Callable[[], object]]
) -> list:
    """Run steps concurrently, so that small ones use the capacity that large ones leave idle.

    Waits for every step to finish, then returns their results or raises the first failure.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def record_counts(counts: DataFrame, table: Table, as_of: datetime) -> DataFrame:
    """Write a run's counts, overwriting any with the same `as_of`, and return the stored counts."""
    is_current_run = F.col("as_of") == timestamp_ntz_literal(as_of)
    df = counts.withColumn("as_of", timestamp_ntz_literal(as_of))
    if table.commits():
        df = df.unionByName(table.read().filter(~is_current_run))
    table.replace(df.hint("rebalance"))
    return table.read().filter(is_current_run).drop("as_of")
