"""Defaults for named queries: a fixed as-of timestamp and a scratch output directory."""

from datetime import datetime

from pyspark.sql import SparkSession

from truetally.sources.scratch import new_scratch_path
from truetally.sources.warehouse import Warehouse

AS_OF = datetime(2025, 1, 1)


def open_warehouses(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> tuple[Warehouse, Warehouse]:
    """Return a query's source and target warehouses.

    The target defaults to a new directory under the shared checkpoint directory.
    """
    return Warehouse(spark, data_dir), Warehouse(
        spark, output_dir or new_scratch_path(spark, "output")
    )
