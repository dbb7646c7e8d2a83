"""Materialize and cache intermediate results in a way that tolerates executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from truetally.session import default_settings
from truetally.sources.filesystem import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# For jobs that materialize each step, after which the step's shuffle files are no longer needed.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Without this, even a small cached result is written as one file per shuffle partition.
_COALESCE_WHEN_CACHING = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory.

    Falls back to a temporary directory only in local mode.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="truetally-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/truetally/{prefix}-{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to scratch Parquet files, kept until the application exits, and read them back.

    This truncates the lineage, freezes non-deterministic columns and gives the optimizer
    accurate size statistics.
    """
    spark = rows.sparkSession
    scratch_dir = Folder(spark, new_scratch_path(spark, "scratch"))
    scratch_dir.create_temporary()
    path = f"{scratch_dir.path}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for reuse across writes and unpersist on exit. Lost blocks are recomputed."""
    with default_settings(rows.sparkSession, _COALESCE_WHEN_CACHING):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
