"""Spark session creation and temporary configuration defaults."""

import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# For steps that sort or hash a task's entire input: rows are much larger in memory than on disk.
SMALL_SPLIT_SETTINGS = {"spark.sql.files.maxPartitionBytes": "16m"}

_SETTINGS_LOCK = threading.Lock()
# Number of active `default_settings` contexts that use each (session, setting) pair.
_SETTING_REF_COUNTS: Counter[tuple[int, str]] = Counter()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Omit `master` when running under `spark-submit`.

    The library works in any session: no result depends on the time zone or on ANSI mode.
    """
    builder = SparkSession.builder.appName("truetally").config(
        map={
            "spark.ui.enabled": "false",
            # Recording the Python call site of every expression doubles the time to build a plan.
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            **(settings or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any of `settings` that are not already set on the session.

    Contexts may nest or overlap across threads; a setting is unset when the last one exits.
    """
    with _SETTINGS_LOCK:
        keys = [(id(spark), name) for name in settings]
        managed_keys = [
            key
            for key in keys
            if _SETTING_REF_COUNTS[key] or spark.conf.get(key[1], None) is None
        ]
        _SETTING_REF_COUNTS.update(managed_keys)
        for _, name in managed_keys:
            spark.conf.set(name, settings[name])
    try:
        yield
    finally:
        with _SETTINGS_LOCK:
            _SETTING_REF_COUNTS.subtract(managed_keys)
            for key in managed_keys:
                if not _SETTING_REF_COUNTS[key]:
                    del _SETTING_REF_COUNTS[key]
                    spark.conf.unset(key[1])
