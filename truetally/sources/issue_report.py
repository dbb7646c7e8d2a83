"""Read and write the flagged issues report as CSV, for manual review and dashboards."""

from datetime import datetime
from itertools import count
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from truetally.schemas import text_columns
from truetally.sources.filesystem import Folder

REPORT_SCHEMA = text_columns("stage", "issue")

# Standard CSV that preserves messages exactly: quotes are doubled and whitespace is not trimmed.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_issue_report(
    sorted_issues_df: DataFrame, output_dir: str, as_of: datetime, fingerprint: str
) -> str:
    """Write the report for an as-of time if it does not already exist, and return its path.

    The report is a directory of CSV part files, each with a header. Reading them in name order
    preserves the input order. Existing reports with the same as-of time but different issues are
    kept, and the new report gets a suffix of `_2`, `_3` and so on.

    Args:
        fingerprint: a fingerprint of the issues, used to detect an identical existing report.
    """
    reports_dir = Folder(sorted_issues_df.sparkSession, output_dir)
    marker = f"_contents-{fingerprint}"
    base_name = f"flagged_issues_report_{as_of:%Y%m%d_%H%M%S}"
    candidates = (
        reports_dir / (f"{base_name}_{version}" if version > 1 else base_name)
        for version in count(1)
    )
    report_dir = next(
        path for path in candidates if not path.exists() or (path / marker).exists()
    )
    if not report_dir.exists():
        pending_dir = reports_dir / f"_pending-{uuid4().hex}"
        sorted_issues_df.select(REPORT_SCHEMA.names).write.csv(
            pending_dir.path, **_CSV_OPTIONS
        )
        (pending_dir / marker).touch()
        pending_dir.publish_as(report_dir)
    return report_dir.path


def read_issue_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a report, preserving line breaks within messages."""
    return spark.read.csv(path, schema=REPORT_SCHEMA, multiLine=True, **_CSV_OPTIONS)
