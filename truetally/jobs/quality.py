"""Data quality checks on staged orders. Issues are reported but never block a load."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from truetally.jobs.steps import record_counts
from truetally.operators.fingerprints import fingerprint
from truetally.plans import quality_report
from truetally.plans.quality_rules import RowRule
from truetally.schemas import EXPECTED_ORDERS
from truetally.sources.database import Database, read_named_table
from truetally.sources.issue_report import write_issue_report
from truetally.sources.scratch import materialize
from truetally.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class QualityRun:
    """The result of a quality run: the report path, the issues found and their count per stage."""

    report_path: str
    issues: DataFrame
    per_stage: dict[str, int]

    @property
    def total(self) -> int:
        """The number of issues in the report."""
        return sum(self.per_stage.values())


def report_issues(
    staged: DataFrame,
    folder: str,
    as_of: datetime,
    expected: StructType = EXPECTED_ORDERS,
    extra_rules: Sequence[RowRule] = (),
) -> QualityRun:
    """Check staged orders and write the issues, sorted by rule, to a report in `folder`."""
    detected = quality_report.find_issues(
        staged, as_of, expected, extra_rules=extra_rules
    )
    issues = materialize(detected)
    sorted_issues = quality_report.sort_by_rule(issues)
    path = write_issue_report(sorted_issues, folder, as_of, fingerprint(issues))
    run = QualityRun(path, issues, dict(issues.groupBy("stage").count().collect()))
    logger.info("%s holds %d issues: %s", path, run.total, run.per_stage)
    return run


def check_table(
    spark: SparkSession,
    name: str,
    folder: str,
    as_of: datetime,
    database: Database | None = None,
) -> QualityRun:
    """Run `report_issues` on a raw or typed orders table in the catalog or an external database.

    Columns, types and nullability come from the source's declared schema. The report is written to
    a subfolder named after the table.
    """
    report_folder = f"{folder}/{quote(name, safe='')}"
    return report_issues(read_named_table(spark, name, database), report_folder, as_of)


def publish_breakdown(
    issues: DataFrame, warehouse: Warehouse, as_of: datetime
) -> DataFrame:
    """Write this run's issue counts by stage and type to `quality_breakdown` and return them."""
    counts = quality_report.count_issues_by_type(issues)
    return record_counts(counts, warehouse.table("quality_breakdown"), as_of)
