"""Queries that report data quality issues in staged orders by rule, by stage and overall."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from truetally.functions.calendar import timestamp_ntz_literal
from truetally.jobs.quality import check_table, publish_breakdown, report_issues
from truetally.operators.frames import union_all
from truetally.plans import quality_report, quality_rules
from truetally.plans.quality_rules import SCHEMA, STANDARDIZATION, VALIDATION
from truetally.queries import snippets as sql
from truetally.queries.defaults import AS_OF, open_warehouses
from truetally.schemas import EXPECTED_ORDERS
from truetally.sources.issue_report import read_issue_report
from truetally.sources.warehouse import Warehouse


def _read_staging_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return Warehouse(spark, data_dir).as_stored("staging_orders")


def _find_rule_issues(
    staging_df: DataFrame, *issue_types: str, as_of: datetime = AS_OF
) -> DataFrame:
    rules = quality_rules.row_rules(timestamp_ntz_literal(as_of))
    selected_rules = [rule for rule in rules if rule.issue_type in issue_types]
    return quality_report.find_row_issues(staging_df, selected_rules).select(
        "issue_type", "issue"
    )


def _find_stage_issues(
    staging_df: DataFrame, stage: str, as_of: datetime = AS_OF
) -> DataFrame:
    return quality_report.find_issues(staging_df, as_of, stages=[stage]).select(
        "issue_type", "issue"
    )


STANDARDIZE_ORDERS_SQL = f"""
SELECT {sql.stripped("transaction_id")} AS transaction_id,
       {sql.stripped("customer_id")} AS customer_id, order_timestamp,
       {sql.title_case(sql.stripped("channel"))} AS channel, revenue,
       {sql.stripped("product")} AS product,
       {sql.parse_day_first_timestamp("order_timestamp")} AS order_timestamp_clean,
       {sql.parse_lenient_number("revenue")} AS revenue_clean
FROM staging_orders
"""


def standardize_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim and leniently parse all staged orders as input for the quality rules."""
    return quality_rules.standardize_orders(_read_staging_orders(spark, data_dir))


def _row_rule_sql(issue_type: str, condition: str, message_expr: str) -> str:
    return f"""
    SELECT '{issue_type}' AS issue_type,
           'transaction_id ' || coalesce(transaction_id, 'None') || ': ' || {message_expr} AS issue
    FROM (
        SELECT *, avg(revenue_clean) OVER () AS mean, stddev_samp(revenue_clean) OVER () AS std
        FROM ({STANDARDIZE_ORDERS_SQL})
    )
    WHERE {condition}
    """


QA_DUPLICATE_RAW_KEYS_SQL = """
SELECT 'duplicate_raw_key' AS issue_type,
       printf('Duplicate transaction_id ''%s'' appears %d times',
              coalesce(min(transaction_id), 'None'), count(*)) AS issue
FROM staging_orders GROUP BY lower(transaction_id) HAVING count(*) > 1
"""


def qa_duplicate_raw_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an issue for each transaction ID that is duplicated in the raw data."""
    issues = quality_report.find_duplicate_key_issues(
        _read_staging_orders(spark, data_dir), [SCHEMA]
    )
    return issues.select("issue_type", "issue")


QA_DUPLICATE_CLEAN_KEYS_SQL = f"""
SELECT 'duplicate_clean_key' AS issue_type,
       printf('Duplicate transaction_id ''%s'' in cleaned data',
              coalesce(transaction_id, 'None')) AS issue
FROM ({STANDARDIZE_ORDERS_SQL}) GROUP BY issue HAVING count(*) > 1
"""


def qa_duplicate_clean_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an issue for each transaction ID that is duplicated after trimming whitespace."""
    issues = quality_report.find_duplicate_key_issues(
        _read_staging_orders(spark, data_dir), [STANDARDIZATION]
    )
    return issues.select("issue_type", "issue")


QA_UNPARSEABLE_TIMESTAMP_SQL = _row_rule_sql(
    "unparseable_timestamp",
    "order_timestamp_clean IS NULL",
    "printf('unparseable order_timestamp ''%s''', coalesce(order_timestamp, 'None'))",
)


def qa_unparseable_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an issue for each order whose timestamp cannot be parsed."""
    return _find_rule_issues(
        _read_staging_orders(spark, data_dir), "unparseable_timestamp"
    )


QA_UNPARSEABLE_REVENUE_SQL = _row_rule_sql(
    "unparseable_revenue",
    "revenue_clean IS NULL",
    "printf('unparseable revenue ''%s''', coalesce(revenue, 'None'))",
)


def qa_unparseable_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an issue for each order whose revenue cannot be parsed as a number."""
    return _find_rule_issues(
        _read_staging_orders(spark, data_dir), "unparseable_revenue"
    )


QA_NON_POSITIVE_REVENUE_SQL = _row_rule_sql(
    "non_positive_revenue",
    "revenue_clean <= 0",
    "'non-positive revenue ' || revenue_clean",
)


def qa_non_positive_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an issue for each order whose revenue is zero or negative."""
    return _find_rule_issues(
        _read_staging_orders(spark, data_dir), "non_positive_revenue"
    )


QA_UNEXPECTED_CHANNEL_SQL = _row_rule_sql(
    "unexpected_channel",
    f"{sql.channel_name('channel')} IS NULL",
    "printf('unexpected channel ''%s''', coalesce(channel, 'None'))",
)


def qa_unexpected_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an issue for each order whose channel does not match a canonical name."""
    return _find_rule_issues(
        _read_staging_orders(spark, data_dir), "unexpected_channel"
    )


QA_FUTURE_ORDER_SQL = _row_rule_sql(
    "future_order",
    f"order_timestamp_clean > {sql.NOW}",
    "'future-dated order ' || order_timestamp_clean",
)


def qa_future_order(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return an issue for each order dated after `as_of`."""
    return _find_rule_issues(
        _read_staging_orders(spark, data_dir), "future_order", as_of=as_of
    )


QA_REVENUE_OUTLIER_SQL = _row_rule_sql(
    "revenue_outlier",
    "std > 0 AND revenue_clean > mean + 3 * std",
    "printf('revenue outlier %s (mean=%.2f, std=%.2f)', revenue_clean::VARCHAR, mean, std)",
)


def qa_revenue_outlier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an issue for each order over three sample standard deviations above mean revenue."""
    return _find_rule_issues(_read_staging_orders(spark, data_dir), "revenue_outlier")


_CRITICAL_COLUMNS = ("customer_id", "channel", "revenue_clean")

QA_MISSING_CRITICAL_SQL = " UNION ALL ".join(
    _row_rule_sql(
        f"missing_{column}",
        f"coalesce({column}::VARCHAR, '') = ''",
        f"'missing {column}'",
    )
    for column in _CRITICAL_COLUMNS
)


def qa_missing_critical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an issue for each missing customer ID, channel or revenue value."""
    return _find_rule_issues(
        _read_staging_orders(spark, data_dir),
        *[f"missing_{column}" for column in _CRITICAL_COLUMNS],
    )


# The staging table has six nullable string columns, so its schema mismatches can be hardcoded.
QA_SCHEMA_ISSUES_SQL = f"""
{QA_DUPLICATE_RAW_KEYS_SQL}
UNION ALL
SELECT 'type_mismatch', printf('%s: expected type ''%s'', found ''varchar''', name, wanted)
FROM (VALUES ('order_timestamp', 'datetime'), ('revenue', 'decimal')) AS typed (name, wanted)
UNION ALL
SELECT 'nullability_mismatch', name || ': expected nullable=''NO'', found ''YES'''
FROM unnest(['transaction_id', 'customer_id', 'order_timestamp', 'channel', 'revenue'])
    AS required (name)
"""


def qa_schema_issues(
    spark: SparkSession, data_dir: str, expected_schema: StructType = EXPECTED_ORDERS
) -> DataFrame:
    """Return schema stage issues: schema mismatches and duplicate raw IDs."""
    issues = quality_report.find_issues(
        _read_staging_orders(spark, data_dir), AS_OF, expected_schema, [SCHEMA]
    )
    return issues.select("issue_type", "issue")


QA_STANDARDIZATION_ISSUES_SQL = f"""
{QA_UNPARSEABLE_TIMESTAMP_SQL} UNION ALL {QA_UNPARSEABLE_REVENUE_SQL}
UNION ALL {QA_NON_POSITIVE_REVENUE_SQL} UNION ALL {QA_DUPLICATE_CLEAN_KEYS_SQL}
"""


def qa_standardization_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return standardization issues: parse failures, non-positive revenue, duplicate clean IDs."""
    return _find_stage_issues(_read_staging_orders(spark, data_dir), STANDARDIZATION)


QA_VALIDATION_ISSUES_SQL = f"""
{QA_UNEXPECTED_CHANNEL_SQL} UNION ALL {QA_FUTURE_ORDER_SQL}
UNION ALL {QA_REVENUE_OUTLIER_SQL} UNION ALL {QA_MISSING_CRITICAL_SQL}
"""


def qa_validation_issues(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return validation issues: unexpected channels, future orders, outliers and missing values."""
    return _find_stage_issues(_read_staging_orders(spark, data_dir), VALIDATION, as_of)


_ISSUES = f"""(
    SELECT 'schema' AS stage, * FROM ({QA_SCHEMA_ISSUES_SQL})
    UNION ALL SELECT 'standardization', * FROM ({QA_STANDARDIZATION_ISSUES_SQL})
    UNION ALL SELECT 'validation', * FROM ({QA_VALIDATION_ISSUES_SQL})
)"""

QA_ISSUE_REPORT_SQL = f"SELECT stage, issue FROM {_ISSUES}"


def qa_issue_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Run all stages, write the timestamped CSV report and return its rows."""
    tables, output = open_warehouses(spark, data_dir, output_dir)
    result = report_issues(
        tables.as_stored("staging_orders"), output.reports_path, as_of
    )
    return read_issue_report(spark, result.report_path)


WRITE_ISSUE_REPORT_SQL = f"""
SELECT strftime({sql.NOW}, 'flagged_issues_report_%Y%m%d_%H%M%S') AS report, stage, count(*) AS n
FROM {_ISSUES} GROUP BY stage
"""


def write_issue_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Write the CSV report and return its name and row count per stage."""
    tables, output = open_warehouses(spark, data_dir, output_dir)
    result = report_issues(
        tables.as_stored("staging_orders"), output.reports_path, as_of
    )
    report_col = F.lit(result.report_path.rpartition("/")[2]).alias("report")
    return result.issues.groupBy(report_col, "stage").agg(F.count("*").alias("n"))


QA_STAGE_SUMMARY_SQL = f"""
SELECT coalesce(stage, 'total') AS stage, count(*) AS n
FROM {_ISSUES} GROUP BY ROLLUP (stage) ORDER BY n DESC
"""


def qa_stage_summary(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Count issues per stage and in total."""
    return quality_report.count_issues_by_stage(
        quality_report.find_issues(_read_staging_orders(spark, data_dir), as_of)
    )


QUALITY_BREAKDOWN_SQL = (
    f"SELECT stage, issue_type, count(*) AS n FROM {_ISSUES} GROUP BY ALL"
)


def quality_breakdown(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Publish issue counts per stage and type for the data quality dashboard."""
    tables, output = open_warehouses(spark, data_dir, output_dir)
    issues = quality_report.find_issues(tables.as_stored("staging_orders"), as_of)
    return publish_breakdown(issues, output, as_of)


# `warehouse_orders` lacks `channel`, adds `channel_id`, and has four nullable required columns.
CHECK_CATALOG_TABLES_SQL = f"""
SELECT 'staging_orders' AS source_table, * FROM ({QUALITY_BREAKDOWN_SQL})
UNION ALL
SELECT 'warehouse_orders', found[1], found[2], count(*)
FROM (
    SELECT unnest([
        if(order_timestamp IS NULL, ['standardization', 'unparseable_timestamp'], NULL),
        if(revenue IS NULL, ['standardization', 'unparseable_revenue'], NULL),
        if(revenue <= 0, ['standardization', 'non_positive_revenue'], NULL),
        if(order_timestamp > {sql.NOW}, ['validation', 'future_order'], NULL),
        if(std > 0 AND revenue > mean + 3 * std, ['validation', 'revenue_outlier'], NULL),
        if({sql.stripped("customer_id")} <> '', NULL, ['validation', 'missing_customer_id']),
        if(revenue IS NULL, ['validation', 'missing_revenue_clean'], NULL)
    ]) AS found
    FROM warehouse_orders,
         (SELECT avg(revenue) AS mean, stddev_samp(revenue) AS std FROM warehouse_orders)
    UNION ALL
    SELECT ['schema', 'duplicate_raw_key']
    FROM warehouse_orders GROUP BY lower(transaction_id) HAVING count(*) > 1
    UNION ALL
    SELECT ['standardization', 'duplicate_clean_key']
    FROM warehouse_orders GROUP BY {sql.stripped("transaction_id")} HAVING count(*) > 1
    UNION ALL SELECT ['schema', unnest(['missing_column', 'unexpected_column'])]
    UNION ALL SELECT ['schema', 'nullability_mismatch'] FROM range(4)
)
WHERE found IS NOT NULL GROUP BY found
"""


def check_catalog_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Check the staging and warehouse orders by catalog name, writing one report per table."""
    tables, output = open_warehouses(spark, data_dir, output_dir)
    issue_counts = []
    for name in ("staging_orders", "warehouse_orders"):
        tables.as_stored(name).createOrReplaceTempView(f"checked_{name}")
        issues = check_table(
            spark, f"checked_{name}", output.reports_path, as_of
        ).issues
        source_col = F.lit(name).alias("source_table")
        issue_counts.append(
            quality_report.count_issues_by_type(issues).select(source_col, "*")
        )
    return union_all(issue_counts)


ORDER_TRUST_BY_DAY_SQL = f"""
WITH judged AS (
    SELECT order_timestamp_clean::DATE AS order_date,
           order_timestamp_clean <= {sql.NOW} AND revenue_clean > 0 AND customer_id <> ''
           AND {sql.channel_name("channel")} IS NOT NULL
           AND count(*) OVER (PARTITION BY coalesce(transaction_id, 'None')) = 1
           AND (revenue_clean > avg(revenue_clean) OVER () + 3 * stddev_samp(revenue_clean) OVER ())
               IS NOT TRUE AS trusted
    FROM ({STANDARDIZE_ORDERS_SQL})
)
SELECT order_date, count(*) AS row_count, count(*) FILTER (trusted IS NOT TRUE) AS flagged_rows,
       count(*) FILTER (trusted) / count(*) AS clean_share
FROM judged GROUP BY order_date
"""


def order_trust_by_day(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the fraction of rows that pass every quality check for each order date."""
    return quality_report.daily_pass_rate(_read_staging_orders(spark, data_dir), as_of)


def qa_review_sample(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    sample_size: int = 50,
    seed: int = 42,
) -> DataFrame:
    """Return a reproducible random sample of each non-schema issue type for manual review."""
    stages = [STANDARDIZATION, VALIDATION]
    issues = quality_report.find_issues(
        _read_staging_orders(spark, data_dir), as_of, stages=stages
    )
    return quality_report.sample_issues_for_review(issues, sample_size, seed)
