"""Detect and summarize data quality issues in staged orders.

Rules are independent and do not filter rows, so one defect may be reported by several rules, and
an invalid row that was delivered three times is reported three times.
"""

from collections.abc import Collection, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from truetally.functions.calendar import timestamp_ntz_literal
from truetally.functions.draws import exponential_variate
from truetally.functions.text import (
    format_message,
    to_display_string,
    strip_white_space,
)
from truetally.operators.duplicates import should_prefilter, find_duplicate_candidates
from truetally.operators.frames import any_of, explode_matches, literal_rows, union_all
from truetally.operators.numbering import salted_sort
from truetally.operators.skew import with_key_totals
from truetally.plans.quality_rules import (
    SCHEMA,
    STANDARDIZATION,
    VALIDATION,
    RowRule,
    compare_schemas,
    row_rules,
    standardize_orders,
    with_revenue_stats,
)
from truetally.schemas import EXPECTED_ORDERS, TEXT, columns
from truetally.sources.scratch import materialize

STAGES = (SCHEMA, STANDARDIZATION, VALIDATION)

# `rule_no` orders the rules within their stage.
ISSUES = columns(stage=TEXT, rule_no=IntegerType(), issue_type=TEXT, issue=TEXT)

# The duplicate key check sorts last within its stage.
_MAX_RULE_NO = 2**31 - 1


def _issue(stage: str, rule_no: int, issue_type: str, message: Column) -> list[Column]:
    values = [F.lit(stage), F.lit(rule_no), F.lit(issue_type), message]
    return [value.alias(name) for value, name in zip(values, ISSUES.names, strict=True)]


def find_schema_issues(
    staged: DataFrame, expected: StructType = EXPECTED_ORDERS
) -> DataFrame:
    """Return mismatches between the actual and expected schemas, without reading any data."""
    mismatches = enumerate(compare_schemas(staged.schema, expected))
    rows = [(SCHEMA, rule_no, *mismatch) for rule_no, mismatch in mismatches]
    return literal_rows(staged.sparkSession, rows, ISSUES)


def find_duplicate_key_issues(
    staged: DataFrame, stages: Collection[str] = STAGES
) -> DataFrame:
    """Return one issue per duplicate transaction id and stage, checking both stages in one pass.

    The schema stage compares untrimmed ids case-insensitively. The standardization stage
    compares trimmed ids case-sensitively.
    """
    raw_id = F.col("transaction_id").cast(TEXT)
    keys = {
        SCHEMA: F.lower(raw_id),
        STANDARDIZATION: to_display_string(strip_white_space(raw_id)),
    }
    prefix = "Duplicate transaction_id '"
    messages = {
        SCHEMA: format_message(
            prefix, F.col("id"), "' appears ", F.col("n").cast(TEXT), " times"
        ),
        STANDARDIZATION: format_message(prefix, F.col("key"), "' in cleaned data"),
    }
    issue_types = {SCHEMA: "duplicate_raw_key", STANDARDIZATION: "duplicate_clean_key"}
    active_stages = [stage for stage in keys if stage in stages]
    if not active_stages or "transaction_id" not in staged.columns:
        return literal_rows(staged.sparkSession, [], ISSUES)

    if should_prefilter(staged):
        # Safe for both stages: ids that match in either also match once trimmed and lowercased.
        ids = staged.select("transaction_id", keys[STANDARDIZATION].alias("stripped"))
        staged = materialize(
            find_duplicate_candidates(ids, ["stripped"]).drop("stripped")
        )
    exploded_keys = F.posexplode(
        F.array(*[keys[stage] for stage in active_stages])
    ).alias("check", "key")
    duplicates = (
        staged.select(exploded_keys, raw_id.alias("id"))
        # min() on a string needs a sort-based aggregate, which is faster with a leading hash key.
        .groupBy(F.xxhash64("check", "key"), "check", "key")
        .agg(F.min("id").alias("id"), F.count("*").alias("n"))
        .filter(F.col("n") > 1)
    )
    issues = [
        F.struct(*_issue(stage, _MAX_RULE_NO, issue_types[stage], messages[stage]))
        for stage in active_stages
    ]
    return duplicates.select(F.array(*issues)[F.col("check")].alias("found")).select(
        "found.*"
    )


def find_row_issues(staged: DataFrame, rules: Sequence[RowRule]) -> DataFrame:
    """Return one issue per row and violated rule, evaluating all rules in a single pass."""
    cases = []
    for rule_no, rule in enumerate(rules):
        if rule.needs in staged.columns:
            message = format_message(
                "transaction_id ", F.col("transaction_id"), ": ", rule.text
            )
            issue = F.struct(*_issue(rule.stage, rule_no, rule.issue_type, message))
            cases.append((rule.applies, issue))
    if not cases:
        return literal_rows(staged.sparkSession, [], ISSUES)
    orders = with_revenue_stats(standardize_orders(staged))
    return explode_matches(orders, "_issue", cases).select("_issue.*")


def find_issues(
    staged: DataFrame,
    as_of: datetime,
    expected: StructType = EXPECTED_ORDERS,
    stages: Collection[str] = STAGES,
    extra_rules: Sequence[RowRule] = (),
) -> DataFrame:
    """Return all issues for `stages`. A missing column is reported and its rules are skipped."""
    rules = [*row_rules(timestamp_ntz_literal(as_of)), *extra_rules]
    issue_dfs = [
        find_row_issues(staged, [rule for rule in rules if rule.stage in stages])
    ]
    if SCHEMA in stages:
        issue_dfs.append(find_schema_issues(staged, expected))
    return union_all([*issue_dfs, find_duplicate_key_issues(staged, stages)])


def sort_by_rule(stored_issues: DataFrame) -> DataFrame:
    """Sort issues by stage and rule. The input should be read from a stored table."""
    stage_no = F.array_position(F.lit(list(STAGES)), F.col("stage"))
    return salted_sort(stored_issues, stage_no, "rule_no", "issue")


def count_issues_by_type(issues: DataFrame) -> DataFrame:
    """Return the issue count `n` per stage and issue type."""
    return issues.groupBy("stage", "issue_type").agg(F.count("*").alias("n"))


def count_issues_by_stage(issues: DataFrame) -> DataFrame:
    """Return the issue count `n` per stage, descending, with a `total` row even if it is zero."""
    stage_counts = issues.groupBy("stage").agg(F.count("*").alias("n"))
    with_total = stage_counts.withColumn(
        "stage", F.explode(F.array("stage", F.lit("total")))
    )
    zero_total = literal_rows(issues.sparkSession, [("total", 0)], stage_counts.schema)
    totals = (
        with_total.unionByName(zero_total).groupBy("stage").agg(F.sum("n").alias("n"))
    )
    return totals.orderBy(F.desc("n"), "stage")


def daily_pass_rate(staged: DataFrame, as_of: datetime) -> DataFrame:
    """Return the fraction of rows per order date that pass all row rules and have a unique id."""
    orders = with_trusted_flag(staged, as_of)
    daily_counts = orders.groupBy(
        F.to_date("order_timestamp_clean").alias("order_date")
    ).agg(
        F.count("*").alias("row_count"),
        F.count_if(~F.col("trusted")).alias("flagged_rows"),
    )
    clean_count = F.col("row_count") - F.col("flagged_rows")
    return daily_counts.withColumn("clean_share", clean_count / F.col("row_count"))


def with_trusted_flag(staged: DataFrame, as_of: datetime) -> DataFrame:
    """Standardize orders and add `trusted`: the row passes all row rules and has a unique id."""
    orders = with_revenue_stats(standardize_orders(staged)).withColumns(
        {
            "trusted": ~any_of(
                rule.applies for rule in row_rules(timestamp_ntz_literal(as_of))
            ),
            "_id": to_display_string("transaction_id"),
        }
    )
    with_id_counts = with_key_totals(
        orders.drop("spread"), ["_id"], {"_holders": F.count("*")}
    )
    is_trusted = F.col("trusted") & (F.col("_holders") == 1)
    return with_id_counts.withColumn("trusted", is_trusted).drop("_id", "_holders")


def sample_issues_for_review(
    issues: DataFrame, size: int = 50, seed: int = 42
) -> DataFrame:
    """Return a deterministic, uniform random sample of up to `size` issues per type.

    Each issue gets an exponentially distributed sort key, and the smallest keys are selected.
    Identical issues have no distinguishing values to derive a key from, so the lowest order
    statistics of n duplicates are generated directly: the i-th gap is exponential with rate n - i.
    """
    issue_counts = materialize(
        issues.groupBy("issue_type", "issue").agg(F.count("*").alias("n"))
    )
    candidates = issue_counts.withColumn(
        "i", F.explode(F.sequence(F.lit(0), F.least("n", F.lit(size)) - 1))
    )
    gap = exponential_variate(F.lit(seed), "issue_type", "issue", "i") / (
        F.col("n") - F.col("i")
    )
    sort_key = F.sum(gap).over(Window.partitionBy("issue_type", "issue").orderBy("i"))
    # Spark keeps only `size` rows per task and type ahead of this window's shuffle.
    rank = F.row_number().over(
        Window.partitionBy("issue_type").orderBy("wait", "issue")
    )
    ranked = candidates.withColumn("wait", sort_key).withColumn("sample_no", rank)
    population_sizes = issue_counts.groupBy("issue_type").agg(
        F.sum("n").alias("population")
    )
    return (
        ranked.filter(F.col("sample_no") <= size)
        .join(population_sizes, "issue_type")
        .select("issue_type", "sample_no", "issue", "population")
    )
