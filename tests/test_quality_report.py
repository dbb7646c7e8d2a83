"""Test the flagged issues report. All invalid values are synthetic."""

import csv
from collections import Counter
from datetime import datetime
from decimal import Decimal
from itertools import groupby
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import row_multiset, create_df, rows, staged_order
from truetally import Warehouse
from truetally.jobs.quality import publish_breakdown, report_issues
from truetally.plans.quality_report import (
    ISSUES,
    find_issues,
    sample_issues_for_review,
    count_issues_by_stage,
)
from truetally.plans.quality_rules import STANDARDIZATION, VALIDATION, RowRule
from truetally.queries.quality_report import qa_review_sample
from truetally.schemas import EXPECTED_ORDERS, STAGING_ORDERS
from truetally.sources.issue_report import read_issue_report

AS_OF = datetime(2025, 1, 1)


@pytest.fixture
def staged(spark):
    return lambda *values: create_df(spark, STAGING_ORDERS, values)


def read_report_lines(path: str) -> list[list[str]]:
    """Read the data rows of the report's part files, in order, with a standard CSV parser."""
    lines = []
    for part_file in sorted(Path(path).glob("*.csv")):
        with part_file.open(newline="", encoding="utf-8") as csv_file:
            header, *records = csv.reader(csv_file)
        assert header == ["stage", "issue"]
        lines += records
    return lines


def test_report_lists_issues_in_rule_order(staged, tmp_path):
    amounts = [""] * 12 + [f"{300 + 9 * n}.50" for n in range(7)]
    amounts += [f"{20 + n % 110}.25" for n in range(747)]
    orders = [
        staged_order(f"T{n:03}", revenue=amount) for n, amount in enumerate(amounts)
    ]
    run = report_issues(staged(*orders, *orders[-10:]), str(tmp_path), AS_OF)

    assert Path(run.report_path).name == "flagged_issues_report_20250101_000000"
    assert run.per_stage == {"schema": 17, "standardization": 22, "validation": 19}
    assert run.total == 58
    issues = [issue for _, issue in read_report_lines(run.report_path)]
    assert issues[1:4] == [
        "customer_id: expected nullable='NO', found 'YES'",
        "order_timestamp: expected type 'datetime', found 'varchar'",
        "order_timestamp: expected nullable='NO', found 'YES'",
    ]
    keywords = [
        "expected",
        "appears 2 times",
        "revenue ''",
        "cleaned data",
        "outlier",
        "missing",
    ]
    categories = [
        next(keyword for keyword in keywords if keyword in issue) for issue in issues
    ]
    group_sizes = [
        (category, len(list(group))) for category, group in groupby(categories)
    ]
    assert group_sizes == list(zip(keywords, [7, 10, 12, 10, 7, 12]))


def test_csv_round_trip_preserves_issue_messages(spark, staged, tmp_path):
    texts = ['a,"b"', " a\t", "a\nb", "a\r\nb", "a\rb", "a\\", '\\"', "店頭", "#"]
    texts += ["a\0b", "x" * 99_000]
    staging_df = staged(
        *[staged_order(f"T{n}", "C1", text) for n, text in enumerate(texts)]
    )
    run = report_issues(staging_df, str(tmp_path), AS_OF)
    expected = row_multiset(run.issues.select("stage", "issue"))
    assert expected.total() == 7 + len(texts)
    assert row_multiset(read_issue_report(spark, run.report_path)) == expected
    assert Counter(map(tuple, read_report_lines(run.report_path))) == expected


def test_valid_typed_table_produces_header_only_report_and_zero_total(spark, tmp_path):
    typed_df = create_df(
        spark, EXPECTED_ORDERS, [("T1", "C1", AS_OF, "email", Decimal(5), None)]
    )
    run = report_issues(typed_df, str(tmp_path), AS_OF)
    assert [
        part_file.read_text() for part_file in Path(run.report_path).glob("*.csv")
    ] == ["stage,issue\n"]
    assert run.total == 0
    assert rows(count_issues_by_stage(run.issues)) == [("total", 0)]


@pytest.mark.parametrize("missing", STAGING_ORDERS.names)
def test_missing_column_is_reported_and_its_rules_are_skipped(staged, missing):
    drifted_df = staged(staged_order("T1"), staged_order("T2")).withColumnRenamed(
        missing, "other"
    )
    issues = find_issues(drifted_df, AS_OF).filter(
        ~F.col("issue_type").endswith("mismatch")
    )
    assert sorted(row.issue for row in issues.collect()) == [
        f"Missing column: {missing}",
        "Unexpected column found: other",
    ]


def test_duplicate_checks_ignore_case_in_raw_ids_and_padding_in_cleaned_ids(staged):
    staging_df = staged(*map(staged_order, ["a", "A", "b", "\tb", None, None, "None"]))
    issues = find_issues(staging_df, AS_OF).filter(
        F.col("issue_type").startswith("duplicate")
    )
    assert sorted(row.issue for row in issues.collect()) == [
        "Duplicate transaction_id 'A' appears 2 times",
        "Duplicate transaction_id 'None' appears 2 times",
        "Duplicate transaction_id 'None' in cleaned data",
        "Duplicate transaction_id 'b' in cleaned data",
    ]


def test_find_issues_applies_custom_rules(staged):
    rule = RowRule(
        VALIDATION, "sample", "product", F.col("product") == "Demo", F.lit("a sample")
    )
    staging_df = staged(staged_order("T1"), staged_order("T2", product=" Demo"))
    issues = find_issues(staging_df, AS_OF, stages=[VALIDATION], extra_rules=[rule])
    assert rows(issues.select("issue_type", "issue")) == [
        ("sample", "transaction_id T2: a sample")
    ]


def test_existing_reports_are_not_overwritten(staged, tmp_path):
    first_run = report_issues(staged(staged_order(revenue="")), str(tmp_path), AS_OF)
    original_files = {
        path: path.read_bytes() for path in Path(first_run.report_path).iterdir()
    }
    changed_run = report_issues(staged(), str(tmp_path), AS_OF)
    assert (first_run.total, changed_run.total, changed_run.report_path) == (
        9,
        7,
        f"{first_run.report_path}_2",
    )
    assert (
        read_issue_report(staged().sparkSession, changed_run.report_path).count() == 7
    )
    rerun = report_issues(staged(staged_order(revenue="")), str(tmp_path), AS_OF)
    assert rerun.report_path == first_run.report_path
    assert report_issues(staged(), str(tmp_path), datetime(2025, 1, 2)).total == 7
    assert {
        path: path.read_bytes() for path in Path(first_run.report_path).iterdir()
    } == original_files


def test_breakdown_rerun_replaces_only_counts_with_same_as_of(staged, warehouse):
    later_as_of = datetime(2025, 1, 2)
    for as_of, invalid_column in [
        (AS_OF, "channel"),
        (later_as_of, "customer_id"),
        (later_as_of, "revenue"),
    ]:
        staging_df = staged(
            staged_order(**{invalid_column: "x" if invalid_column == "channel" else ""})
        )
        publish_breakdown(
            find_issues(staging_df, as_of, stages=[VALIDATION]), warehouse, as_of
        )
    assert sorted(
        rows(warehouse["quality_breakdown"].select("as_of", "issue_type", "n"))
    ) == [
        (AS_OF, "unexpected_channel", 1),
        (later_as_of, "missing_revenue_clean", 1),
    ]


def test_review_sample_is_stratified_and_independent_of_row_order(spark, sample_dir):
    orders = Warehouse(spark, sample_dir)["staging_orders"]
    shuffled_df = orders.repartition(5).sortWithinPartitions(F.desc("product"))
    issues = find_issues(shuffled_df, AS_OF, stages=[STANDARDIZATION, VALIDATION])
    sample = qa_review_sample(spark, sample_dir)

    assert (
        row_multiset(sample)
        == row_multiset(sample_issues_for_review(issues))
        != row_multiset(sample_issues_for_review(issues, seed=1))
    )
    assert row_multiset(sample.select("issue_type", "issue")) <= row_multiset(
        issues.select("issue_type", "issue")
    )
    assert sorted(rows(sample.select("issue_type", "population", "sample_no"))) == [
        (issue_type, population, sample_no)
        for issue_type, population in sorted(rows(issues.groupBy("issue_type").count()))
        for sample_no in range(1, min(50, population) + 1)
    ]


def test_duplicate_and_unique_issues_have_equal_sampling_probability(spark):
    messages = ["repeated"] * 100 + [f"single {n}" for n in range(200)]
    issues = [
        (VALIDATION, 0, f"type {type_index}", message)
        for type_index in range(100)
        for message in messages
    ]
    sample = sample_issues_for_review(create_df(spark, ISSUES, issues))
    assert sample.filter("issue = 'repeated'").count() / 5000 == pytest.approx(
        1 / 3, abs=0.02
    )
