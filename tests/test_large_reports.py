"""Test duplicate key reporting on a table in which most keys are unique."""

from tests.support import row_multiset, create_df, settings, task_totals
from truetally.operators.duplicates import PREFILTER_MIN_ROWS_SETTING
from truetally.plans.quality_report import find_duplicate_key_issues


def test_only_candidate_duplicate_keys_are_sorted_and_shuffled(spark):
    edge_case_rows = [
        (key,)
        for key in ("a", "A", " b", "b\xa0", None, None, "None", "", " ", "c", " C")
    ]
    unique_df = spark.range(20_000).selectExpr("md5(string(id)) AS transaction_id")
    staging_df = unique_df.union(
        create_df(spark, "transaction_id string", edge_case_rows)
    )
    with settings(spark, {PREFILTER_MIN_ROWS_SETTING: "1000"}), task_totals(
        spark
    ) as task_metrics:
        issues = row_multiset(find_duplicate_key_issues(staging_df))
    assert (
        issues == row_multiset(find_duplicate_key_issues(staging_df))
        and issues.total() == 5
    )
    assert 0 < task_metrics["shuffled_bytes"] < 20 * 20_000
