"""Test deduplication of tables in which most rows are unique."""

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_matches_sql,
    row_multiset,
    generate_bulk_orders,
    settings,
    get_reference_sql,
    task_totals,
)
from truetally.operators.broadcasting import (
    MAX_PREFILTER_HASHES_SETTING,
    prefilter_by_hash,
)
from truetally.operators.duplicates import PREFILTER_MIN_ROWS_SETTING, deduplicate_rows
from truetally.queries import catalog


def test_unique_rows_are_not_shuffled(spark):
    orders_df = generate_bulk_orders(spark, 0, 20_000).union(
        generate_bulk_orders(spark, 0, 10)
    )
    with settings(spark, {PREFILTER_MIN_ROWS_SETTING: "1000"}), task_totals(
        spark
    ) as task_metrics:
        copy_counts = row_multiset(deduplicate_rows(orders_df).select("copies"))
    assert copy_counts == {(1,): 19_990, (2,): 10}
    assert 0 < task_metrics["shuffled_bytes"] < 20 * 20_000


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    with settings(spark, {MAX_PREFILTER_HASHES_SETTING: "900"}):
        candidates_df, unmatched_df = prefilter_by_hash(
            spark.range(20_000), F.col("id"), spark.range(1000), fold=True
        )
    assert candidates_df.filter("id < 1000").count() == 1000
    assert candidates_df.count() == 20_000 - unmatched_df.count() < 1200


@pytest.mark.parametrize("limit", ["2", "1000"])
@pytest.mark.parametrize("name", ["dedup_orders", "dedup_spend", "quarantine_orders"])
def test_prefiltering_does_not_change_results(spark, awkward_dir, name, limit):
    with settings(
        spark, {PREFILTER_MIN_ROWS_SETTING: "0", MAX_PREFILTER_HASHES_SETTING: limit}
    ):
        assert_matches_sql(
            catalog()[name](spark, awkward_dir), get_reference_sql(name), awkward_dir
        )
