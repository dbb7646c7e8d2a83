"""Test merging an incoming batch that has too many keys to broadcast."""

import pytest

from tests.support import row_multiset, generate_bulk_orders, settings, task_totals
from truetally.operators.broadcasting import MAX_PREFILTER_HASHES_SETTING
from truetally.plans.merges import merge_orders


@pytest.mark.parametrize("limit", ["1000", "90"])
def test_merge_shuffles_full_rows_only_for_matching_keys(spark, limit):
    existing_df = generate_bulk_orders(spark, 0, 10_000)
    incoming_df = generate_bulk_orders(spark, 9900, 19_900)
    with settings(spark, {MAX_PREFILTER_HASHES_SETTING: limit}), task_totals(
        spark
    ) as task_metrics:
        action_counts = row_multiset(
            merge_orders(existing_df, incoming_df).select("action")
        )
    assert action_counts == {("kept",): 9900, ("unchanged",): 100, ("inserted",): 9900}
    assert 0 < task_metrics["shuffled_bytes"] < 20 * 20_000
