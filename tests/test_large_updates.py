"""Test warehouse updates with the query plans used for large tables."""

from tests.support import assert_matches_sql, settings, get_reference_sql
from truetally.operators.broadcasting import MAX_PREFILTER_HASHES_SETTING
from truetally.operators.duplicates import PREFILTER_MIN_ROWS_SETTING
from truetally.plans import merges
from truetally.queries.merges import update_warehouse


def test_each_order_batch_is_matched_against_existing_rows_once(
    spark, awkward_dir, monkeypatch
):
    original_overlap = merges.overlap
    full_batch_flags = []

    def overlap_spy(existing_df, incoming_df, key):
        full_batch_flags.append(
            any("incoming_orders" in file for file in incoming_df.inputFiles())
        )
        return original_overlap(existing_df, incoming_df, key)

    monkeypatch.setattr(merges, "overlap", overlap_spy)
    with settings(
        spark, {PREFILTER_MIN_ROWS_SETTING: "0", MAX_PREFILTER_HASHES_SETTING: "4"}
    ):
        counts_df = update_warehouse(spark, awkward_dir)
    assert_matches_sql(counts_df, get_reference_sql("update_warehouse"), awkward_dir)
    assert sum(full_batch_flags) == 2
