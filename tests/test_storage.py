"""Test table storage, the warehouse directory, scratch space and partitioned JDBC reads."""

from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock

import duckdb
import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import functions as F

from tests.support import append_parquet_file, create_df, rows, staged_order
from truetally.schemas import CHANNELS, LONG, STAGING_ORDERS, TEXT, columns
from truetally.sources import scratch
from truetally.sources.database import read_database_table, build_partition_predicates
from truetally.sources.table import TableLayout, Table

KEY_VALUE_SCHEMA = columns(key=TEXT, value=LONG)


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "pairs"), TableLayout(KEY_VALUE_SCHEMA))


@pytest.fixture
def keyed(spark, tmp_path):
    return Table(
        spark,
        str(tmp_path / "pairs"),
        TableLayout(KEY_VALUE_SCHEMA, ("lower(key)",), compact_after=4),
    )


@pytest.fixture
def pairs(spark):
    return lambda *values: create_df(spark, KEY_VALUE_SCHEMA, values)


def test_table_without_commits_is_empty(table):
    assert table.read().schema == KEY_VALUE_SCHEMA
    assert table.read().isEmpty()


def test_append_is_idempotent_per_commit_label(table, pairs):
    table.append(pairs(("a", 1)), "first")
    table.append(pairs(("a", 1)), "first")
    table.append(pairs(("a", 1)), "second")
    assert rows(table.read()) == [("a", 1), ("a", 1)]
    assert rows(table.read_commit("second")) == [("a", 1)]


def test_replace_preserves_snapshot_for_existing_readers(table, pairs):
    table.append(pairs(("a", 1)), "first")
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("value", F.col("value") + 1))
    assert (rows(snapshot_df), rows(table.read())) == ([("a", 1)], [("a", 2)])


def test_failed_write_leaves_table_unchanged(spark, table, pairs):
    table.replace(pairs(("old", 1)), "first")
    fail_on_last_row = F.when(F.col("id") == 3, F.raise_error("stop")).otherwise("new")
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(0, 4, 1, 4)
            .select(fail_on_last_row, "id")
            .toDF(*KEY_VALUE_SCHEMA.names),
            "second",
        )
    assert rows(table.read()) == [("old", 1)]
    assert not table.has("second")


def test_upsert_updates_deletes_and_reinserts_keys_across_compaction(keyed, pairs):
    keyed.upsert(pairs(("a", 1), ("b", 1), (None, 1)), "1")
    keyed.upsert(pairs(("A", 2), ("b", 0), (None, 2)), "2", remove=F.col("value") == 0)
    assert dict(rows(keyed.read())) == {"A": 2, None: 2}
    for label in "345":
        keyed.upsert(pairs(("b", int(label))), label)
    assert len(keyed.live_commits()) == 2
    keyed.upsert(pairs(("a", 1)), "1")
    assert sorted(rows(keyed.read()), key=str) == [("A", 2), ("b", 5), (None, 2)]


def test_overwritten_table_is_rejected_as_streaming_source(table, pairs):
    table.replace(pairs(("a", 1)))
    with pytest.raises(ValueError, match="stream"):
        table.stream()


def test_table_rejects_invalid_label_and_upsert_without_key(table, pairs):
    with pytest.raises(ValueError, match="label"):
        table.append(pairs(), "../elsewhere")
    with pytest.raises(ValueError, match="key"):
        table.upsert(pairs(), "first")


def test_committed_table_takes_precedence_without_modifying_source_parquet(
    spark, warehouse
):
    append_parquet_file(Path(warehouse.root), "channels", [(1, "Delivered")])
    assert rows(warehouse["channels"]) == [(1, "Delivered")]
    warehouse.table("channels").replace(create_df(spark, CHANNELS, [(2, "Written")]))
    assert rows(warehouse["channels"]) == [(2, "Written")]
    assert rows(spark.read.parquet(f"{warehouse.root}/channels.parquet")) == [
        (1, "Delivered")
    ]


def test_reading_missing_table_raises(warehouse):
    assert "staging_orders" not in warehouse
    with pytest.raises(AnalysisException):
        warehouse["staging_orders"]


def test_staging_table_with_missing_column_can_be_inspected_but_not_loaded(
    spark, warehouse
):
    drifted_df = create_df(spark, STAGING_ORDERS, [staged_order()]).drop("revenue")
    drifted_df.write.parquet(f"{warehouse.root}/staging_orders.parquet")
    assert warehouse.as_stored("staging_orders").columns == drifted_df.columns
    with pytest.raises(ValueError, match="revenue"):
        warehouse["staging_orders"]


def test_intermediate_results_use_session_checkpoint_dir(spark):
    checkpoint_dir = scratch.get_checkpoint_dir(spark).removeprefix("file:")
    assert all(
        checkpoint_dir in path
        for path in scratch.materialize(spark.range(5)).inputFiles()
    )
    assert checkpoint_dir in scratch.new_scratch_path(spark, "output")


@pytest.mark.parametrize("master", ["yarn", "k8s://cluster", "local-cluster[2,1,1024]"])
def test_cluster_requires_explicit_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_partition_predicates_cover_every_row_once():
    source_sql = "unnest([-7, -1, 0, 1, 2, 3, 3, NULL]) AS rows (spread)"
    partitions = [
        duckdb.sql(f"FROM {source_sql} WHERE {predicate}").fetchall()
        for predicate in build_partition_predicates("spread", 3)
    ]
    assert [len(partition) for partition in partitions] == [4, 3, 1]


def test_jdbc_read_uses_partition_predicates():
    mock_spark = Mock()
    # The JDBC URL is a placeholder; no connection is opened.
    read_database_table(
        mock_spark, "jdbc:example", "staging_orders", "CRC32(product)", slices=4
    )
    mock_spark.read.jdbc.assert_called_once_with(
        "jdbc:example",
        "staging_orders",
        predicates=build_partition_predicates("CRC32(product)", 4),
        properties={},
    )
