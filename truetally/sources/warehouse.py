"""The warehouse: a directory of named tables that jobs read from and write to."""

from collections.abc import Mapping
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BinaryType, IntegerType, StructType

from truetally import schemas
from truetally.schemas import DATE, LONG, MONEY_TOTAL, TEXT, TIMESTAMP, columns
from truetally.sources.filesystem import Folder, stream_reader
from truetally.sources.scratch import materialize
from truetally.sources.table import TableLayout, TimePartitioning, Table

# Aggregate tables are small enough to compact while a stream runs. Row-level tables are compacted
# on the operator's schedule instead.
_COMPACT_TOTALS_AFTER = 50

# Enough fact rows per file to justify the overhead of opening it.
_FACT_BULK_ROWS = 50_000


def _quarantine_schema(staging_schema: StructType) -> StructType:
    return schemas.text_columns(*staging_schema.names, "reasons")


def _aggregate_layout(
    keys: StructType, values: StructType, bookkeeping: StructType | None = None
) -> TableLayout:
    return TableLayout(
        StructType([*keys, *values]),
        key=tuple(keys.names),
        compact_after=_COMPACT_TOTALS_AFTER,
        bookkeeping=bookkeeping,
    )


def _fact_layout(schema: StructType, time_col: str) -> TableLayout:
    return TableLayout(
        schema,
        period=TimePartitioning("month", time_col),
        sort_by=(time_col,),
        bulk_rows=_FACT_BULK_ROWS,
    )


def _changes(fact_schema: StructType) -> TableLayout:
    return TableLayout(
        StructType([*columns(delivery=IntegerType(), change=TEXT), *fact_schema])
    )


def change_feed_name(name: str) -> str:
    """Return the name of the append-only table that records each load's changes to a fact table."""
    return f"{name}_changes"


_CHANNEL_DAY_KEY = columns(order_date=DATE, channel_name=TEXT)

# Tables not listed here, such as reports and audit findings, infer their schema from their files.
LAYOUTS = {
    "channels": TableLayout(schemas.CHANNELS),
    "export_lines": TableLayout(schemas.EXPORT_LINES),
    "staging_orders": TableLayout(schemas.STAGING_ORDERS),
    "staging_spend": TableLayout(schemas.STAGING_SPEND),
    "staging_alerts": TableLayout(schemas.STAGING_ALERTS),
    "warehouse_orders": _fact_layout(schemas.ORDERS, "order_timestamp"),
    "warehouse_spend": _fact_layout(schemas.SPEND, "spend_date"),
    "warehouse_alerts": _fact_layout(schemas.ALERTS, "alert_date"),
    change_feed_name("warehouse_orders"): _changes(schemas.ORDERS),
    change_feed_name("warehouse_spend"): _changes(schemas.SPEND),
    change_feed_name("warehouse_alerts"): _changes(schemas.ALERTS),
    "data_quality_log": TableLayout(schemas.QUALITY_LOG),
    "quarantine_orders": TableLayout(_quarantine_schema(schemas.STAGING_ORDERS)),
    "quarantine_spend": TableLayout(_quarantine_schema(schemas.STAGING_SPEND)),
    "quarantine_alerts": TableLayout(_quarantine_schema(schemas.STAGING_ALERTS)),
    "landed_lines": TableLayout(schemas.PARSED_LINES, partition_by=("destination",)),
    "export_manifest": _aggregate_layout(
        columns(file_name=TEXT, feed=TEXT),
        columns(
            received_at=TIMESTAMP,
            data_lines=LONG,
            staged_lines=LONG,
            quarantined_lines=LONG,
        ),
    ),
    "daily_revenue": _aggregate_layout(
        _CHANNEL_DAY_KEY,
        columns(total_revenue=MONEY_TOTAL, order_count=LONG, known_orders=LONG),
    ),
    "live_daily_revenue": _aggregate_layout(
        _CHANNEL_DAY_KEY,
        columns(total_revenue=MONEY_TOTAL, order_count=LONG),
        bookkeeping=columns(known_orders=LONG),
    ),
    "live_daily_roas": _aggregate_layout(
        _CHANNEL_DAY_KEY,
        columns(
            total_revenue=MONEY_TOTAL, total_net_spend=MONEY_TOTAL, roas=MONEY_TOTAL
        ),
    ),
    "live_issue_counts": _aggregate_layout(
        columns(order_date=DATE, issue_type=TEXT), columns(n=LONG)
    ),
    "live_orders": TableLayout(schemas.ORDERS, key=("lower(transaction_id)",)),
    "live_quarantine_orders": TableLayout(
        _quarantine_schema(schemas.STAGING_ORDERS),
        key=tuple(f"lower({name})" for name in schemas.STAGING_ORDERS.names),
    ),
    "live_quality_log": TableLayout(
        columns(
            source_table=TEXT,
            issue_type=TEXT,
            row_identifier=TEXT,
            row_digest=BinaryType(),
            entries=LONG,
        ),
        key=("source_table", "issue_type", "row_digest"),
    ),
    "live_alert_context": TableLayout(schemas.ALERT_CONTEXT),
    "live_checkouts": TableLayout(
        columns(
            customer_id=TEXT,
            product=TEXT,
            order_timestamp=TIMESTAMP,
            transaction_id=TEXT,
        ),
        period=TimePartitioning("day", "order_timestamp"),
    ),
    "live_checkout_runs": TableLayout(
        columns(
            customer_id=TEXT,
            product=TEXT,
            first_order=TIMESTAMP,
            last_order=TIMESTAMP,
            transactions=LONG,
            run_day=DATE,
        ),
        period=TimePartitioning("day", "run_day"),
    ),
}


class Warehouse:
    """A collection of tables under one root directory.

    A table is either delivered externally, as a read-only Parquet file or directory
    `<name>.parquet`, or managed by the jobs, as a `Table` in `<name>/`. A managed table takes
    precedence. Datasets for downstream tools are published as plain Parquet in `published/<name>/`.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")

    def __eq__(self, other: object) -> bool:
        return isinstance(other, Warehouse) and self.root == other.root

    def __hash__(self) -> int:
        return hash(self.root)

    @property
    def reports_path(self) -> str:
        """The directory containing the flagged issues reports."""
        return f"{self.root}/reports"

    def table(self, name: str) -> Table:
        """Return the managed table with this name, which need not exist yet."""
        return Table(
            self.spark, f"{self.root}/{name}", LAYOUTS.get(name, TableLayout())
        )

    def __contains__(self, name: str) -> bool:
        paths = self.published_path(name), self.delivered_path(name)
        has_plain_parquet = any(Folder(self.spark, path).exists() for path in paths)
        return has_plain_parquet or bool(self.table(name).commits())

    def __getitem__(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        table = self.table(name)
        schema = table.layout.schema
        if schema is None or table.commits():
            return self.as_stored(name)
        if name.startswith("staging_"):
            # Fail on schema drift: a missing column, such as revenue, would silently read as nulls.
            if missing_cols := sorted(
                set(schema.names) - set(self.as_stored(name).columns)
            ):
                raise ValueError(
                    f"{self.delivered_path(name)} lacks the columns {missing_cols}"
                )
        return self.spark.read.schema(schema).parquet(self.delivered_path(name))

    def facts(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return the orders, spend and channels tables, in the order the reports expect."""
        return self["warehouse_orders"], self["warehouse_spend"], self["channels"]

    def as_stored(self, name: str) -> DataFrame:
        """Read a table with its stored schema, for detecting schema drift."""
        table = self.table(name)
        if table.commits():
            return table.read()
        published_dir = Folder(self.spark, self.published_path(name))
        if published_dir.exists():
            # Materialize a copy that stays readable after the next publish replaces the directory.
            return materialize(self.spark.read.parquet(published_dir.path))
        return self.spark.read.parquet(self.delivered_path(name))

    def publish(self, name: str, df: DataFrame) -> None:
        """Publish `df` as plain Parquet at the dataset's `published_path`, replacing its contents.

        The previous version is archived in `published/_earlier/`. An interrupted publish leaves
        the old version, the new version or, until the next run, no data; never a mix.
        """
        published_dir = Folder(self.spark, self.published_path(name))
        pending_dir = Folder(self.spark, self.published_path(f"_pending-{uuid4().hex}"))
        df.write.parquet(pending_dir.path)
        if published_dir.exists():
            archive_dir = Folder(self.spark, self.published_path("_earlier"))
            archive_dir.create()
            published_dir.publish_as(archive_dir / f"{name}-{uuid4().hex}")
        pending_dir.publish_as(published_dir)

    def published_path(self, name: str) -> str:
        """Return the path of a published dataset, which is stable across versions."""
        return f"{self.root}/published/{name}"

    def stream(self, name: str, **options: str | int) -> DataFrame:
        """Stream an append-only table; options such as `maxBytesPerTrigger` set the batch size.

        For a managed fact table, this streams its change feed, with `delivery` and `change` columns.
        """
        table = self.table(name)
        change_feed = self.table(change_feed_name(name))
        if change_feed.commits():
            return change_feed.stream(**options)
        if table.commits():
            return table.stream(**options)
        reader = stream_reader(self.spark, options).schema(table.layout.schema)
        # The braces make this a glob, which unlike a plain path may also match a single file.
        return reader.parquet(f"{self.root}/{{{name}.parquet}}")

    def backlog(self, name: str) -> int:
        """Return the number of existing rows that a new `stream` of the table would read."""
        table = self.table(name)
        delivered_path = self.delivered_path(name)
        for managed_table in (self.table(change_feed_name(name)), table):
            if managed_table.commits():
                return managed_table.read().count()
        if not Folder(self.spark, delivered_path).exists():
            return 0
        return (
            self.spark.read.schema(table.layout.schema).parquet(delivered_path).count()
        )

    def checkpoint_path(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream that writes to this warehouse."""
        return f"{self.root}/_checkpoints/{stream_name}"

    def delivered_path(self, name: str) -> str:
        """Return the path where an upstream tool delivers a table for the jobs to read."""
        return f"{self.root}/{name}.parquet"


# Input type for jobs that read several tables by name.
Tables = Warehouse | Mapping[str, DataFrame]
