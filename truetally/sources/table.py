"""A Parquet table with atomic, idempotent writes.

Every write goes to a hidden directory, which is then renamed to `commit=<number>-<kind>-<label>`.
Readers never see a partial write, and a write whose label is already committed is skipped, which
lets jobs and streams resume. A commit appends rows, or overwrites the whole table or some of its
partitions. Existing files are never modified or deleted.

Like a streaming checkpoint, a table requires a single writer at a time and a file system with
atomic directory renames.
"""

import dataclasses
import re
from collections.abc import Collection, Sequence
from datetime import date
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, StructField, StructType

from truetally.operators.frames import literal_rows
from truetally.operators.placement import repartition_for_write
from truetally.session import SMALL_SPLIT_SETTINGS, default_settings
from truetally.sources.filesystem import Folder, stream_reader

_DELTA = "delta"
_FULL = "full"
_PERIODS = "periods"
_COMPACTION = "compaction"
_LABEL_PATTERN = r"[A-Za-z0-9_.-]+"
_COMMIT_NAME_PATTERN = re.compile(
    rf"commit=([0-9]+)-({_DELTA}|{_FULL}|{_PERIODS})-({_LABEL_PATTERN})"
)
_TOMBSTONE_COLUMN = "_removed"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class TimePartitioning(NamedTuple):
    """Partitioning by the `month` or `day` of a date or timestamp column."""

    unit: str
    column: str

    def start(self, timestamp: Column | None = None) -> Column:
        """Return the partition start date for `timestamp`, which defaults to `self.column`."""
        day = F.to_date(self.column if timestamp is None else timestamp)
        return day if self.unit == "day" else F.trunc(day, self.unit)

    def starts_in(self, df: DataFrame) -> set[date | None]:
        """Collect the distinct partition dates in `df`; the result is bounded by its date range."""
        return {row[0] for row in df.select(self.start()).distinct().collect()}

    def folder_name(self, partition_date: date | None) -> str:
        """Return the directory name that Spark uses for a partition."""
        return f"{self.unit}={partition_date or _NULL_PARTITION}"


@dataclasses.dataclass(frozen=True)
class TableLayout:
    """Storage configuration for a table.

    Attributes:
        schema: the declared schema; if None, it is inferred from the stored files.
        key: SQL expressions that form the primary key. Required for upserts.
        partition_by: partition columns within each commit.
        period: time partitioning, used instead of `partition_by`. Enables partition overwrites.
        sort_by: columns by which each file is sorted, so that filters on them can skip pages.
        compact_after: the number of active commits at which an upsert triggers compaction.
        bookkeeping: internal columns that are stored but read only by the table's writer.
        bulk_rows: the minimum rows per task for a time partition to be written without a shuffle.
    """

    schema: StructType | None = None
    key: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    period: TimePartitioning | None = None
    sort_by: tuple[str, ...] = ()
    compact_after: int | None = None
    bookkeeping: StructType | None = None
    bulk_rows: int | None = None


class Commit(NamedTuple):
    """A completed write. A full commit supersedes all earlier commits."""

    number: int
    kind: str
    label: str

    @property
    def is_full(self) -> bool:
        """Whether this commit overwrote the whole table."""
        return self.kind == _FULL

    @property
    def folder_name(self) -> str:
        """The name of this commit's directory."""
        return f"commit={self.number:010d}-{self.kind}-{self.label}"


class Table:
    """A Parquet table stored as a directory of commits."""

    def __init__(
        self, spark: SparkSession, path: str, layout: TableLayout = TableLayout()
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.layout = layout

    def commits(self) -> list[Commit]:
        """Return all commits, oldest first."""
        matches = filter(None, map(_COMMIT_NAME_PATTERN.fullmatch, self.folder.names()))
        commits = [Commit(int(match[1]), match[2], match[3]) for match in matches]
        return sorted(
            commits, key=lambda commit: (commit.number, commit.label == _COMPACTION)
        )

    def writes(self) -> list[Commit]:
        """Return all commits except compactions."""
        return [commit for commit in self.commits() if commit.label != _COMPACTION]

    def live_commits(self) -> list[Commit]:
        """Return the active commits, which make up the current snapshot.

        Files of superseded commits may be archived, but their directories serve as the commit log.
        """
        return _get_active_commits(self.commits())

    def appended_labels(self) -> list[str]:
        """Return the labels of all appends and upserts, oldest first."""
        return [commit.label for commit in self.commits() if commit.kind == _DELTA]

    def last_label(self) -> str | None:
        """Return the label of the latest write, which identifies the table's current contents."""
        writes = self.writes()
        return writes[-1].label if writes else None

    def has(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return any(commit.label == label for commit in self.commits())

    def read(self) -> DataFrame:
        """Read the current snapshot; later writes do not affect the returned DataFrame."""
        return self._current_rows(self.live_commits())

    def read_through(self, commit_number: int) -> DataFrame:
        """Read the snapshot as of `commit_number`, inclusive."""
        commits = [
            commit for commit in self.commits() if commit.number <= commit_number
        ]
        return self._current_rows(_get_active_commits(commits))

    def read_commit(self, label: str) -> DataFrame:
        """Read the rows written by the latest commit with this label."""
        return self._current_rows([self.commit_of(label)])

    def commit_of(self, label: str) -> Commit:
        """Return the latest commit with this label, which must exist."""
        return [commit for commit in self.commits() if commit.label == label][-1]

    def read_periods(self, partition_dates: Collection[date | None]) -> DataFrame:
        """Read the current rows of the given partitions without listing files in the others."""
        selected_partitions = set(map(self.layout.period.folder_name, partition_dates))
        return self._scan_periods(self.live_commits(), selected_partitions).select(
            self.layout.schema.names
        )

    def read_between(self, start_date: date, end_date: date) -> DataFrame:
        """Read the current rows in an inclusive date range, using partition pruning."""
        partitioning = self.layout.period
        partition_filter = F.col(partitioning.unit).between(
            partitioning.start(F.lit(start_date)), end_date
        )
        date_filter = F.to_date(partitioning.column).between(start_date, end_date)
        df = self._scan_periods(self.live_commits()).filter(
            partition_filter & date_filter
        )
        return df.select(self.layout.schema.names)

    def stream(self, **options: str | int) -> DataFrame:
        """Stream existing and future appended rows. Compaction does not produce duplicates."""
        if self.layout.key or any(commit.kind != _DELTA for commit in self.writes()):
            raise ValueError(
                f"{self.folder.path} has rows replaced, so it cannot feed a stream"
            )
        reader = stream_reader(self.spark, options).schema(self.read().schema)
        return reader.parquet(f"{self.folder.path}/commit=[0-9]*-{_DELTA}-*")

    def showing(self, extra_columns: StructType) -> "Table":
        """Return a view of this table that also reads the given stored but undeclared columns."""
        schema = StructType([*self.layout.schema, *extra_columns])
        return Table(
            self.spark,
            self.folder.path,
            dataclasses.replace(self.layout, schema=schema),
        )

    def with_bookkeeping(self) -> "Table":
        """Return a view of this table that includes the layout's bookkeeping columns."""
        if not self.layout.bookkeeping:
            return self
        base_layout = dataclasses.replace(self.layout, bookkeeping=None)
        return Table(self.spark, self.folder.path, base_layout).showing(
            self.layout.bookkeeping
        )

    def replace(self, df: DataFrame, label: str | None = None) -> None:
        """Overwrite the table with `df`, unless the latest write has this label."""
        self._write_next(df, _FULL, label or uuid4().hex)

    def replace_periods(
        self, df: DataFrame, partition_dates: Collection[date | None], label: str
    ) -> None:
        """Atomically overwrite the given partitions with `df`, leaving the others unchanged."""
        self._write_next(df, _PERIODS, label, partition_dates)

    def append(self, df: DataFrame, label: str) -> None:
        """Append rows to the table."""
        self._write_next(df, _DELTA, label)

    def upsert(self, df: DataFrame, label: str, remove: Column | None = None) -> None:
        """Insert or update one row per key, or delete the key where `remove` is true.

        Uses merge-on-read: only changed rows are written, and reads select the latest row per key.
        """
        if not (self.layout.key and self.layout.schema):
            raise ValueError(
                f"{self.folder.path} needs a declared schema and key to take upserts"
            )
        self.append(
            df if remove is None else df.withColumn(_TOMBSTONE_COLUMN, remove), label
        )
        compaction_threshold = self.layout.compact_after
        if compaction_threshold and len(self.live_commits()) >= compaction_threshold:
            self.compact()

    def compact(self) -> None:
        """Rewrite the active commits as a single commit to keep reads fast."""
        active_commits = self.live_commits()
        if len(active_commits) > 1:
            # Reuse the number of the last commit read so that any later write takes precedence.
            commit_number = active_commits[-1].number
            df = self.with_bookkeeping()._current_rows(active_commits)
            if not self.layout.period:
                df = df.hint("rebalance", *self.layout.partition_by)
            self._write(df, Commit(commit_number, _FULL, _COMPACTION))

    def _write_next(
        self,
        df: DataFrame,
        kind: str,
        label: str,
        partition_dates: Collection[date | None] = (),
    ) -> None:
        if not re.fullmatch(_LABEL_PATTERN, label):
            raise ValueError(
                f"a label holds only letters, digits, '_', '.' and '-': {label!r}"
            )
        writes = self.writes()
        if all(
            commit.label != label
            for commit in (writes[-1:] if kind == _FULL else writes)
        ):
            self._write(
                df,
                Commit(writes[-1].number + 1 if writes else 1, kind, label),
                partition_dates,
            )

    def _write(
        self,
        df: DataFrame,
        commit: Commit,
        partition_dates: Collection[date | None] = (),
    ) -> None:
        pending_dir = self.folder / f"_pending-{uuid4().hex}"
        partitioning = self.layout.period
        partition_cols = self.layout.partition_by
        codec = self.spark.conf.get("spark.sql.parquet.compression.codec", "zstd")
        with default_settings(
            df.sparkSession, SMALL_SPLIT_SETTINGS if self.layout.bulk_rows else {}
        ):
            if partitioning:
                df, partition_cols = df.withColumn(
                    partitioning.unit, partitioning.start()
                ), (partitioning.unit,)
                df = repartition_for_write(df, partitioning.unit, self.layout.bulk_rows)
            if self.layout.sort_by:
                df = df.sortWithinPartitions(*partition_cols, *self.layout.sort_by)
            df.write.partitionBy(*partition_cols).parquet(
                pending_dir.path, compression=codec
            )
        # A partition that is now empty still needs a directory to supersede its earlier versions.
        for name in {
            partitioning.folder_name(partition_date)
            for partition_date in partition_dates
        }:
            (pending_dir / name).create()
        pending_dir.publish_as(self.folder / commit.folder_name)

    def _current_rows(self, commits: Sequence[Commit]) -> DataFrame:
        schema = self.layout.schema
        if schema is None:
            if not commits:
                raise FileNotFoundError(
                    f"nothing has been written to {self.folder.path}"
                )
            return self._scan(commits, self.spark.read).drop("commit")
        if not commits:
            return literal_rows(self.spark, [], schema)
        if self.layout.period:
            return self._scan_periods(commits).select(schema.names)
        if self.layout.key:
            return self._newest_per_key(commits).select(schema.names)
        return self._scan(commits, self.spark.read.schema(schema)).select(schema.names)

    def _newest_per_key(self, commits: Sequence[Commit]) -> DataFrame:
        """Merge deltas into the base commit by key. The base is not shuffled if they are small."""
        read_schema = StructType(
            [*self.layout.schema, StructField(_TOMBSTONE_COLUMN, BooleanType())]
        )
        reader = self.spark.read.schema(read_schema)
        key = F.struct(*map(F.expr, self.layout.key))
        df = self._scan(commits[:1], reader).withColumn("_key", key)
        if commits[1:]:
            recency_rank = F.row_number().over(
                Window.partitionBy("_key").orderBy(F.desc("commit"))
            )
            deltas_df = self._scan(commits[1:], reader).withColumn("_key", key)
            latest_df = (
                deltas_df.withColumn("_age", recency_rank)
                .filter("_age = 1")
                .drop("_age")
            )
            df = df.join(deltas_df, "_key", "left_anti").unionByName(latest_df)
        return df.filter(~F.col(_TOMBSTONE_COLUMN).eqNullSafe(True))

    def _scan_periods(
        self, commits: Sequence[Commit], selected_partitions: set[str] | None = None
    ) -> DataFrame:
        """Scan the partitions that no later commit has overwritten, including the partition column."""
        paths, overwritten = [], set()
        for commit in reversed(commits):
            commit_dir = self.folder / commit.folder_name
            partitions = {name for name in commit_dir.names() if "=" in name}
            active = (
                partitions
                if selected_partitions is None
                else partitions & selected_partitions
            ) - overwritten
            all_active = active and active == partitions
            paths += (
                [commit_dir.path]
                if all_active
                else [f"{commit_dir.path}/{name}" for name in sorted(active)]
            )
            if commit.kind == _PERIODS:
                overwritten |= partitions
        schema = StructType(
            [*self.layout.schema, StructField(self.layout.period.unit, DateType())]
        )
        if not paths:
            return literal_rows(self.spark, [], schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.folder.path)
            .parquet(*paths)
        )

    def _scan(self, commits: Sequence[Commit], reader: DataFrameReader) -> DataFrame:
        """Scan the given commits, with a `commit` column derived from each directory name."""
        paths = [f"{self.folder.path}/{commit.folder_name}" for commit in commits]
        return reader.option("basePath", self.folder.path).parquet(*paths)


def _get_active_commits(commits: list[Commit]) -> list[Commit]:
    full_commit_indices = [
        index for index, commit in enumerate(commits) if commit.is_full
    ]
    return commits[full_commit_indices[-1] :] if full_commit_indices else commits
