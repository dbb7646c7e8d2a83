"""Profile the staging tables to detect export changes before a load rejects the data."""

from collections.abc import Collection, Mapping
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from truetally.functions.metrics import count_or_zero
from truetally.functions.text import strip_white_space, value_shape
from truetally.operators.frames import literal_rows, union_all
from truetally.schemas import LONG, TEXT, MAX_COLUMN_LENGTHS, columns
from truetally.sources.scratch import materialize

# The staging columns that hold dates and amounts.
FORMATTED_COLUMNS = (
    "order_timestamp",
    "revenue",
    "spend_date",
    "raw_spend",
    "net_spend",
    "alert_date",
    "current_period_value",
    "comparison_period_value",
)

# Channel names are embedded in the query plan as literals, so larger dimensions are batched.
_NAMES_PER_PASS = 1000

_COLUMN = ["source_table", "column_name"]
_NUMBERED_COLUMN = columns(number=LONG, source_table=TEXT, column_name=TEXT)


def _numbered_columns(
    tables: Mapping[str, DataFrame], names: Collection[str]
) -> list[tuple]:
    """Return (index, table, column) for each table column listed in `names`."""
    matches = [
        (table, name)
        for table in tables
        for name in tables[table].columns
        if name in names
    ]
    return [(index, *column) for index, column in enumerate(matches)]


def _value_counts(tables: Mapping[str, DataFrame], names: Collection[str]) -> DataFrame:
    """Compute the `row_count` of each `value` in the named columns, scanning each table once.

    Values are grouped by column index, which is cheaper than grouping by column name.
    """
    indexed_columns = _numbered_columns(tables, names)

    def unpivot_table(table: str) -> DataFrame:
        value_structs = [
            F.struct(F.lit(index).alias("number"), F.col(name).alias("value"))
            for index, source_table, name in indexed_columns
            if source_table == table
        ]
        return tables[table].select(F.inline(F.array(*value_structs)))

    values = union_all(
        map(unpivot_table, dict.fromkeys(table for _, table, _ in indexed_columns))
    )
    counts = values.groupBy("number", "value").agg(F.count("*").alias("row_count"))
    column_lookup = literal_rows(values.sparkSession, indexed_columns, _NUMBERED_COLUMN)
    return counts.join(F.broadcast(column_lookup), "number").drop("number")


def column_profile(
    tables: Mapping[str, DataFrame], max_lengths: Mapping[str, int] = MAX_COLUMN_LENGTHS
) -> DataFrame:
    """Count null, blank, padded, distinct and overlong values in each declared column."""
    counts = _value_counts(tables, max_lengths)
    declared_columns = literal_rows(
        counts.sparkSession,
        [
            (table, name, max_lengths[name])
            for _, table, name in _numbered_columns(tables, max_lengths)
        ],
        columns(source_table=TEXT, column_name=TEXT, width=LONG),
    )
    value, trimmed = F.col("value"), F.trim("value")

    def count_rows_where(condition: Column) -> Column:
        return count_or_zero(F.when(condition, F.col("row_count")))

    # Union in the declared columns so that an empty table still reports zero counts.
    return (
        union_all(
            [counts.join(F.broadcast(declared_columns), _COLUMN), declared_columns]
        )
        .groupBy(_COLUMN)
        .agg(
            count_or_zero("row_count").alias("row_count"),
            count_rows_where(value.isNull()).alias("null_count"),
            count_rows_where(trimmed == "").alias("blank_count"),
            count_rows_where((trimmed != "") & (trimmed != value)).alias(
                "padded_count"
            ),
            F.count(value).alias("distinct_count"),
            F.max(F.length(value)).alias("max_length"),
            count_rows_where(F.length(value) > F.col("width")).alias("too_long_count"),
        )
    )


def format_profile(
    tables: Mapping[str, DataFrame], names: Collection[str] = FORMATTED_COLUMNS
) -> DataFrame:
    """Return the format patterns of date and amount columns, each with a count and an example."""
    return (
        _value_counts(tables, names)
        .groupBy(*_COLUMN, value_shape("value").alias("shape"))
        .agg(F.sum("row_count").alias("row_count"), F.min("value").alias("example"))
    )


def nonstandard_channels(staged: DataFrame, channels: DataFrame) -> DataFrame:
    """Return the row count `n` for each channel value with no exact match in `channels`."""
    channel_counts = staged.groupBy("channel").agg(F.count("*").alias("n"))
    return channel_counts.join(
        channels, F.col("channel") == F.col("channel_name"), "left_anti"
    )


def suggest_channel_spelling(
    tables: Mapping[str, DataFrame], channels: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Suggest the nearest channel name within `max_distance` edits for each unrecognized value."""
    spellings = (
        _value_counts(tables, ["channel"])
        .filter(F.col("value").isNotNull())
        .withColumn("nearest", F.lit(None).cast("struct<distance: int, name: string>"))
    )
    names = (row.channel_name for row in channels.toLocalIterator())
    for batch_index, name_batch in enumerate(batched(names, _NAMES_PER_PASS)):
        spellings = _update_nearest_matches(
            materialize(spellings) if batch_index else spellings, name_batch
        )
    suggestion = F.when(
        F.col("nearest.distance") <= max_distance, F.col("nearest.name")
    )
    return spellings.select(
        "source_table",
        F.col("value").alias("channel"),
        "row_count",
        "nearest.distance",
        suggestion.alias("suggested_channel"),
    )


def _update_nearest_matches(spellings: DataFrame, names: Collection[str]) -> DataFrame:
    """Drop values that match one of `names`, and update `nearest` by edit distance for the rest."""
    normalized = strip_white_space(F.translate(F.lower("value"), "_", " "))

    def score_candidate(name: Column) -> Column:
        distance = F.levenshtein(normalized, F.lower(name))
        return F.struct(distance.alias("distance"), name.alias("name"))

    known_names = F.lit(list(names))
    is_known = F.exists(
        known_names, lambda name: F.lower(name) == F.lower(F.trim("value"))
    )
    nearest = F.least("nearest", F.array_min(F.transform(known_names, score_candidate)))
    return spellings.filter(~is_known).withColumn("nearest", nearest)
