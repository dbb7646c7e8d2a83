"""Data profiling queries for the staging tables."""

from pyspark.sql import DataFrame, SparkSession

from truetally.plans import profiling
from truetally.queries import snippets as sql
from truetally.schemas import FEEDS, MAX_COLUMN_LENGTHS
from truetally.sources.warehouse import Warehouse

_STAGING_COLUMNS = [
    (f"staging_{feed}", column)
    for feed, schema in FEEDS.items()
    for column in schema.names
]


def _staging_tables(tables: Warehouse) -> dict[str, DataFrame]:
    return {f"staging_{feed}": tables[f"staging_{feed}"] for feed in FEEDS}


STAGING_COLUMN_PROFILE_SQL = " UNION ALL ".join(f"""
    SELECT '{table}' AS source_table, '{column}' AS column_name, count(*) AS row_count,
           count(*) FILTER (v IS NULL) AS null_count,
           count(*) FILTER (trim(v, ' ') = '') AS blank_count,
           count(*) FILTER (trim(v, ' ') <> '' AND (v LIKE ' %' OR v LIKE '% ')) AS padded_count,
           count(DISTINCT v) AS distinct_count, max(length(v))::INT AS max_length,
           count(*) FILTER (length(v) > {MAX_COLUMN_LENGTHS[column]}) AS too_long_count
    FROM (SELECT {column} AS v FROM {table})
    """ for table, column in _STAGING_COLUMNS)


def staging_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, blank, padded, distinct and over-length values in each staging column."""
    return profiling.column_profile(_staging_tables(Warehouse(spark, data_dir)))


VALUE_FORMAT_PROFILE_SQL = " UNION ALL ".join(f"""
    SELECT '{table}' AS source_table, '{column}' AS column_name,
           regexp_replace(regexp_replace({column}, '[A-Za-z]+', 'A', 'g'), '[0-9]+', '9', 'g')
               AS shape,
           count(*) AS row_count, min({column}) AS example
    FROM {table} GROUP BY shape
    """ for table, column in _STAGING_COLUMNS if column in profiling.FORMATTED_COLUMNS)


def value_format_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the string formats of staged dates and amounts."""
    return profiling.format_profile(_staging_tables(Warehouse(spark, data_dir)))


NONSTANDARD_SPEND_CHANNELS_SQL = """
SELECT channel, count(*) AS n
FROM staging_spend ANTI JOIN channels ON channel = channel_name
GROUP BY channel
"""


def nonstandard_spend_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staged spend rows per channel value that does not exactly match a canonical name."""
    tables = Warehouse(spark, data_dir)
    return profiling.nonstandard_channels(tables["staging_spend"], tables["channels"])


_CHANNEL_SPELLINGS = " UNION ALL ".join(
    f"SELECT '{table}' AS source_table, channel FROM {table}"
    for table, column in _STAGING_COLUMNS
    if column == "channel"
)
_NORMALIZED_CHANNEL = sql.stripped("replace(lower(channel), '_', ' ')")

# DuckDB computes edit distance in bytes, so replace each non-ASCII character with a single `?`.
SUGGEST_CHANNEL_SPELLING_SQL = f"""
WITH spellings AS (
    SELECT source_table, channel, count(*) AS row_count,
           regexp_replace({_NORMALIZED_CHANNEL}, '[^[:ascii:]]', '?', 'g') AS repaired
    FROM ({_CHANNEL_SPELLINGS}) ANTI JOIN channels ON lower(trim(channel, ' ')) = lower(channel_name)
    WHERE channel IS NOT NULL
    GROUP BY source_table, channel
), matched AS (
    SELECT *, (
        SELECT min({{edits: levenshtein(repaired, lower(channel_name)), name: channel_name}})
        FROM channels
    ) AS nearest
    FROM spellings
)
SELECT source_table, channel, row_count, nearest.edits::INT AS distance,
       CASE WHEN nearest.edits <= 2 THEN nearest.name END AS suggested_channel
FROM matched
"""


def suggest_channel_spelling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a canonical name for each unrecognized staged channel using edit distance."""
    tables = Warehouse(spark, data_dir)
    return profiling.suggest_channel_spelling(
        _staging_tables(tables), tables["channels"]
    )
