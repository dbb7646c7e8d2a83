"""Queries on the raw export files.

Raw lines are read from the `export_lines` table. Ingestion queries read the CSV files
directly instead when `exports_dir` is provided.
"""

from pyspark.sql import DataFrame, SparkSession

from truetally.jobs.ingest import ingest_folder, ingest_lines
from truetally.plans import exports
from truetally.queries.defaults import open_warehouses
from truetally.schemas import FEEDS
from truetally.sources.database import Database, read_named_table
from truetally.sources.warehouse import Warehouse

_FIELD = '(?:"(?:[^"]|"")*"|[^",]*)'
_EXPECTED_COLUMNS = " UNION ALL ".join(
    f"SELECT '{feed}' AS feed, {schema.names} AS expected"
    for feed, schema in FEEDS.items()
)

INGEST_STAGING_CSV_SQL = f"""
WITH split AS (
    SELECT *, list_transform(
        regexp_extract_all(line_text || ',', '({_FIELD}),', 1),
        lambda field: if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
    ) AS fields
    FROM export_lines LEFT JOIN ({_EXPECTED_COLUMNS}) USING (feed)
    WHERE line_no <> 1 AND line_text <> ''
)
SELECT file_name, line_no, feed,
       CASE WHEN expected IS NULL THEN 'unknown_feed'
            WHEN NOT regexp_full_match(line_text, '{_FIELD}(,{_FIELD})*') THEN 'bad_quoting'
            WHEN len(fields) <> len(expected) THEN 'wrong_field_count'
            ELSE 'staged' END AS status,
       {", ".join(f"if(status = 'staged', fields[{n}], NULL) AS field_{n}" for n in range(1, 7))}
FROM split
"""


def ingest_staging_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    exports_dir: str | None = None,
) -> DataFrame:
    """Ingest exports into the staging tables and return the status of each data line."""
    source, target = open_warehouses(spark, data_dir, output_dir)
    if exports_dir:
        ingest_folder(exports_dir, target)
    else:
        ingest_lines(source["export_lines"], target)
    return exports.line_outcomes(target["landed_lines"])


EXPORT_HEADER_DRIFT_SQL = f"""
WITH headers AS (
    SELECT file_name, expected, list_transform(
        string_split(replace(replace(line_text, chr(65279), ''), '"', ''), ','),
        lambda name: replace(lower(trim(name, ' ')), ' ', '_')
    ) AS found
    FROM export_lines JOIN ({_EXPECTED_COLUMNS}) USING (feed)
    WHERE line_no = 1
), names AS (
    SELECT DISTINCT file_name, column_name,
           list_position(expected, column_name) AS expected_position,
           list_position(found, column_name) AS found_position
    FROM (SELECT *, unnest(expected || found) AS column_name FROM headers)
)
SELECT file_name, column_name,
       CASE WHEN found_position IS NULL THEN 'missing'
            WHEN expected_position IS NULL THEN 'unexpected'
            ELSE 'misplaced' END AS finding,
       expected_position, found_position
FROM names
WHERE expected_position IS DISTINCT FROM found_position
"""


def export_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find headers that differ from the feed schema and would break positional column mapping."""
    return exports.header_drift(Warehouse(spark, data_dir)["export_lines"])


RESENT_EXPORT_FILES_SQL = """
WITH files AS (
    SELECT file_name, min(received_at) AS received_at,
           list(line_text ORDER BY line_no) FILTER (line_no > 1 AND line_text <> '') AS content
    FROM export_lines GROUP BY file_name
)
SELECT file_name,
       first(file_name) OVER (PARTITION BY content ORDER BY received_at, file_name)
           AS original_file_name,
       len(content) AS data_lines
FROM files
WHERE len(content) > 0
QUALIFY file_name <> original_file_name
"""


def resent_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find export files that duplicate an earlier file's data, along with the original file."""
    return exports.find_duplicate_files(Warehouse(spark, data_dir)["export_lines"])


SCAN_TABLE_SQL = "SELECT * FROM staging_orders"


def scan_table(
    spark: SparkSession,
    data_dir: str,
    table: str = "staging_orders",
    database: Database | None = None,
) -> DataFrame:
    """Read a table over JDBC if `database` is set, otherwise from `data_dir` or the catalog."""
    warehouse = Warehouse(spark, data_dir)
    if database is None and table in warehouse:
        return warehouse[table]
    return read_named_table(spark, table, database)
