"""Strict parsing of single-line CSV records.

Spark's CSV reader silently repairs malformed quotes and converts empty fields to nulls. Ingestion
must do neither, so lines are validated and split with these expressions instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'


def csv_fields(line: Column) -> Column:
    """Split a line into unquoted fields; null unless each has no quotes or is fully quoted."""
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"),
        F.transform(fields, _unquote),
    )


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def parse_header(line: Column | str) -> Column:
    """Parse a header line into snake_case names, as used by the staging columns."""
    names = F.split(F.translate(line, '\ufeff"', ""), ",")
    return F.transform(names, lambda name: F.translate(F.lower(F.trim(name)), " ", "_"))
