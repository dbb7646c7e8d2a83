"""Content-based fingerprints for tables."""

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from truetally.operators.frames import union_all

# Row hashes are summed in small chunks to avoid overflowing a long.
_CHUNK_BITS = 16


def fingerprint(*tables: DataFrame) -> str:
    """Return a short content hash that counts duplicates but ignores row order and partitioning."""
    row_hashes = union_all(
        table.select(
            F.lit(table_index).alias("table"),
            # xxhash64 skips nulls, so hash each column's null flag too.
            F.xxhash64(*table.columns, *map(F.isnull, table.columns)).alias("hash"),
        )
        for table_index, table in enumerate(tables)
    )
    chunk_sums = [
        F.sum(F.shiftright("hash", offset).bitwiseAND(2**_CHUNK_BITS - 1))
        for offset in range(0, 64, _CHUNK_BITS)
    ]
    checksums = sorted(
        map(tuple, row_hashes.groupBy("table").agg(*chunk_sums).collect())
    )
    return hashlib.sha256(repr(checksums).encode()).hexdigest()[:20]
