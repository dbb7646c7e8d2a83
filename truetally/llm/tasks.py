"""Helpers for running NumPy in Spark tasks with bounded memory and aggregating per-task counts."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from truetally.llm import arrays

SLICE_BYTES = 2**21
ARRAY_PARTS = "name string, start long, size long, part binary"

# Each batch is buffered in the Python worker and off-heap in the JVM. Both retain that memory.
SMALL_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}

BatchFunction = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]

# Fixed per-row overhead, which bounds the row count of a slice of very short texts.
_ROW_BYTES = 512
_PART_VALUES, _PARTS_PER_BATCH = 2048, 128
_MAX_HELD_COUNTS = 1_500_000


def iter_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a column into non-empty slices of about `max_bytes`, never splitting a value."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_BYTES
    slice_ids = arrays.lengths_to_offsets(sizes)[:-1] // max_bytes
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(texts)]))


def release_memory() -> None:
    """Release freed memory to the OS so that idle workers do not retain it."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def with_memory_release(function: BatchFunction) -> BatchFunction:
    """Wrap a `mapInArrow` function to call `release_memory` after its last batch."""

    def wrapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from function(batches)
        release_memory()

    return wrapper


def map_slices(
    function: Callable[[pa.Array], Sequence],
    fields: str,
    column: Column | str = "text",
    max_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply `function` to slices of `column`, returning a struct column with DDL schema `fields`.

    `function` must return one array per field.
    """
    schema = StructType.fromDDL(fields)
    arrow_fields = list(to_arrow_type(schema))

    def to_struct(results: Sequence) -> pa.StructArray:
        field_arrays = [
            pa.array(result).cast(field.type)
            for result, field in zip(results, arrow_fields)
        ]
        return pa.StructArray.from_arrays(field_arrays, fields=arrow_fields)

    def process_batch(values: pa.Array) -> pa.Array:
        parts = [
            to_struct(function(values[row_slice]))
            for row_slice in iter_slices(values, max_bytes)
        ]
        release_memory()
        return pa.concat_arrays(parts)

    # Mark as nondeterministic so the optimizer does not copy the UDF into every filter on its result.
    return F.arrow_udf(process_batch, schema).asNondeterministic()(column)


def serialize_array_parts(
    named_arrays: Mapping[str, np.ndarray],
) -> Iterator[pa.RecordBatch]:
    """Serialize a task's 1-D arrays of partial results as `ARRAY_PARTS` rows for `sum_array_parts`."""
    return _parts_to_batches(
        (name, start, len(array), part)
        for name, array in named_arrays.items()
        for start in range(0, len(array), _PART_VALUES)
        if (part := array[start : start + _PART_VALUES]).any()
    )


def sum_array_parts(parts: DataFrame) -> dict[str, np.ndarray]:
    """Sum the per-task arrays by name on the executors and collect only the totals."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            for row in batch.to_pylist():
                key = row["name"], row["start"], row["size"]
                totals[key] = totals.get(key, 0) + np.frombuffer(row["part"], "<f8")
        return _parts_to_batches((*key, total) for key, total in totals.items())

    named_arrays = {}
    summed_parts = parts.repartition("name", "start").mapInArrow(
        sum_partition, ARRAY_PARTS
    )
    for name, start, size, part in summed_parts.collect():
        if name not in named_arrays:
            named_arrays[name] = np.zeros(size)
        named_arrays[name][start : start + _PART_VALUES] = np.frombuffer(part, "<f8")
    return named_arrays


def _sum_counts_by_key(held: list[pa.Table]) -> pa.Table:
    keys = [name for name in held[0].column_names if name != "n"]
    sums = (
        pa.concat_tables(held)
        .group_by(keys, use_threads=False)
        .aggregate([("n", "sum")])
    )
    # Otherwise Arrow's pool retains the hash table's memory and NumPy cannot reuse it.
    pa.default_memory_pool().release_unused()
    return sums.rename_columns({"n_sum": "n"}).select([*keys, "n"])


def combine_counts(
    tables: Iterable[pa.Table],
    aggregate: Callable[[list[pa.Table]], pa.Table] = _sum_counts_by_key,
) -> Iterator[pa.RecordBatch]:
    """Sum `n` by key within a task (map-side combine), flushing when the buffer grows too large."""
    buffer = []
    for table in tables:
        buffer.append(table)
        if sum(map(len, buffer[1:])) > _MAX_HELD_COUNTS // 2:
            buffer = [aggregate(buffer)]
            if len(buffer[0]) > _MAX_HELD_COUNTS:
                yield from buffer.pop().to_batches(2**17)
    if buffer:
        yield from aggregate(buffer).to_batches(2**17)


def find_min_count_threshold(counts: DataFrame, max_rows: int) -> int:
    """Return the smallest power of two such that at most `max_rows` rows have `n` at or above it."""
    histogram = counts.groupBy(F.length(F.bin("n"))).count().collect()
    cumulative_rows = 0
    for bit_length, num_rows in sorted(histogram, reverse=True):
        cumulative_rows += num_rows
        if cumulative_rows > max_rows:
            return 2**bit_length
    return 1


def _parts_to_batches(
    parts: Iterable[tuple[str, int, int, np.ndarray]],
) -> Iterator[pa.RecordBatch]:
    for batch in batched(parts, _PARTS_PER_BATCH):
        names, starts, sizes, values = zip(*batch)
        serialized = [part.astype("<f8").tobytes() for part in values]
        yield pa.record_batch(
            {"name": names, "start": starts, "size": sizes, "part": serialized}
        )
