"""Pack documents into as few training sequences as possible, splitting only oversized documents.

Only a histogram of chunk lengths is collected to the driver. The packing plan built from it assigns
a slot to the n-th chunk of each length. Chunks are then ranked within each length and joined to it.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from truetally.llm.columns import broadcast_if_small
from truetally.llm.packing_plan import Slot, plan_slots
from truetally.llm.tokens import ID_BYTES
from truetally.operators.numbering import running_total
from truetally.sources.scratch import materialize

SEQUENCE_CAPACITY = 4096

# Minimum partition count and approximate maximum partition size for ranking chunks of one length.
_MIN_PARTS, _PIECES_PER_PART = 32, 100_000


def split_into_chunks(
    tokenized: DataFrame, capacity: int = SEQUENCE_CAPACITY
) -> DataFrame:
    """Split each `tokens.tokenize` row into chunks of `capacity` tokens; the last may be shorter.

    Returns `doc_id`, `piece` (zero-based chunk index), `start` (token offset in the document),
    `length` and `token_ids`.
    """
    num_tokens = (F.length("token_ids") / ID_BYTES).cast("int")
    starts = F.when(
        num_tokens > 0, F.sequence(F.lit(0), num_tokens - 1, F.lit(capacity))
    )
    chunks = tokenized.select(
        "doc_id", "token_ids", F.posexplode(starts).alias("piece", "start")
    )
    token_ids = F.substring(
        "token_ids", F.col("start") * ID_BYTES + 1, capacity * ID_BYTES
    )
    return chunks.select(
        "doc_id",
        "piece",
        F.col("start").cast("long"),
        F.least(num_tokens - F.col("start"), F.lit(capacity))
        .cast("long")
        .alias("length"),
        token_ids.alias("token_ids"),
    )


def pack_chunks(
    chunks: DataFrame,
    capacity: int = SEQUENCE_CAPACITY,
    max_chunks: int = 6,
    patterns_per_size: int = 8192,
) -> DataFrame:
    """Assign each chunk a `sequence_id` and an `offset` in that sequence, based on its `length`.

    Sequences are numbered from 0 and filled contiguously from offset 0. Every row gets its own
    position regardless of input order, including duplicate rows and rows with null ids. Existing
    `sequence_id` and `offset` columns are overwritten; other columns pass through. Empty input
    produces no sequences.

    Args:
        max_chunks: maximum number of chunks in a fitted pattern, at least 2. Sequences built from
            leftover chunks may exceed this limit.
        patterns_per_size: maximum number of patterns to try for each chunk count.

    Raises:
        ValueError: if a length is null or outside the range 1 to `capacity`.
    """
    chunks = chunks.drop("sequence_id", "offset")
    length = F.col("length").cast("long")
    materialized = materialize(
        chunks.select(F.struct("*").alias("row"), length.alias("length"))
    )
    counts = dict(
        materialized.groupBy(F.when(length.between(1, capacity), length))
        .count()
        .collect()
    )
    if None in counts:
        raise ValueError(f"{counts[None]} pieces have no length from 1 to {capacity}")
    histogram = np.array([counts.get(size, 0) for size in range(capacity + 1)])

    plan = np.array(plan_slots(histogram, max_chunks, patterns_per_size), np.int64)
    columns = list(plan.reshape(-1, len(Slot._fields)).T)
    slots = chunks.sparkSession.createDataFrame(pa.table(columns, names=Slot._fields))

    num_partitions = max(_MIN_PARTS, int(histogram.max()) // _PIECES_PER_PART)
    hashed = materialized.withColumn("draw", F.xxhash64(F.to_json("row")))
    ranked = running_total(
        hashed, ["length"], F.pmod("draw", F.lit(num_partitions)), "draw"
    )
    assigned = (
        ranked.join(broadcast_if_small(materialize(slots), 96), "length")
        .withColumn("nth", F.col("running_total") - 1 - F.col("first_rank"))
        .filter("nth >= 0 AND nth < pieces")
    )
    return assigned.select(
        "row.*",
        F.expr("first_sequence + nth DIV per_sequence").alias("sequence_id"),
        F.expr("first_offset + nth % per_sequence * length").alias("offset"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Build one training row per `sequence_id`, with its `token_ids`, `doc_ids` and `offsets`."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "token_ids"))
    )
    sequences = packed.groupBy("sequence_id").agg(sorted_chunks.alias("pieces"))
    token_ids = F.aggregate(
        "pieces.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return sequences.select(
        "sequence_id",
        token_ids.alias("token_ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )
