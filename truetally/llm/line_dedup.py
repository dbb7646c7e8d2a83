"""Exact and near-duplicate line removal across a corpus, using only built-in Spark functions.

Lines are trimmed of spaces, tabs and carriage returns and compared as sets of character shingles.
A line shorter than the shingle size is a single shingle. Lines and shingles are identified by
64-bit hashes.

Exact duplicates are grouped first. Each distinct line gets a MinHash signature from a single hash
per shingle (one-permutation hashing). Lines that share an LSH bucket are compared exactly, matches
are clustered with union-find, and one occurrence of one line is kept per connected component.
"""

from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from truetally.llm import buckets, union_find
from truetally.llm.columns import broadcast_if_small, document_key, keyed_rows, let
from truetally.operators.frames import any_of
from truetally.session import default_settings
from truetally.sources.scratch import SHUFFLE_CLEANUP_SETTINGS, materialize

_TRIM_CHARS = " \t\r"

_SHINGLES_PER_BIN = 4
_PROBE_POSITIONS = 0.29, 0.71
# About 1 bin in 50 is empty by chance. If at least this fraction is empty, the signature is
# recomputed with enough shingles per bin to cut the probability of an empty bin to 2e-9.
_SPARSE_FRACTION = 0.1
_REFILL_PER_BIN = 20
# Bit width of a shingle hash. The hash round number is stored in the higher bits.
_VALUE_BITS = 44

# Size Spark's faster, first-level aggregation hash map to fit all bands of a task's lines.
_FAST_HASH_MAP_CONF = {
    "spark.sql.codegen.aggregate.fastHashMap.capacityBit": "20",
    "spark.sql.codegen.aggregate.map.twolevel.partialOnly": "false",
    # By default, collecting the bands of more than 128 lines falls back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": str(2**16),
}


class _FixedWidthEncoding(NamedTuple):
    """A fixed-width text encoding that, unlike a string, supports constant-time indexing."""

    charset: str
    width: int

    def starts(self, encoded: Column, chars: int) -> Column:
        last_start = F.greatest(F.length(encoded) - self.width * chars + 1, F.lit(1))
        return F.sequence(F.lit(1), last_start, F.lit(self.width))

    def shingle(self, encoded: Column, start: Column, chars: int) -> Column:
        return F.substring(encoded, start, self.width * chars)


# Signatures use the compact encoding, where a surrogate pair (e.g. an emoji) is two characters.
_EXACT = _FixedWidthEncoding("UTF-32", 4)
_COMPACT = _FixedWidthEncoding("UTF-16LE", 2)


class LineSimilarity(NamedTuple):
    """Similarity threshold, shingle size and LSH banding parameters for line deduplication.

    With the default bands, candidate recall is about 99% at similarity 0.8 and practically 100% at
    similarity 0.9.
    """

    threshold: float = 0.8
    shingle_chars: int = 8
    bands: int = 10
    band_size: int = 4


def drop_repeated_lines(
    documents: DataFrame,
    similarity: LineSimilarity = LineSimilarity(),
    keep_emptied: bool = True,
) -> DataFrame:
    """Remove duplicate lines from `text` as in `dedup_lines`, preserving all other columns.

    If `keep_emptied` is false, drop documents that lose all of their non-blank lines.
    """
    deduped = _rewrite_texts(documents, similarity)
    if not keep_emptied:
        deduped = deduped.filter(
            (F.size("removed") == 0) | F.col("text").rlike(r"[^ \t\r\n]")
        )
    row = F.col("row").withField("text", F.col("text"))
    return deduped.select(row.alias("row")).select("row.*")


def dedup_lines(
    documents: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Return each document's `doc_id`, deduplicated `text` and zero-based `removed` line numbers.

    Each component keeps its first line in the document with the smallest id (nulls last).
    Duplicates within a document are also removed. Blank lines and null texts are preserved.
    Rows with the same id and text count as one document and get the same result; rows with the same
    id but different texts are ordered by text hash. Empty input produces empty output.
    """
    deduped = _rewrite_texts(documents.select("doc_id", "text"), similarity)
    return deduped.select("row.doc_id", "text", "removed")


def find_repeated_lines(
    documents: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Return the position of each duplicate line (`place`) and of the line kept (`kept_place`).

    A position is a struct of the `document` key and the `line_no`.
    """
    lines = _lines(documents)
    distinct_lines = lines.groupBy("node").agg(
        F.first("line").alias("line"), (F.count("*") > 1).alias("repeats")
    )
    with default_settings(documents.sparkSession, _FAST_HASH_MAP_CONF):
        bucketed_lines = materialize(_assign_lsh_buckets(distinct_lines, similarity))
        sparse_lines = bucketed_lines.filter(F.col("line").isNotNull())
        dense_buckets = materialize(
            _compute_dense_signatures(sparse_lines, similarity).select("node", "bucket")
        )
        node_buckets = bucketed_lines.select(
            "node", F.explode("buckets").alias("bucket")
        ).union(dense_buckets)
        candidates = buckets.find_candidate_nodes(node_buckets)

    possible_duplicates = (
        bucketed_lines.filter("repeats")
        .select("node")
        .join(
            candidates.select("node", F.lit(True).alias("is_candidate")), "node", "full"
        )
    )
    occurrences = lines.join(
        broadcast_if_small(materialize(possible_duplicates), 48), "node"
    )
    candidate_line = F.when(F.col("is_candidate"), F.col("line")).alias("line")
    occurrences = materialize(occurrences.select("node", "place", candidate_line))
    agg_exprs = F.min("place").alias("place"), F.first("line").alias("line")
    nodes = materialize(occurrences.groupBy("node").agg(*agg_exprs))

    # Shuffle the line instead of its shingle hashes, which are eight times larger.
    members = materialize(
        candidates.join(nodes.selectExpr("node", "line AS shingles"), "node")
    )
    set_steps = (
        partial(_shingle_hashes, chars=similarity.shingle_chars),
        F.array_distinct,
    )
    forest = buckets.cluster_by_jaccard(
        members, similarity.threshold, set_steps=set_steps
    )

    kept_positions = union_find.with_component_min(nodes.drop("line"), "place", forest)
    kept_positions = materialize(
        kept_positions.select("node", F.col("smallest").alias("kept_place"))
    )
    positions = occurrences.select("node", "place").join(kept_positions, "node")
    return positions.filter(F.col("place") != F.col("kept_place")).drop("node")


def _rewrite_texts(documents: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Return each input `row` with its deduplicated `text`.

    Only line numbers are regrouped by document, never the lines themselves.
    """
    removed = F.sort_array(F.collect_set("line_no")).alias("removed")
    with default_settings(documents.sparkSession, SHUFFLE_CLEANUP_SETTINGS):
        duplicate_positions = find_repeated_lines(documents, similarity).select(
            "place.*"
        )
        removals = materialize(duplicate_positions.groupBy("document").agg(removed))
    removals = broadcast_if_small(removals, 96 + 4 * F.size("removed"))

    def concat_remaining_lines(lines: Column) -> Column:
        line_numbers = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), "removed"
        )
        return F.array_join(
            F.transform(line_numbers, lambda line_no: F.get(lines, line_no)), "\n"
        )

    deduped_text = let(F.split("row.text", "\n"), concat_remaining_lines)
    new_text = F.when(F.col("removed").isNull(), F.col("row.text")).otherwise(
        deduped_text
    )
    joined = keyed_rows(documents).join(removals, "document", "left")
    # Use a generator so that downstream filters do not recompute the text.
    deduped = joined.select(
        "row", "removed", F.explode(F.array(new_text)).alias("text")
    )
    return deduped.withColumn("removed", F.coalesce("removed", F.array()))


def _lines(documents: DataFrame) -> DataFrame:
    """Return each trimmed, non-blank `line` with its hash (`node`) and position (`place`)."""
    keyed = documents.select(document_key().alias("document"), "text")
    # Referencing the key in the generator makes Spark compute it once per text instead of per line.
    raw_lines = F.when(F.col("document.text_hash").isNotNull(), F.split("text", "\n"))
    exploded = keyed.select("document", F.posexplode(raw_lines).alias("line_no", "raw"))
    # `btrim` is slow, and few lines need it.
    raw = F.col("raw")
    needs_trim = any_of([raw < "!", *map(raw.endswith, _TRIM_CHARS)])
    line = (
        F.when(needs_trim, F.btrim(raw, F.lit(_TRIM_CHARS)))
        .otherwise(raw)
        .alias("line")
    )
    lines = exploded.select(F.struct("document", "line_no").alias("place"), line)
    return lines.filter(F.col("line") != "").withColumn("node", F.xxhash64("line"))


def _assign_lsh_buckets(
    distinct_lines: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Return each `node` with its `repeats` flag and LSH `buckets`.

    Nodes with too many empty bins get their `line` instead of `buckets`. Both sides of the join
    reuse the same shuffle of the lines.
    """
    agg_exprs = F.collect_list("bucket").alias("buckets"), F.sum("filled").alias(
        "filled"
    )
    signatures = (
        _compute_signatures(distinct_lines, similarity)
        .groupBy("node", "repeats")
        .agg(*agg_exprs)
    )
    num_bins = similarity.bands * similarity.band_size
    is_sparse = num_bins - F.zeroifnull("filled") >= _SPARSE_FRACTION * num_bins
    return distinct_lines.join(signatures.drop("repeats"), "node", "left").select(
        "node",
        "repeats",
        F.when(~is_sparse, F.col("buckets")).alias("buckets"),
        F.when(is_sparse, F.col("line")).alias("line"),
    )


def _compute_signatures(
    distinct_lines: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Return the `repeats` flag, LSH `bucket` and `filled` bin count for each `node` and band.

    Each shingle hashes to one bin of one band, and each bin keeps its minimum hash. A line with too
    few shingles to fill the bins is rehashed in extra rounds, which only affect bins that earlier
    rounds left empty (Dahlgaard, Knudsen and Thorup, "Fast Similarity Sketching", 2017).
    Hashes too large to be a bin's minimum are filtered out before aggregation. The lines are
    already partitioned by node, so no shingles are shuffled.
    """
    _, chars, bands, band_size = similarity
    lines = _with_column_evaluated_once(
        distinct_lines, "encoded", F.encode("line", _COMPACT.charset)
    )
    num_shingles = F.greatest(
        F.length("encoded") / _COMPACT.width - chars + 1, F.lit(1)
    )
    lines = _explode_hash_rounds(
        lines, _num_hash_rounds(F.col("line"), num_shingles, chars, bands * band_size)
    )
    shingle_rounds = lines.withColumn(
        "start", F.explode(_COMPACT.starts(F.col("encoded"), chars))
    )
    return _fill_bins(
        shingle_rounds,
        _COMPACT.shingle(F.col("encoded"), F.col("start"), chars),
        similarity,
    )


def _compute_dense_signatures(
    distinct_lines: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Like `_compute_signatures`, but count distinct shingles and rehash them to fill all bins.

    Raising the limit only adds larger hashes, so previously filled bins keep their values.
    """
    _, chars, bands, band_size = similarity
    num_distinct = F.size(F.array_distinct(_shingle_hashes(F.col("line"), chars)))
    lines = _with_column_evaluated_once(
        distinct_lines.repartition("node"), "different", num_distinct
    )
    lines = _with_column_evaluated_once(
        lines, "encoded", F.encode("line", _COMPACT.charset)
    )
    starts = lines.withColumn(
        "start", F.explode(_COMPACT.starts(F.col("encoded"), chars))
    )
    shingle = _COMPACT.shingle(F.col("encoded"), F.col("start"), chars).alias("shingle")
    shingles = starts.select("node", "repeats", "different", shingle).distinct()
    shingle_rounds = _explode_hash_rounds(
        shingles, _REFILL_PER_BIN * bands * band_size / F.col("different")
    )
    return _fill_bins(shingle_rounds, F.col("shingle"), similarity)


def _with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column via a generator so it is evaluated once per row, not inside downstream loops."""
    return df.withColumn(name, F.explode(F.array(value)))


def _explode_hash_rounds(df: DataFrame, num_rounds: Column) -> DataFrame:
    """Explode to one row per hash round (`throw`), with a hash `limit` that truncates the last."""
    with_limit = _with_column_evaluated_once(
        df, "limit", (num_rounds * 2**_VALUE_BITS).cast("long")
    )
    round_numbers = F.sequence(F.lit(0), F.shiftright(F.col("limit") - 1, _VALUE_BITS))
    return with_limit.withColumn("throw", F.explode(round_numbers))


def _fill_bins(
    shingle_rounds: DataFrame, shingle: Column, similarity: LineSimilarity
) -> DataFrame:
    _, _, bands, band_size = similarity
    high_bits = F.shiftrightunsigned(F.xxhash64("throw", shingle), 64 - _VALUE_BITS)
    # Hashes are non-negative, so the partition id never affects the result. It stops the optimizer
    # from inlining the expression into the filter, which would compute each hash twice.
    hash_expr = F.greatest(
        F.shiftleft("throw", _VALUE_BITS).bitwiseOR(high_bits), -F.spark_partition_id()
    )
    binned_hashes = (
        shingle_rounds.withColumn("hash", hash_expr)
        .filter(F.col("hash") < F.col("limit"))
        .withColumns(
            {"band": F.col("hash") % bands, "bin": F.shiftright("hash", 10) % band_size}
        )
    )
    low_bits = 63 - band_size.bit_length()

    def min_hash_in_bin(bin_index: int) -> Column:
        # Setting the high bits ranks hashes from other bins last, which is faster than branching.
        other_bin_penalty = F.shiftleft(F.col("bin").bitwiseXOR(bin_index), low_bits)
        return F.min(F.col("hash").bitwiseOR(other_bin_penalty))

    min_hashes = list(map(min_hash_in_bin, range(band_size)))
    bucket = F.xxhash64(*min_hashes).alias("bucket")
    num_filled = sum((value < 2**low_bits).cast("int") for value in min_hashes).alias(
        "filled"
    )
    return binned_hashes.groupBy("node", "repeats", "band").agg(bucket, num_filled)


def _num_hash_rounds(
    line: Column, num_shingles: Column, chars: int, num_bins: int
) -> Column:
    """Estimate the possibly fractional number of hash rounds that gives each bin a few shingles.

    A repetitive line has fewer distinct shingles than its length suggests, so the distinct count is
    estimated from how often a few sampled shingles occur.
    """
    num_bytes = F.octet_length(line)
    line_bytes = line.cast("binary")

    def count_occurrences(relative_position: float) -> Column:
        # Byte offsets avoid counting characters; a probe may start or end mid-character.
        probe = F.substring(
            line_bytes, F.ceil(num_bytes * relative_position), chars
        ).cast("string")
        return (num_bytes - F.octet_length(F.replace(line, probe))) / chars

    approx_distinct = num_shingles / F.greatest(
        F.lit(1), *map(count_occurrences, _PROBE_POSITIONS)
    )
    return (
        _SHINGLES_PER_BIN
        * num_bins
        / F.least(num_shingles, F.greatest(approx_distinct, F.lit(num_bins)))
    )


def _shingle_hashes(line: Column, chars: int) -> Column:
    def hash_shingles(encoded: Column) -> Column:
        return F.transform(
            _EXACT.starts(encoded, chars),
            lambda start: F.xxhash64(_EXACT.shingle(encoded, start, chars)),
        )

    return let(F.encode(line, _EXACT.charset), hash_shingles)
