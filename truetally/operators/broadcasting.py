"""Size-checked broadcast joins, with fallbacks for inputs too large to broadcast."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from truetally.sources.scratch import materialize

MAX_DIMENSION_ROWS = 100_000

# As a hash table, this many longs take about 100 MB on each executor.
MAX_PREFILTER_HASHES = 2_000_000
MAX_PREFILTER_HASHES_SETTING = "spark.truetally.maxSieveHashes"


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_DIMENSION_ROWS) -> DataFrame:
    """Count `df` and add a broadcast hint if it has at most `max_rows`. Assumes narrow rows."""
    return F.broadcast(df) if df.count() <= max_rows else df


def prefilter_by_hash(
    df: DataFrame, row_hash: Column, hashes: DataFrame, fold: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Split `df` by hash into candidate matches and definite non-matches, without shuffling it.

    Only the candidates then need the expensive exact check. If `hashes`, a materialized column of
    longs, is too large to broadcast, every row is a candidate. With `fold`, the fallback is a Bloom
    filter instead, whose false positive rate grows with the number of hashes.
    """
    if _fits_broadcast(hashes):
        lookup = hashes.toDF("_wanted")
        join_condition = row_hash == F.col("_wanted")
    elif fold and (num_words := _get_max_prefilter_hashes(hashes) // 2):
        word_index, mask = _bloom_word_and_mask(F.col("_hash"), num_words)
        hashes_by_word = hashes.toDF("_hash").groupBy(word_index.alias("_word"))
        lookup = materialize(hashes_by_word.agg(F.bit_or(mask).alias("_bits")))
        word_index, mask = _bloom_word_and_mask(row_hash, num_words)
        join_condition = (word_index == F.col("_word")) & (
            mask.bitwiseAND(F.col("_bits")) == mask
        )
    else:
        return df, df.filter(F.lit(False))
    lookup = F.broadcast(lookup)
    return df.join(lookup, join_condition, "left_semi"), df.join(
        lookup, join_condition, "left_anti"
    )


def intersect_hashes(larger: DataFrame, smaller: DataFrame) -> DataFrame:
    """Materialize the distinct intersection of two columns of longs, avoiding hot-key skew."""
    larger = larger.toDF("hash")
    smaller = smaller.toDF("hash")
    if _fits_broadcast(smaller):
        return materialize(
            larger.join(F.broadcast(smaller), "hash", "left_semi").distinct()
        )
    combined = larger.withColumn("side", F.lit(1)).union(
        smaller.withColumn("side", F.lit(2))
    )
    side_masks = combined.groupBy("hash").agg(F.bit_or("side").alias("sides"))
    return materialize(side_masks.filter("sides = 3").select("hash"))


def distinct_values_by_hash(
    df: DataFrame, value: Column, row_hash: Column, hashes: DataFrame
) -> DataFrame:
    """Return each distinct `value` among the rows whose hash is in `hashes`.

    `hashes` is a materialized column of longs. If it is too large to broadcast, only distinct
    (hash, value) pairs are shuffled, which avoids hot-key skew.
    """
    pairs = df.select(row_hash.alias("_hash"), value)
    lookup = hashes.toDF("_hash")
    if _fits_broadcast(hashes):
        lookup = F.broadcast(lookup)
    else:
        pairs, _ = prefilter_by_hash(pairs, F.col("_hash"), hashes, fold=True)
        pairs = pairs.distinct()
        lookup = lookup.distinct()
    return pairs.join(lookup, "_hash", "left_semi").drop("_hash").distinct()


def _bloom_word_and_mask(value: Column, num_words: int) -> tuple[Column, Column]:
    """Return the index of a value's 64-bit Bloom filter word and its three-bit mask."""
    hashed = F.xxhash64(value.cast("long"))
    one = F.lit(1).cast("long")
    positions = [
        F.shiftright(hashed, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    ]
    first, second, third = (
        F.call_function("shiftleft", one, position) for position in positions
    )
    return F.shiftrightunsigned(hashed, 18) % num_words, first.bitwiseOR(
        second
    ).bitwiseOR(third)


def _get_max_prefilter_hashes(hashes: DataFrame) -> int:
    return int(
        hashes.sparkSession.conf.get(
            MAX_PREFILTER_HASHES_SETTING, str(MAX_PREFILTER_HASHES)
        )
    )


def _fits_broadcast(hashes: DataFrame) -> bool:
    return hashes.count() <= _get_max_prefilter_hashes(hashes)
