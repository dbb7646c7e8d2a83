"""Near-duplicate document detection using HyperMinHash, with exact verification of every match.

Each document is represented as a set of ASCII-lowercased word shingles, hashed to 64 bits. A text
shorter than the shingle size is a single shingle. Documents with identical sets are grouped first.
Each set's sketch registers are split into LSH bands, pairs that share a bucket are prefiltered by
estimated similarity, and the remaining pairs are compared exactly. Full shingle sets are only
materialized for candidates that share a bucket.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from truetally.llm import arrays, buckets, hyperminhash, tasks, union_find
from truetally.llm.columns import broadcast_if_small, document_key, keyed_rows
from truetally.llm.words import ngram_hashes, split_words
from truetally.operators.skew import join_skewed_lookup
from truetally.sources.scratch import materialize

SHINGLE_WORDS = 5
JACCARD_THRESHOLD = 0.75

# The maximum LSH false negative rate for a pair exactly at the threshold, and the number of
# standard errors an estimate must fall below the threshold for the pair to be discarded.
_MISS_RATE = 1e-5
_CONFIDENCE_Z_SCORE = 5


def cluster_near_duplicates(
    documents: DataFrame,
    threshold: float = JACCARD_THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Return one row per document with `doc_id`, `n_shingles`, `component_id` and `kept`.

    Documents with a Jaccard similarity of at least `threshold` are connected. `component_id` is the
    smallest id in the connected component, and `kept` is true if it equals `doc_id`. A text that is
    null or has no words matches nothing. Rows sharing an id are each clustered by their own text,
    so duplicate rows get the same result. A null id is never kept or chosen to identify a
    component. Empty input produces empty output.
    """
    return _assign_clusters(documents, threshold, shingle_words).select(
        "document.doc_id",
        "n_shingles",
        F.col("keeper.doc_id").alias("component_id"),
        F.coalesce(
            F.col("document.doc_id") == F.col("keeper.doc_id"), F.lit(False)
        ).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    threshold: float = JACCARD_THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Keep exactly one unchanged row per cluster: the one with the smallest id (nulls last).

    Duplicate rows are reduced to one copy. Texts that are null or have no words are not clustered
    and are all kept.
    """
    clustered = _assign_clusters(documents, threshold, shingle_words).filter(
        "n_shingles > 0"
    )
    is_canonical = (F.col("document") == F.col("keeper")).alias("stays")
    row_counts = clustered.groupBy("document", is_canonical).count()
    duplicates = materialize(row_counts.filter("count > 1 OR NOT stays"))

    keyed = keyed_rows(documents)
    deduped = keyed.join(
        broadcast_if_small(duplicates.select("document"), 96), "document", "left_anti"
    )
    repeated_canonical_keys = duplicates.filter("stays").select("document")
    if not repeated_canonical_keys.isEmpty():
        copies = keyed.join(
            broadcast_if_small(repeated_canonical_keys, 96), "document"
        ).groupBy("document")
        deduped = deduped.unionByName(
            copies.agg(F.min_by("row", F.to_json("row")).alias("row"))
        )
    return deduped.select("row.*")


def band_size(threshold: float) -> int:
    """Return the largest number of registers per band that meets `_MISS_RATE` at `threshold`."""
    sizes = range(1, hyperminhash.NUM_REGISTERS + 1)
    miss_rates = {
        size: (1 - threshold**size) ** (hyperminhash.NUM_REGISTERS // size)
        for size in sizes
    }
    return max(
        (size for size, rate in miss_rates.items() if rate <= _MISS_RATE), default=1
    )


def shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array with per-text offsets."""
    words = split_words(texts)
    # Zero-pad each text so that a short one still produces one full shingle.
    starts = words.bounds[:-1] + (shingle_words - 1) * np.arange(len(texts))
    padded = np.zeros(words.bounds[-1] + (shingle_words - 1) * len(texts), np.uint64)
    padded[arrays.concat_ranges(starts, words.counts)] = words.hashes()
    counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    shingles = ngram_hashes(padded, shingle_words)[arrays.concat_ranges(starts, counts)]

    offsets = arrays.lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first = shingles != np.roll(shingles, 1)
    is_first[offsets[:-1][counts > 0]] = True
    return shingles[is_first], arrays.lengths_to_offsets(
        arrays.segment_sums(is_first, offsets)
    )


def _assign_clusters(
    documents: DataFrame, threshold: float, shingle_words: int
) -> DataFrame:
    """Return each row's `document` key, `n_shingles` and its cluster's smallest key (`keeper`)."""
    if not (0 < threshold <= 1 and shingle_words > 0):
        raise ValueError("threshold must lie in (0, 1], and a shingle needs a word")
    texts = documents.select(document_key().alias("document"), "text")
    sketch = tasks.map_slices(
        partial(_sketch, shingle_words=shingle_words),
        "node binary, n_shingles long, registers binary",
    )
    sketches = texts.select("document", sketch.alias("sketch")).select(
        "document", "sketch.*"
    )
    sketches = materialize(sketches)
    nodes = materialize(_banded_sets(sketches, threshold))

    node_buckets = nodes.select("node", F.explode("buckets").alias("bucket"))
    candidates = buckets.find_candidate_nodes(node_buckets).join(
        nodes.drop("buckets"), "node"
    )
    members = _with_shingles(materialize(candidates), texts, shingle_words)
    prefilter = partial(_prefilter_pairs, members=members, threshold=threshold)
    forest = buckets.cluster_by_jaccard(members, threshold, prefilter)

    canonical_keys = union_find.with_component_min(
        nodes.select("node", "document"), "document", forest
    )
    document_nodes = sketches.select("document", "node", "n_shingles")
    clustered = join_skewed_lookup(
        document_nodes, materialize(canonical_keys.drop("document")), ["node"], "left"
    )
    canonical_key = F.coalesce("smallest", "document").alias("keeper")
    return clustered.select("document", "n_shingles", canonical_key)


def _sketch(texts: pa.Array, shingle_words: int) -> tuple:
    """Return the 128-bit digest, size and HyperMinHash registers of each text's shingle set."""
    shingles, offsets = shingle_sets(texts, shingle_words)
    digest_halves = [
        arrays.segment_sums(shingles, offsets),
        arrays.segment_sums(arrays.mix64(shingles), offsets),
    ]
    registers = hyperminhash.sketch(shingles, offsets)
    return (
        arrays.to_binary_array(np.column_stack(digest_halves)),
        np.diff(offsets),
        arrays.to_binary_array(registers),
    )


def _banded_sets(sketches: DataFrame, threshold: float) -> DataFrame:
    """Return each distinct non-empty set with its smallest `document` key and LSH `buckets`."""
    registers_per_band = band_size(threshold)

    def compute_band_keys(registers: pa.Array) -> list[pa.Array]:
        keys = hyperminhash.band_keys(
            arrays.to_matrix(registers, hyperminhash.REGISTER_DTYPE), registers_per_band
        )
        return [
            arrays.to_list_array(keys.ravel(), np.arange(len(keys) + 1) * keys.shape[1])
        ]

    distinct_sets = sketches.filter("n_shingles > 0").groupBy("node", "n_shingles")
    distinct_sets = distinct_sets.agg(
        F.min("document").alias("document"), F.first("registers").alias("registers")
    )
    keys = tasks.map_slices(compute_band_keys, "keys array<long>", "registers")["keys"]
    # If one extra shingle drops the similarity below the threshold, only identical sets can match.
    can_near_match = F.col("n_shingles") / (F.col("n_shingles") + 1) >= threshold
    banded = distinct_sets.withColumn("buckets", keys)
    return banded.withColumn("buckets", F.when(can_near_match, F.col("buckets")))


def _with_shingles(
    candidates: DataFrame, texts: DataFrame, shingle_words: int
) -> DataFrame:
    """Materialize each candidate with its shingle set, recomputed from one representative text."""

    def compute_shingle_sets(batch: pa.Array) -> list[pa.Array]:
        shingles, offsets = shingle_sets(batch, shingle_words)
        return [arrays.to_list_array(shingles.view(np.int64), offsets)]

    candidate_keys = broadcast_if_small(candidates.select("document"), 96)
    candidate_texts = texts.join(
        candidate_keys, "document", "left_semi"
    ).dropDuplicates(["document"])
    shingles = tasks.map_slices(compute_shingle_sets, "shingles array<long>")[
        "shingles"
    ]
    members = candidates.join(candidate_texts, "document").withColumn(
        "shingles", shingles
    )
    return materialize(members.drop("document", "text"))


def _prefilter_pairs(
    pairs: DataFrame, members: DataFrame, threshold: float
) -> DataFrame:
    """Drop pairs whose estimated Jaccard similarity is significantly below `threshold`."""

    def may_meet_threshold(
        left: pa.Array, right: pa.Array, left_sizes: pa.Array, right_sizes: pa.Array
    ) -> pa.Array:
        sketches = [
            arrays.to_matrix(side, hyperminhash.REGISTER_DTYPE)
            for side in (left, right)
        ]
        sizes = left_sizes.to_numpy(), right_sizes.to_numpy()
        estimates, registers_used = hyperminhash.estimate_jaccard(*sketches, *sizes)
        margins = _CONFIDENCE_Z_SCORE * np.sqrt(
            threshold * (1 - threshold) / registers_used
        )
        return pa.array(estimates + margins >= threshold)

    pair_sketches = buckets.join_pair_columns(pairs, members, "registers", "n_shingles")
    input_cols = (
        "left_registers",
        "right_registers",
        "left_n_shingles",
        "right_n_shingles",
    )
    return pair_sketches.filter(
        F.arrow_udf(may_meet_threshold, "boolean")(*input_cols)
    ).select("left", "right")
