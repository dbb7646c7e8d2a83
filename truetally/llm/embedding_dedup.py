"""Near-duplicate detection for embeddings, using binary quantization and exact verification.

1. Identical vectors are deduplicated. Each distinct vector is quantized and assigned to one bucket
   per band by random-hyperplane LSH.
2. Only the quantized codes are shuffled to the buckets. Two vectors are a candidate pair if the
   upper confidence bound of their estimated cosine similarity meets the threshold. Candidate pairs
   are merged into clusters.
3. The full vectors are joined back once per cluster to compute each candidate's exact similarity.

Both comparisons use `tiles`, so the cost of a large near-duplicate group is roughly linear.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from truetally.llm import arrays, binary_codes, tiles, union_find
from truetally.llm.binary_codes import QuantizedVectors
from truetally.operators.skew import join_skewed_lookup
from truetally.sources.scratch import materialize

_ENCODED_SCHEMA = (
    "node binary, embedding array<double>, copies long, first_id long,"
    "signs binary, correction float, levels binary, step float, buckets array<long>"
)
_TARGET_BUCKET_SIZE = 256
_MIN_BAND_BITS = 4


def cluster_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.95,
    miss_rate: float = 1e-4,
    confidence: float = 4.0,
    tile_vectors: int = 512,
    seed: int = 0,
) -> DataFrame:
    """Cluster near-duplicate `embeddings` (`vec_id`, `embedding`) into connected components.

    Returns one row per input row: `vec_id`, `n_links` (the number of other rows with a
    double-precision cosine similarity of at least `threshold`), `component_id` (the component's
    minimum id) and `kept` (whether the row has that id). There are no false positives.

    Null, empty and zero vectors never match, nor do vectors with a null or non-finite element or
    vectors of different dimensions. Duplicate rows match each other. A row with a null id counts
    toward `n_links` but is never kept and never supplies a component id. Empty input produces
    empty output.

    Args:
        miss_rate: the probability that a pair exactly at the threshold shares no bucket. The bands
            scale with the row count to maintain it; more similar pairs are missed far less often.
        confidence: how many standard errors below the threshold an estimate must be to prune a pair.
        tile_vectors: the approximate number of vectors on each side of a tile.
    """
    if not (0 < threshold < 1 and 0 < miss_rate < 1):
        raise ValueError("threshold and miss_rate must lie between 0 and 1")
    keyed = _with_node_ids(embeddings)
    deduplicated = keyed.filter(F.col("node").isNotNull()).groupBy("node")
    deduplicated = deduplicated.agg(
        F.first("embedding").alias("embedding"),
        F.count("*").alias("copies"),
        F.min("vec_id").alias("first_id"),
    )
    bands, band_bits = choose_lsh_params(embeddings.count(), threshold, miss_rate)
    encode = partial(_encode, bands=bands, band_bits=band_bits, seed=seed)
    encoded = materialize(deduplicated.mapInArrow(encode, _ENCODED_SCHEMA))

    match_params = {"threshold": threshold, "confidence": confidence}
    bucketed = encoded.select(
        "node", "copies", *QuantizedVectors._fields, F.explode("buckets").alias("group")
    )
    approx_matchers = partial(_candidate_mask, **match_params), partial(
        _leader_neighbors, **match_params
    )
    candidate_edges = tiles.link_groups(bucketed, *approx_matchers, tile_vectors)
    clusters = union_find.union(candidate_edges.select("node", "partner"))

    groups = clusters.union(clusters.select("root", "root").distinct()).toDF(
        "node", "group"
    )
    members = materialize(encoded.drop("buckets", "first_id").join(groups, "node"))
    exact_matchers = partial(_match_mask, **match_params), partial(
        _center_neighbors, threshold=threshold
    )
    edges = materialize(tiles.link_groups(members, *exact_matchers, tile_vectors))
    forest = union_find.union(edges.select("node", "partner"))

    nodes = encoded.select("node", "copies", "first_id")
    degrees = edges.groupBy("node").agg(F.sum("links").alias("links"))
    nodes = union_find.with_component_min(nodes, "first_id", forest).join(
        degrees, "node", "left"
    )
    component_id = F.coalesce("smallest", "vec_id")
    ids = materialize(keyed.select("vec_id", "node"))
    return join_skewed_lookup(ids, materialize(nodes), ["node"], "left").select(
        "vec_id",
        F.zeroifnull(F.col("copies") - 1 + F.zeroifnull("links")).alias("n_links"),
        component_id.alias("component_id"),
        F.coalesce(F.col("vec_id") == component_id, F.lit(False)).alias("kept"),
    )


def choose_lsh_params(
    num_vectors: int, threshold: float, miss_rate: float
) -> tuple[int, int]:
    """Choose the band count and hyperplanes per band to keep buckets small and meet `miss_rate`."""
    band_bits = max(_MIN_BAND_BITS, (num_vectors // _TARGET_BUCKET_SIZE).bit_length())
    collision_prob = (1 - math.acos(threshold) / math.pi) ** band_bits
    return math.ceil(math.log(miss_rate) / math.log1p(-collision_prob)), band_bits


def _with_node_ids(embeddings: DataFrame) -> DataFrame:
    """Add `node`, a 128-bit hash of the vector, or null if the vector is invalid."""
    vector = F.col("embedding")
    is_finite = F.forall(
        vector, lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    is_valid = is_finite & F.exists(vector, lambda value: value != 0)
    hash_parts = [
        F.lpad(F.hex(F.xxhash64(F.lit(salt), vector)), 16, "0") for salt in range(2)
    ]
    typed = embeddings.select(
        F.col("vec_id").cast("long"), vector.cast("array<double>")
    )
    return typed.withColumn("node", F.when(is_valid, F.unhex(F.concat(*hash_parts))))


def _encode(
    batches: Iterator[pa.RecordBatch], bands: int, band_bits: int, seed: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        dimensions = pc.list_value_length(batch["embedding"])
        for dimension in dimensions.unique().to_pylist():
            rows = batch.filter(pc.equal(dimensions, dimension))
            unit_vectors = _read_unit_vectors(rows)
            for name, values in (
                binary_codes.encode(unit_vectors, seed)._asdict().items()
            ):
                column = (
                    arrays.to_binary_array(values)
                    if values.ndim > 1
                    else pa.array(values)
                )
                rows = rows.append_column(name, column)

            rng = np.random.default_rng([seed, dimension, 1])
            buckets = np.empty((len(rows), bands), np.int64)
            for band in range(bands):
                sign_bits = (
                    unit_vectors @ rng.standard_normal((dimension, band_bits)) > 0
                )
                buckets[:, band] = (
                    sign_bits @ 2 ** np.arange(band_bits)
                ) ^ rng.integers(2**63)
            offsets = np.arange(len(rows) + 1) * bands
            yield rows.append_column(
                "buckets", arrays.to_list_array(buckets.ravel(), offsets)
            )


def _candidate_mask(
    left: pa.Table, right: pa.Table, threshold: float, confidence: float
) -> np.ndarray:
    """Return a mask of pairs whose estimated similarity plus error margin meets `threshold`."""
    codes = _read_codes(left), _read_codes(right)
    margins = confidence * binary_codes.standard_errors(*codes, threshold)
    return binary_codes.estimate_inner_products(*codes) + margins >= threshold


def _match_mask(
    left: pa.Table, right: pa.Table, threshold: float, confidence: float
) -> np.ndarray:
    """Return a mask of candidate pairs whose exact cosine similarity meets `threshold`."""
    mask = _candidate_mask(left, right, threshold, confidence)
    rows = np.flatnonzero(mask.any(axis=1))
    columns = np.flatnonzero(mask.any(axis=0))
    if len(rows):
        similarities = (
            _read_unit_vectors(left.take(rows))
            @ _read_unit_vectors(right.take(columns)).T
        )
        mask[np.ix_(rows, columns)] &= similarities >= threshold
    return mask


def _leader_neighbors(
    rows: pa.Table, pilot: pa.Table, threshold: float, confidence: float
) -> np.ndarray:
    """Flag candidate neighbors of the highest-degree vector in `pilot`; they form one cluster."""
    leader = _candidate_mask(pilot, pilot, threshold, confidence).sum(axis=1).argmax()
    return _candidate_mask(rows, pilot.slice(leader, 1), threshold, confidence)[:, 0]


def _center_neighbors(rows: pa.Table, pilot: pa.Table, threshold: float) -> np.ndarray:
    """Flag vectors within half the threshold angle of a centroid; they all match each other."""
    sample = _read_unit_vectors(pilot)
    adjacency = sample @ sample.T >= threshold
    centroid = binary_codes.l2_normalize(
        adjacency[[adjacency.sum(axis=1).argmax()]] @ sample
    )[0]
    return (
        _read_unit_vectors(rows) @ centroid
        >= math.cos(math.acos(threshold) / 2) + 1e-12
    )


def _read_codes(rows: pa.Table) -> QuantizedVectors:
    signs = arrays.to_matrix(rows["signs"], "u1")
    levels = arrays.to_matrix(rows["levels"], "u1")
    return QuantizedVectors(
        signs, rows["correction"].to_numpy(), levels, rows["step"].to_numpy()
    )


def _read_unit_vectors(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    values = pc.list_flatten(rows["embedding"]).to_numpy()
    return binary_codes.l2_normalize(values.reshape(len(rows), -1))
