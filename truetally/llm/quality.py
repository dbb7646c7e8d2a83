"""A k-nearest neighbours (k-NN) classifier for document quality.

Each text is encoded as a TF-IDF vector of hashed terms: words, word shapes and shape bigrams.
Latent semantic analysis (LSA), fitted on the labelled examples, reduces the dimensionality. The
example vectors are broadcast, and documents are compared against all of them in blocks.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from truetally.llm import arrays, tasks
from truetally.llm.words import split_words

QUALITY_THRESHOLD = 0.3

_WORD_TERMS, _SHAPE_TERMS = 512, 256
_NUM_TERMS = _WORD_TERMS + 2 * _SHAPE_TERMS
_EXAMPLES_PER_BLOCK = 512
_PRODUCTS_PER_BLOCK = 2**21
_TIE_TOLERANCE = 1e-6
# Weight neighbours by cosine similarity to this power, so a few close ones outweigh many distant ones.
_SIMILARITY_EXPONENT = 4


def _byte_class(byte: int) -> int:
    """Return a byte's class flag: lowercase or non-ASCII, uppercase, digit, punctuation or symbol."""
    character = bytes([byte])
    checks = [
        byte >= 128 or character.islower(),
        character.isupper(),
        character.isdigit(),
    ]
    return 1 << [*checks, character in b".,;:'\"-()", True].index(True)


_BYTE_CLASSES = bytes(map(_byte_class, range(256)))
_REPEAT_FLAG = 32


class QualityModel(NamedTuple):
    """The LSA projection matrix, and the training examples' normalized embeddings and labels."""

    projection: np.ndarray
    examples: np.ndarray
    labels: np.ndarray


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 8192,
    dimensions: int = 64,
) -> QualityModel:
    """Train on documents whose `doc_id` has a `quality` of 0 or 1 in `labels`.

    Null ids and other label values are ignored. Multiple labels for an id are averaged. An id with
    multiple texts yields one example, chosen independently of row order.

    Args:
        max_examples: maximum number of examples, sampled by id hash. Limits the data collected
            and broadcast, and the cost of scoring each document.
    """
    sampled_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
        .join(documents.select("doc_id").distinct(), "doc_id")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    features = tasks.map_slices(
        lambda texts: [arrays.to_binary_array(_term_weights(texts).astype("<f2"))],
        "terms binary",
    )
    examples = (
        documents.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .select("doc_id", "label", features["terms"].alias("terms"))
        .groupBy("doc_id", "label")
        .agg(F.max("terms").alias("terms"))
        .toArrow()
        .sort_by("doc_id")
    )
    if not len(examples):
        return QualityModel(
            np.zeros((_NUM_TERMS, 0), np.float32), np.zeros((0, 0)), np.zeros(0)
        )

    projection, vectors = _fit_latent_space(
        arrays.to_matrix(examples["terms"], "<f2"), dimensions
    )
    return QualityModel(
        projection, vectors, examples["label"].to_numpy().astype(np.float32)
    )


def _fit_latent_space(
    terms: np.ndarray, dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit LSA on the examples' TF-IDF vectors and return the projection and their embeddings."""
    blocks = np.array_split(terms, 1 + len(terms) // _EXAMPLES_PER_BLOCK)
    doc_freq = sum((block > 0).sum(axis=0) for block in blocks)
    idf = (1 + np.log((1 + len(terms)) / (1 + doc_freq))).astype(np.float32)
    tfidf_blocks = (_l2_normalize(block * idf) for block in blocks)
    eigvals, eigvecs = np.linalg.eigh(
        sum(block.T @ block for block in tfidf_blocks).astype(np.float64)
    )
    components = eigvecs[:, eigvals > 1e-6 * eigvals[-1]]
    projection = (idf[:, None] * components[:, -dimensions:]).astype(np.float32)
    return projection, np.vstack(
        [_l2_normalize(block.astype(np.float32) @ projection) for block in blocks]
    )


def score_quality(
    documents: DataFrame,
    model: QualityModel,
    neighbours: int = 15,
    threshold: float = QUALITY_THRESHOLD,
) -> DataFrame:
    """Return each document's `doc_id`, `score` and `predicted` (1 if `score >= threshold`, else 0).

    The score is the similarity-weighted mean label of the nearest neighbours, including all ties
    with the k-th. A text that is null, has no words or has no similar example gets the mean
    training label, or 0.5 if the model is empty. Null and duplicate ids are preserved.
    """
    scored = documents.select(
        "doc_id", _quality_score_column(documents, model, neighbours).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_low_quality(
    documents: DataFrame,
    model: QualityModel,
    neighbours: int = 15,
    threshold: float = QUALITY_THRESHOLD,
) -> DataFrame:
    """Return the rows that `score_quality` accepts, unchanged and without a shuffle."""
    return documents.filter(
        _quality_score_column(documents, model, neighbours) >= threshold
    )


def _quality_score_column(
    documents: DataFrame, model: QualityModel, neighbours: int
) -> Column:
    model_bc = documents.sparkSession.sparkContext.broadcast(tuple(model))
    scores = tasks.map_slices(
        lambda texts: [
            _predict_knn_scores(texts, QualityModel(*model_bc.value), neighbours)
        ],
        "score double",
    )
    return scores["score"]


def embed_texts(texts: pa.Array, model: QualityModel) -> np.ndarray:
    """Return each text's L2-normalized LSA embedding, or a zero vector if it has no words."""
    return _l2_normalize(_term_weights(texts) @ model.projection)


def _predict_knn_scores(
    texts: pa.Array, model: QualityModel, neighbours: int
) -> np.ndarray:
    if not len(model.labels):
        return np.full(len(texts), 0.5)
    vectors = embed_texts(texts, model)
    scores = np.full(len(texts), model.labels.mean())
    kth_idx = max(len(model.labels) - neighbours, 0)
    block_size = max(1, _PRODUCTS_PER_BLOCK // len(model.labels))
    for start in range(0, len(texts), block_size):
        similarities = vectors[start : start + block_size] @ model.examples.T
        cutoff = np.maximum(
            np.partition(similarities, kth_idx)[:, kth_idx] - _TIE_TOLERANCE,
            _TIE_TOLERANCE,
        )
        text_idx, example_idx = np.divmod(
            np.flatnonzero(similarities >= cutoff[:, None]), len(model.labels)
        )
        weights = (
            similarities[text_idx, example_idx].astype(np.float64)
            ** _SIMILARITY_EXPONENT
        )
        total_weight = np.bincount(text_idx, weights, len(similarities))
        positive_weight = np.bincount(
            text_idx, weights * model.labels[example_idx], len(similarities)
        )
        np.divide(
            positive_weight,
            total_weight,
            out=scores[start : start + block_size],
            where=total_weight > 0,
        )
    return scores


def _term_weights(texts: pa.Array) -> np.ndarray:
    """Return the square root of each term's relative frequency in each text."""
    words = split_words(texts, lower=False)
    hashes = words.hashes()
    text_idx = arrays.segment_ids(words.counts)
    classes = np.frombuffer(words.data.translate(_BYTE_CLASSES), np.uint8)
    word_bounds = np.column_stack([words.starts, words.ends]).ravel()
    has_previous = np.diff(text_idx, prepend=-1) == 0

    shapes = np.bitwise_or.reduceat(classes, word_bounds)[::2].astype(np.uint64)
    shapes[has_previous & (hashes == np.roll(hashes, 1))] += _REPEAT_FLAG
    length_buckets = np.frexp(words.ends - words.starts)[1].astype(np.uint64)
    shape_bigrams = shapes | (np.roll(shapes, 1) * has_previous) << 8
    terms = [
        hashes % _WORD_TERMS,
        arrays.mix64(shapes | length_buckets << 8) % _SHAPE_TERMS + _WORD_TERMS,
        arrays.mix64(shape_bigrams) % _SHAPE_TERMS + _WORD_TERMS + _SHAPE_TERMS,
    ]
    flat_idx = np.concatenate(
        [text_idx * _NUM_TERMS + term.astype(np.int64) for term in terms]
    )
    counts = np.bincount(flat_idx, minlength=len(texts) * _NUM_TERMS).astype(np.float32)
    return _l2_normalize(np.sqrt(counts.reshape(len(texts), _NUM_TERMS)))


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
