"""Detect benchmark contamination in training documents using winnowing.

Based on Schleimer, Wilkerson and Aiken (2003): in each window of words, the n-gram with the
smallest hash is selected as a fingerprint. Two texts that share a window select the same n-gram,
so a join on fingerprints finds every shared window. Each fingerprint stores its surrounding words,
and seed matches are extended over them to verify that a full window matches.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. They are
compared by their 64-bit hashes.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from truetally.llm import arrays, tasks
from truetally.llm.columns import broadcast_if_small, document_key, keyed_rows, let
from truetally.llm.words import ALPHANUMERIC, ngram_hashes, split_words
from truetally.sources.scratch import materialize

WINDOW_SIZE = 10
NGRAM_SIZE = 6

# Size of the bitmap that filters out most document fingerprints before the join. A benchmark that
# saturates it only makes the filter less selective.
_PREFILTER_BITS = 2**26
_WORD_SENTINEL = 0
_FINGERPRINT_SCHEMA = (
    "n_words long,"
    "fingerprints array<struct<fingerprint:long,window:int,position:int,words:array<long>>>"
)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_SIZE,
    gram: int = NGRAM_SIZE,
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_hit`, matched `spans` and sorted `item_ids` per document.

    A window is `window` consecutive words of a `benchmark` item (`item_id`, `text`), or the whole
    item if it is shorter. A document word is a hit if it falls within an occurrence of a window.
    Spans are word offsets, end exclusive. Null texts and texts without words never match. Items
    with a null id can match but are omitted from `item_ids`, which is deduplicated. Null and
    duplicate document ids are preserved.

    Args:
        gram: the number of words per fingerprint. Affects performance only, not the result.
    """
    word_counts, matches = _scan(documents, benchmark, window, gram)
    per_document = matches.groupBy("document").agg(
        F.collect_set(F.struct("start", "end")).alias("spans"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
    hit_positions = F.flatten(
        F.transform("spans", lambda span: F.sequence(span.start, span.end - 1))
    )
    per_document = per_document.withColumn(
        "hit", F.sort_array(F.array_distinct(hit_positions))
    )
    return word_counts.join(per_document, "document", "left").select(
        "document.doc_id",
        "n_words",
        F.coalesce(F.array_size("hit"), F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce(let(F.col("hit"), _runs), F.array()).alias("spans"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_SIZE,
    gram: int = NGRAM_SIZE,
) -> DataFrame:
    """Drop the rows that `find_contamination` flags and return the rest unchanged."""
    _, matches = _scan(documents, benchmark, window, gram)
    contaminated = broadcast_if_small(
        materialize(matches.select("document").distinct()), 96
    )
    return (
        keyed_rows(documents)
        .join(contaminated, "document", "left_anti")
        .select("row.*")
    )


def _scan(
    documents: DataFrame, benchmark: DataFrame, window: int, gram: int
) -> tuple[DataFrame, DataFrame]:
    """Return `n_words` per `document`, and the matching spans with their `item_id`."""
    if min(window, gram) < 1:
        raise ValueError("window and gram must be positive")
    item_fingerprints = tasks.map_slices(
        lambda texts: _winnow(texts, range(1, window + 1), gram, longest_only=True),
        _FINGERPRINT_SCHEMA,
    )
    items = benchmark.select("item_id", item_fingerprints.alias("found"))
    items = items.select("item_id", F.inline("found.fingerprints")).drop("position")
    items = materialize(items.withColumnRenamed("words", "item_words").distinct())

    window_sizes = sorted(
        {window, *(row.window for row in items.select("window").distinct().collect())}
    )
    prefilter = _build_prefilter(items)
    doc_fingerprints = tasks.map_slices(
        lambda texts: _winnow(texts, window_sizes, gram, wanted=prefilter),
        _FINGERPRINT_SCHEMA,
    )
    scanned = documents.select(
        document_key().alias("document"), doc_fingerprints.alias("found")
    )
    scanned = materialize(scanned.select("document", "found.*"))

    seed_matches = scanned.select("document", F.inline("fingerprints")).join(
        broadcast_if_small(items, 80 + 8 * F.size("item_words")),
        ["fingerprint", "window"],
    )
    return scanned.select("document", "n_words"), _extend_seed_matches(
        seed_matches, gram
    )


def _build_prefilter(items: DataFrame) -> Callable[[np.ndarray], np.ndarray]:
    """Build a fixed-size bitmap filter that accepts every item fingerprint and few others."""
    bitmap_words = (
        items.select(
            F.pmod("fingerprint", F.lit(_PREFILTER_BITS)).cast("int").alias("bit")
        )
        .groupBy(F.shiftright("bit", 6).alias("cell"))
        .agg(F.bit_or(F.expr("shiftleft(1L, bit % 64)")).alias("bits"))
        .toArrow()
    )
    bitmap = np.zeros(_PREFILTER_BITS // 64, np.uint64)
    bitmap[bitmap_words["cell"].to_numpy()] = (
        bitmap_words["bits"].to_numpy().view(np.uint64)
    )
    broadcast_bitmap = items.sparkSession.sparkContext.broadcast(bitmap)
    return (
        lambda hashes: (
            broadcast_bitmap.value[(hashes % _PREFILTER_BITS) >> 6] >> (hashes % 64)
        )
        & 1
        == 1
    )


def _winnow(
    texts: pa.Array,
    window_sizes: Sequence[int],
    gram: int,
    longest_only: bool = False,
    wanted: Callable[[np.ndarray], np.ndarray] | None = None,
) -> tuple[np.ndarray, pa.Array]:
    """Return word counts and fingerprints for all window sizes, or the longest that fits a text."""
    words = split_words(texts, ALPHANUMERIC)
    hashes = words.hashes()
    text_ids = arrays.segment_ids(words.counts)
    remaining = words.bounds[text_ids + 1] - np.arange(len(hashes))
    fingerprints, parent_indices = [], []
    for window in window_sizes:
        is_window_start = remaining >= window
        if longest_only and window < max(window_sizes):
            is_window_start &= words.counts[text_ids] == window
        max_shift = max(window - gram, 0)
        ngrams = ngram_hashes(hashes, window - max_shift)
        positions = _sliding_window_argmin(ngrams, is_window_start, max_shift)
        if wanted:
            positions = positions[wanted(ngrams[positions])]

        text_starts = words.bounds[text_ids[positions]]
        text_ends = words.bounds[text_ids[positions] + 1]
        context_indices = positions[:, None] + np.arange(-max_shift, window)
        in_bounds = (context_indices >= text_starts[:, None]) & (
            context_indices < text_ends[:, None]
        )
        context = np.where(
            in_bounds, hashes.take(context_indices, mode="clip"), _WORD_SENTINEL
        ).view(np.int64)
        fields = {
            "fingerprint": ngrams[positions].view(np.int64),
            "window": np.full(len(positions), window),
            "position": positions - text_starts,
            "words": arrays.to_list_array(
                context.ravel(),
                np.arange(len(positions) + 1) * context_indices.shape[1],
            ),
        }
        fingerprints.append(pa.record_batch(fields).to_struct_array())
        parent_indices.append(text_ids[positions])
    parent_indices = np.concatenate(parent_indices)
    sorted_by_text = pa.concat_arrays(fingerprints).take(
        np.argsort(parent_indices, kind="stable")
    )
    offsets = arrays.lengths_to_offsets(
        np.bincount(parent_indices, minlength=len(texts))
    )
    return words.counts, arrays.to_list_array(sorted_by_text, offsets)


def _sliding_window_argmin(
    hashes: np.ndarray, is_window_start: np.ndarray, max_shift: int
) -> np.ndarray:
    """Return the distinct positions of each window's minimum hash, taking the rightmost on ties."""
    min_hashes = hashes.copy()
    best_shifts = np.zeros(len(hashes), np.int32)
    for shift in range(1, max_shift + 1):
        np.maximum(
            best_shifts[:-shift],
            (hashes[shift:] <= min_hashes[:-shift]) * shift,
            out=best_shifts[:-shift],
        )
        np.minimum(min_hashes[:-shift], hashes[shift:], out=min_hashes[:-shift])
    is_selected = np.zeros(len(hashes), bool)
    is_selected[np.flatnonzero(is_window_start) + best_shifts[is_window_start]] = True
    return np.flatnonzero(is_selected)


def _extend_seed_matches(seed_matches: DataFrame, gram: int) -> DataFrame:
    """Extend each seed match in both directions and keep spans at least one window long."""

    def count_leading_matches(flags: Column) -> Column:
        return (F.array_position(F.array_append(flags, False), False) - 1).cast("int")

    def build_span(match_flags: Column) -> Column:
        max_shift = F.greatest(F.col("window") - gram, F.lit(0))
        start = F.col("position") - count_leading_matches(
            F.reverse(F.slice(match_flags, 1, max_shift))
        )
        end = F.col("position") + count_leading_matches(
            F.slice(match_flags, max_shift + 1, F.col("window"))
        )
        return F.struct(start.alias("start"), end.alias("end"))

    match_flags = F.zip_with(
        "words",
        "item_words",
        lambda left, right: (left == right) & (left != _WORD_SENTINEL),
    )
    spans = seed_matches.select(
        "document", "item_id", "window", F.inline(F.array(let(match_flags, build_span)))
    )
    return spans.filter(F.col("end") - F.col("start") >= F.col("window"))


def _runs(positions: Column) -> Column:
    """Merge sorted, distinct positions into contiguous spans."""
    starts = F.filter(
        positions, lambda pos, i: ~F.get(positions, i - 1).eqNullSafe(pos - 1)
    )
    inclusive_ends = F.filter(
        positions, lambda pos, i: ~F.get(positions, i + 1).eqNullSafe(pos + 1)
    )
    return F.zip_with(
        starts,
        inclusive_ends,
        lambda start, last: F.struct(start.alias("start"), (last + 1).alias("end")),
    )
