"""Tokenize documents using a tokenizer file from the `tokenizers` library.

If the tokenizer ignores whitespace, a text's token ids are the concatenation of its words' ids.
Frequent words are then encoded once for the whole corpus and cached, which is many times faster.
"""

import os
from collections.abc import Iterator
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from truetally.llm import arrays, tasks
from truetally.llm.words import split_words
from truetally.sources.scratch import materialize

ID_BYTES = 4

_ID_TYPE = "<u4"
_WHITESPACE_PROBE_TEXT = " It's  12\tCafés,\n(naïve)\r\n\x0b\x0c- 日本 ?! "
_WORDS_PER_CALL = 4096


class _Encoded(NamedTuple):
    """Concatenated token ids of multiple strings, with each string's offsets in `bounds`."""

    ids: np.ndarray
    bounds: np.ndarray

    def select(self, indices: np.ndarray) -> "_Encoded":
        starts = self.bounds[indices]
        lengths = self.bounds[indices + 1] - starts
        return _Encoded(
            self.ids[arrays.concat_ranges(starts, lengths)],
            arrays.lengths_to_offsets(lengths),
        )


def tokenize(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    max_cached_words: int = 2**20,
) -> DataFrame:
    """Return each document's `doc_id` and `token_ids`, packed as little-endian uint32 values.

    `end_id` is appended to every text and is the only special token added. A null or empty text
    yields only `end_id`. Null and duplicate ids are preserved.

    Args:
        max_cached_words: maximum number of words in the broadcast cache. Cache misses are encoded
            on the fly, so this affects performance but never the result.
    """
    sc = documents.sparkSession.sparkContext
    tokenizer_json_bc = sc.broadcast(Path(tokenizer_path).read_text(encoding="utf-8"))
    word_cache_bc = None
    if _ignores_whitespace(_load_tokenizer(tokenizer_json_bc.value)):
        word_cache_bc = sc.broadcast(
            _build_word_cache(documents, tokenizer_json_bc, max_cached_words)
        )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = None
        for batch in batches:
            tokenizer = tokenizer or _load_tokenizer(tokenizer_json_bc.value)
            for row_slice in tasks.iter_slices(batch["text"]):
                texts = batch["text"][row_slice]
                if word_cache_bc is None:
                    encoded = _encode(tokenizer, texts.fill_null("").to_pylist())
                else:
                    hashes, *cache_arrays = word_cache_bc.value
                    encoded = _encode_by_word(
                        tokenizer, texts, hashes, _Encoded(*cache_arrays)
                    )
                columns = [batch["doc_id"][row_slice], arrays.to_binary_array(*encoded)]
                yield pa.record_batch(columns, names=["doc_id", "token_ids"])

    schema = (
        documents.select("doc_id")
        .withColumn("token_ids", F.lit(None).cast("binary"))
        .schema
    )
    end_token = F.lit(end_id.to_bytes(ID_BYTES, "little"))
    encoded = documents.select("doc_id", "text").mapInArrow(
        tasks.with_memory_release(encode_partition), schema
    )
    return encoded.withColumn("token_ids", F.concat("token_ids", end_token))


def _load_tokenizer(tokenizer_json: str) -> Tokenizer:
    # Disable tokenizer parallelism by default, since Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _ignores_whitespace(tokenizer: Tokenizer) -> bool:
    return np.array_equal(
        _encode(tokenizer, [_WHITESPACE_PROBE_TEXT]).ids,
        _encode(tokenizer, _WHITESPACE_PROBE_TEXT.split()).ids,
    )


def _encode(tokenizer: Tokenizer, strings: list[str]) -> _Encoded:
    ids = [
        encoding.ids
        for start in range(0, len(strings), _WORDS_PER_CALL)
        for encoding in tokenizer.encode_batch_fast(
            strings[start : start + _WORDS_PER_CALL], add_special_tokens=False
        )
    ]
    lengths = np.fromiter(map(len, ids), np.int64)
    return _Encoded(
        np.fromiter(chain.from_iterable(ids), _ID_TYPE),
        arrays.lengths_to_offsets(lengths),
    )


def _encode_by_word(
    tokenizer: Tokenizer, texts: pa.Array, cache_hashes: np.ndarray, cache: _Encoded
) -> _Encoded:
    words = split_words(texts, lower=False)
    hashes = words.hashes().view(np.int64)
    unique_idx, inverse_idx = arrays.distinct(hashes)
    cache_idx = arrays.find_sorted(cache_hashes, hashes[unique_idx])

    miss_idx = unique_idx[cache_idx < 0]
    spans = zip(words.starts[miss_idx].tolist(), words.ends[miss_idx].tolist())
    misses = _encode(
        tokenizer, [words.data[start:end].decode() for start, end in spans]
    )
    hits = cache.select(cache_idx[cache_idx >= 0])
    combined = _Encoded(
        np.append(hits.ids, misses.ids),
        np.append(hits.bounds, misses.bounds[1:] + len(hits.ids)),
    )
    combined_idx = np.empty(len(unique_idx), np.int64)
    combined_idx[np.argsort(cache_idx < 0, kind="stable")] = np.arange(len(unique_idx))
    ids, word_bounds = combined.select(combined_idx[inverse_idx])
    return _Encoded(ids, word_bounds[words.bounds])


def _build_word_cache(
    documents: DataFrame, tokenizer_json_bc: Broadcast, max_words: int
) -> tuple:
    """Return the sorted hashes, token ids and token offsets of the most frequent short words."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text_slices = (
            batch["text"][row_slice]
            for batch in batches
            for row_slice in tasks.iter_slices(batch["text"])
        )
        slice_counts = (
            pc.ascii_split_whitespace(texts).flatten().value_counts()
            for texts in text_slices
        )
        tables = (
            pa.table(word_counts.flatten(), names=["word", "n"])
            for word_counts in slice_counts
        )
        for combined in tasks.combine_counts(tables):
            yield combined.filter(pc.greater(combined["n"], 1))

    def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = None
        for batch in batches:
            tokenizer = tokenizer or _load_tokenizer(tokenizer_json_bc.value)
            hashes = split_words(batch["word"], lower=False).hashes().view(np.int64)
            ids, bounds = _encode(tokenizer, batch["word"].to_pylist())
            yield pa.record_batch(
                {"hash": hashes, "ids": arrays.to_list_array(ids.view("<i4"), bounds)}
            )

    partial_counts = documents.select("text").mapInArrow(
        tasks.with_memory_release(count_words), "word string, n long"
    )
    short_words = partial_counts.filter(F.octet_length("word").between(1, 32))
    counts = materialize(short_words.groupBy("word").agg(F.sum("n").alias("n")))
    frequent_words = counts.filter(
        F.col("n") >= tasks.find_min_count_threshold(counts, max_words)
    ).select("word")
    encoded = frequent_words.mapInArrow(
        tasks.with_memory_release(encode_words), "hash long, ids array<int>"
    )
    table = encoded.toArrow().sort_by("hash")
    ids = table["ids"].combine_chunks()
    bounds = arrays.lengths_to_offsets(pc.list_value_length(ids).to_numpy())
    return table["hash"].to_numpy(), ids.flatten().to_numpy().view(_ID_TYPE), bounds
