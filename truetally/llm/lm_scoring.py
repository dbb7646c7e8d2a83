"""Text scoring with a context-mixing language model and an add-one smoothed unigram baseline.

Both models tokenize a text into ASCII-lowercased words followed by an end-of-text token. The
context-mixing model encodes each word as its bytes plus a space, and end-of-text as a line feed.
Tokens and events are identified by 64-bit hashes.

Training scans the corpus once to count its distinct tokens and events. Events are stored in a table
sharded by their last three bytes, and the shard count grows with the number of events. Each shard
therefore has complete counts for its longer contexts. Only the short-context counts, whose number
is bounded by the alphabet size, are broadcast. An online learner is fitted on each shard, and the
parameters are averaged. As a result, training uses all of the text, contexts never share counts,
and the model is independent of row order and partitioning.

Scoring broadcasts the code lengths of frequent events and shuffles other events to their shards.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from truetally.llm import arrays, context_mixing, tasks
from truetally.llm.context_mixing import Predictor
from truetally.llm.words import NOT_SPACE, Words, join_texts
from truetally.session import default_settings
from truetally.sources.scratch import SHUFFLE_CLEANUP_SETTINGS, materialize

_SPACE, _END = b" \n"
_COUNTED = "is_token boolean, key long, word long, n long"
_SCORED = (
    "n_tokens long, n_known long, log_counts double, rare array<long>, n_bytes long, bits double, "
    "rare_events array<struct<shard long, events binary>>"
)
# Target bytes of events scored per task. Shards that receive more are salted across several tasks.
_LANE_BYTES = 2**26
_LITTLE_DISK = SHUFFLE_CLEANUP_SETTINGS | {
    "spark.sql.parquet.compression.codec": "zstd"
}


class CorpusModel(NamedTuple):
    """A trained unigram baseline and byte-level model.

    Attributes:
        vocabulary: materialized token counts, with columns `key` and `n`.
        train_tokens: total number of training tokens.
        distinct_tokens: vocabulary size.
        events: materialized count `n` and `shard` of each event, keyed by `key` and `word`.
        shard_count: number of shards.
        short_pairs: broadcast short-context counts.
        parameters: parameters of the mixer and the probability map.
    """

    vocabulary: DataFrame
    train_tokens: int
    distinct_tokens: int
    events: DataFrame
    shard_count: int
    short_pairs: Broadcast
    parameters: np.ndarray


def train_corpus_model(
    documents: DataFrame, shard_events: int = 1_000_000
) -> CorpusModel:
    """Train both models on `text`. Nulls are treated as empty, and duplicate rows all count.

    Args:
        shard_events: approximate number of distinct events each learner holds in memory.
    """
    spark = documents.sparkSession
    partial_counts = documents.select("text").mapInArrow(_count_batches, _COUNTED)
    counts = _materialize_compressed(
        partial_counts.groupBy("is_token", "key", "word").agg(F.sum("n").alias("n"))
    )
    vocabulary = counts.filter("is_token").select("key", "n")
    events = counts.filter("NOT is_token")
    train_tokens, distinct_tokens = vocabulary.agg(F.sum("n"), F.count("*")).first()

    shard_count = max(1, math.ceil(events.count() / shard_events))
    events = events.select(
        "key", "word", "n", _shard_id(F.col("key"), shard_count).alias("shard")
    )
    short_counts = events.mapInArrow(_count_short_pairs, "pair long, n long")
    short_counts = short_counts.groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    short_pairs = spark.sparkContext.broadcast(
        (short_counts["pair"].to_numpy().view(np.uint64), short_counts["n"].to_numpy())
    )
    initial_params = context_mixing.initial_parameters()

    def compute_weighted_delta(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        train_events, event_counts = _unpack_event_counts(
            pa.Table.from_batches(batches)
        )
        bit_counts = context_mixing.count_bits(
            train_events, event_counts, short_pairs.value
        )
        delta = (
            context_mixing.fit_parameters(train_events, event_counts, bit_counts)
            - initial_params
        )
        return tasks.serialize_array_parts(
            {"sum": np.append(delta, 1) * event_counts.sum()}
        )

    shard_deltas = _materialize_compressed(
        events.groupBy("shard").applyInArrow(compute_weighted_delta, tasks.ARRAY_PARTS)
    )
    *delta_sum, total_weight = tasks.sum_array_parts(shard_deltas).get(
        "sum", np.zeros(len(initial_params) + 1)
    )
    parameters = (initial_params + np.array(delta_sum) / max(total_weight, 1)).astype(
        np.float32
    )
    return CorpusModel(
        vocabulary,
        train_tokens or 0,
        distinct_tokens,
        events,
        shard_count,
        short_pairs,
        parameters,
    )


def score_texts(
    documents: DataFrame,
    model: CorpusModel,
    max_broadcast_tokens: int = 2**20,
    max_broadcast_events: int = 2**22,
) -> DataFrame:
    """Score each document, returning one row with its `doc_id` and these columns:

    - `n_tokens`: number of tokens, including the end-of-text token.
    - `n_known`: number of those tokens seen in training.
    - `train_tokens`: total number of training tokens, N.
    - `base_score`: sum of log10((count + 1) / (N + vocabulary size + 1)) over the tokens.
    - `score`: log10 probability under the byte-level model.
    - `bits_per_byte`: average code length under the byte-level model.

    A text that is null or has no words consists of only the end-of-text token. Scoring does not
    update the model, so identical texts get identical scores. Null and duplicate ids pass through.
    A model trained on an empty corpus gives a `base_score` of 0 and 8 bits per byte.

    Args:
        max_broadcast_tokens: maximum number of token counts to broadcast. Rarer tokens are looked
            up with a join, so this affects the query plan but not the result.
        max_broadcast_events: the equivalent limit for event code lengths. Rarer and unseen events
            are scored on their shard.
    """
    is_frequent = F.col("n") >= tasks.find_min_count_threshold(
        model.vocabulary, max_broadcast_tokens
    )
    frequent_tokens = model.vocabulary.filter(is_frequent).toArrow().sort_by("key")
    sc = documents.sparkSession.sparkContext
    token_counts = sc.broadcast(
        (frequent_tokens["key"].to_numpy(), frequent_tokens["n"].to_numpy())
    )
    code_lengths = sc.broadcast(_frequent_code_lengths(model, max_broadcast_events))
    shard_count = model.shard_count
    scores = tasks.map_slices(
        lambda texts: _score(
            texts, token_counts.value, code_lengths.value, shard_count
        ),
        _SCORED,
    )
    scored = documents.select("doc_id", scores.alias("scores")).select(
        "doc_id", "scores.*"
    )
    scored = _materialize_compressed(
        scored.withColumn("row", F.monotonically_increasing_id())
    )
    rare_bits = _score_rare_events(scored.select("row", F.inline("rare_events")), model)

    rare_token_scores = (
        scored.select("row", F.explode("rare").alias("key"))
        .join(model.vocabulary.filter(~is_frequent), "key")
        .groupBy("row")
        .agg(
            F.count("*").alias("rare_known"),
            F.sum(F.log10(F.col("n") + 1)).alias("rare_logs"),
        )
    )
    log_total = math.log10(model.train_tokens + model.distinct_tokens + 1)
    log_counts = F.col("log_counts") + F.zeroifnull("rare_logs")
    bits = F.col("bits") + F.zeroifnull("rare_bits")
    return (
        scored.join(rare_token_scores, "row", "left")
        .join(rare_bits, "row", "left")
        .select(
            "doc_id",
            "n_tokens",
            (F.col("n_known") + F.zeroifnull("rare_known")).alias("n_known"),
            F.lit(model.train_tokens).cast("long").alias("train_tokens"),
            (log_counts - F.col("n_tokens") * log_total).alias("base_score"),
            (-bits * math.log10(2)).alias("score"),
            (bits / F.col("n_bytes")).alias("bits_per_byte"),
        )
    )


def tokenize(texts: pa.Array) -> Words:
    """Normalize and tokenize texts for both models. Each token includes its trailing delimiter."""
    joined, offsets = join_texts(texts, " \n")
    in_word = np.frombuffer(joined.translate(NOT_SPACE), bool)
    data = np.where(in_word, np.frombuffer(joined.lower(), np.uint8), _SPACE)
    keep_mask = in_word | np.roll(in_word, 1)
    data[offsets[1:] - 1], keep_mask[offsets[1:] - 1] = _END, True
    data = data[keep_mask]
    ends = np.flatnonzero((data == _SPACE) | (data == _END)) + 1
    last_tokens = np.flatnonzero(data[ends - 1] == _END)
    return Words(
        data.tobytes(), np.append(0, ends[:-1]), ends, np.append(0, last_tokens + 1)
    )


def _materialize_compressed(df: DataFrame) -> DataFrame:
    with default_settings(df.sparkSession, _LITTLE_DISK):
        return materialize(df)


def _shard_id(key: Column | np.ndarray, shard_count: int) -> Column | np.ndarray:
    """Hash an event's last three bytes to a shard, using arithmetic common to Spark and NumPy."""
    return (key % 2**32 - key % 2**8) * 1_640_531_527 % (2**31 - 1) % shard_count


def _unpack_event_counts(
    table: pa.Table | pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the stored events and their counts as NumPy arrays."""
    events = np.column_stack([table["key"].to_numpy(), table["word"].to_numpy()])
    return events.view(np.uint64), table["n"].to_numpy()


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_partial_counts() -> Iterator[pa.Table]:
        for batch in batches:
            for row_slice in tasks.iter_slices(batch["text"]):
                yield from count_tokens_and_events(tokenize(batch["text"][row_slice]))

    def count_tokens_and_events(tokens: Words) -> tuple[pa.Table, pa.Table]:
        keys, counts = np.unique(tokens.hashes().view(np.int64), return_counts=True)
        events = context_mixing.extract_events(tokens)
        order, offsets = arrays.group_indices(context_mixing.hash_events(events))
        distinct_events = events.take(order[offsets[:-1]], axis=0)
        return (
            build_count_table(True, keys, np.zeros_like(keys), counts),
            build_count_table(
                False, *distinct_events.view(np.int64).T, np.diff(offsets)
            ),
        )

    def merge_counts(tables: list[pa.Table]) -> pa.Table:
        token_flags, keys, words, counts = (
            column.to_numpy() for column in pa.concat_tables(tables).columns
        )
        order, _ = arrays.group_indices(
            keys * arrays.GOLDEN_GAMMA.view(np.int64) + words + token_flags
        )
        columns = [values.take(order) for values in (token_flags, keys, words)]
        offsets = arrays.run_offsets(*columns)
        totals = np.diff(arrays.lengths_to_offsets(counts.take(order))[offsets])
        return build_count_table(*[values[offsets[:-1]] for values in columns], totals)

    def build_count_table(
        is_token: bool | np.ndarray,
        keys: np.ndarray,
        words: np.ndarray,
        counts: np.ndarray,
    ) -> pa.Table:
        token_flags = np.full(len(keys), is_token)
        return pa.table(
            {"is_token": token_flags, "key": keys, "word": words, "n": counts}
        )

    return tasks.combine_counts(iter_partial_counts(), merge_counts)


def _count_short_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pair_counts = (
        context_mixing.count_pairs(*_unpack_event_counts(batch), short=True)
        for batch in batches
    )
    return tasks.combine_counts(
        pa.table({"pair": pairs.view(np.int64), "n": counts})
        for pairs, counts in pair_counts
    )


def _frequent_code_lengths(
    model: CorpusModel, max_events: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of the most frequent events and their code lengths in bits."""
    min_count = tasks.find_min_count_threshold(model.events, max_events)
    short_pairs = model.short_pairs
    parameters = model.parameters

    def compute_code_lengths(shard: pa.Table) -> pa.Table:
        train_events, event_counts = _unpack_event_counts(shard)
        bit_counts = context_mixing.count_bits(
            train_events, event_counts, short_pairs.value
        )
        frequent_events = train_events[event_counts >= min_count]
        bits = context_mixing.code_lengths(
            frequent_events, Predictor(bit_counts, parameters)
        )
        hashes = context_mixing.hash_events(frequent_events)
        return pa.table({"hash": hashes, "bits": bits.astype(np.float32)})

    code_lengths = _materialize_compressed(
        model.events.groupBy("shard").applyInArrow(
            compute_code_lengths, "hash long, bits float"
        )
    )
    table = code_lengths.toArrow().sort_by("hash")
    return table["hash"].to_numpy(), table["bits"].to_numpy()


def _score_rare_events(wanted: DataFrame, model: CorpusModel) -> DataFrame:
    """Return the total code length (`rare_bits`) of each `row`, given its packed per-shard `events`."""
    short_pairs = model.short_pairs
    parameters = model.parameters

    def score_queries(queries: pa.Table, shard: pa.Table) -> pa.Table:
        packed = queries["events"].to_pylist()
        offsets = arrays.lengths_to_offsets(
            np.array(list(map(len, packed)), np.int64) // 16
        )
        events = np.frombuffer(b"".join(packed), np.uint64).reshape(-1, 2)
        del packed
        unique_indices, inverse = arrays.distinct(context_mixing.hash_events(events))
        events = events.take(unique_indices, axis=0)
        # Arrow's pool would otherwise retain the hash table's memory, where NumPy cannot use it.
        pa.default_memory_pool().release_unused()
        bit_counts = context_mixing.count_bits(
            *_unpack_event_counts(shard), short_pairs.value
        )
        bits = context_mixing.code_lengths(events, Predictor(bit_counts, parameters))
        # Round to float32 like the broadcast code lengths, so both paths give the same score.
        bits = bits.astype(np.float32).astype(float)
        return pa.table(
            {"row": queries["row"], "bits": arrays.segment_sums(bits[inverse], offsets)}
        )

    num_salts = F.ceil(F.sum(F.length("events")) / _LANE_BYTES).alias("lanes")
    salt_counts = F.broadcast(
        _materialize_compressed(wanted.groupBy("shard").agg(num_salts))
    )
    row_salt = F.pmod(F.xxhash64("row"), F.col("lanes")).alias("lane")
    all_salts = F.explode(F.sequence(F.lit(0), F.col("lanes") - 1)).alias("lane")
    queries = wanted.join(salt_counts, "shard").select(
        "shard", row_salt, "row", "events"
    )
    shards = model.events.join(salt_counts, "shard").select(
        "shard", all_salts, "key", "word", "n"
    )
    cogrouped = queries.groupBy("shard", "lane").cogroup(
        shards.groupBy("shard", "lane")
    )
    scored = cogrouped.applyInArrow(score_queries, "row long, bits double")
    return _materialize_compressed(
        scored.groupBy("row").agg(F.sum("bits").alias("rare_bits"))
    )


def _score(
    texts: pa.Array, token_counts: tuple, code_lengths: tuple, shard_count: int
) -> tuple:
    tokens = tokenize(texts)
    return *_score_tokens(tokens, *token_counts), *_score_bytes(
        tokens, *code_lengths, shard_count
    )


def _score_tokens(tokens: Words, keys: np.ndarray, counts: np.ndarray) -> tuple:
    hashes = tokens.hashes().view(np.int64)
    unique_indices, inverse = arrays.distinct(hashes)
    key_indices = arrays.find_sorted(keys, hashes[unique_indices])
    log_counts = np.zeros(len(unique_indices))
    log_counts[key_indices >= 0] = np.log10(counts[key_indices[key_indices >= 0]] + 1)
    is_rare = (key_indices < 0)[inverse]
    rare_counts = arrays.segment_sums(is_rare, tokens.bounds)
    return (
        tokens.counts,
        tokens.counts - rare_counts,
        arrays.segment_sums(log_counts[inverse], tokens.bounds),
        arrays.to_list_array(hashes[is_rare], arrays.lengths_to_offsets(rare_counts)),
    )


def _score_bytes(
    tokens: Words, keys: np.ndarray, code_lengths: np.ndarray, shard_count: int
) -> tuple:
    """Return each text's byte count, total bits for frequent events, and rare events by shard."""
    events = context_mixing.extract_events(tokens)
    hashes = context_mixing.hash_events(events)
    order, group_offsets = arrays.group_indices(hashes)
    key_indices = arrays.find_sorted(keys, hashes[order[group_offsets[:-1]]])
    # Code lengths are non-negative, so -1 is a safe sentinel for rare events.
    group_bits = np.full(len(key_indices), -1, code_lengths.dtype)
    group_bits[key_indices >= 0] = code_lengths[key_indices[key_indices >= 0]]
    bits = np.empty(len(events), code_lengths.dtype)
    bits[order] = np.repeat(group_bits, np.diff(group_offsets))
    text_offsets = np.append(0, tokens.ends)[tokens.bounds]

    rare_indices = np.flatnonzero(bits < 0)
    bits[rare_indices] = 0
    text_indices = np.searchsorted(text_offsets, rare_indices, side="right") - 1
    text_shard_keys = text_indices * shard_count + _shard_id(
        events[rare_indices, 0].view(np.int64), shard_count
    )
    sorted_events = events.take(
        rare_indices[np.argsort(text_shard_keys, kind="stable")], axis=0
    )
    text_shard_keys, sizes = np.unique(text_shard_keys, return_counts=True)
    packed = arrays.to_binary_array(
        sorted_events.ravel(), 2 * arrays.lengths_to_offsets(sizes)
    )
    by_shard = pa.StructArray.from_arrays(
        [text_shard_keys % shard_count, packed], ["shard", "events"]
    )
    return (
        np.diff(text_offsets),
        arrays.segment_sums(bits.astype(float), text_offsets),
        arrays.to_list_array(
            by_shard,
            np.searchsorted(
                text_shard_keys, np.arange(len(text_offsets)) * shard_count
            ),
        ),
    )
