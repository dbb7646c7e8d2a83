"""NumPy kernels for a logistic context-mixing model, based on Mahoney's PAQ compressors.

Each byte is predicted bit by bit. Every context tracks how often it was followed by a 0 and a 1.
A mixer computes a weighted sum of their log odds, using a weight set selected by the counts of the
longest contexts, and an adaptive probability map (APM) calibrates the result. Both are trained
online.

An *event* is a target byte and its context, stored as a row of two integers. The first packs, from
the least significant bit up, the four preceding bytes and the target byte. The second encodes the
preceding word prefix: its length if it fits in those four bytes, and otherwise a 64-bit hash.

A *pair* packs a context key and the byte that follows it. A context of up to two bytes is *short*.
Every other context determines the last three bytes, so its counts can be computed entirely from
events that share those bytes.
"""

from typing import NamedTuple

import numpy as np

from truetally.llm import arrays
from truetally.llm.words import Words, sliding_uint64

# The model uses byte contexts of order 0 to 4, plus a word-prefix context.
_MAX_ORDER, _MAX_SHORT = 4, 2
_NUM_CONTEXTS = _MAX_ORDER + 2
_NUM_NODES = 256
_BITS_LEFT = np.arange(8, 0, -1, dtype=np.uint64)

_NUM_LEVELS = 8
_MAX_LOGIT = 12
_NUM_KNOTS = 2 * _MAX_LOGIT + 2
_NUM_WEIGHTS = _NUM_CONTEXTS * _NUM_LEVELS**2
_PSEUDOCOUNT = np.float32(0.2)
_LEARNING_RATE = 0.05
_EVENTS_PER_STEP = 512
_EVENTS_PER_BLOCK = 2048


class BitCounts(NamedTuple):
    """Sorted context-byte pairs, with the counts of zeros and ones at each bit position."""

    pairs: np.ndarray
    seen: np.ndarray


class Predictor(NamedTuple):
    """Per-context bit counts, plus the mixer and APM parameters."""

    counts: BitCounts
    parameters: np.ndarray


def initial_parameters() -> np.ndarray:
    """Return uniform mixer weights followed by an identity APM."""
    return np.concatenate(
        [np.full(_NUM_WEIGHTS, 0.2), np.zeros(_NUM_NODES * _NUM_KNOTS)]
    ).astype(np.float32)


def extract_events(tokens: Words) -> np.ndarray:
    """Return one event per byte. Tokens must cover their data; contexts never span texts."""
    data = np.frombuffer(tokens.data, np.uint8)
    lengths = tokens.ends - tokens.starts
    byte_windows = sliding_uint64(bytes(4) + tokens.data)[: len(data)] & (2**40 - 1)
    text_starts = tokens.starts[tokens.bounds[:-1]]
    text_ends = tokens.ends[tokens.bounds[1:] - 1]
    for offset in range(4):
        byte_windows[
            (text_starts + offset)[text_starts + offset < text_ends]
        ] &= 2**40 - 256 ** (4 - offset)

    positions = arrays.concat_ranges(0, lengths).view(np.uint64)
    byte_hashes = arrays.mix64((positions << 8 | data) + arrays.GOLDEN_GAMMA)
    prefix_keys = np.cumsum(byte_hashes) - byte_hashes
    prefix_keys -= np.repeat(prefix_keys[tokens.starts], lengths)
    np.copyto(prefix_keys, positions, where=positions <= _MAX_ORDER)
    return np.column_stack([byte_windows, prefix_keys])


def hash_events(events: np.ndarray) -> np.ndarray:
    """Return a signed 64-bit hash that identifies each event."""
    return (events[:, 0] << 8 ^ events[:, 1]).view(np.int64)


def count_pairs(events: np.ndarray, occurrences: np.ndarray, short: bool) -> tuple:
    """Return the distinct pairs and their counts, for either the short or the long contexts."""
    per_context = []
    for context in range(_NUM_CONTEXTS):
        mask = np.full(
            len(events), (_context_length(events, context) <= _MAX_SHORT) == short
        )
        per_context.append(
            _sum_by_pair(_encode_pairs(events, context)[mask], occurrences[mask])
        )
    return tuple(map(np.concatenate, zip(*per_context)))


def count_bits(
    events: np.ndarray, occurrences: np.ndarray, short: tuple = ()
) -> BitCounts:
    """Count the zeros and ones that follow each bit prefix in each context.

    Args:
        short: corpus-wide short-context pair counts, for when `events` is a subset of the corpus.
    """
    parts = short or count_pairs(events, occurrences, True), count_pairs(
        events, occurrences, False
    )
    pairs, pair_counts = _sum_by_pair(*map(np.concatenate, zip(*parts)))
    bit_counts = np.empty((len(pairs), 2, 8), np.float32)
    for position, bits_left in enumerate(_BITS_LEFT):
        offsets = arrays.run_offsets(pairs >> bits_left)
        is_one = (pairs >> (bits_left - 1) & 1).astype(bool)
        for bit, mask in enumerate([~is_one, is_one]):
            totals = np.diff(arrays.lengths_to_offsets(pair_counts * mask)[offsets])
            bit_counts[:, bit, position] = np.repeat(
                totals.astype(np.float32), np.diff(offsets)
            )
    return BitCounts(pairs, bit_counts)


def fit_parameters(
    events: np.ndarray, occurrences: np.ndarray, counts: BitCounts
) -> np.ndarray:
    """Fit the mixer and APM parameters with one epoch of mini-batch AdaGrad.

    Each bit is predicted from leave-one-out counts to simulate unseen text. Frequent events are
    split into several weighted samples so that no single update dominates.
    """
    repeats = np.ceil(occurrences / (2 * occurrences.mean())).astype(np.int64)
    sample_weights = (occurrences / repeats / occurrences.mean()).astype(np.float32)
    hash_order = np.argsort(hash_events(events))
    order = np.random.default_rng(0).permutation(
        np.repeat(hash_order, repeats[hash_order])
    )

    parameters = initial_parameters()
    squared_grad_sum = np.ones(len(parameters))
    for start in range(0, len(order), _EVENTS_PER_STEP):
        batch_indices = order[start : start + _EVENTS_PER_STEP]
        prefixes, bits = _bit_prefixes(events[batch_indices])
        bit_counts = _lookup_bit_counts(events[batch_indices], counts)
        targets = bits.astype(np.float32)
        zero_counts = bit_counts[0] - (1 - targets)
        one_counts = bit_counts[1] - targets
        logits = _log_odds(zero_counts, one_counts)
        gates = _gate_indices(_quantize_count(zero_counts[-2:] + one_counts[-2:]))
        mixed = _mix_logits(logits, gates, parameters)
        calibrated, knots, fraction = _calibrate_logits(mixed, prefixes, parameters)

        mixer_error = (targets - _sigmoid(mixed)) * sample_weights[batch_indices]
        apm_error = (targets - _sigmoid(calibrated)) * sample_weights[batch_indices]
        weight_indices = (
            gates + _NUM_LEVELS**2 * np.arange(_NUM_CONTEXTS)[:, None, None]
        )
        param_indices = np.concatenate([weight_indices, [knots, knots + 1]]).ravel()
        grad_terms = np.concatenate(
            [logits * mixer_error, np.array([1 - fraction, fraction]) * apm_error]
        )
        gradient = np.bincount(param_indices, grad_terms.ravel(), len(parameters))
        squared_grad_sum += gradient**2
        parameters += _LEARNING_RATE * gradient / np.sqrt(squared_grad_sum)
    return parameters


def code_lengths(events: np.ndarray, predictor: Predictor) -> np.ndarray:
    """Return the code length, in bits, of each event's target byte."""
    lengths = np.empty(len(events))
    for start in range(0, len(events), _EVENTS_PER_BLOCK):
        block = events[start : start + _EVENTS_PER_BLOCK]
        (prefixes, bits), (zero_counts, one_counts) = _bit_prefixes(
            block
        ), _lookup_bit_counts(block, predictor.counts)
        gates = _gate_indices(_quantize_count(zero_counts[-2:] + one_counts[-2:]))
        mixed = _mix_logits(
            _log_odds(zero_counts, one_counts), gates, predictor.parameters
        )
        error_logits = _calibrate_logits(mixed, prefixes, predictor.parameters)[0] * (
            1 - 2 * bits.astype(np.float32)
        )
        lengths[start : start + _EVENTS_PER_BLOCK] = np.log2(
            1 + np.exp(error_logits)
        ).sum(0, np.float64)
    return lengths


def _context_length(events: np.ndarray, context: int) -> np.ndarray | np.uint64:
    """Return each event's context length. Word prefixes over four bytes give any value above 4."""
    return events[:, 1] if context > _MAX_ORDER else np.uint64(context)


def _encode_pairs(events: np.ndarray, context: int) -> np.ndarray:
    """Pack the context type (3 bits), context value (53 bits) and target byte, high bits first."""
    byte_windows = events[:, 0]
    length = _context_length(events, context)
    literal_key = (byte_windows & 2**32 - 1 | 2**32) >> (
        32 - 8 * np.minimum(length, _MAX_ORDER)
    )
    context_key = np.where(length <= _MAX_ORDER, literal_key, length >> 11)
    return context_key << 8 | byte_windows >> 32 | context << 61


def _sum_by_pair(
    pairs: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(pairs)
    offsets = arrays.run_offsets(pairs := pairs[order])
    return pairs[offsets[:-1]], np.diff(
        arrays.lengths_to_offsets(counts[order])[offsets]
    )


def _lookup_bit_counts(events: np.ndarray, counts: BitCounts) -> np.ndarray:
    """Look up the counts of zeros and ones, each indexed by context, bit position and event.

    Counts come from the stored pair that shares the longest prefix with the query. Positions past
    the first mismatch were never observed, so their counts are zero.
    """
    if not len(counts.pairs):
        return np.zeros((2, _NUM_CONTEXTS, 8, len(events)), np.float32)
    queries = np.array(
        [_encode_pairs(events, context) for context in range(_NUM_CONTEXTS)]
    )
    order = np.argsort(queries, axis=None)
    insert_at = np.empty(queries.shape, np.int64)
    insert_at.put(order, np.searchsorted(counts.pairs, queries.take(order)))
    prev_xor, next_xor = (
        counts.pairs.take(i, mode="clip") ^ queries for i in (insert_at - 1, insert_at)
    )
    bit_counts = counts.seen.take(
        insert_at - (prev_xor < next_xor), axis=0, mode="clip"
    ).transpose(2, 0, 3, 1)
    prefix_matches = (
        np.minimum(prev_xor, next_xor)[:, None, :] < 1 << _BITS_LEFT[:, None]
    )
    return np.multiply(bit_counts, prefix_matches, order="C")


def _bit_prefixes(events: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bit prefixes (with a leading 1) and the target bits, by bit position and event."""
    paths = (events[:, 0] >> 32 | 256).astype(np.int64) >> np.arange(7, -1, -1)[:, None]
    return paths >> 1, paths & 1


def _log_odds(zero_counts: np.ndarray, one_counts: np.ndarray) -> np.ndarray:
    return np.log((one_counts + _PSEUDOCOUNT) / (zero_counts + _PSEUDOCOUNT))


def _quantize_count(counts: np.ndarray) -> np.ndarray:
    """Quantize counts on a base-4 log scale, reserving level 0 for a count of zero."""
    return np.minimum((np.frexp(counts)[1] + 1) >> 1, _NUM_LEVELS - 1).astype(np.uint8)


def _gate_indices(levels: np.ndarray) -> np.ndarray:
    return (levels[0] * _NUM_LEVELS + levels[1]).astype(np.int64)


def _mix_logits(
    logits: np.ndarray, gates: np.ndarray, parameters: np.ndarray
) -> np.ndarray:
    weight_sets = parameters[:_NUM_WEIGHTS].reshape(_NUM_CONTEXTS, -1)
    mixed = sum(
        weights.take(gates) * log_odds for weights, log_odds in zip(weight_sets, logits)
    )
    return np.clip(mixed, -_MAX_LOGIT, _MAX_LOGIT)


def _calibrate_logits(
    logits: np.ndarray, prefixes: np.ndarray, parameters: np.ndarray
) -> tuple:
    """Apply the APM. Return calibrated logits, lower knot indices and interpolation fractions."""
    floored = np.floor(logits)
    knots = prefixes * _NUM_KNOTS + floored.astype(np.int64) + _NUM_WEIGHTS + _MAX_LOGIT
    fraction = logits - floored
    lower = parameters.take(knots)
    upper = parameters[1:].take(knots)
    return logits + lower + (upper - lower) * fraction, knots, fraction


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-logits))
