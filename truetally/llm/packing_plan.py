"""Plan sequence packing from a length histogram using non-negative least squares.

Based on Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021). A pattern is
a combination of chunk lengths that fits in one sequence. Repeat counts are fitted so that the
patterns reproduce the histogram, then rounded. Remaining chunks are packed with best-fit
decreasing. Runtime depends on the sequence capacity, not on the number of chunks.
"""

import math
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np

_FIT_STEPS = 400
# Penalty per padding token, relative to a token that the patterns under- or over-allocate.
_PADDING_COST = 0.3


class Slot(NamedTuple):
    """Assignment of consecutive same-length chunks to consecutive sequences, `per_sequence` each."""

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def plan_slots(
    histogram: np.ndarray, max_pieces: int, patterns_per_size: int
) -> list[Slot]:
    """Assign every chunk to a slot.

    `histogram[n]` is the number of chunks with n tokens, for n from 1 to the sequence capacity.
    """
    plan = _PackingPlan(histogram)
    if histogram.any():
        patterns = enumerate_patterns(histogram, max_pieces, patterns_per_size)
        # Round the cumulative sum so each rounding error carries over to the next, similar pattern.
        totals = np.rint(np.cumsum(fit_repeats(patterns, histogram))).astype(np.int64)
        for pattern, repeats in zip(
            patterns.tolist(), np.diff(totals, prepend=0).tolist()
        ):
            plan.repeat_pattern(Counter(filter(None, pattern)), repeats)
        plan.fit_remaining()
    return plan.slots


def enumerate_patterns(
    histogram: np.ndarray, max_pieces: int, patterns_per_size: int
) -> np.ndarray:
    """Return rows of up to `max_pieces` observed lengths, sorted descending and zero-padded.

    Each pattern is a prefix plus the longest length that still fits. Prefixes of each size are
    enumerated exhaustively, or sampled from the histogram if there are more than
    `patterns_per_size`, keeping at most that many.
    """
    capacity = len(histogram) - 1
    lengths = np.flatnonzero(histogram)
    rng = np.random.default_rng(0)
    probabilities = histogram[lengths] / histogram.sum()
    fill_lengths, patterns = np.append(0, lengths), []
    for size in range(1, max_pieces):
        if math.comb(len(lengths) + size - 1, size) <= patterns_per_size:
            prefixes = np.array(list(combinations_with_replacement(lengths, size)))
        else:
            prefixes = rng.choice(
                lengths, (4 * patterns_per_size, size), p=probabilities
            )
        prefixes = prefixes[prefixes.sum(axis=1) <= capacity][:patterns_per_size]
        last = fill_lengths[
            np.searchsorted(fill_lengths, capacity - prefixes.sum(axis=1), "right") - 1
        ]
        padding = np.zeros((len(prefixes), max_pieces - size - 1), np.int64)
        patterns.append(np.column_stack([prefixes, last, padding]))
    return -np.unique(np.sort(-np.concatenate(patterns), axis=1), axis=0)


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit non-negative repeat counts that minimize weighted squared error plus a padding penalty.

    The error for each length is weighted by length / count. The solver uses Lee and Seung's
    multiplicative update, which keeps counts non-negative and needs only sparse products.
    """
    capacity = len(histogram) - 1
    columns = patterns.T.copy()
    weights = np.arange(capacity + 1) / np.maximum(histogram, 1)
    num_tokens = patterns.sum(axis=1)
    repeats = np.ones(len(patterns))
    for _ in range(_FIT_STEPS):
        usage = weights * sum(
            np.bincount(column, repeats, capacity + 1) for column in columns
        )
        repeats *= num_tokens / (
            usage[columns].sum(axis=0) + _PADDING_COST * (capacity - num_tokens)
        )
    return repeats


class _PackingPlan:
    """Tracks assigned slots and runs of identically packed sequences that have free space."""

    def __init__(self, histogram: np.ndarray):
        self.slots: list[Slot] = []
        self._capacity = len(histogram) - 1
        self._counts = histogram.tolist()
        self._left = histogram.tolist()
        self._sequences = 0
        self._rooms: list[int] = []
        self._runs: dict[int, list[tuple[int, int]]] = defaultdict(list)

    def repeat_pattern(self, pattern: Counter, repeats: int) -> None:
        """Fill up to `repeats` new sequences with a pattern, limited by the remaining chunks."""
        count = min(
            repeats,
            *(
                self._left[length] // per_sequence
                for length, per_sequence in pattern.items()
            ),
        )
        if count:
            start = self._open(count)
            free_space = self._capacity
            for length, per_sequence in pattern.items():
                free_space = self._place(length, per_sequence, start, count, free_space)
            self._offer(start, count, free_space)

    def fit_remaining(self) -> None:
        """Pack the remaining chunks with best-fit decreasing, one run of sequences at a time."""
        for length in range(self._capacity, 0, -1):
            while remaining := self._left[length]:
                best_fit = bisect_left(self._rooms, length)
                if best_fit == len(self._rooms):
                    count = max(1, remaining // (self._capacity // length))
                    self._offer(self._open(count), count, self._capacity)
                free_space = self._rooms[best_fit]
                start, count = self._runs[free_space].pop()
                if not self._runs[free_space]:
                    del self._rooms[best_fit]
                per_sequence = min(free_space // length, remaining)
                num_used = min(count, remaining // per_sequence)
                self._offer(start + num_used, count - num_used, free_space)
                self._offer(
                    start,
                    num_used,
                    self._place(length, per_sequence, start, num_used, free_space),
                )

    def _open(self, count: int) -> int:
        self._sequences += count
        return self._sequences - count

    def _place(
        self, length: int, per_sequence: int, start: int, count: int, free_space: int
    ) -> int:
        rank = self._counts[length] - self._left[length]
        self.slots.append(
            Slot(
                length,
                rank,
                per_sequence * count,
                start,
                per_sequence,
                self._capacity - free_space,
            )
        )
        self._left[length] -= per_sequence * count
        return free_space - per_sequence * length

    def _offer(self, start: int, count: int, free_space: int) -> None:
        if count and free_space:
            if not self._runs[free_space]:
                insort(self._rooms, free_space)
            self._runs[free_space].append((start, count))
