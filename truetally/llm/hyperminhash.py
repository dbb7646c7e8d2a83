"""HyperMinHash sketches, based on Yu and Weber, "HyperMinHash: MinHash in LogLog Space" (2017).

The leading bits of a hash select a register. Each register stores its minimum hash in a compact
floating-point format: six bits for the leading-zero count and ten for the mantissa. 0 means empty.
"""

import numpy as np

from truetally.llm import arrays

REGISTER_DTYPE = "<u2"

_INDEX_BITS = 8
_MANTISSA_BITS = 10
NUM_REGISTERS = 2**_INDEX_BITS

# The paper's asymptotic register collision probability for unrelated sets of equal size, in units
# of the smallest mantissa step.
_COLLISION_CONSTANT = 0.169919487159739

# For each register, the probe order used to find a replacement value when it is empty.
_DENSIFICATION_ORDER = np.argsort(
    arrays.mix64(np.arange(1, NUM_REGISTERS**2 + 1, dtype=np.uint64)).reshape(
        NUM_REGISTERS, -1
    ),
    axis=1,
).astype(np.uint8)


def sketch(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build one row of registers for each sorted set of 64-bit hashes."""
    register_indices = arrays.segment_ids(np.diff(offsets)) * NUM_REGISTERS
    register_indices += (hashes >> (64 - _INDEX_BITS)).astype(np.int64)
    min_positions = np.flatnonzero(np.diff(register_indices, prepend=-1))
    fraction, exponent = np.frexp(
        (hashes[min_positions] << _INDEX_BITS >> 11 | 1) / 2.0**53
    )
    mantissa = ((2 * fraction - 1) * 2**_MANTISSA_BITS).astype(np.int32)
    registers = np.zeros((len(offsets) - 1) * NUM_REGISTERS, REGISTER_DTYPE)
    registers[register_indices[min_positions]] = (
        1 - exponent
    ) << _MANTISSA_BITS | mantissa
    return registers.reshape(-1, NUM_REGISTERS)


def band_keys(registers: np.ndarray, band_size: int) -> np.ndarray:
    """Return a 64-bit LSH key per band of `band_size` registers. The sets must be non-empty.

    Sketches are densified: an empty register copies the first non-empty one in a fixed random
    order. This fills the bands of small sets while keeping the probability of a register match
    equal to the Jaccard similarity.
    """
    values = registers | np.arange(NUM_REGISTERS, dtype=np.uint64) << 16
    rows, empty_cols = np.nonzero(registers == 0)
    for attempt in range(NUM_REGISTERS):
        source_cols = _DENSIFICATION_ORDER[empty_cols, attempt]
        is_filled = registers[rows, source_cols] != 0
        values[rows[is_filled], empty_cols[is_filled]] = values[
            rows[is_filled], source_cols[is_filled]
        ]
        rows = rows[~is_filled]
        empty_cols = empty_cols[~is_filled]

    num_bands = NUM_REGISTERS // band_size
    keys = np.arange(1, num_bands + 1, dtype=np.uint64) * arrays.GOLDEN_GAMMA
    for position in range(band_size):
        keys = arrays.mix64(
            keys + values[:, position * num_bands : (position + 1) * num_bands]
        )
    return keys.view(np.int64)


def estimate_jaccard(
    left: np.ndarray, right: np.ndarray, left_sizes: np.ndarray, right_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the collision-corrected Jaccard estimate and occupied register count for each pair."""
    num_occupied = np.count_nonzero(left | right, axis=1)
    num_matches = np.count_nonzero((left == right) & (left != 0), axis=1)
    num_both_occupied = np.count_nonzero((left != 0) & (right != 0), axis=1)
    size_ratio = left_sizes / right_sizes
    size_factor = 4 * size_ratio / (1 + size_ratio) ** 2
    expected_collisions = (
        num_both_occupied * size_factor * _COLLISION_CONSTANT / 2**_MANTISSA_BITS
    )
    return (num_matches - expected_collisions) / (
        num_occupied - expected_collisions
    ), num_occupied
