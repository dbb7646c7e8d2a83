"""Tests for sort-based grouping of array values."""

import numpy as np
import pytest

from truetally.llm import arrays

# Multiples of this constant hash to values that differ only in their lowest bits.
GOLDEN_GAMMA_INVERSE = pow(int(arrays.GOLDEN_GAMMA), -1, 2**64)


@pytest.mark.parametrize("step", [1, GOLDEN_GAMMA_INVERSE])
@pytest.mark.parametrize("count", [0, 1, 1024])
def test_group_indices_returns_one_group_per_distinct_value(count, step):
    values = np.random.default_rng(0).integers(0, 50, count, np.uint64) * np.uint64(
        step
    )
    order, bounds = arrays.group_indices(values)
    actual = [order[start:end].tolist() for start, end in zip(bounds, bounds[1:])]
    expected = [np.flatnonzero(values == value).tolist() for value in np.unique(values)]
    assert sorted(actual) == sorted(expected)
