"""Binary quantization of unit vectors for unbiased inner product estimates with an error bound.

Based on Gao and Long, "RaBitQ" (2024). Each vector is randomly rotated and reduced to its sign bits
and a correction factor: the inner product of the normalized signs and the vector. The inner product
of the signs and another vector, divided by that factor, is an unbiased estimate of the true one.
The other vector needs only four bits per component, since stochastic rounding adds no bias.
"""

from typing import NamedTuple

import numpy as np

_WORD_BITS = 64
_MIDDLE_LEVEL = 7.5


class QuantizedVectors(NamedTuple):
    """Each vector's packed sign bits, correction factor, packed 4-bit levels and step size."""

    signs: np.ndarray
    correction: np.ndarray
    levels: np.ndarray
    step: np.ndarray


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale finite, non-zero rows to unit length, in double precision and without overflow."""
    vectors = vectors.astype(np.float64)
    scaled = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def encode(unit_vectors: np.ndarray, seed: int) -> QuantizedVectors:
    """Quantize unit vectors. Codes are comparable only if they share a seed and dimension."""
    dimension = unit_vectors.shape[1]
    num_bits = dimension + -dimension % _WORD_BITS
    rng = np.random.default_rng([seed, dimension])
    basis, upper_triangular = np.linalg.qr(rng.standard_normal((num_bits, dimension)))
    rotated = unit_vectors @ (basis * np.sign(np.diag(upper_triangular))).T

    step = np.abs(rotated).max(axis=1) / _MIDDLE_LEVEL
    levels = np.clip(
        rotated / step[:, None] + _MIDDLE_LEVEL + rng.random(num_bits), 0, 15
    )
    levels = levels.astype(np.uint8)
    return QuantizedVectors(
        np.packbits(rotated > 0, axis=1),
        (np.abs(rotated).sum(axis=1) / np.sqrt(num_bits)).astype(np.float32),
        levels[:, : num_bits // 2] << 4 | levels[:, num_bits // 2 :],
        step.astype(np.float32),
    )


def estimate_inner_products(
    left: QuantizedVectors, right: QuantizedVectors
) -> np.ndarray:
    """Return unbiased estimates of the pairwise inner products, averaged over both directions."""
    return (
        _decode_signs(left) @ _decode_levels(right).T
        + _decode_levels(left) @ _decode_signs(right).T
    ) / 2


def standard_errors(
    left: QuantizedVectors, right: QuantizedVectors, product: float
) -> np.ndarray:
    """Return an upper bound on each estimate's standard error, given the true inner `product`."""

    def one_way_error(
        sign_codes: QuantizedVectors, level_codes: QuantizedVectors
    ) -> np.ndarray:
        correction = sign_codes.correction[:, None]
        num_bits = 8 * sign_codes.signs.shape[1]
        sign_variance = (
            np.maximum(1 - correction**2, 0) * (1 - product**2) / (num_bits - 1)
        )
        return np.sqrt(sign_variance + level_codes.step**2 / 4) / correction

    return (one_way_error(left, right) + one_way_error(right, left).T) / 2


def _decode_signs(codes: QuantizedVectors) -> np.ndarray:
    signs = np.unpackbits(codes.signs, axis=1).astype(np.float32) * 2 - 1
    return signs / (codes.correction[:, None] * signs.shape[1] ** 0.5)


def _decode_levels(codes: QuantizedVectors) -> np.ndarray:
    levels = np.hstack([codes.levels >> 4, codes.levels & 15]).astype(np.float32)
    return (levels - _MIDDLE_LEVEL) * codes.step[:, None]
