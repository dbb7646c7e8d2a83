"""Vectorized word tokenization and hashing that avoids creating a Python object per word."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from truetally.llm import arrays

# Lookup tables marking which bytes are part of a word. Non-ASCII bytes always are.
NOT_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(byte >= 128 or bytes([byte]).isalnum() for byte in range(256))

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


class Words(NamedTuple):
    """A tokenized batch. The words of text `i` have indices `bounds[i]:bounds[i + 1]`."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        windows = sliding_uint64(self.data)
        lengths = self.ends - self.starts
        hashes = arrays.mix64(
            windows[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        hashes += lengths.astype(np.uint64) * arrays.GOLDEN_GAMMA

        long_words = np.flatnonzero(lengths > 8)
        extra_chunks = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, extra_chunks)
        offsets = 8 * arrays.concat_ranges(1, extra_chunks)
        chunks = windows[self.starts[word_indices] + offsets]
        chunks &= _LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - offsets, 8)]
        chunks = arrays.mix64(
            arrays.mix64(chunks) + offsets.astype(np.uint64) * arrays.GOLDEN_GAMMA
        )
        hashes[long_words] += arrays.segment_sums(
            chunks, arrays.lengths_to_offsets(extra_chunks)
        )
        return arrays.mix64(hashes)


def join_texts(texts: pa.Array, terminator: str = " ") -> tuple[bytes, np.ndarray]:
    """Concatenate texts, each followed by `terminator`, and return the UTF-8 bytes and offsets.

    Nulls are treated as empty strings.
    """
    terminated = pc.binary_join_element_wise(
        texts.cast(pa.string()).fill_null(""), terminator, ""
    )
    offsets = arrays.lengths_to_offsets(pc.binary_length(terminated).to_numpy())
    return terminated.buffers()[2][: offsets[-1]].to_pybytes(), offsets


def split_words(
    texts: pa.Array, word_bytes: bytes = NOT_SPACE, lower: bool = True
) -> Words:
    """Split each text into maximal runs of `word_bytes`, lowercasing ASCII letters by default."""
    data, offsets = join_texts(texts)
    boundaries = np.flatnonzero(
        np.diff(np.frombuffer(data.translate(word_bytes), bool), prepend=False)
    )
    starts, ends = boundaries.reshape(-1, 2).T.copy()
    return Words(
        data.lower() if lower else data, starts, ends, np.searchsorted(starts, offsets)
    )


def sliding_uint64(data: bytes) -> np.ndarray:
    """Return the eight-byte window at each offset as a little-endian uint64."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))


def ngram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash the window of `size` hashes starting at each position, zero-padding the end."""
    padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
    ngrams = hashes.copy()
    for offset in range(1, size):
        ngrams *= arrays.GOLDEN_GAMMA
        ngrams += padded[offset : offset + len(hashes)]
    return arrays.mix64(ngrams)
