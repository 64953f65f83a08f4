"""Vectorized word splitting and word n-gram hashing for batches of texts.

Words are delimited by ASCII whitespace: space and the control characters tab to carriage return.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

from firmlake.llm.arrays import extract_binary_slices, concat_ranges, unpack


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 bytes that are ASCII whitespace."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def generate_odd_constants(count: int, namespace: str) -> np.ndarray:
    """Generate pseudorandom odd 64-bit integers that are deterministic across machines."""
    constants = [
        xxhash.xxh3_64_intdigest(namespace.encode(), seed) | 1 for seed in range(count)
    ]
    return np.array(constants, np.uint64)


class Words:
    """The words in a batch, indexed consecutively across texts. A null text has no words.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` spans words ``first[t]:first[t + 1]``
    and bytes ``offsets[t]:offsets[t + 1]``.
    """

    def __init__(self, texts: pa.Array) -> None:
        self.offsets, self.data = unpack(texts)
        in_word = np.concatenate([[False], ~is_whitespace(self.data), [False]])
        word_before = in_word[:-1]
        word_after = in_word[1:]
        is_boundary = word_before != word_after
        is_boundary[self.offsets] = True
        self.starts = np.flatnonzero(is_boundary & word_after)
        self.ends = np.flatnonzero(is_boundary & word_before)
        self.first = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.first)

    def hashes(self) -> np.ndarray:
        """Return two independent 64-bit hashes per word, with shape ``(2, num_words)``."""
        words = extract_binary_slices(
            self.data, self.starts, self.ends
        ).dictionary_encode()
        digests = b"".join(map(xxhash.xxh3_128_digest, words.dictionary.to_pylist()))
        return (
            np.frombuffer(digests, "<u8")
            .reshape(-1, 2)
            .T.take(words.indices.to_numpy(), axis=1)
        )

    def window_starts(self, size: int) -> np.ndarray:
        """Return the first word index of each ``size``-word window that fits within one text."""
        return concat_ranges(self.first[:-1], np.maximum(self.counts - size + 1, 0))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash the ``size``-word sliding window starting at each word. Trailing windows are shorter."""
    windows = np.zeros_like(hashes)
    for position, weight in enumerate(
        generate_odd_constants(min(size, len(hashes)), "window")
    ):
        windows[: len(hashes) - position] += hashes[position:] * weight
    return windows
