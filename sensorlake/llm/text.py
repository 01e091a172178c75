"""Texts inside tasks: Arrow columns as bytes or strings, in slices of bounded size."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa

#: Characters of text that a task takes apart at once (a longer text is a slice of its own).
SLICE_CHARS = 4 << 20


def text_slices(texts: pa.Array, chars: int = SLICE_CHARS) -> Iterator[pa.Array]:
    """Consecutive slices of a column, each of about ``chars`` bytes at most."""
    ends = text_bytes(texts)[1]
    start = 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(ends, ends[start] + chars, "right")) - 1)
        yield texts.slice(start, stop - start)
        start = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a column without nulls, and the offsets of its texts in them."""
    column = texts.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    if offsets is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


class WordCodes(dict):
    """64-bit codes of words, remembered up to a fixed number."""

    def __init__(self, limit: int = 300_000):
        self.limit = limit

    def code(self, word) -> int:
        raw = word if isinstance(word, bytes) else word.encode()
        return int.from_bytes(blake2b(raw, digest_size=8).digest(), "little")

    def __missing__(self, word) -> int:
        if len(self) >= self.limit:
            self.clear()
        self[word] = code = self.code(word)
        return code


def mixed(values: np.ndarray) -> np.ndarray:
    """A bijection that spreads 64-bit values over their whole range."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def window_hashes(codes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` consecutive codes."""
    out = np.zeros(max(0, len(codes) - width + 1), np.uint64)
    for k in range(width):
        out = mixed(out + codes[k : len(codes) - width + 1 + k] + np.uint64(k + 1))
    return out
