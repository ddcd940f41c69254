"""Vectorized work on the bytes of whole texts, for kernels that run inside Spark tasks.

A task receives Arrow batches.  These helpers view a batch's texts as a few
blocks of bytes with document offsets, find words in them and hash words, runs
of words and byte spans without a Python loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15 | 5


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> _U(32))
    x *= _U(0xD6E8FEB86659FD93)
    x ^= x >> _U(29)
    x *= _U(0xA0761D6478BD642F)
    x ^= x >> _U(32)
    return x


_BYTE_VALUES = mix(np.arange(1, 257, dtype=_U))
_powers = {"up": np.ones(1, _U), "down": np.ones(1, _U)}


def _power_table(name: str, n: int) -> np.ndarray:
    """Powers of the hash base ("up") or of its inverse modulo 2**64 ("down")."""
    if len(_powers[name]) < n:
        base = _BASE if name == "up" else pow(_BASE, -1, 1 << 64)
        steps = np.full(max(n, BLOCK_BYTES + 1), base, _U)
        steps[0] = 1
        _powers[name] = np.cumprod(steps, dtype=_U)
    return _powers[name]


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Running polynomial hash of the bytes; ``span_hashes`` derives any span's hash from it."""
    out = np.zeros(len(data) + 1, _U)
    np.cumsum(_BYTE_VALUES[data] * _power_table("up", len(data) + 1)[: len(data)], out=out[1:])
    return out


def span_hashes(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte spans [start, end): equal bytes give equal hashes anywhere."""
    return mix((prefix[end] - prefix[start]) * _power_table("down", len(prefix))[start])


def run_hashes(words: np.ndarray, k: int) -> np.ndarray:
    """Hashes of every run of ``k`` consecutive word hashes."""
    n = max(0, len(words) - k + 1)
    out = np.zeros(n, _U)
    for j in range(k):
        out *= _U(_BASE)
        out += words[j : j + n]
    return mix(out)


def text_blocks(
    texts: pa.Array, end: bytes = b"", max_bytes: int = BLOCK_BYTES
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, document offsets) for runs of whole texts.

    A null text counts as empty.  ``end`` is appended to each text.  A block
    passes ``max_bytes`` only when a single text does.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    column = pc.fill_null(texts.cast(pa.large_binary()), b"")
    if end:
        column = pc.binary_join_element_wise(column, pa.scalar(end, pa.large_binary()), pa.scalar(b"", pa.large_binary()))
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1)
        yield row, data[offsets[row] : offsets[last]], offsets[row : last + 1] - offsets[row]
        row = last


def byte_table(*ranges: tuple[int, int]) -> np.ndarray:
    """A 256-entry table that is true for the bytes in the inclusive ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32
NOT_SPACE = ~byte_table((0x20, 0x20), (0x09, 0x0D))


def find_words(data: np.ndarray, offsets: np.ndarray, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of maximal runs of ``letters``, and each document's first word.

    Every document must end with a byte that is not in ``letters``, so that no
    word spans two documents.
    """
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = letters[data]
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = edges[::2], edges[1::2]
    return starts, ends, np.searchsorted(starts, offsets)


class HashTable:
    """64-bit keys to row numbers, looked up for whole arrays at once."""

    def __init__(self, keys: np.ndarray):
        self.bits = max(10, (len(keys) * 2).bit_length())
        self.keys = np.zeros(1 << self.bits, _U)
        self.rows = np.full(1 << self.bits, -1, np.int32)
        keys = keys.astype(_U)
        left, slot = np.arange(len(keys), dtype=np.int32), self._slots(keys)
        while len(left):
            free = self.rows[slot] < 0
            self.rows[slot[free]] = left[free]
            self.keys[slot[free]] = keys[left[free]]
            lost = self.rows[slot] != left
            left, slot = left[lost], (slot[lost] + 1) & ((1 << self.bits) - 1)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * _U(0x9E3779B97F4A7C15)) >> _U(64 - self.bits)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Row number of each key, or -1."""
        slot = self._slots(keys)
        found = self.rows[slot]
        open_ = np.flatnonzero((self.keys[slot] != keys) & (found >= 0))
        found[open_] = -1
        slot = slot[open_]
        while len(open_):
            slot = (slot + 1) & ((1 << self.bits) - 1)
            rows = self.rows[slot]
            same = (self.keys[slot] == keys[open_]) & (rows >= 0)
            found[open_[same]] = rows[same]
            more = ~same & (rows >= 0)
            open_, slot = open_[more], slot[more]
        return found
