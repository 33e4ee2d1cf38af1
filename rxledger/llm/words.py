"""Words, lines and shingles of Arrow text columns as numpy arrays.

Texts are read in slices of bounded size, straight from the Arrow buffers. A
word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. Equal words are hashed once per slice: Arrow's
dictionary encoding finds the distinct ones.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

#: Bytes of text handled at once; a longer single text is still taken whole.
SLICE_BYTES = 4 << 20

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)


class Words(NamedTuple):
    """Words of a slice: first byte and length of each, and where each row's words begin."""

    start: np.ndarray
    length: np.ndarray
    row_at: np.ndarray
    code: np.ndarray
    distinct: pa.Array

    def rows(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(self.row_at.size - 1), np.diff(self.row_at))


def return_freed_memory() -> None:
    """Gives memory that this process no longer uses back to the system, where the C library can; reused workers would keep it."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cuts batches so that each holds about ``most`` bytes of text, or one row."""
    for batch in batches:
        size = np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0)).cumsum()
        at = 0
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(size, (size[at - 1] if at else 0) + most, "right")))
            yield batch.slice(at, end - at)
            at = end
            return_freed_memory()


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array and the offsets of the rows; a null text is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column, b"" if pa.types.is_binary(column.type) else "")
    wide = column.type in (pa.large_string(), pa.large_binary())
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def strings(data: np.ndarray, offsets: np.ndarray, kind: pa.DataType | None = None) -> pa.Array:
    """An Arrow array over contiguous bytes."""
    kind = kind or pa.large_binary()
    wide = kind in (pa.large_string(), pa.large_binary())
    at = np.ascontiguousarray(offsets, np.int64 if wide else np.int32)
    return pa.Array.from_buffers(kind, at.size - 1, [None, pa.py_buffer(at), pa.py_buffer(np.ascontiguousarray(data))])


def split_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Finds the words of every row; none crosses a row's end."""
    word = ~SPACE[data]
    first = word.copy()
    first[1:] &= ~word[:-1]
    row = offsets[:-1][offsets[:-1] < offsets[1:]]
    first[row] = word[row]
    start = np.flatnonzero(first)
    letters = data[word]
    at = np.append(np.flatnonzero(first[word]), letters.size)
    coded = strings(letters, at).dictionary_encode()
    return Words(start, np.diff(at), np.searchsorted(start, offsets), np.asarray(coded.indices), coded.dictionary)


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective mix of 64-bit values, so that every bit depends on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words.distinct.to_pylist()), np.uint64, len(words.distinct))[words.code]


def shingle_hashes(hashed: np.ndarray, row_at: np.ndarray, n: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all ``n``-word windows, and where each row's windows begin.

    A row with fewer words has its whole sequence as its only window; a row
    without words has none. ``n`` is at most 5.
    """
    count = np.diff(row_at)
    total = np.zeros(hashed.size, np.uint64)
    for k in range(n):
        total[: max(0, hashed.size - k)] += mixed(hashed[k:] * _ODD[k])
    windows = np.where(count >= n, count - n + 1, np.minimum(count, 1))
    for r in np.flatnonzero((count > 0) & (count < n)):
        own = hashed[row_at[r] : row_at[r + 1]]
        total[row_at[r]] = np.uint64(own.size) + mixed(own * _ODD[: own.size]).sum(dtype=np.uint64)
    at = np.append(0, windows.cumsum())
    take = np.arange(at[-1]) + np.repeat(row_at[:-1] - at[:-1], windows)
    return mixed(total[take]), at
