"""Word shingles of whole texts, hashed over Arrow buffers with numpy.

A word is a run of characters other than white space (0x20, 0x09-0x0D); A-Z
count as lower case.  Five neighbouring words make a shingle.  A text of one
to four words has one shingle, its whole word sequence; a text without words
has none.  Words and shingles are 64-bit hashes, so all work is on flat
arrays and no Python object is made for a word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5

_BLOCK_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

_bytes = np.arange(256, dtype=np.uint8)
IS_SPACE = (_bytes == 0x20) | ((_bytes >= 0x09) & (_bytes <= 0x0D))
_is_alnum = ((_bytes >= 48) & (_bytes <= 57)) | ((_bytes >= 65) & (_bytes <= 90)) | ((_bytes >= 97) & (_bytes <= 122))
#: For comparisons that ignore punctuation: every ASCII character but letters and digits separates words.
IS_SPACE_OR_PUNCTUATION = (_bytes < 128) & ~_is_alnum
_LOWER = np.where((_bytes >= 65) & (_bytes <= 90), _bytes + 32, _bytes).astype(np.uint8)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all bits depend on all bits."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


_LETTER = mix(np.arange(1, 257, dtype=np.uint64))[_LOWER]
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        size = max(n, _BLOCK_BYTES + 1)
        for k, base in enumerate((_BASE, _BASE_INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0], _powers[1]


def utf8_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offsets of its rows; null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    return (np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)), at


def word_hashes(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in row order, and for each row where its words begin (one entry more than rows)."""
    low, high = int(offsets[0]), int(offsets[-1])
    data, offsets = data[low:high], offsets - low
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = ~separators[data]
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    begins, ends = inside.copy(), inside
    begins[1:] &= ~inside[:-1] | first[1:-1]
    starts = np.flatnonzero(begins)
    ends = np.flatnonzero(ends & np.append(~inside[1:] | first[1:-1], True)) + 1
    hashes = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + _BLOCK_BYTES, "right")))
        base = starts[i]
        n = int(ends[j - 1] - base)
        power, inverse = _power_tables(n + 1)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_LETTER[data[base:base + n]] * power[:n], out=sums[1:])
        s, e = starts[i:j] - base, ends[i:j] - base
        hashes[i:j] = (sums[e] - sums[s]) * inverse[s]
        i = j
    return mix(hashes), np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, rows: np.ndarray, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles in text order, and for each row where its shingles begin."""
    count = np.diff(rows)
    per_row = np.where(count >= size, count - size + 1, np.minimum(count, 1))
    at = np.concatenate(([0], np.cumsum(per_row)))
    if not len(words):
        return np.zeros(0, np.uint64), at
    padded = np.concatenate((words, np.zeros(size, np.uint64)))
    rolled = np.zeros(len(words), np.uint64)
    for k in range(size):
        rolled = rolled * _BASE + padded[k:k + len(words)]
    keep = np.ones(len(words), bool)
    long_rows = np.flatnonzero(count >= size)
    tail = (rows[long_rows + 1][:, None] - np.arange(1, size)[None, :]).ravel()
    keep[tail] = False
    for r in np.flatnonzero((count > 0) & (count < size)):
        value = np.uint64(count[r])
        with np.errstate(over="ignore"):
            for w in words[rows[r]:rows[r + 1]]:
                value = value * _BASE + w
        rolled[rows[r]] = value
        keep[rows[r] + 1:rows[r + 1]] = False
    return mix(rolled[keep]), at


def row_blocks(offsets: np.ndarray, limit: int = _BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Cut rows into runs of about ``limit`` bytes, at least one row each."""
    i, n = 0, len(offsets) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + limit, "right")) - 1)
        yield i, min(j, n)
        i = min(j, n)


def shingle_sets(column: pa.Array, separators: np.ndarray = IS_SPACE) -> Iterator[np.ndarray]:
    """For each row, its distinct shingles in ascending order."""
    data, offsets = utf8_buffer(column)
    for i, j in row_blocks(offsets):
        hashes, at = shingle_hashes(*word_hashes(data, offsets[i:j + 1], separators))
        for r in range(j - i):
            yield np.unique(hashes[at[r]:at[r + 1]])
