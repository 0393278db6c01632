"""Words and windows of text columns as NumPy arrays of 64-bit hashes.

All functions work on the UTF-8 bytes of an Arrow column, so no Python string is made per word.
A word's hash is the sum of one random-looking number for each pair of byte and place in the word. Windows
of words are hashed by joining the hashes of their parts, mixed at every step, so regular patterns
cannot cancel out. Two different windows get the same 64-bit hash with a probability of about 2**-64.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes hashed at once; longer columns are worked through in slices of whole rows.
SLICE_BYTES = 1 << 18
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

#: Bytes that end a word: space and the controls from tab to carriage return.
WHITESPACE = np.zeros(256, bool)
WHITESPACE[[0x20, *range(0x09, 0x0E)]] = True
#: ASCII bytes other than digits and lower-case letters.
PUNCTUATION = np.zeros(256, bool)
PUNCTUATION[[*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]] = True


def powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def mix(value: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    value = (value ^ (value >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    value = (value ^ (value >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return value ^ (value >> np.uint64(31))


def utf8_bytes(column) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all rows one after another, and where each row starts (with a final end)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.string())
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[ends[0]:ends[-1]], ends - ends[0]


@dataclass
class Words:
    """Words of several rows: byte range and hash of each, and each row's range of words."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    rows: np.ndarray

    def __len__(self) -> int:
        return len(self.start)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.rows)

    def row_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.rows) - 1), self.counts)

    def place(self) -> np.ndarray:
        """Position of each word in its own row."""
        return np.arange(len(self)) - np.repeat(self.rows[:-1], self.counts)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Word index and hash of every run of ``width`` words inside one row."""
        if len(self) < width:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        left = np.repeat(self.rows[1:], self.counts) - np.arange(len(self))
        at = np.flatnonzero(left >= width)
        return at, range_hashes(self.hash, width)[at]


def range_hashes(codes: np.ndarray, width: int) -> np.ndarray:
    """Hash of ``codes[i:i + width]`` for each i that has so many."""
    out, size = codes, 1
    for odd in format(width, "b")[1:]:
        out, size = mix(out[:-size] * np.uint64(BASE) + out[size:]), 2 * size
        if odd == "1":
            out, size = mix(out[:-1] * np.uint64(BASE) + codes[size:]), size + 1
    return out


def repeated(keys: np.ndarray) -> np.ndarray:
    """The keys that occur more than once, sorted; some of them several times."""
    keys = np.sort(keys)
    return keys[1:][keys[1:] == keys[:-1]]


def slices(ends: np.ndarray, limit: int = SLICE_BYTES):
    """Ranges of rows of about ``limit`` bytes each; a longer row stands alone."""
    first = 0
    while first < len(ends) - 1:
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + limit, "right")) - 1)
        yield first, last
        first = last


def split_words(data: np.ndarray, ends: np.ndarray, separators: np.ndarray) -> Words:
    """Cut rows into words at the bytes marked in ``separators``."""
    starts, stops, hashes, counts = [], [], [], []
    for first, last in slices(ends):
        part = data[ends[first]:ends[last]]
        edges = ends[first:last + 1] - ends[first]
        inside = np.zeros(len(part) + 2, bool)
        np.logical_not(separators[part], out=inside[1:-1])
        new_row = np.zeros(len(part) + 1, bool)
        new_row[edges] = True
        start = np.flatnonzero(inside[1:-1] & (~inside[:-2] | new_row[:-1]))
        end = np.flatnonzero(inside[1:-1] & (~inside[2:] | new_row[1:])) + 1
        if len(start):
            place = np.arange(len(part), dtype=np.uint64)
            first_of = np.zeros(len(part), np.uint64)
            first_of[start] = start
            place -= np.maximum.accumulate(first_of)
            total = np.zeros(len(part) + 1, np.uint64)
            np.cumsum(mix(BYTE_CODES[part] + place * np.uint64(BASE)), out=total[1:])
            hashes.append(mix(total[end] - total[start]))
        starts.append(start + ends[first])
        stops.append(end + ends[first])
        counts.append(np.diff(np.searchsorted(start, edges)))
    empty = np.zeros(0, np.int64)
    return Words(np.concatenate([empty, *starts]), np.concatenate([empty, *stops]),
                 np.concatenate([np.zeros(0, np.uint64), *hashes]),
                 np.concatenate([[0], np.cumsum(np.concatenate([empty, *counts]))]).astype(np.int64))


def covered(length: int, start: np.ndarray, width) -> np.ndarray:
    """Marks the positions inside any of the ranges ``start`` to ``start + width``."""
    change = np.zeros(length + 1, np.int64)
    np.add.at(change, start, 1)
    np.add.at(change, np.asarray(start) + width, -1)
    return np.cumsum(change[:-1]) > 0


def joined_text(data: np.ndarray, ends: np.ndarray, words: Words, kept: np.ndarray) -> pa.Array:
    """The kept words of each row, joined by single spaces."""
    rows = words.row_of()[kept]
    start, end = words.start[kept], words.end[kept]
    more = np.zeros(len(rows), bool)
    more[:-1] = rows[1:] == rows[:-1]
    change = np.zeros(len(data) + 2, np.int8)
    change[start] += 1
    change[end + more] -= 1
    use = np.cumsum(change[:len(data)], dtype=np.int8) > 0
    spaced = data.copy()
    spaced[end[more]] = 0x20
    size = np.concatenate([[0], np.cumsum(np.bincount(rows, end - start + more, len(ends) - 1))])
    return pa.LargeStringArray.from_buffers(len(ends) - 1, pa.py_buffer(size.astype(np.int64)),
                                            pa.py_buffer(spaced[use]))
