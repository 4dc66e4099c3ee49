"""Vectorised helpers on the UTF-8 bytes of whole Arrow batches: words, rolling hashes, minima.

Texts stay one flat byte array with offsets, so a batch of documents is split and hashed with a
few numpy passes and no Python loop over words.  Hashes are polynomials modulo 2**64, finished
with a bit mixer; equal sequences always get equal hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}

SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True

#: Maps the letters A-Z to a-z and leaves every other byte as it is.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20


def _power(base: int, n: int) -> np.ndarray:
    known = _powers.get(base)
    if known is None or len(known) < n:
        factors = np.full(max(n, 1 << 16), base, np.uint64)
        factors[0] = 1
        known = _powers[base] = np.multiply.accumulate(factors)
    return known[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


class Rolling:
    """Hash of any slice of a sequence of integers in constant time."""

    def __init__(self, values: np.ndarray):
        self.total = np.zeros(len(values) + 1, np.uint64)
        np.cumsum((values.astype(np.uint64) + np.uint64(1)) * _power(BASE, len(values)), out=self.total[1:])

    def slices(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.total[ends] - self.total[starts]) * _power(INVERSE, len(self.total))[starts])


@dataclass
class Texts:
    """Some whole texts as one byte array; text i is data[offsets[i]:offsets[i + 1]]."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def texts_of(column: pa.Array) -> Texts:
    """The bytes of a string or binary column; a null counts as an empty text."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset: column.offset + len(column) + 1] if offsets else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8)[offsets[0]: offsets[-1]] if data else np.zeros(0, np.uint8)
    return Texts(data, offsets - offsets[0])


def string_array(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    """The string column whose value i is data[offsets[i]:offsets[i + 1]]."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data))]
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, buffers[1], buffers[2]).cast(pa.string())


def slices_of(batches: Iterator[pa.RecordBatch], size: int = 1_000_000) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about `size` text bytes, which bounds the memory of a task.

    The text is the column `text`, or that field of the struct `row`.  One longer than `size` is a batch
    of its own; texts are never cut.
    """
    for batch in batches:
        texts = batch["text"] if "text" in batch.schema.names else batch["row"].flatten()[batch["row"].type.get_field_index("text")]
        ends = texts_of(texts).offsets[1:]
        begin = 0
        while begin < len(ends):
            base = ends[begin - 1] if begin else 0
            end = max(begin + 1, int(np.searchsorted(ends, base + size, "right")))
            yield batch.slice(begin, end - begin)
            begin = end


@dataclass
class Words:
    """All words of some texts: byte ranges, hashes, and where each text's words begin."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def words_of(texts: Texts, breaks: np.ndarray = SPACES, fold: np.ndarray | None = None) -> Words:
    """Maximal runs of bytes that are no break; words never cross texts."""
    data = texts.data if fold is None else fold[texts.data]
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~breaks[data]
    cuts = texts.offsets[1:-1]
    edges = np.diff(inside)
    starts, ends = edges == 1, edges == -1
    # a word that touches the next text ends and begins again at the border
    through = cuts[(inside[cuts] == 1) & (inside[cuts + 1] == 1)]
    starts[through] = True
    ends[through] = True
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends)
    return Words(starts, ends, np.searchsorted(starts, texts.offsets), Rolling(data).slices(starts, ends))


def covered(starts: np.ndarray, width: np.ndarray | int, n: int) -> np.ndarray:
    """Which of n places lie in [s, s + width) for any of the starts."""
    change = np.zeros(n + 1, np.int32)
    np.add.at(change, starts, 1)
    np.add.at(change, np.minimum(starts + width, n), -1)
    return np.cumsum(change[:-1]) > 0
