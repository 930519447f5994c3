"""Text columns as flat numpy arrays: slices, word boundaries, hashes and memoised word values.

A batch of texts is one byte array plus the offsets at which each text begins. Nulls
count as empty texts. Batches are handed on in slices of bounded size, so memory does
not depend on how many or how long the texts of a partition are; a single text longer
than a slice forms a slice of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

#: Bytes of text handled at once.
SLICE_BYTES = 2 << 20

_WHITE = np.zeros(256, bool)
_WHITE[[9, 10, 11, 12, 13, 32]] = True
_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = True
_STOP = np.zeros(256, bool)
_STOP[[ord(c) for c in ",.!?;:"]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_M1, _M2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def text_slices(batches: Iterator[pa.RecordBatch], text: str = "text",
                limit: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut batches into slices of about ``limit`` text bytes.

    Yields the slice's rows, its text bytes and the ``rows + 1`` offsets of the texts.
    """
    for batch in batches:
        column = pc.fill_null(batch.column(text), "")
        if not len(column):
            continue
        offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1]
        data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
        at = 0
        while at < len(column):
            end = int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1
            end = min(max(end, at + 1), len(column))
            yield batch.slice(at, end - at), data[offsets[at]:offsets[end]], (offsets[at:end + 1] - offsets[at]).astype(np.int64)
            at = end


def keep_rows(docs: DataFrame, keep: Callable[[np.ndarray, np.ndarray], np.ndarray], text: str = "text") -> DataFrame:
    """The rows of ``docs``, with all columns, for which ``keep(data, bounds)`` is true."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in text_slices(batches, text):
            yield rows.filter(pa.array(keep(data, bounds)))

    return docs.mapInArrow(run, docs.schema)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a finaliser with full avalanche)."""
    x = (x ^ (x >> np.uint64(30))) * _M1
    x = (x ^ (x >> np.uint64(27))) * _M2
    return x ^ (x >> np.uint64(31))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)
_POWERS = np.full(256, 0xD6E8FEB86659FD93, np.uint64).cumprod()


def _powers(n: int) -> np.ndarray:
    global _POWERS
    if n > len(_POWERS):
        _POWERS = np.full(n, 0xD6E8FEB86659FD93, np.uint64).cumprod()
    return _POWERS


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the words of each text, and the offsets of the texts in them.

    A word is a run of bytes other than ASCII white space; A-Z count as a-z.
    """
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    solid = ~_WHITE[data]
    first = solid.copy()
    first[1:] &= ~solid[:-1]
    inner = bounds[(bounds > 0) & (bounds < len(data))]
    first[inner] = solid[inner]
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    place = np.arange(len(data), dtype=np.int64)
    place -= np.repeat(np.concatenate([[0], starts[1:]]), np.diff(np.concatenate([[0], starts[1:], [len(data)]])))
    place[:starts[0]] = 0
    value = _BYTE_VALUE[_LOWER[data]] * _powers(int(place.max()) + 1)[place]
    value[~solid] = 0
    return mix(np.add.reduceat(value, starts)), np.searchsorted(starts, bounds)


def chunks(data: np.ndarray, bounds: np.ndarray, at_stops: bool = False, joined: bytes = b"") -> tuple[pa.Array, np.ndarray]:
    """Cut texts where ASCII white space follows a non-space character.

    Every byte belongs to one chunk, so white space leads the chunk of the word behind it.
    With ``at_stops``, also between a letter and the punctuation after it. Such places are
    token boundaries for the usual split patterns, so chunks can be encoded one by one. A
    cut is left out behind characters that may be non-ASCII white space, and before the
    white space in ``joined``, which a vocabulary has in one token with what precedes it.
    Returns the chunks and the offsets of the texts in them.
    """
    cut = np.zeros(len(data) + 1, bool)
    if len(data) > 1:
        white = _WHITE[data]
        cut[1:-1] = white[1:] & ~white[:-1]
        for c in joined:
            cut[1:-1] &= data[1:] != c
        if at_stops:
            cut[1:-1] |= _LETTER[data[:-1]] & _STOP[data[1:]]
        odd = np.flatnonzero(cut[1:-1] & (data[:-1] >= 0x80)) + 1
        if len(odd):
            two, three = data[np.maximum(odd - 2, 0)], data[np.maximum(odd - 3, 0)]
            wide = ((two == 0xC2) & np.isin(data[odd - 1], (0x85, 0xA0))) | ((three >= 0xE1) & (three <= 0xE3))
            cut[odd[wide]] = False
    cut[bounds] = True
    places = np.flatnonzero(cut).astype(np.int32)
    if len(places) < 2:
        return pa.array([], pa.string()), np.zeros(len(bounds), np.int64)
    array = pa.Array.from_buffers(pa.string(), len(places) - 1, [None, pa.py_buffer(places), pa.py_buffer(data)])
    return array, np.searchsorted(places, bounds)


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The concatenation of ``start .. start + count - 1`` for every pair."""
    total = int(counts.sum())
    before = np.cumsum(counts) - counts
    return np.repeat(starts - before, counts) + np.arange(total, dtype=np.int64)


class WordValues:
    """Integer lists computed once for each distinct string and kept for later batches.

    ``compute`` takes an Arrow string array and returns the concatenated values and the
    number of values of each string. At most ``limit`` strings are kept; then the store
    starts anew, which costs time but changes no result.
    """

    def __init__(self, compute: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]], limit: int = 500_000):
        self.compute, self.limit = compute, limit
        self.clear()

    def clear(self) -> None:
        self.words = pa.array([], pa.string())
        self.values, self.counts = np.zeros(0, np.int32), np.zeros(0, np.int32)

    def codes(self, array: pa.Array) -> np.ndarray:
        """The place of each string in the store, adding those it lacks."""
        coded = array.dictionary_encode()
        if len(self.words) > self.limit:
            self.clear()
        at = pc.index_in(coded.dictionary, value_set=self.words)
        if at.null_count:
            new = coded.dictionary.filter(pc.is_null(at))
            values, counts = self.compute(new)
            place = np.asarray(pc.fill_null(at, -1))
            place = np.where(place < 0, len(self.words) + np.cumsum(place < 0) - 1, place)
            self.words = pa.concat_arrays([self.words, new])
            self.values = np.concatenate([self.values, values.astype(np.int32)])
            self.counts = np.concatenate([self.counts, counts.astype(np.int32)])
        else:
            place = np.asarray(at)
        return place[np.asarray(coded.indices)]

    def lookup(self, array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Concatenated values of all strings, and the number of values of each."""
        codes = self.codes(array)
        starts = np.cumsum(self.counts, dtype=np.int64) - self.counts
        counts = self.counts[codes].astype(np.int64)
        return self.values[ranges(starts[codes], counts)], counts


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values[bounds[i]:bounds[i + 1]]`` for every i, zero where empty."""
    total = np.concatenate([[0], np.cumsum(values)])
    return total[bounds[1:]] - total[bounds[:-1]]
