"""Packing documents into fixed-length training sequences by harmonic classes.

A piece of length n belongs to class ``capacity // n``: that many pieces of the class fit
into one sequence, whatever their exact lengths. Each worker fills the sequences of its
classes on its own, with a fixed number of pieces each, so no document is moved.

Documents are cut first. Full sequences are cut off the front; what remains is cut at
the class sizes (a half, a third, a quarter of a sequence ...), whose sequences are
filled without padding, until the last piece is short. Short pieces waste little, as many
of them share a sequence. Sequences that a worker has not filled when its input ends are
joined where they fit together.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from .ragged import text_slices
from .tokens import encode_texts

#: Sequence ids hold the worker's number above this many bits.
_WORKER_BITS = 33


def cut_lengths(n: int, capacity: int, short: int) -> list[int]:
    """Lengths of the pieces of ``n`` ids: class sizes, then one piece of at most ``short`` ids."""
    full, rest = divmod(n, capacity)
    out = [capacity] * full
    while rest > short:
        size = capacity // -(-capacity // rest)
        out.append(size)
        rest -= size
    if rest:
        out.append(rest)
    return out


class HarmonicBins:
    """Open sequences of one worker: at most one for each class."""

    def __init__(self, capacity: int, worker: int):
        self.capacity, self.next_id = capacity, worker << _WORKER_BITS
        self.open: dict[int, list] = {}

    def add(self, piece: tuple, length: int) -> list[tuple]:
        """Place a piece; returns the placed pieces of the sequence that it completes."""
        kind = self.capacity // length
        members = self.open.setdefault(kind, [])
        members.append((piece, length))
        return self._close([self.open.pop(kind)]) if len(members) == kind else []

    def _close(self, groups: list[list]) -> list[tuple]:
        out, offset = [], 0
        for piece, length in (x for group in groups for x in group):
            out.append((*piece, self.next_id, offset))
            offset += length
        self.next_id += 1
        return out

    def finish(self) -> Iterator[list[tuple]]:
        """Join the unfinished sequences, longest first, each into the first that has room."""
        joined: list[list] = []
        for group in sorted(self.open.values(), key=lambda g: -sum(n for _, n in g)):
            size = sum(n for _, n in group)
            target = next((j for j in joined if j[0] + size <= self.capacity), None)
            if target is None:
                joined.append(target := [0, []])
            target[0] += size
            target[1].append(group)
        self.open = {}
        for _, groups in joined:
            yield self._close(groups)


def pack_documents(docs: DataFrame, vocabulary: str, text: str = "text", key: str = "doc_id",
                   capacity: int = 1024, end_id: int = 0, short: int | None = None,
                   with_ids: bool = False) -> DataFrame:
    """One row for each piece of each document, with its place in a training sequence.

    Columns: ``key``, ``start`` (ids of the document before the piece), ``length``,
    ``ids_crc32`` (of the ids as little-endian unsigned 32-bit integers), ``doc_tokens``
    (with the end id), ``sequence_id``, ``offset`` in the sequence, and with ``with_ids``
    the ``ids`` themselves. Sequences hold at most ``capacity`` ids and are to be padded
    to it. Remainders are cut until they have at most ``short`` ids (an eighth of the
    capacity by default).

    Null and empty texts consist of the end id alone. Repeated rows are packed each.
    Other columns are ignored. Works per partition, without a shuffle; a recomputed
    partition gives the same rows and sequence ids.
    """
    short = short or max(1, capacity // 8)
    fields = [T.StructField(key, docs.schema[key].dataType)] + [
        T.StructField(n, T.LongType()) for n in ("start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")]
    if with_ids:
        fields.append(T.StructField("ids", T.BinaryType()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = HarmonicBins(capacity, TaskContext.get().partitionId())
        kind = None

        def rows(placed: list[tuple]) -> pa.RecordBatch:
            doc, start, length, crc, tokens, ids, sequence, offset = zip(*placed)
            arrays = [pa.array(doc, kind)] + [pa.array(x, pa.int64()) for x in (start, length, crc, tokens, sequence, offset)]
            return pa.record_batch(arrays + [pa.array(ids, pa.binary())] * with_ids, names=[f.name for f in fields])

        for batch, data, bounds in text_slices(batches, "text"):
            kind = batch.column("key").type
            ids, offsets = encode_texts(vocabulary, data, bounds, end_id)
            raw, placed = memoryview(ids.astype("<u4").tobytes()), []
            for doc, first, last in zip(batch.column("key").to_pylist(), offsets[:-1].tolist(), offsets[1:].tolist()):
                at = first
                for length in cut_lengths(last - first, capacity, short):
                    part = raw[4 * at:4 * (at + length)]
                    placed += bins.add((doc, at - first, length, zlib.crc32(part), last - first,
                                        bytes(part) if with_ids else None), length)
                    at += length
            if placed:
                yield rows(placed)
        for placed in bins.finish():
            yield rows(placed)

    return docs.select(docs[key].alias("key"), docs[text].alias("text")).mapInArrow(run, T.StructType(fields))
