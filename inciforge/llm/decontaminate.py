"""Find benchmark passages in documents, allowing edits, by counting shared q-grams.

A passage of n characters that occurs in a text with at most k edits shares at least
n - q + 1 - k * q of its q-grams with it, and their offsets (place in the text minus
place in the passage) differ by at most k. Shared q-grams are counted in overlapping
bands of such offsets. Bands that reach the bound are verified by a banded alignment.

Characters are UTF-8 bytes here; A-Z count as a-z and every white space as a blank.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .ragged import keep_rows, ranges, text_slices

#: Shortest passages, in bytes, that are found by q-grams of each length. With an edit for every
#: ten bytes, at least one q-gram of a passage survives; still shorter ones are sought exactly.
GRAMS = {8: 40, 4: 4, 1: 1}
_SAME = np.arange(256, dtype=np.uint8)
_SAME[65:91] += 32
_SAME[9:14] = 32
_FILTER_BITS = 21
_FAR = 1 << 20


def _grams(data: np.ndarray, q: int) -> np.ndarray:
    """The q-gram that begins at each character, as one integer."""
    out = np.zeros(max(0, len(data) - q + 1), np.uint64)
    raw = data.tobytes() + bytes(8)
    for k in range(min(8, len(out))):
        out[k::8] = np.frombuffer(raw, "<u8", len(out[k::8]), k)
    return out & np.uint64((1 << 8 * q) - 1)


class PassageIndex:
    """Q-grams of passages with their places, and each passage's edit budget."""

    def __init__(self, passages: list[tuple[int, np.ndarray]], edit_rate: float, q: int):
        self.q, self.items, self.texts = q, [item for item, _ in passages], [text for _, text in passages]
        self.lengths = np.array([len(t) for t in self.texts], np.int64)
        # At higher rates, edits are bounded so that one shared q-gram at least is guaranteed.
        self.budget = np.minimum((edit_rate * self.lengths + 1e-9).astype(np.int64), (self.lengths - q) // q)
        self.needed = self.lengths - q + 1 - self.budget * q
        grams = [_grams(t, q) for t in self.texts]
        flat = np.concatenate(grams) if grams else np.zeros(0, np.uint64)
        owner = np.repeat(np.arange(len(grams)), [len(g) for g in grams])
        place = np.concatenate([np.arange(len(g)) for g in grams]) if grams else np.zeros(0, np.int64)
        order = np.argsort(flat, kind="stable")
        self.keys, self.first, self.count = np.unique(flat[order], return_index=True, return_counts=True)
        self.owner, self.place = owner[order], place[order]
        self.maybe = np.zeros(1 << _FILTER_BITS, bool)
        self.maybe[self._slot(self.keys)] = True

    @staticmethod
    def _slot(grams: np.ndarray) -> np.ndarray:
        return (grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _FILTER_BITS)

    def candidates(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
        """Text, passage and first offset of every band that holds enough shared q-grams."""
        grams = _grams(data, self.q)
        at = np.flatnonzero(self.maybe[self._slot(grams)])
        none = np.zeros(0, np.int64)
        if not len(at) or not len(self.keys):
            return none, none, none
        found = np.minimum(np.searchsorted(self.keys, grams[at]), len(self.keys) - 1)
        same = self.keys[found] == grams[at]
        at, found = at[same], found[same]
        document = np.searchsorted(bounds, at, "right") - 1
        local = at - bounds[document] + _FAR
        entry = ranges(self.first[found], self.count[found])
        document, local = np.repeat(document, self.count[found]), np.repeat(local, self.count[found])
        passage = self.owner[entry]
        offset = local - self.place[entry]
        # Bands of twice the width in which matches lie, each half overlapping the next one.
        width = 2 * self.budget[passage] + 1
        half = offset // width
        pair = document * len(self.items) + passage
        order = np.lexsort((half, pair))
        pair, half = pair[order], half[order]
        sizes_at = np.flatnonzero(np.append(True, (pair[1:] != pair[:-1]) | (half[1:] != half[:-1])))
        pair, half, sizes = pair[sizes_at], half[sizes_at], np.diff(np.append(sizes_at, len(order)))
        following = np.zeros(len(half), np.int64)
        joined = np.flatnonzero((np.diff(pair) == 0) & (np.diff(half) == 1))
        following[joined] = sizes[joined + 1]
        passage, document = passage[order[sizes_at]], document[order[sizes_at]]
        good = np.flatnonzero(sizes + following >= self.needed[passage])
        # Repeated phrases share one q-gram of the passage often; the bound is on different ones.
        different = [len(np.unique(self.place[entry[order[a:a + n]]])) for a, n in zip(sizes_at[good].tolist(), (sizes + following)[good].tolist())]
        good = good[np.array(different, np.int64) >= self.needed[passage[good]]]
        start = half * (2 * self.budget[passage] + 1) - _FAR
        return document[good], passage[good], start[good]


def align(passage: np.ndarray, text: np.ndarray, budget: int) -> tuple[int, int, int] | None:
    """Best occurrence of ``passage`` in ``text`` as (edits, start, end), if within ``budget``.

    A cell of the band is an offset between passage and text. An occurrence begins at an
    offset from 0 to the difference of the lengths, give or take the budget, and strays from
    there by no more than the budget.
    """
    n, m = len(passage), len(text)
    exact = text.tobytes().find(passage.tobytes())
    if exact >= 0 or not budget:
        return (0, exact, exact + n) if exact >= 0 else None
    offset = np.arange(-2 * budget, max(m - n, 0) + 2 * budget + 1)
    steps, width = np.arange(len(offset)), len(offset)
    letters = np.full(n + width + m, 256, np.int16)  # 256 equals nothing
    letters[2 * budget:2 * budget + m] = text
    inside = (offset >= 0) & (offset <= m)
    cost, begin = np.where(inside, 0, _FAR), offset
    for i in range(n):
        changed = cost + (letters[i:i + width] != passage[i])
        skipped = np.append(cost[1:] + 1, _FAR)
        take = changed <= skipped
        new, source = np.where(take, changed, skipped), np.where(take, begin, np.append(begin[1:], 0))
        end = offset + i + 1
        new[(end < 0) | (end > m)] = _FAR
        # Skipped characters of the text: the cheapest cell to the left plus the distance.
        reach = (new - steps) * width + steps[::-1]
        left = width - 1 - np.minimum.accumulate(reach) % width
        cost, begin = new[left] + steps - left, source[left]
        cost[(end < 0) | (end > m)] = _FAR
        if cost.min() > budget:
            return None
    best = int(cost.argmin())
    return int(cost[best]), int(begin[best]), int(offset[best]) + n


def occurrences(indexes: list[PassageIndex], raw: np.ndarray, bounds: np.ndarray) -> list[tuple]:
    """Text, item, fewest edits, start and end in bytes of every passage that occurs in a text."""
    data, out = _SAME[raw], []
    for index in indexes:
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        for d, p, start in zip(*(x.tolist() for x in index.candidates(data, bounds))):
            budget, passage = int(index.budget[p]), index.texts[p]
            low = max(0, start - budget)
            high = min(int(bounds[d + 1] - bounds[d]), start + len(passage) + 5 * budget + 4)
            hit = align(passage, data[bounds[d] + low:bounds[d] + high], budget)
            if hit and (hit[0], low + hit[1]) < best.get((d, p), (_FAR, 0))[:2]:
                best[d, p] = (hit[0], low + hit[1], low + hit[2])
        out += [(d, index.items[p], *hit) for (d, p), hit in best.items()]
    return out


def _passages(items: list[tuple[int, bytes]], length: int) -> Iterator[tuple[int, np.ndarray]]:
    for item, text in items:
        text = _SAME[np.frombuffer(text, np.uint8)]
        parts = max(1, round(len(text) / length))
        cuts = [len(text) * i // parts for i in range(parts + 1)]
        yield from ((item, text[a:b]) for a, b in zip(cuts, cuts[1:]) if b > a)


def _indexes(benchmark: DataFrame, text: str, item: str, edit_rate: float, passage: int, block_items: int) -> Iterator[list[PassageIndex]]:
    """The benchmark's texts in blocks, each small enough to be sent to every worker, with an index per length of q-gram."""
    # The columns are renamed on the way, so clashing names do not matter.
    asked = benchmark.select(benchmark[item].alias("item"), F.encode(benchmark[text], "utf-8").alias("text")).where("text is not null").distinct()
    rows = ((r["item"], bytes(r["text"])) for r in asked.toLocalIterator())
    while block := list(islice(rows, block_items)):
        by_q: dict[int, list] = {}
        for item, part in _passages(sorted(block, key=str), passage):
            by_q.setdefault(next(q for q, shortest in GRAMS.items() if len(part) >= shortest), []).append((item, part))
        yield [PassageIndex(parts, edit_rate, q) for q, parts in by_q.items()]


def find_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", key: str = "doc_id",
                  item: str = "item_id", edit_rate: float = 0.1, passage: int = 512,
                  block_items: int = 20_000) -> DataFrame:
    """Occurrences of benchmark texts in documents: ``key``, ``item``, ``start``, ``end``, ``edits``.

    At most ``edit_rate`` edits per character are allowed. Benchmark texts much longer than
    ``passage`` are cut into passages that are sought one by one. ``start`` and ``end`` are
    code points of the document. Each document and passage appear once, with the
    occurrence of fewest edits. Null and empty texts match nothing. Benchmark texts under ten
    bytes have no edit to spare at the default rate, so they are found exactly or not at all.
    The benchmark is a query set that is compared with all documents in blocks of
    ``block_items`` texts.
    """
    schema = T.StructType([T.StructField(key, docs.schema[key].dataType), T.StructField(item, benchmark.schema[item].dataType),
                           *(T.StructField(n, T.LongType()) for n in ("start", "end", "edits"))])

    def scan(indexes: list[PassageIndex]) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for rows, raw, bounds in text_slices(batches, "text", 4 << 20):
                if found := occurrences(indexes, raw, bounds):
                    points = np.append(0, np.cumsum((raw & 0xC0) != 0x80))
                    places = [[int(points[bounds[x[0]] + x[i]] - points[bounds[x[0]]]) for x in found] for i in (3, 4)]
                    yield pa.record_batch([rows.column("key").take(pa.array([x[0] for x in found])), pa.array([x[1] for x in found]),
                                           *map(pa.array, places), pa.array([x[2] for x in found])], names=schema.names)

        return docs.select(docs[key].alias("key"), docs[text].alias("text")).mapInArrow(run, schema)

    found = [scan(indexes) for indexes in _indexes(benchmark, text, item, edit_rate, passage, block_items)]
    return reduce(DataFrame.unionAll, found) if found else docs.sparkSession.createDataFrame([], schema)


def without_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
                     edit_rate: float = 0.1, passage: int = 512, block_items: int = 20_000) -> DataFrame:
    """The documents, with all their columns, in which :func:`find_passages` finds nothing."""
    for indexes in _indexes(benchmark, text, item, edit_rate, passage, block_items):
        def clean(raw: np.ndarray, bounds: np.ndarray, indexes: list[PassageIndex] = indexes) -> np.ndarray:
            keep = np.ones(len(bounds) - 1, bool)
            keep[[x[0] for x in occurrences(indexes, raw, bounds)]] = False
            return keep

        docs = keep_rows(docs, clean, text)
    return docs
