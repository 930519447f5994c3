"""Alignment of two tokenizers' tokens over the same bytes.

The two token sequences of a text end at ascending byte offsets. Where both have an end,
a group of tokens closes. Both lists of ends are merged along a path that takes the smaller
end each time. Diagonals at equal distances cut this path into pieces of equal work, however
the ends are spread; a binary search on each diagonal finds where the path crosses it. The
pieces are merged independently of each other, all in the same vector steps, and emit the
ends that both lists have. A group that spans several pieces is put together from the ends
before and after it.

How often two tokens end together is summed over the corpus. Of two tokens that do, one's
bytes end with the other's, so the vocabularies alone bound the number of such pairs, and
the table of their counts can be sent to every task.
"""

from __future__ import annotations

import functools
import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .ragged import WordValues, chunks, sums, text_slices
from .token_counts import PieceMerges

_SPACE = "▁"


def merge_cuts(a: np.ndarray, b: np.ndarray, work: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the merge path of the ascending ``a`` and ``b`` crosses every ``work``-th diagonal.

    Returns how many elements of each list lie before each crossing, the path's two ends
    included. Of equal elements, that of ``a`` comes first.
    """
    diagonal = np.append(np.arange(0, len(a) + len(b), work), len(a) + len(b))
    low, high = np.maximum(0, diagonal - len(b)), np.minimum(diagonal, len(a))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        before = np.zeros(len(low), bool)
        before[open_] = a[middle[open_]] <= b[diagonal[open_] - middle[open_] - 1]
        low, high = np.where(open_ & before, middle + 1, low), np.where(open_ & ~before, middle, high)
    return low, diagonal - low


def common_ends(a: np.ndarray, b: np.ndarray, work: int = 64) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``a`` and in ``b`` of the values that both have; both ascend strictly."""
    if not len(a) or not len(b):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    cut_a, cut_b = merge_cuts(a, b, work)
    i, j = cut_a[:-1].copy(), cut_b[:-1].copy()
    last_b = cut_b[1:]
    a, b = np.append(a, np.iinfo(np.int64).max), np.append(b, np.iinfo(np.int64).max)
    met = np.zeros((len(i), work), bool)
    at = np.zeros((len(i), work), np.int32)
    for step in range(work):
        first = a[i] <= b[j]
        # An equal element of a has just been taken, by this piece or by the one before it.
        met[:, step] = ~first & (a[i - 1] == b[j]) & (i > 0) & (j < last_b)
        at[:, step] = j
        i += first
        j += ~first
        np.minimum(i, len(a) - 1, out=i)
        np.minimum(j, len(b) - 1, out=j)
    in_b = at[met].astype(np.int64)
    return np.searchsorted(a, b[in_b]), in_b


class TokenPair:
    """Two vocabularies: a byte-level one (A) and one of pieces with byte fallback (B)."""

    def __init__(self, path_a: str, path_b: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        import sentencepiece
        from tokenizers import Tokenizer
        self.a = Tokenizer.from_file(path_a)
        self.a.no_truncation()
        self.a.no_padding()
        self.a.encode_special_tokens = True
        # Texts come in chunks that hold their leading space, so the model must not add one. Serialised
        # messages merge when put together: field 3 (normalizer_spec) gets field 3 (add_dummy_prefix) = false.
        model = sentencepiece.SentencePieceProcessor(model_file=path_b).serialized_model_proto()
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model + bytes([3 << 3 | 2, 2, 3 << 3, 0]))
        self.size_a, self.size_b = self.a.get_vocab_size(with_added_tokens=True), self.b.get_piece_size()
        self.bytes_a = self._byte_level()
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace(_SPACE, " ").encode()
                        for i, p in enumerate(map(self.b.id_to_piece, range(self.size_b)))]
        self.length_a, self.length_b = (np.array([len(x) for x in v], np.int64) for v in (self.bytes_a, self.bytes_b))
        self.joined = PieceMerges(path_b).joined
        self.chunks = WordValues(self._encode)

    def _byte_level(self) -> list[bytes]:
        # Printable bytes stand for themselves; the others are numbered from 256 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
        out = [b""] * self.size_a
        for token, i in self.a.get_vocab(with_added_tokens=True).items():
            out[i] = bytes(of[c] for c in token) if all(c in of for c in token) else token.encode()
        return out

    def _encode(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of A, then those of B plus ``size_a``. A chunk whose bytes they don't give has one impossible id."""
        texts, values, counts = words.to_pylist(), [], []
        for text, a, b in zip(texts, self.a.encode_batch_fast(texts, add_special_tokens=False), self.b.encode(texts, num_threads=1)):
            raw = text.encode()
            right = b"".join(self.bytes_a[i] for i in a.ids) == raw == b"".join(self.bytes_b[i] for i in b)
            part = [*a.ids, *(i + self.size_a for i in b)] if right else [self.size_a + self.size_b]
            values += part
            counts.append(len(part))
        return np.array(values, np.int64), np.array(counts, np.int64)

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids of A and of B of all texts, and how many of each a text has."""
        filled = np.diff(bounds) > 0
        data, bounds = np.insert(data, bounds[:-1][filled], 32), bounds + np.append(0, np.cumsum(filled))
        array, text_bounds = chunks(data, bounds, joined=self.joined)
        values, counts = self.chunks.lookup(array)
        lengths = sums(counts, text_bounds)
        starts = np.append(0, np.cumsum(lengths))
        wrong = sums(values == self.size_a + self.size_b, starts) > 0
        if wrong.any():
            values, lengths = values[~np.repeat(wrong, lengths)], np.where(wrong, 0, lengths)
            starts = np.append(0, np.cumsum(lengths))
        of_b = values >= self.size_a
        n_b = sums(of_b, starts)
        return values[~of_b], values[of_b] - self.size_a, lengths - n_b, n_b


@functools.cache
def _token_pair(path_a: str, path_b: str) -> TokenPair:
    return TokenPair(path_a, path_b)


@functools.cache
def _digits(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The decimal digits of all ids below ``size``, left-aligned, and their number."""
    text = [str(i).encode() for i in range(size)]
    width = len(text[-1]) + 1
    return np.frombuffer(b"".join(x.ljust(width) for x in text), np.uint8).reshape(-1, width), np.array([len(x) for x in text])


def _group_texts(a: np.ndarray, b: np.ndarray, end_a: np.ndarray, end_b: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Bytes ``a1,a2|b1;`` of all groups, which close behind the places ``end_a`` and ``end_b``; the offset behind each group."""
    n_a, n_b = np.diff(end_a, prepend=-1), np.diff(end_b, prepend=-1)
    last = np.cumsum(n_a + n_b) - 1
    of_b = np.repeat(np.tile([False, True], len(last)), np.stack([n_a, n_b], 1).ravel())
    ids = np.zeros(len(of_b), np.int64)
    ids[~of_b], ids[of_b] = a, b
    digits, width = _digits(size)
    cells, used = digits[ids], width[ids]
    after = np.full(len(ids), ord(","), np.uint8)
    after[last], after[last - n_b] = ord(";"), ord("|")
    cells[np.arange(len(ids)), used] = after
    return cells[np.arange(cells.shape[1]) <= used[:, None]], np.cumsum(used + 1)[last]


def align_tokens(docs: DataFrame, vocabulary_a: str, vocabulary_b: str, path: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Per row, how the tokens of two vocabularies fit together in its text.

    ``vocabulary_a`` is a byte-level tokenizer file and ``vocabulary_b`` a model of pieces
    with byte fallback, both readable on every executor. A space is put before each text.
    Tokens are cut into groups where both vocabularies end a token; the two tokens that end
    a group are linked. Columns: ``key``, ``n_a``, ``n_b`` (tokens), ``n_groups``,
    ``n_links``, ``n_best`` (links whose pair is the most frequent of the corpus for its B
    token, ties included), ``count_sum`` (of the links' counts in the corpus) and
    ``groups_sha256`` (of the groups' ids, as ``a1,a2|b1;a3|b2,b3``).

    Null and empty texts have no tokens, nor do texts that the tokens do not spell out
    again, as those with U+2581. Their figures are zero and their digest is empty. Strings
    of special tokens are plain text. Repeated rows count each; other columns are ignored.
    The links are written to ``path``, four bytes each, so that texts are encoded only once.
    """
    spark = docs.sparkSession
    pair = _token_pair(vocabulary_a, vocabulary_b)
    size_b, kind = pair.size_b, np.min_scalar_type(pair.size_a * pair.size_b)

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = _token_pair(vocabulary_a, vocabulary_b)
        for rows, data, bounds in text_slices(batches, "text"):
            a, b, n_a, n_b = both.encode(data, bounds)
            end_a, end_b = common_ends(np.cumsum(both.length_a[a]), np.cumsum(both.length_b[b]))
            links = (a[end_a] * size_b + b[end_b]).astype(kind)
            letters, behind = _group_texts(a, b, end_a, end_b, max(both.size_a, size_b)) if len(links) else (np.zeros(0, np.uint8), end_a)
            # Texts end where both vocabularies end a token, so no group spans two of them.
            cuts = np.searchsorted(end_a, np.append(0, np.cumsum(n_a)))
            places = np.append(0, behind)[cuts].tolist()
            spelled, packed = memoryview(letters), memoryview(links.tobytes())
            yield pa.record_batch(
                [rows.column("key"), pa.array(n_a), pa.array(n_b),
                 pa.array([bytes(packed[kind.itemsize * i:kind.itemsize * j]) for i, j in zip(cuts.tolist(), cuts[1:].tolist())], pa.binary()),
                 pa.array([hashlib.sha256(spelled[i:j - 1]).hexdigest() if i < j else "" for i, j in zip(places, places[1:])])],
                names=linked.names)

    linked = T.StructType([T.StructField("key", docs.schema[key].dataType), T.StructField("n_a", T.LongType()), T.StructField("n_b", T.LongType()),
                           T.StructField("links", T.BinaryType()), T.StructField("groups_sha256", T.StringType())])
    docs.select(docs[key].alias("key"), docs[text].alias("text")).mapInArrow(link, linked).write.mode("errorifexists").parquet(path)
    stored = spark.read.schema(linked).parquet(path)
    pairs, counts, best = _pair_counts(stored, kind, size_b)

    def sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                rows = batch.slice(at, 500)
                links = [np.frombuffer(x.as_buffer(), kind) for x in rows.column("links")]
                n = np.array([len(x) for x in links])
                found, cuts = np.searchsorted(pairs, np.concatenate(links)), np.append(0, np.cumsum(n))
                yield pa.record_batch([*(rows.column(c) for c in ("key", "n_a", "n_b")), pa.array(n), pa.array(n), pa.array(sums(best[found], cuts)),
                                       pa.array(sums(counts[found], cuts)), rows.column("groups_sha256")], names=result.names)

    result = T.StructType([T.StructField(key, docs.schema[key].dataType), *(T.StructField(c, T.LongType()) for c in (
        "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")), linked["groups_sha256"]])
    return stored.mapInArrow(sum_up, result)


def _pair_counts(stored: DataFrame, kind: np.dtype, size_b: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All linked pairs in ascending order, their counts, and whether a pair has the highest count of its B token.

    There are fewer pairs than both vocabularies' tokens have bytes together.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts = np.zeros(0, kind), np.zeros(0, np.int64)
        for batch in batches:
            new = np.sort(np.concatenate([np.frombuffer(x.as_buffer(), kind) for x in batch.column("links")] or [pairs[:0]]))
            first = np.flatnonzero(np.append(True, new[1:] != new[:-1])[:len(new)])
            pairs, place = np.unique(np.concatenate([pairs, new[first]]), return_inverse=True)
            counts = np.bincount(place, np.concatenate([counts, np.diff(np.append(first, len(new)))]), len(pairs)).astype(np.int64)
        yield pa.record_batch([pa.array(pairs.astype(np.int64)), pa.array(counts)], names=["pair", "n"])

    summed = stored.select("links").mapInArrow(count, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    pairs, counts = (np.asarray(summed[c]).astype(np.int64) for c in ("pair", "n"))
    order = np.argsort(pairs)
    pairs, counts = pairs[order], counts[order]
    highest = np.zeros(size_b, np.int64)
    np.maximum.at(highest, pairs % size_b, counts)
    return pairs.astype(kind), counts, (counts == highest[pairs % size_b]).astype(np.int64)
