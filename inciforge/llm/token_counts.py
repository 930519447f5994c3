"""Token counts of texts under a byte-pair vocabulary of pieces, by rank-synchronous merging.

Distinct pre-tokens lie side by side in one flat array of symbols. In every step each
pre-token merges its best-ranked pair, all of them at once; pre-tokens without a known
pair are finished and leave the array. The surviving symbols are the tokens. Characters
outside the vocabulary count as one token per UTF-8 byte.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from .ragged import WordValues, chunks, sums, text_slices

_SPACE = "▁"
_NONE = np.int32(np.iinfo(np.int32).max)


class PieceMerges:
    """Merge table of a sentencepiece BPE model with byte fallback and a leading space."""

    def __init__(self, path: str):
        import sentencepiece
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        ranked = {model.id_to_piece(i): -model.get_score(i) for i in range(size)
                  if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))}
        scores = sorted(set(ranked.values()))
        rank_of = {score: i for i, score in enumerate(scores)}
        # Symbols 0-4: unknown characters by their UTF-8 length. Then pieces and further characters.
        symbols = {p: i + 5 for i, p in enumerate(ranked)}
        for piece in ranked:
            for c in piece:
                symbols.setdefault(c, len(symbols) + 5)
        self.tokens = np.ones(len(symbols) + 5, np.int64)
        self.tokens[:5] = range(5)
        for s, i in symbols.items():
            if s not in ranked:
                self.tokens[i] = len(s.encode())
        points = np.arange(0x110000)
        self.symbol = (1 + (points >= 0x80) + (points >= 0x800) + (points >= 0x10000)).astype(np.int32)
        for s, i in symbols.items():
            if len(s) == 1:
                self.symbol[ord(s)] = i
        self.symbol[32] = self.symbol[ord(_SPACE)]
        pairs = {(symbols[p[:k]], symbols[p[k:]]): (rank_of[r], symbols[p])
                 for p, r in ranked.items() for k in range(1, len(p)) if p[:k] in symbols and p[k:] in symbols}
        keys = np.array([(a << 32) | b for a, b in pairs], np.int64)
        order = np.argsort(keys)
        found = np.array(list(pairs.values()), np.int32).reshape(-1, 2)[order]
        self.keys = np.append(keys[order], np.iinfo(np.int64).max)
        self.rank, self.merged = np.append(found[:, 0], _NONE), np.append(found[:, 1], 0).astype(np.int32)
        # Ranks after whose merge a pair of the same or a better rank can arise: one merge at a time.
        own = np.full(len(symbols) + 5, -1)
        for p, r in ranked.items():
            own[symbols[p]] = rank_of[r]
        self.single = np.zeros(len(scores) + 1, bool)
        for (a, b), (r, _) in pairs.items():
            for part in (a, b):
                if own[part] >= r and len(ranked) and self.tokens[part] == 1:
                    self.single[own[part]] = True
        white = {_SPACE: 32} | {chr(c): c for c in b"\t\n\v\f\r "}
        #: White space that some piece has behind another character, so that texts can't be cut before it.
        self.joined = bytes({white[b] for p in ranked for a, b in zip(p, p[1:]) if b in white and a not in white})
        self.longest_space = max((len(p) for p in ranked if set(p) == {_SPACE}), default=1)

    def _pairs(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        key = (left.astype(np.int64) << 32) | right
        at = np.searchsorted(self.keys, key)
        hit = self.keys[at] == key
        return np.where(hit, self.rank[at], _NONE), self.merged[at]

    def _interfering(self, sym, first, rank, made, hit) -> np.ndarray:
        """The merges at ``hit`` that would form a pair of the same or a better rank beside them."""
        after = sym.copy()
        after[hit] = made[hit]
        hit = hit[self.single[rank[hit]]]
        padded = np.append(first, [True, True])
        out = np.zeros(len(hit), bool)
        left = np.flatnonzero(~first[hit])
        right = np.flatnonzero(~padded[hit + 2])
        for at, a, b in ((left, sym[hit[left] - 1], made[hit[left]]),
                         (right, made[hit[right]], sym[hit[right] + 2]),
                         (right, made[hit[right]], after[hit[right] + 2])):
            out[at] |= self._pairs(a, b)[0] <= rank[hit[at]]
        return hit[out]

    def count(self, words: pa.Array) -> np.ndarray:
        """Number of tokens of each non-empty string, a space standing for a word start."""
        offsets = np.frombuffer(words.buffers()[1], np.int32)[words.offset:words.offset + len(words) + 1]
        data = np.frombuffer(words.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
        heads = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        starts = heads[offsets[:-1] - offsets[0]]
        points = np.frombuffer(data.tobytes().decode("utf-8", "surrogatepass").encode("utf-32-le", "surrogatepass"), np.uint32)
        sym = self.symbol[points]
        owner = np.zeros(len(sym), np.int64)
        owner[starts[1:]] = 1
        owner = np.cumsum(owner)
        first = np.zeros(len(sym), bool)
        first[starts] = True
        # A run of spaces merges from the left into its longest piece, which then stays as it is.
        space = sym == self.symbol[32]
        begin = np.maximum.accumulate(np.where(space & ~np.concatenate([[False], space[:-1] & ~first[1:]]), np.arange(len(sym)), 0))
        run = np.arange(len(sym)) - begin
        first |= space & (run > 0) & (run % self.longest_space == 0)
        total = np.zeros(len(words), np.int64)
        rank, made = np.full(len(sym), _NONE, np.int32), np.zeros(len(sym), np.int32)
        joined = np.flatnonzero(~first[1:])
        rank[joined], made[joined] = self._pairs(sym[joined], sym[joined + 1])
        while len(sym):
            heads = np.flatnonzero(first)
            best = np.minimum.reduceat(rank, heads)
            lengths = np.diff(np.append(heads, len(sym)))
            done = best == _NONE
            if done.any():
                out = np.repeat(done, lengths)
                total += np.bincount(owner[out], self.tokens[sym[out]], len(words)).astype(np.int64)
                stay = ~out
                sym, owner, first, rank, made = sym[stay], owner[stay], first[stay], rank[stay], made[stay]
                best, lengths = best[~done], lengths[~done]
                if not len(sym):
                    break
            hit = np.flatnonzero(rank == np.repeat(best, lengths))
            # Of overlapping pairs every second one merges, from the left.
            new = np.concatenate([[True], np.diff(hit) > 1])
            hit = hit[(np.arange(len(hit)) - np.maximum.accumulate(np.where(new, np.arange(len(hit)), 0))) % 2 == 0]
            unsafe = self._interfering(sym, first, rank, made, hit)
            if len(unsafe):
                sequence = np.cumsum(first)
                alone = np.zeros(sequence[-1] + 1, bool)
                alone[sequence[unsafe]] = True
                sequence = sequence[hit]
                hit = hit[~alone[sequence] | np.concatenate([[True], sequence[1:] != sequence[:-1]])]
            sym[hit] = made[hit]
            keep = np.ones(len(sym), bool)
            keep[hit + 1] = False
            place = np.cumsum(keep) - 1
            sym, owner, first, rank, made = sym[keep], owner[keep], first[keep], rank[keep], made[keep]
            at = place[hit]
            near = np.unique(np.concatenate([at, at[~first[at]] - 1]))
            last = near + 1 == len(sym)
            follow = np.where(last, near, near + 1)
            joined = ~last & ~first[follow]
            rank[near] = _NONE
            near = near[joined]
            rank[near], made[near] = self._pairs(sym[near], sym[near + 1])
        return total


@functools.cache
def _counts(path: str) -> tuple[WordValues, bytes]:
    merges = PieceMerges(path)

    def compute(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return merges.count(words), np.ones(len(words), np.int64)

    return WordValues(compute), merges.joined


def _with_leading_space(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    filled = np.diff(bounds) > 0
    return (np.insert(data, bounds[:-1][filled], 32),
            bounds + np.concatenate([[0], np.cumsum(filled)]))


def count_tokens(docs: DataFrame, vocabulary: str, text: str = "text", key: str = "doc_id",
                 limit: int = 4096) -> DataFrame:
    """Per document: ``n_bytes`` (UTF-8), ``n_tokens`` and whether they exceed ``limit``.

    ``vocabulary`` is the path of a sentencepiece BPE model, readable on every executor.
    Null and empty texts have no bytes and no tokens; repeated rows are counted each.
    Other columns are ignored. Works per partition, without a shuffle.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in text_slices(batches, "text"):
            store, joined = _counts(vocabulary)
            array, text_bounds = chunks(*_with_leading_space(data, bounds), joined=joined)
            codes = store.codes(array)  # may grow the store, so it comes before the values
            tokens = sums(store.values[codes], text_bounds)
            yield pa.record_batch([rows.column("key"), pa.array(np.diff(bounds)), pa.array(tokens), pa.array(tokens > limit)],
                                  names=[key, "n_bytes", "n_tokens", "over_limit"])

    schema = T.StructType([T.StructField(key, docs.schema[key].dataType), T.StructField("n_bytes", T.LongType()),
                           T.StructField("n_tokens", T.LongType()), T.StructField("over_limit", T.BooleanType())])
    return docs.select(docs[key].alias("key"), docs[text].alias("text")).mapInArrow(run, schema)
