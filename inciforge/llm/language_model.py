"""Katz backoff language model: counted, stored and evaluated in blocks.

A word's probability after another is its discounted pair count, or, for an unseen pair,
the previous word's backoff weight times the word's own probability. That in turn is its
discounted count, or the mass left for unknown words. Discounts are Good-Turing estimates
(Katz, 1987), and backoff weights make the probabilities after each word sum to one.

Every word of the corpus has pairs of its own, however rare it is. Pairs are counted under
the full hashes of both words, spread by pair. Then they are held in a table partitioned by
the first one, with the second one's own count, so that each partition can derive the backoff
weights of its words. What pairs and words add to a score goes to the model's table, again spread
by pair, so that what follows a frequent word is no hot partition when texts are scored.
Documents send what they need from a partition to it, and get back sums. For that, a text's
score is taken as if no pair were known, which needs single words only; each known pair
then adds the difference. Values of the most frequent words are also sent with the tasks,
which saves looking them up and changes no result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import remove
from .ragged import text_slices, word_hashes
from .storage import stored, stored_in_steps

#: Stands for the end of a text, and for what is before its first word.
END = np.uint64(0x5DEECE66D1234567)
_FREQUENT = 1 << 16
_ODD = np.uint64(0x9E3779B97F4A7C15)
_PAIRS = ("before", "words", "counts", "own")
_TABLE = ", ".join(["block int", *(f"{c} binary" for c in _PAIRS)])
_SCORES = "block int, words binary, n binary, alone binary, pairs binary, more binary"
_BLOCK_BYTES = 8 << 20  # training text for each partition of the tables
_HELD_PAIRS = 1 << 18


def text_tokens(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of every text with ``END`` after each, and the offsets of the texts in them."""
    hashes, offsets = word_hashes(data, bounds)
    ends = offsets[1:] + np.arange(1, len(offsets))
    out = np.full(len(hashes) + len(ends), END, np.uint64)
    keep = np.ones(len(out), bool)
    keep[ends - 1] = False
    out[keep] = hashes
    return out, np.append(0, ends)


def good_turing(of_count: np.ndarray, highest: int = 5) -> np.ndarray:
    """Discount factors of counts 0, 1, ..., ``highest``, given how many keys have each count.

    Katz's formula, or a constant discount of a half where the counts of counts are too
    few or too irregular for it. Larger counts are not discounted.
    """
    n, r = of_count.astype(float), np.arange(highest + 1)
    plain = np.maximum(r - 0.5, 0) / np.maximum(r, 1)
    if (n[1:highest + 2] <= 0).any():
        return plain
    tail = (highest + 1) * n[highest + 1] / n[1]
    better = np.append(0, (r[1:] + 1) * n[2:highest + 2] / n[1:highest + 1] / r[1:])
    factors = (better - tail) / (1 - tail) if tail < 1 else plain
    return np.where((factors > 0) & (factors < 1), factors, plain)


def _discounted(counts: np.ndarray, factors: np.ndarray) -> np.ndarray:
    return counts * np.where(counts < len(factors), factors[np.minimum(counts, len(factors) - 1)], 1.0)


def _word_block(words: np.ndarray, blocks: int) -> np.ndarray:
    return ((words >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)).astype(np.int64)


def _pair(before: np.ndarray, words: np.ndarray) -> np.ndarray:
    return before * _ODD + words


def _pack(values: np.ndarray) -> bytes:
    """Number of bytes that a value needs, then all their first bytes, all second bytes and so on.

    Sorted values and many small ones compress well in this order.
    """
    width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    return bytes([width]) + np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T).tobytes()


def _unpack(packed: pa.Scalar) -> np.ndarray:
    data = np.frombuffer(packed.as_buffer(), np.uint8)
    width = int(data[0])
    values = np.zeros(((len(data) - 1) // width, 8), np.uint8)
    values[:, :width] = data[1:].reshape(width, -1).T
    return values.view("<u8").ravel()


def _by_block(block: np.ndarray, blocks: int, *arrays: np.ndarray) -> Iterator[list[np.ndarray]]:
    order = np.argsort(block.astype(np.uint16 if blocks <= 1 << 16 else np.int64), kind="stable")
    cuts = np.searchsorted(block[order], np.arange(blocks + 1))
    arrays = [a[order] for a in arrays]
    return ([a[i:j] for a in arrays] for i, j in zip(cuts, cuts[1:]))


def _starts(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.append(True, values[1:] != values[:-1])[:len(values)])


def _packed(blocks: int, *parts: list[np.ndarray]) -> pa.RecordBatch:
    columns = [pa.array([_pack(p[i]) if i < len(p) else None for p in parts], pa.binary()) for i in range(len(_PAIRS))]
    return pa.record_batch([pa.array(range(blocks), pa.int32()), *columns], names=["block", *_PAIRS])


def _before(tokens: np.ndarray) -> np.ndarray:
    """The token before each; texts begin after the end of another."""
    return np.append(END, tokens[:-1])


def _count_pairs(docs: DataFrame, blocks: int, path: str) -> DataFrame:
    """How often each word follows another, and how often it occurs at all."""
    def sums(pairs: list[np.ndarray]) -> list[np.ndarray]:
        """Whole counts of the pairs (before, words, counts), which are sorted in place."""
        order = np.lexsort(pairs[:2])
        for i in range(len(pairs)):  # One by one, so that the unsorted columns are not all kept beside the sorted ones.
            pairs[i] = pairs[i][order]
        del order
        before, words, counts = pairs
        first = np.flatnonzero(np.append(True, (words[1:] != words[:-1]) | (before[1:] != before[:-1])))
        return [before[first], words[first], np.add.reduceat(counts, first)]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list[np.ndarray]] = []  # sums of several slices, so that fewer repeated pairs are sent
        for _, data, bounds in text_slices(batches, "text", 1 << 20):
            tokens, _ = text_tokens(data, bounds)
            held.append(sums([_before(tokens), tokens, np.ones(len(tokens), np.int64)]))
            if sum(len(pairs[0]) for pairs in held) >= _HELD_PAIRS:
                yield by_pair(held)
                held = []
        if held:
            yield by_pair(held)

    def by_pair(parts: list[list[np.ndarray]]) -> pa.RecordBatch:
        pairs = sums([np.concatenate(column) for column in zip(*parts)])
        return _packed(blocks, *_by_block(_word_block(_pair(*pairs[:2]), blocks), blocks, *pairs))

    def whole_counts(group: pa.Table) -> pa.Table:
        """Each pair's whole count, so that a frequent word brings one row per pair to its block."""
        pairs = columns(group, _PAIRS[:3])
        if not len(pairs[0]):
            return pa.Table.from_batches([_packed(0)])
        pairs = sums(pairs)
        return pa.Table.from_batches([_packed(blocks, *_by_block(_word_block(pairs[1], blocks), blocks, *pairs))])

    def columns(group: pa.Table, names: tuple[str, ...]) -> list[np.ndarray]:
        return [np.concatenate([_unpack(x) for x in group[c]]) for c in names]

    def by_word(group: pa.Table) -> pa.Table:
        """All pairs that end with a word are here, so their sum is the word's own count."""
        pairs = columns(group, _PAIRS[:3])
        if not len(pairs[0]):
            return pa.Table.from_batches([_packed(0)])
        before, words, counts = pairs = sums(pairs)
        first = _starts(words)
        own = np.repeat(np.add.reduceat(counts, first), np.diff(np.append(first, len(words))))
        return pa.Table.from_batches([_packed(blocks, *_by_block(_word_block(before, blocks), blocks, before, words, counts, own))])

    def by_history(group: pa.Table) -> pa.Table:
        parts = columns(group, _PAIRS)
        order = np.lexsort((parts[1], parts[0]))
        return pa.table([group["block"][:1], *(pa.array([_pack(p[order])]) for p in parts)], names=["block", *_PAIRS])

    def grouped(fn: Callable[[pa.Table], pa.Table]) -> Callable[[DataFrame], DataFrame]:
        return lambda parts: parts.groupBy("block").applyInArrow(fn, _TABLE)

    return stored_in_steps(docs.mapInArrow(count, _TABLE), [grouped(whole_counts), grouped(by_word), grouped(by_history)], path)


def _scan(table: DataFrame, fn: Callable, schema: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*(batch.column(c) for c in _PAIRS)):
                yield fn(*_stored(row))

    return table.mapInArrow(run, schema)


def _stored(row: tuple[pa.Scalar, ...]) -> list[np.ndarray]:
    before, words, counts, own = map(_unpack, row)
    return [before, words, counts.astype(np.int64), own.astype(np.int64)]


def _count_of_counts(table: DataFrame) -> tuple[int, int, np.ndarray, np.ndarray]:
    """Number of tokens and of distinct ones, and how many words and pairs have each count from 0 to 6."""
    def count(before: np.ndarray, words: np.ndarray, counts: np.ndarray, own: np.ndarray) -> pa.RecordBatch:
        n = np.add.reduceat(counts, _starts(before)) if len(before) else counts
        few = [np.bincount(x[x < 7], minlength=7) for x in (n, counts)]
        return pa.record_batch([pa.array([int(x)]) for x in (n.sum(), len(n), *few[0], *few[1])], names=names)

    names = ["total", "words", *(f"{kind}{r}" for kind in "wp" for r in range(7))]
    row = _scan(table, count, ", ".join(f"{n} bigint" for n in names)).agg(*(F.sum(n) for n in names)).first()
    total, distinct, *few = (x or 0 for x in row)
    return total, distinct, np.array(few[:7]), np.array(few[7:])


def _find(known: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each key in the sorted ``known``, and whether it is there."""
    if not len(known):
        return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    return at, known[at] == keys


@dataclass
class KatzModel:
    """The parts of the model that have a fixed size, and the path of its table."""

    path: str
    blocks: int
    trained: int               # training tokens
    total: float               # what discounted word counts are divided by
    distinct: int              # distinct training tokens
    word_factors: np.ndarray
    pair_factors: np.ndarray
    unknown_p: float           # mass of the unknown words
    words: np.ndarray          # the most frequent words, sorted
    counts: np.ndarray         # their training counts
    alone: np.ndarray          # what each of them adds to a score, see ``weights``

    def word_p(self, counts: np.ndarray) -> np.ndarray:
        return np.where(counts > 0, _discounted(counts, self.word_factors) / max(self.total, 1), self.unknown_p)

    def weights(self, before: np.ndarray, words: np.ndarray, counts: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, ...]:
        """Values of the pairs of a partition, which are sorted by the word ``before``.

        Returns the distinct words before, their counts, log10 of their backoff weights, and
        for each pair log10 of its probability over the one it would have by backing off.
        """
        if not len(before):
            return before, counts, np.zeros(0), np.zeros(0)
        first = _starts(before)
        place = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(before))))
        n, kept, p = np.add.reduceat(counts, first), _discounted(counts, self.pair_factors), self.word_p(own)
        lost = np.add.reduceat(counts - kept, first)
        # Where all counts are too large for a discount, one more occurrence is left to other words.
        spare = lost == 0
        divisor, lost = n + spare, lost + spare
        unseen_p = np.maximum(1 - np.add.reduceat(p, first), self.unknown_p)
        backoff = np.log10(lost / divisor / unseen_p)
        return before[first], n, backoff, np.log10(kept / divisor[place] / p) - backoff[place]


def _store_scores(table: DataFrame, model: KatzModel) -> None:
    """Write what words and known pairs add to a score, sorted within blocks of words and of pairs."""
    def deal(*pairs: np.ndarray) -> pa.RecordBatch:
        words, n, backoff, more = model.weights(*pairs)
        keys = _pair(*pairs[:2])
        parts = zip(_by_block(_word_block(words, model.blocks), model.blocks, words, n, backoff + np.log10(model.word_p(n))),
                    _by_block(_word_block(keys, model.blocks), model.blocks, keys, more))
        return batch(range(model.blocks), [[*of_words, *of_pairs] for of_words, of_pairs in parts])

    def batch(numbers: Iterator[int], parts: list[list[np.ndarray]]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(numbers, pa.int32()), *(pa.array([p[i].tobytes() for p in parts], pa.binary()) for i in range(5))], names=names)

    def merge(group: pa.Table) -> pa.Table:
        words, n, alone, keys, more = (np.frombuffer(b"".join(group[c].to_pylist()), kind) for c, kind in _score_columns())
        by_word, by_key = np.argsort(words), np.argsort(keys)
        return pa.Table.from_batches([batch([group["block"][0].as_py()], [[words[by_word], n[by_word], alone[by_word], keys[by_key], more[by_key]]])])

    names = ["block", *(c for c, _ in _score_columns())]
    stored(_scan(table, deal, _SCORES).groupBy("block").applyInArrow(merge, _SCORES), f"{model.path}/scores")


def _score_columns() -> tuple[tuple[str, str], ...]:
    return ("words", "u8"), ("n", "i8"), ("alone", "f8"), ("pairs", "u8"), ("more", "f8")


def fit_katz(docs: DataFrame, path: str, text: str = "text") -> KatzModel:
    """Count the texts of ``docs`` and write the model's table below ``path``.

    Null and empty texts are ends without words. Without any document every token is unknown.
    """
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    blocks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // _BLOCK_BYTES))
    model = _model_of(_count_pairs(docs.select(docs[text].alias("text")), blocks, f"{path}/pairs"), path, blocks)
    remove(spark, f"{path}/pairs")
    return model


def _model_of(table: DataFrame, path: str, blocks: int) -> KatzModel:
    """Discounts, frequent words and stored scores of counted pairs."""
    total, distinct, few, few_pairs = _count_of_counts(table)
    factors = good_turing(few)
    # What the discounts take from the counts goes to unknown words.
    r = np.arange(len(factors))
    unknown = float((few[:len(factors)] * r * (1 - factors)).sum() / total) if total else 1.0
    none = np.zeros(0)
    model = KatzModel(path, blocks, total, total, distinct, factors, good_turing(few_pairs), max(unknown, 1 / (total + distinct + 1)),
                      none.astype(np.uint64), none.astype(np.int64), none)
    if unknown < model.unknown_p:
        model.total = total / (1 - model.unknown_p)
    least = max(1, -(-total // _FREQUENT))

    def frequent(*pairs: np.ndarray) -> pa.RecordBatch:
        words, n, backoff, _ = model.weights(*pairs)
        often = n >= least
        return pa.record_batch([pa.array(words[often].view(np.int64)), pa.array(n[often]),
                                pa.array(backoff[often] + np.log10(model.word_p(n[often])))], names=["word", "n", "alone"])

    found = _scan(table, frequent, "word bigint, n bigint, alone double").toArrow()
    words = np.asarray(found["word"]).astype(np.int64).view(np.uint64)
    order = np.argsort(words)
    _store_scores(table, model)
    return replace(model, words=words[order], counts=np.asarray(found["n"]).astype(np.int64)[order],
                   alone=np.asarray(found["alone"]).astype(float)[order])


def score_katz(docs: DataFrame, model: KatzModel, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Per row: ``key``, ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    ``score`` is the log10 probability of the text's words and its end under the model.
    ``base_score`` is that under add-one word counts, for comparison. ``n_known`` counts the
    tokens that training texts hold. Null and empty texts consist of an end; rows may repeat.
    """
    blocks = model.blocks
    own_fields = {"n": T.LongType(), "known": T.LongType(), "base": T.DoubleType(), "alone": T.DoubleType()}
    about = T.ArrayType(T.StructType([T.StructField("key", docs.schema[key].dataType), *(T.StructField(c, t) for c, t in own_fields.items())]))
    sent = ("pairs", "pair_docs", "words", "word_docs")
    asked = T.StructType([T.StructField("block", T.IntegerType()), T.StructField("slice", T.LongType()), T.StructField("docs", T.IntegerType()),
                          *(T.StructField(c, T.BinaryType()) for c in sent), T.StructField("about", about)])

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for rows, data, bounds in text_slices(batches, "text"):
            tokens, offsets = text_tokens(data, bounds)
            lengths = np.diff(offsets)
            owner = np.repeat(np.arange(len(lengths)), lengths)
            before = _before(tokens)
            at, often = _find(model.words, tokens)
            at, rare = at[often], ~often
            pairs = _pair(before, tokens)
            parts = [*zip(_by_block(_word_block(pairs, blocks), blocks, pairs, owner),
                          _by_block(_word_block(tokens[rare], blocks), blocks, tokens[rare], owner[rare]))]
            kind = pa.struct([("key", rows.column("key").type), ("n", pa.int64()), ("known", pa.int64()), ("base", pa.float64()), ("alone", pa.float64())])
            own = pa.StructArray.from_arrays(
                [rows.column("key"), pa.array(lengths), pa.array(np.bincount(owner[often], minlength=len(lengths))),
                 *(pa.array(np.bincount(owner[often], x[at], len(lengths)).astype(float)) for x in (np.log10(model.counts + 1), model.alone))],
                fields=list(kind))
            columns = [[(_pack if j else np.ndarray.tobytes)(p[i][j]) for p in parts] + [None] for i in (0, 1) for j in (0, 1)]
            # One more row carries the documents' own data past the blocks.
            yield pa.record_batch(
                [pa.array([*range(blocks), blocks + number % blocks], pa.int32()), pa.array([number] * (blocks + 1)),
                 pa.array([len(lengths)] * (blocks + 1), pa.int32()), *(pa.array(c, pa.binary()) for c in columns),
                 pa.ListArray.from_arrays(pa.array([0] * (blocks + 1) + [len(own)], pa.int32()), own)], names=asked.names)
            number += 1

    def answer(rows: pa.Table, table: pa.Table) -> pa.Table:
        known_pairs = known_words = np.zeros(0, np.uint64)
        more = alone = n = np.zeros(0)
        if len(table):  # one row at most
            known_words, n, alone, known_pairs, more = (np.frombuffer(table[c][0].as_buffer(), kind) for c, kind in _score_columns())
        out = []
        for i in range(len(rows)):
            row = {c: rows[c][i] for c in ("docs", *sent)}
            if not row["pairs"].is_valid:
                out.append((None, None, None))
                continue
            docs = row["docs"].as_py()
            pairs, words = (np.frombuffer(row[c].as_buffer(), np.uint64) for c in ("pairs", "words"))
            pair_docs, word_docs = (_unpack(row[c]).astype(np.int64) for c in ("pair_docs", "word_docs"))
            at, seen = _find(known_pairs, pairs)
            score = np.bincount(pair_docs[seen], more[at[seen]], docs)
            at, seen = _find(known_words, words)
            score = score + np.bincount(word_docs[seen], alone[at[seen]], docs) + np.bincount(word_docs[~seen], minlength=docs) * np.log10(model.unknown_p)
            out.append((score.tobytes(), np.bincount(word_docs[seen], np.log10(n[at[seen]] + 1), docs).astype(float).tobytes(),
                        np.bincount(word_docs[seen], minlength=docs).astype(np.uint32).tobytes()))
        return pa.table([rows["slice"], *(pa.array([o[i] for o in out], pa.binary()) for i in range(3)), rows["about"]], names=part.names)

    part = T.StructType([asked["slice"], *(T.StructField(c, T.BinaryType()) for c in ("score", "base", "known")), asked["about"]])

    def add(group: pa.Table) -> pa.Table:
        key_column, n, known, base_sum, alone = pa.concat_arrays([a.values for a in group["about"] if a.is_valid and len(a)]).flatten()
        # Sorted, so that the sums do not depend on the order in which blocks arrive.
        score, more, also = (sum(np.frombuffer(x, k) for x in sorted(x for x in group[c].to_pylist() if x is not None))
                             for c, k in (("score", "f8"), ("base", "f8"), ("known", "u4")))
        base_score = np.asarray(base_sum) + more - np.asarray(n) * np.log10(model.trained + model.distinct + 1)
        return pa.table([key_column, n, pa.array(np.asarray(known) + also.astype(np.int64)), pa.array(base_score), pa.array(np.asarray(alone) + score)],
                        names=result.names)

    result = T.StructType([T.StructField(key, docs.schema[key].dataType), T.StructField("n_tokens", T.LongType()), T.StructField("n_known", T.LongType()),
                           T.StructField("base_score", T.DoubleType()), T.StructField("score", T.DoubleType())])
    table = docs.sparkSession.read.schema(_SCORES).parquet(f"{model.path}/scores")
    return (docs.select(docs[key].alias("key"), docs[text].alias("text")).mapInArrow(ask, asked).groupBy("block")
            .cogroup(table.groupBy("block")).applyInArrow(answer, part)
            .groupBy("slice").applyInArrow(add, result))


def score_katz_in_passes(docs: DataFrame, model: KatzModel, text: str = "text", key: str = "doc_id", passes: int = 2) -> DataFrame:
    """:func:`score_katz` of all rows, an equal share of the keys in each pass.

    What documents send to the model takes about three times the space of their texts, and
    each pass frees it. Results are stored beside the model.
    """
    share = F.pmod(F.xxhash64(key), F.lit(passes))
    done = [stored(score_katz(docs.where(share == i), model, text, key), f"{model.path}/scored/{i}") for i in range(passes)]
    return reduce(DataFrame.unionAll, done)
