"""Toxicity of documents by multiple-instance learning.

Labels belong to documents, but only some sentences of a toxic document offend. Each
sentence gets a probability from its words and their stems, and a document is toxic if any of its
sentences is: p = 1 - prod(1 - p_sentence) (noisy-or). Training through that rule needs
document labels only, and the fitted model then points at the offending sentences.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .ragged import keep_rows, mix, text_slices

BUCKETS = 1 << 20
#: Bytes at the start of a word that form its stem; words with other endings share it.
_STEM = 4
#: Documents that have a word, at least, for it to take part.
_LEAST_DOCS = 3

_WORD = np.zeros(256, bool)
_WORD[128:] = _WORD[48:58] = _WORD[65:91] = _WORD[97:123] = True
_END = np.zeros(256, bool)
_END[[ord(c) for c in ".!?\n"]] = True
_FOLD = np.arange(256, dtype=np.uint64)
_FOLD[65:91] += np.uint64(32)


@dataclass
class Sentences:
    """Words of some texts: their buckets, their sentences, and where those lie."""

    words: np.ndarray         # bucket of each word, then of each word's stem
    sentence: np.ndarray      # sentence of each of these, from 0
    document: np.ndarray      # text of each sentence
    span: np.ndarray          # first byte and end byte of each sentence's words


def split_sentences(data: np.ndarray, bounds: np.ndarray) -> Sentences:
    """Words (letters and digits, case ignored) and the sentences they belong to."""
    solid = _WORD[data]
    first = solid.copy()
    first[1:] &= ~solid[:-1]
    inner = bounds[(bounds > 0) & (bounds < len(data))]
    first[inner] = solid[inner]
    starts = np.flatnonzero(first)
    if not len(starts):
        none = np.zeros(0, np.int64)
        return Sentences(none, none, none, np.zeros((0, 2), np.int64))
    value = _FOLD[data]
    value[~solid] = 0
    place = np.arange(len(data)) - np.repeat(np.append(0, starts[1:]), np.diff(np.append(np.append(0, starts[1:]), len(data))))
    # Words differ by their bytes and by where these stand.
    codes = mix(value + (place.astype(np.uint64) << np.uint64(8)))
    codes[~solid] = 0
    whole = np.add.reduceat(codes, starts)
    codes[place >= _STEM] = 0
    stems = mix(np.add.reduceat(codes, starts))
    words = (np.concatenate([whole, stems]) % np.uint64(BUCKETS)).astype(np.int64)
    document = np.searchsorted(bounds, starts, "right") - 1
    ends = np.cumsum(_END[data])[starts]
    new = np.append(True, (np.diff(ends) > 0) | (np.diff(document) > 0))
    opening = np.flatnonzero(new)
    last_word = np.append(opening[1:], len(starts)) - 1
    stops = np.flatnonzero(solid & ~np.append(solid[1:], False) | np.append(first[1:] & solid[:-1], False))
    return Sentences(words, np.tile(np.cumsum(new) - 1, 2), document[opening],
                     np.stack([starts[opening], stops[last_word] + 1], axis=1))


@dataclass
class ToxicityModel:
    """Weights of the word buckets and the bias of a sentence."""

    buckets: np.ndarray
    weights: np.ndarray
    bias: float

    def sentence_scores(self, s: Sentences) -> np.ndarray:
        table = np.zeros(BUCKETS, np.float64)
        table[self.buckets] = self.weights
        logit = self.bias + np.bincount(s.sentence, table[s.words], len(s.document))
        return 1 / (1 + np.exp(-np.clip(logit, -40, 40)))


def _noisy_or(p: np.ndarray, document: np.ndarray, n: int) -> np.ndarray:
    return -np.expm1(np.bincount(document, np.log1p(-np.minimum(p, 1 - 1e-12)), n))


def _telling(having: np.ndarray, n: np.ndarray, min_z: float) -> np.ndarray:
    """Which words' shares of the ``n`` documents of both labels differ by ``min_z`` standard errors, by the documents ``having`` them."""
    share = (having.sum(axis=0) + 1) / (n.sum() + 2)
    z = (having[1] / n[1] - having[0] / n[0]) / np.sqrt(share * (1 - share) * (1 / n[1] + 1 / n[0]))
    return (np.abs(z) >= min_z) & (having.sum(axis=0) >= _LEAST_DOCS)


def fit_sentences(samples: list[tuple[np.ndarray, np.ndarray, np.ndarray]], kept: np.ndarray, bias: float, steps: int = 300,
                  rate: float = 0.1, decay: float = 1e-4) -> ToxicityModel:
    """Maximum-likelihood weights of the words in the buckets ``kept``.

    A sample has the uses of these words, as sentence * len(kept) + word, the text of each
    sentence, and the label of each text.
    """
    y = np.concatenate([y for _, _, y in samples]).astype(bool)
    uses, documents, s0, d0 = [], [], 0, 0
    for use, document, labels in samples:
        uses.append(use + s0 * len(kept))
        documents.append(document + d0)
        s0, d0 = s0 + len(document), d0 + len(labels)
    use, document = np.concatenate(uses), np.concatenate(documents)
    row, col = use // len(kept), use % len(kept)
    theta, moment, square = np.zeros(len(kept) + 1), 0.0, 0.0
    theta[-1] = bias
    for t in range(1, steps + 1):
        p = 1 / (1 + np.exp(-np.clip(theta[-1] + np.bincount(row, theta[col], s0), -30, 30)))
        whole = np.clip(_noisy_or(p, document, len(y)), 1e-9, 1)
        slope = np.where(y, -(1 - whole) / whole, 1.0)[document] * p / len(y)
        gradient = np.append(np.bincount(col, slope[row], len(kept)), slope.sum()) + decay * np.append(theta[:-1], 0)
        moment = 0.9 * moment + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient ** 2
        theta -= rate * (moment / (1 - 0.9 ** t)) / (np.sqrt(square / (1 - 0.99 ** t)) + 1e-9)
    return ToxicityModel(kept, theta[:-1], float(theta[-1]))


def fit_toxicity(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id",
                 label: str = "toxic", sample_docs: int = 10_000, min_z: float = 6.0) -> ToxicityModel:
    """Fit on at most ``sample_docs`` labelled documents, chosen by a hash of their key.

    A word takes part if its share of toxic documents differs from that of the others by
    ``min_z`` standard errors and three documents have it. Spark finds these words first, so
    that only their uses, and no whole texts, come to the driver.
    Rows with a null key or label are left out; where labels of a key differ, any 1 counts.
    Without documents of both labels the model knows no words and rates everything low.
    """
    known = (labels.where(labels[key].isNotNull() & labels[label].isNotNull())
             .groupBy(labels[key].alias("key")).agg(F.max(labels[label]).alias("label")))
    chosen = known.orderBy(F.xxhash64("key"), "key").limit(sample_docs)

    # The sample has a fixed size, so it may be broadcast.
    sample = (docs.select(docs[key].alias("key"), docs[text].alias("text")).join(F.broadcast(chosen), "key")
              .select("text", F.col("label").cast("int").alias("label")))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Documents of both labels that have each word; all documents as bucket -1."""
        for rows, data, bounds in text_slices(batches, "text", 1 << 20):
            s, labels = split_sentences(data, bounds), np.asarray(rows["label"])
            pairs = np.unique(s.document[s.sentence].astype(np.int64) * BUCKETS + s.words)
            having = [np.bincount(pairs[labels[pairs // BUCKETS] == label] % BUCKETS, minlength=BUCKETS) for label in (0, 1)]
            found = np.flatnonzero(having[0] + having[1])
            yield pa.record_batch([pa.array(np.append(-1, found))] + [pa.array(np.append((labels == label).sum(), having[label][found])) for label in (0, 1)],
                                  names=["bucket", "clean", "toxic"])

    counts = (sample.mapInArrow(count, "bucket bigint, clean bigint, toxic bigint").groupBy("bucket")
              .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
              .where((F.col("bucket") < 0) | (F.col("clean") + F.col("toxic") >= _LEAST_DOCS)).toArrow().sort_by("bucket"))
    buckets, having = np.asarray(counts["bucket"]), np.stack([np.asarray(counts["clean"]), np.asarray(counts["toxic"])])
    n = having[:, 0] if len(buckets) else np.zeros(2, np.int64)
    share = float(np.clip(n[1] / n.sum(), 1e-3, 1 - 1e-3)) if n.sum() else 1e-3
    bias = float(np.log(share / (1 - share))) - 3
    kept = buckets[1:][_telling(having[:, 1:], n, min_z)] if n.all() else np.zeros(0, np.int64)
    if not len(kept):
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), bias)

    def use(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        column = np.full(BUCKETS, -1)
        column[kept] = np.arange(len(kept))
        for rows, data, bounds in text_slices(batches, "text", 1 << 20):
            s = split_sentences(data, bounds)
            at = np.flatnonzero(column[s.words] >= 0)
            parts = (np.unique(s.sentence[at] * len(kept) + column[s.words[at]]), s.document, np.asarray(rows["label"]), s.words[:64])
            yield pa.record_batch([pa.array([p.astype(np.int64).tobytes()], pa.binary()) for p in parts], names=["u", "d", "y", "first"])

    rows = sample.mapInArrow(use, "u binary, d binary, y binary, first binary").toArrow()
    samples = [tuple(np.frombuffer(rows[c][i].as_buffer(), np.int64) for c in ("u", "d", "y", "first")) for i in range(len(rows))]
    samples.sort(key=lambda x: (len(x[2]), x[3].tolist()))  # results don't depend on task order
    return fit_sentences([x[:3] for x in samples], kept, bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", key: str = "doc_id",
                   offending: float = 0.5) -> DataFrame:
    """Per document: ``score`` from 0 to 1 and the ``sentences`` rated ``offending`` or higher.

    Sentences are arrays [start, end) in code points. Null and empty texts and texts
    without words score 0. Other columns are ignored; repeated rows are scored each.
    """
    schema = T.StructType([T.StructField(key, docs.schema[key].dataType), T.StructField("score", T.DoubleType()),
                           T.StructField("sentences", T.ArrayType(T.ArrayType(T.LongType())))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in text_slices(batches, "text"):
            s = split_sentences(data, bounds)
            p = model.sentence_scores(s)
            spans: list[list] = [[] for _ in range(len(rows))]
            bad = np.flatnonzero(p >= offending)
            if len(bad):
                points = np.append(0, np.cumsum((data & 0xC0) != 0x80))
                for i, (a, b) in zip(s.document[bad].tolist(), points[s.span[bad]].tolist()):
                    spans[i].append([a - int(points[bounds[i]]), b - int(points[bounds[i]])])
            yield pa.record_batch([rows.column("key"), pa.array(_noisy_or(p, s.document, len(rows)) + 0.0),
                                   pa.array(spans, pa.list_(pa.list_(pa.int64())))], names=schema.names)

    return docs.select(docs[key].alias("key"), docs[text].alias("text")).mapInArrow(run, schema)


def without_toxic(docs: DataFrame, model: ToxicityModel, text: str = "text", threshold: float = 0.7) -> DataFrame:
    """The documents that score below ``threshold``, with all their columns."""
    def clean(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        s = split_sentences(data, bounds)
        return _noisy_or(model.sentence_scores(s), s.document, len(bounds) - 1) < threshold

    return keep_rows(docs, clean, text)
