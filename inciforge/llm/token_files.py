"""Token-id files in Simple-8b coding: write a corpus in document order, and read it back.

Ids are packed into 64-bit words. The upper four bits of a word select how many ids of
which width the other 60 bits hold; an id too wide for its neighbours gets a word with
fewer ids, and one of more than 30 bits an escape word of its own. Every 1,024 ids a
block begins with a new word; the word offsets of the blocks allow all of them to be
decoded at once, or only those of one document.

A corpus is a Parquet dataset whose rows are runs of whole documents, so Spark commits,
lists and reads the files on any storage and a lost executor leaves no half-written part.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .ragged import text_slices
from .tokens import encode_texts

BLOCK = 1024
#: Ids in a word, and their width in bits, by selector.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = 60 // COUNTS


def pack_ids(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words of unsigned 32-bit ids, and the offset of each block's first word."""
    n = len(ids)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(1, np.uint32)
    bits = np.zeros(n + 64, np.uint8)
    bits[:n] = np.frexp(ids.astype(np.float64))[1]
    widest = {1: bits}
    selector = np.full(n, len(COUNTS) - 1, np.uint8)
    for k in range(len(COUNTS) - 2, -1, -1):
        count = int(COUNTS[k])
        for c in (2, 4, 8, 16, 32, count):
            if c <= count and c not in widest:
                half = max(x for x in widest if x < c and x & (x - 1) == 0)
                both = widest[half].copy()
                np.maximum(both[:half - c], both[c - half:], out=both[:half - c])
                widest[c] = both
        selector[widest[count][:n] <= WIDTHS[k]] = k
    step = COUNTS[selector]
    at = np.arange(0, n, BLOCK)
    ends = np.minimum(at + BLOCK, n)
    begins = np.zeros(n, bool)
    while len(at):
        begins[at] = True
        at = at + step[at]
        inside = at < ends
        at, ends = at[inside], ends[inside]
    starts = np.flatnonzero(begins)
    chosen = selector[starts]
    words = chosen.astype(np.uint64) << np.uint64(60)
    padded = np.append(ids.astype(np.uint64), np.zeros(64, np.uint64))
    limit = (starts // BLOCK + 1) * BLOCK
    for k, count in enumerate(COUNTS):
        own = np.flatnonzero(chosen == k)
        if len(own):
            first, last, word = starts[own], limit[own], words[own]
            for j in range(count):
                word |= np.where(first + j < last, padded[first + j], np.uint64(0)) << np.uint64(j * WIDTHS[k])
            words[own] = word
    return words, np.searchsorted(starts, np.arange(0, n + BLOCK, BLOCK)).astype(np.uint32)


def unpack_ids(words: np.ndarray, block_words: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` ids of :func:`pack_ids`."""
    out = np.zeros(n, np.uint32)
    if not n:
        return out
    selector = (words >> np.uint64(60)).astype(np.int64)
    counts = COUNTS[selector]
    place = np.cumsum(counts) - counts
    block = np.searchsorted(block_words[:-1], np.arange(len(words)), "right") - 1
    place += block * BLOCK - place[block_words[:-1]][block]
    limit = np.minimum((block + 1) * BLOCK, n)
    for k, count in enumerate(COUNTS):
        own = np.flatnonzero(selector == k)
        if len(own):
            at, last, word = place[own], limit[own], words[own]
            mask = np.uint64((1 << int(WIDTHS[k])) - 1)
            for j in range(count):
                inside = at + j < last
                out[at[inside] + j] = (word[inside] >> np.uint64(j * WIDTHS[k])) & mask
    return out


def write_token_files(docs: DataFrame, path: str, vocabulary: str, text: str = "text",
                      key: str = "doc_id", end_id: int = 2) -> None:
    """Encode every text, append ``end_id``, and write the ids in ascending ``key`` order to ``path``.

    Null and empty texts hold the end id alone; a null key comes first; rows with equal
    keys are written each. Other columns are ignored. An empty table gives an empty corpus.
    """
    schema = T.StructType([
        T.StructField("part", T.IntegerType()), T.StructField("first_id", T.LongType()),
        T.StructField("n_ids", T.LongType()), T.StructField("words", T.BinaryType()),
        T.StructField("block_words", T.BinaryType()), T.StructField("keys", T.ArrayType(docs.schema[key].dataType)),
        T.StructField("lengths", T.ArrayType(T.LongType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, written = TaskContext.get().partitionId(), 0
        for rows, data, bounds in text_slices(batches, "text"):
            ids, offsets = encode_texts(vocabulary, data, bounds, end_id)
            words, block_words = pack_ids(ids)
            keys = rows.column("key")
            one = pa.array([0, len(keys)], pa.int32())
            yield pa.record_batch(
                [pa.array([part], pa.int32()), pa.array([written]), pa.array([len(ids)]),
                 pa.array([words.astype("<u8").tobytes()]), pa.array([block_words.astype("<u4").tobytes()]),
                 pa.ListArray.from_arrays(one, keys), pa.ListArray.from_arrays(one, pa.array(np.diff(offsets)))],
                names=schema.names)
            written += len(ids)

    (docs.select(docs[key].alias("key"), docs[text].alias("text"))
     .repartitionByRange(F.col("key").asc_nulls_first()).sortWithinPartitions(F.col("key").asc_nulls_first())
     .mapInArrow(run, schema).write.mode("errorifexists").parquet(path))


def read_token_files(spark: SparkSession, path: str, key: str = "doc_id", with_ids: bool = True) -> DataFrame:
    """Decode a corpus: one row per document with ``key``, ``start``, ``n_tokens``, ``ids_crc32`` and ``ids``.

    ``start`` counts the ids of all documents before; ``ids`` are little-endian unsigned
    32-bit integers and are left out without ``with_ids``.
    """
    runs = spark.read.parquet(path)
    sizes = runs.groupBy("part").agg(F.sum("n_ids").alias("n"))
    # One row for each written part, so the window and the broadcast stay small.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_start"))
    kind = runs.schema["keys"].dataType.elementType
    fields = [T.StructField(key, kind)] + [T.StructField(n, T.LongType()) for n in ("start", "n_tokens", "ids_crc32")]
    if with_ids:
        fields.append(T.StructField("ids", T.BinaryType()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                ids = unpack_ids(np.frombuffer(row["words"].as_buffer(), "<u8"),
                                 np.frombuffer(row["block_words"].as_buffer(), "<u4"), row["n_ids"].as_py())
                raw = memoryview(ids.astype("<u4").tobytes())
                lengths = np.asarray(row["lengths"].values, np.int64)
                ends = np.cumsum(lengths)
                parts = [raw[4 * a:4 * b] for a, b in zip((ends - lengths).tolist(), ends.tolist())]
                columns = [row["keys"].values, pa.array(ends - lengths + row["first_id"].as_py() + row["part_start"].as_py()),
                           pa.array(lengths), pa.array([zlib.crc32(p) for p in parts], pa.int64())]
                yield pa.record_batch(columns + [pa.array([bytes(p) for p in parts], pa.binary())] * with_ids,
                                      names=[f.name for f in fields])

    return runs.join(F.broadcast(starts), "part").mapInArrow(run, T.StructType(fields))
