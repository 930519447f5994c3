"""Near-duplicate documents: an exact Jaccard join on the rarest word shingles.

Documents are rows and shingles are columns of an incidence matrix. Documents with equal
shingle sets are one row. Whole sets are intersected only for pairs that can be similar:

1. Half of the columns, chosen by hash, are dealt to blocks. A block marks the columns that
   several documents share. A document links with others only if it shares all but a
   quarter of its set, so one with too few marks leaves here. Most documents do.
2. The remaining rows keep their rarest columns, as many as a partner could lack and one
   more. Two linked documents have one of these in common.
3. In each such column all documents are paired with its most typical one, and then with
   some taken by chance. Overlaps are counted and links united. Only documents of a column that are still in different
   components are then paired with each other, so a large group of copies costs as many
   pairs as it has members.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.components import connected_components
from ..session import checkpoint_dir, dropping_shuffles
from .ragged import mix, text_slices, word_hashes

_FACTORS = mix(np.arange(11, 75, dtype=np.uint64)) | np.uint64(1)
_HALF = np.uint64(1 << 63)
#: Size, in 64-bit words, of the filter that recognises remaining documents before their sets are moved.
_FILTER_WORDS = 1 << 18
#: Rounds in which each shared column proposes one of its sets to the others.
_CHANCES = 2
#: Classes of columns whose parities a set carries, in 64-bit words.
_PARITY_WORDS = 16


def shingle_sets(data: np.ndarray, bounds: np.ndarray, words: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's runs of ``words`` words; all words if there are fewer."""
    hashes, offsets = word_hashes(data, bounds)
    runs = np.zeros(len(hashes), np.uint64)
    for k in range(words):
        runs[:len(hashes) - k] += hashes[k:] * _FACTORS[k]
    runs = mix(runs)
    out = []
    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        if a < b < a + words:
            part = hashes[a:b] * _FACTORS[:b - a]
            out.append(mix(part.sum(keepdims=True)))
        else:
            part = np.sort(runs[a:max(a, b - words + 1)])
            out.append(part[np.append(True, part[1:] != part[:-1])] if len(part) else part)
    return out


def _node(part: np.ndarray) -> int:
    """A number for a set: the same for equal sets."""
    return int(mix(mix(part).sum(keepdims=True) + np.uint64(len(part)))[0].astype(np.int64)) if len(part) else 0


def _parities(part: np.ndarray) -> np.ndarray:
    """Whether a set has an odd number of columns in each class, as bits."""
    classes = (part & np.uint64(64 * _PARITY_WORDS - 1)).astype(np.int64)
    return np.packbits(np.bincount(classes, minlength=64 * _PARITY_WORDS).astype(np.uint8) & 1).view(np.int64)


def _rows_with_marks(docs: DataFrame, words: int, spare: float, blocks: int) -> DataFrame:
    """Per row of ``docs``: ``key``, ``node``, ``n`` (set size) and ``open``, if it can have partners."""
    about = T.ArrayType(T.StructType([T.StructField("key", docs.schema["key"].dataType), T.StructField("node", T.LongType()),
                                      T.StructField("n", T.LongType()), T.StructField("need", T.LongType())]))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for rows, data, bounds in text_slices(batches, "text"):
            sets = shingle_sets(data, bounds, words)
            size = np.array([len(s) for s in sets], np.int64)
            flat = np.concatenate(sets)
            owner = np.repeat(np.arange(len(sets), dtype=np.uint16 if len(sets) <= 1 << 16 else np.uint32), size)
            half = flat < _HALF
            flat, owner = flat[half], owner[half]
            need = np.bincount(owner, minlength=len(sets)) - np.floor(spare * size + 1e-9).astype(np.int64)
            block = ((flat >> np.uint64(31)) * np.uint64(blocks) >> np.uint64(32)).astype(np.uint16)
            order = np.argsort(block, kind="stable")
            cuts = np.searchsorted(block[order], np.arange(blocks + 1)).tolist()
            columns, owner = (flat[order] & np.uint64(0xFFFFFFFF)).astype(np.uint32), owner[order]
            kind = pa.struct([("key", rows.column("key").type), ("node", pa.int64()), ("n", pa.int64()), ("need", pa.int64())])
            own = pa.StructArray.from_arrays([rows.column("key"), pa.array([_node(s) for s in sets], pa.int64()),
                                              pa.array(size), pa.array(need)], fields=list(kind))
            # One more row carries the documents' own data past the blocks.
            yield pa.record_batch(
                [pa.array([*range(blocks), blocks + number % blocks], pa.int32()), pa.array([number] * (blocks + 1)),
                 pa.array([columns[a:b].tobytes() for a, b in zip(cuts, cuts[1:])] + [None], pa.binary()),
                 pa.array([owner[a:b].tobytes() for a, b in zip(cuts, cuts[1:])] + [None], pa.binary()),
                 pa.ListArray.from_arrays(pa.array([0] * (blocks + 1) + [len(own)], pa.int32()), own)],
                names=["block", "slice", "columns", "owners", "about"])
            number += 1

    def mark(group: pa.Table) -> pa.Table:
        if group["columns"].null_count:
            return group.select(["slice", "owners", "about"])
        columns = [np.frombuffer(x.as_buffer(), np.uint32) for x in group["columns"]]
        flat = np.concatenate(columns)
        order = np.argsort(flat)
        same = flat[order][1:] == flat[order][:-1]
        shared = np.zeros(len(flat), bool)
        shared[order] = np.append(same, False) | np.append(False, same)
        marks = np.split(shared, np.cumsum([len(c) for c in columns])[:-1])
        owners = [np.frombuffer(x.as_buffer(), f"u{x.as_buffer().size // max(len(m), 1) or 2}")[m].astype(np.uint32).tobytes()
                  for x, m in zip(group["owners"], marks)]
        return pa.table([group["slice"], pa.array(owners, pa.binary()), group["about"]], names=["slice", "owners", "about"])

    def count(group: pa.Table) -> pa.Table:
        own = pa.concat_arrays([a.values for a in group["about"] if a.is_valid and len(a)])
        owners = np.concatenate([np.frombuffer(x.as_buffer(), np.uint32) for x in group["owners"] if x.is_valid])
        key, node, n, need = own.flatten()
        opened = (np.bincount(owners, minlength=len(own)) >= np.asarray(need)) & (np.asarray(n) > 0)
        return pa.table([key, node, n, pa.array(opened)], names=["key", "node", "n", "open"])

    dealt = T.StructType([T.StructField("block", T.IntegerType()), T.StructField("slice", T.LongType()),
                          T.StructField("columns", T.BinaryType()), T.StructField("owners", T.BinaryType()), T.StructField("about", about)])
    marked = T.StructType([dealt["slice"], dealt["owners"], dealt["about"]])
    rows = T.StructType([*about.elementType.fields[:3], T.StructField("open", T.BooleanType())])
    return (docs.mapInArrow(deal, dealt).groupBy("block").applyInArrow(mark, marked)
            .groupBy("slice").applyInArrow(count, rows))


def _sets_of(docs: DataFrame, nodes: DataFrame, words: int) -> DataFrame:
    """``node``, ``n``, ``columns`` and ``parities`` of the nodes, whose ``key`` is that of a document with that set."""
    word = F.expr(f"pmod(xxhash64(key), {_FILTER_WORDS})")
    bit = F.expr("shiftleft(1L, cast(pmod(shiftright(xxhash64(key), 32), 64) as int))")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data, bounds in text_slices(batches, "text"):
            sets = shingle_sets(data, bounds, words)
            size = np.array([len(s) for s in sets], np.int64)
            yield pa.record_batch(
                [pa.array([_node(s) for s in sets], pa.int64()), pa.array(size),
                 pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(size)).astype(np.int32)), pa.array(np.concatenate(sets).view(np.int64))),
                 pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1, dtype=np.int32) * _PARITY_WORDS),
                                          pa.array(np.concatenate([_parities(s) for s in sets])))],
                names=["node", "n", "columns", "parities"])

    # A bit filter of fixed size spares most texts the way to the workers; the join below is exact.
    known = nodes.groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bits"))
    likely = docs.withColumn("word", word).join(F.broadcast(known), "word").where(F.col("bits").bitwiseAND(bit) != 0)
    sets = likely.select("text").mapInArrow(run, "node bigint, n bigint, columns array<bigint>, parities array<bigint>")
    return (sets.join(nodes.select("node"), "node", "leftsemi")
            .groupBy("node").agg(*(F.first(c).alias(c) for c in ("n", "columns", "parities"))))


def _rare_columns(sets: DataFrame, spare: float) -> DataFrame:
    """The rarest columns of each set that are sure to meet each partner's.

    ``place`` is a column's rank in its set, the rarest first, and ``common`` tells how
    widely the set's columns are shared.
    """
    lacks = F.floor(F.col("n") * spare + 1e-9)
    half = F.filter("columns", lambda c: c >= 0)
    few = F.size("half") <= lacks  # so small that two of them may have nothing in common in the half
    other = F.when(few, F.transform("columns", lambda c: F.xxhash64(c)))
    lists = sets.withColumn("half", half).select("node", "n", F.explode(F.array(
        F.struct(F.lit(0).alias("space"), F.col("half").alias("cs"), F.when(few, F.size("half")).otherwise(lacks + 1).alias("keep")),
        F.struct(F.lit(1).alias("space"), other.alias("cs"), (lacks + 1).alias("keep")))).alias("l"))
    all_rows = lists.select("node", "n", "l.space", "l.keep", F.size("l.cs").alias("of"), F.explode("l.cs").alias("column"))
    counted = all_rows.withColumn("df", F.count(F.lit(1)).over(Window.partitionBy("column", "space"))).where("df > 1")
    own = Window.partitionBy("node", "space")
    return (counted.withColumn("place", F.row_number().over(own.orderBy("df", "column")) + F.col("of") - F.count(F.lit(1)).over(own))
            .withColumn("common", F.sum("df").over(own) / F.col("of"))
            .where("place <= keep").select("node", "n", "column", "space", "place", "common"))


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose sets are similar enough, by exact overlap."""
    first = sets.select(F.col("node").alias("a"), F.col("columns").alias("of_a"))
    second = sets.select(F.col("node").alias("b"), F.col("columns").alias("of_b"))
    overlap = F.size(F.array_intersect("of_a", "of_b"))
    return (pairs.join(first, "a").join(second, "b")
            .select("a", "b", overlap.alias("both"), (F.size("of_a") + F.size("of_b")).alias("sum"))
            .where(F.col("both") * 100 >= (F.col("sum") - F.col("both")) * percent).select("a", "b"))


def near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id", words: int = 5, percent: int = 75) -> DataFrame:
    """Per row: ``key``, ``n_shingles`` and ``component_id``, the smallest key that links reach.

    Two documents link when their sets of ``words``-word shingles have a Jaccard similarity
    of ``percent`` / 100 or more. A-Z count as a-z; a text with fewer words is one shingle.
    Null, empty and blank texts have no shingles and link with nothing. Rows may repeat;
    a null key takes part, but names no component unless all its members' keys are null.
    The result is exact up to collisions of 64-bit hashes. No text or pair is dropped.
    """
    checkpoint_dir(docs.sparkSession)
    with dropping_shuffles(docs.sparkSession):
        rows, named = _grouped(docs.select(docs[key].alias("key"), docs[text].alias("text")), words, percent)
    return (rows.join(named, "node", "left")
            .select(F.col("key").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component_id", "key").alias("component_id")))


def _grouped(source: DataFrame, words: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """The rows of ``source`` (key, text) with their nodes, and the ``component_id`` of every node, both written out."""
    spark, spare = source.sparkSession, 1 - percent / 100
    blocks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = _rows_with_marks(source, words, spare, blocks).checkpoint()
    sets = _sets_of(source, rows.where("open").groupBy("node").agg(F.min("key").alias("key")), words).checkpoint()
    columns = _rare_columns(sets, spare).checkpoint()

    # Sets of n_a and n_b shingles have this many in common, so they differ in few columns,
    # and share one among their few rarest.
    overlap = F.ceil((F.col("n_a") + F.col("n_b")) * percent / (100 + percent) - 1e-9)
    can_link = ((F.least("n_a", "n_b") >= overlap) & (F.col("place_a") <= F.col("n_a") - overlap + 1)
                & (F.col("place_b") <= F.col("n_b") - overlap + 1))

    def side(rows: DataFrame, name: str, *more: str) -> DataFrame:
        return rows.select("column", "space", F.col("node").alias(name), *(F.col(c).alias(f"{c}_{name}") for c in ("n", "place", *more)))

    # The set whose columns are shared most is likely the one that the others are copies of.
    hubs = columns.groupBy("column", "space").agg(F.max(F.struct("common", "node", "n", "place")).alias("hub")).select("column", "space", "hub.*")
    to_hubs = (side(columns, "a").join(side(hubs, "b"), ["column", "space"]).where((F.col("a") != F.col("b")) & can_link)
               .select("a", "b").distinct())
    links = _links(to_hubs, sets, percent).checkpoint()

    def open_rows(links: DataFrame) -> DataFrame:
        """The rows of columns whose sets the links have not yet all united, with their components."""
        labelled = columns.join(connected_components(links), "node", "left").withColumn("component", F.coalesce("component", "node"))
        mixed = labelled.groupBy("column", "space").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x <> y")
        return labelled.join(mixed.select("column", "space"), ["column", "space"], "leftsemi").checkpoint()

    # A set that is too far from the typical one may be near another. Each column proposes one of
    # its sets by chance, so a set with many shared columns meets many members of a large group.
    for turn in range(_CHANCES):
        rest = open_rows(links)
        chance = F.max(F.struct(F.xxhash64("node", "column", F.lit(turn)).alias("by"), "node", "n", "place", "component")).alias("one")
        ones = rest.groupBy("column", "space").agg(chance).select("column", "space", "one.*")
        to_ones = (side(rest, "a", "component").join(side(ones, "b", "component"), ["column", "space"])
                   .where((F.col("component_a") != F.col("component_b")) & can_link)
                   .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
        links = links.unionAll(_links(to_ones, sets, percent)).checkpoint()

    # What is still open is compared between components.
    rest = open_rows(links).join(sets.select("node", "parities"), "node").checkpoint()
    odd = sum(F.bit_count(F.get("parities_a", F.lit(i)).bitwiseXOR(F.get("parities_b", F.lit(i)))) for i in range(_PARITY_WORDS))
    across = (side(rest, "a", "component", "parities").join(side(rest, "b", "component", "parities"), ["column", "space"])
              .where((F.col("component_a") < F.col("component_b")) & can_link & (odd <= F.col("n_a") + F.col("n_b") - 2 * overlap))
              .select("a", "b").distinct())
    final = connected_components(links.unionAll(_links(across, sets, percent).checkpoint()))

    low = rows.where("n > 0").groupBy("node").agg(F.min("key").alias("low"))
    members = low.join(final, "node", "left").select("node", "low", F.coalesce("component", "node").alias("component")).checkpoint()
    names = members.groupBy("component").agg(F.min("low").alias("component_id"))
    # Written out first, so that a node with very many copies can be split in the last join.
    return rows, members.join(names, "component").select("node", "component_id").checkpoint()


def one_of_each(docs: DataFrame, text: str = "text", key: str = "doc_id", words: int = 5, percent: int = 75) -> DataFrame:
    """The document with the smallest key of each group of :func:`near_duplicates`, with all columns.

    Repeated rows with the same key and text count as one. Rows without a key stay unless a
    row with one is similar.
    """
    groups = near_duplicates(docs, text, key, words, percent)
    first = groups.where(F.col(key).eqNullSafe(F.col("component_id"))).select(F.col(key).alias("_first")).distinct()
    kept = docs.join(first, docs[key].eqNullSafe(first["_first"]), "leftsemi")
    return kept.withColumn("_text", F.xxhash64(text)).dropDuplicates([key, "_text"]).drop("_text")
