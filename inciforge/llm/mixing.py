"""Mixing sources to target weights with exact word budgets.

Documents of a source stand in random order, by a hash of their key and text. The source's
budget is spent along that order: whole epochs first, then documents from the front until
the budget is used up, the last of them in part. Positions come from distributed prefix
sums. As the hashes are spread evenly, equal ranges of them hold about as many documents
each, so a source of any size is sorted and summed in ranges of bounded length.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.ordering import assign_order
from ..session import checkpoint_dir

WORD = r"[^\x20\x09-\x0D]+"
#: Ranges that all documents are dealt to at most, besides one for each source.
_RANGES = 1 << 16
_LEAST_ROWS = 1 << 11
#: Tables with more rows than this are joined by a shuffle, smaller ones are broadcast.
_FEW_ROWS = 100_000


def _small(table: DataFrame) -> DataFrame:
    return F.broadcast(table) if table.count() <= _FEW_ROWS else table


def source_targets(sources: DataFrame, weights: Sequence[float], most: int = 3) -> DataFrame:
    """``source``, ``source_size``, ``documents`` and ``target`` of every row of ``sources``.

    Sources by code point, null last, weigh ``weights`` in turn, and share the sum of all
    sizes. A target stops at ``most`` times the source's size; the excess goes to the other
    sources by weight, until no target is above that. Weights are positive.
    """
    places = assign_order(sources, [F.col("source").asc_nulls_last()], "place", start=0)
    weighed = places.withColumn("weight", F.get(F.array(*(F.lit(float(w)) for w in weights)), F.col("place") % len(weights)))
    full = F.col("source_size") * most
    share = -1.0
    while True:  # each round settles at least one more source as full, and few rounds settle all
        settled = full < F.col("weight") * share
        rest, weight = weighed.agg(F.sum(F.col("source_size") - F.when(settled, full).otherwise(0)),
                                   F.sum(F.when(~settled, F.col("weight")))).first()
        before, share = share, (rest or 0) / (weight or 1.0)
        if share <= before:
            break
    return weighed.select("source", "source_size", "documents", F.least(full.cast("double"), F.col("weight") * share).alias("target"))


def _range_of(place: Column, ranges: Column) -> Column:
    return F.floor(place / F.lit(float(1 << 63)) * ranges)


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: int = 3, text: str = "text",
                key: str = "doc_id", source: str = "source") -> DataFrame:
    """How many words a mix as large as ``docs`` takes from each document.

    Returns ``key``, ``source``, ``size`` (words of the text), ``source_size``, ``target``
    (words of the source in the mix, see :func:`source_targets`) and ``taken``. The words
    taken from a source are its target, rounded. A document gives all its words in every
    epoch; in the last one, one document of a source may give its first words only.

    Null and empty texts have no words and give none. Rows with a null source form a source.
    Repeated rows are documents of their own. Other columns are ignored. The same rows give
    the same mix, however they are partitioned.
    """
    checkpoint_dir(docs.sparkSession)
    sized = docs.select(
        docs[key].alias("key"), docs[source].alias("source"),
        F.coalesce(F.regexp_count(docs[text], F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.shiftrightunsigned(F.xxhash64(docs[key], docs[text]), 1).alias("place")).checkpoint()
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents")),
                             weights, most).checkpoint()
    rows_each = max(_LEAST_ROWS, (targets.agg(F.sum("documents")).first()[0] or 0) // _RANGES)
    budgets = _small(targets.select(F.col("source").alias("of"), "source_size", "target", F.round("target").cast("long").alias("budget"),
                                    F.ceil(F.col("documents") / rows_each).alias("ranges")))
    dealt = (sized.join(budgets, F.col("source").eqNullSafe(F.col("of"))).drop("of")
             .withColumn("range", _range_of(F.col("place"), F.col("ranges"))))

    sums = dealt.groupBy("source", "range").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = _small(sums.select(F.col("source").alias("of"), F.col("range").alias("at"),
                                 F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("offset")).checkpoint())
    inside = (Window.partitionBy("source", "range").orderBy("place", "key", "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    placed = (dealt.withColumn("before", F.coalesce(F.sum("size").over(inside), F.lit(0)))
              .join(offsets, F.col("source").eqNullSafe(F.col("of")) & (F.col("range") == F.col("at"))))
    whole = F.greatest("source_size", F.lit(1))
    left = F.col("budget") % whole - F.col("offset") - F.col("before")
    epochs = F.floor((F.col("budget") - F.col("budget") % whole) / whole)
    taken = F.col("size") * epochs + F.greatest(F.lit(0), F.least(left, F.col("size")))
    return placed.select(F.col("key").alias(key), F.col("source").alias(source), "size", "source_size", "target",
                         taken.cast("long").alias("taken"))
