"""Exact nearest neighbours by inner product with the threshold algorithm.

Vectors are dealt into shards and queries into blocks, both of bounded size, and every
shard meets every block once. In a shard each dimension has a list of its vectors sorted
by value. A query reads all lists from their best end, depth by depth, scores the vectors
it meets, and stops when no unseen vector can reach its k-th best score: the values at the
current depth bound them. The shards' results are then merged.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


class SortedLists:
    """One shard's vectors with their per-dimension sorted lists."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.rising = np.argsort(self.vectors, axis=0, kind="stable").T.astype(np.int32)
        largest = float(np.abs(self.vectors).max(initial=0))
        self.real, self.largest = self.vectors.astype(np.float64), largest

    def scores(self, rows: np.ndarray, query: np.ndarray) -> np.ndarray:
        # Floating-point products are exact below 2**53 and much faster than integer ones.
        if self.largest * float(np.abs(query).max(initial=0)) * len(query) < 2 ** 53:
            return (self.real[rows] @ query.astype(np.float64)).astype(np.int64)
        return self.vectors[rows] @ query

    def top(self, own: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best vectors other than ``own``; ties go to smaller ids."""
        n = len(self.ids)
        seen = self.ids == own
        dims = np.flatnonzero(query)
        up, down = dims[query[dims] < 0], dims[query[dims] > 0]
        best, best_scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        depth, step = 0, 4 * k
        while depth < n:
            end = min(depth + step, n)
            met = np.zeros(n, bool)
            if len(dims):
                met[self.rising[up, depth:end]] = True
                met[self.rising[down, n - end:n - depth]] = True
            else:
                met[:], end = True, n
            new = np.flatnonzero(met & ~seen)
            seen |= met
            best = np.concatenate([best, new])
            best_scores = np.concatenate([best_scores, self.scores(new, query)])
            first = np.lexsort((best, -best_scores))[:k]
            best, best_scores = best[first], best_scores[first]
            depth, step = end, 2 * step
            bound = (sum(int(query[d]) * int(self.vectors[self.rising[d, end - 1], d]) for d in up)
                     + sum(int(query[d]) * int(self.vectors[self.rising[d, n - end], d]) for d in down))
            # An unseen vector with the k-th score might have a smaller id, so ties go on.
            if len(best) == k and best_scores[-1] > bound:
                break
        return self.ids[best], best_scores


def _matrix(table: pa.Table, column: str) -> np.ndarray:
    values = table.column(column).combine_chunks()
    flat = np.asarray(values.flatten())
    return flat.reshape(len(table), len(flat) // max(len(table), 1))


def exact_top_k(vectors: DataFrame, queries: DataFrame, k: int = 10, key: str = "vec_id",
                vector: str = "vector", shard_rows: int = 8192, block_rows: int = 4096) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query, itself excepted.

    Both frames have a bigint ``key`` and an array<bigint> ``vector``. Returns ``query_id``,
    ``rank`` from 1, ``key`` and ``score``; ties go to the smaller key, and all candidates
    come back where there are fewer than ``k``. Rows with a null key, a null vector or a
    null component take no part; vectors meet only vectors of their own length, so empty ones
    meet each other, at score 0. Rows that
    share a key with a query count as the query itself. Inner products have to fit 64 bits.
    """
    def usable(df: DataFrame) -> DataFrame:
        return df.select(df[key].alias("id"), df[vector].alias("v")).where(
            "id is not null and v is not null and not exists(v, x -> x is null)")

    vectors, queries = usable(vectors), usable(queries)
    sizes = vectors.select(F.lit(0).alias("q")).unionAll(queries.select(F.lit(1).alias("q"))).groupBy("q").count()
    counts = {r["q"]: r["count"] for r in sizes.collect()}
    shards, blocks = max(1, ceil(counts.get(0, 0) / shard_rows)), max(1, ceil(counts.get(1, 0) / block_rows))

    def deal(df: DataFrame, own: str, own_n: int, other: str, other_n: int) -> DataFrame:
        return (df.withColumn("dims", F.size("v")).withColumn(own, F.pmod(F.xxhash64("id"), F.lit(own_n)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(other_n - 1)))))

    def search(rows: pa.Table, asked: pa.Table) -> pa.Table:
        out = {"query_id": [], "id": [], "score": []}
        if len(rows) and len(asked):
            lists = SortedLists(np.asarray(rows["id"]), _matrix(rows, "v"))
            for query, values in zip(asked["id"].to_pylist(), _matrix(asked, "v")):
                ids, scores = lists.top(query, values, k)
                out["query_id"].append(np.full(len(ids), query, np.int64))
                out["id"].append(ids)
                out["score"].append(scores)
        return pa.table({n: np.concatenate(x) if x else np.zeros(0, np.int64) for n, x in out.items()})

    cell = ("dims", "shard", "block")
    found = (deal(vectors, "shard", shards, "block", blocks).groupBy(*cell)
             .cogroup(deal(queries, "block", blocks, "shard", shards).groupBy(*cell))
             .applyInArrow(search, "query_id bigint, id bigint, score bigint"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(key), "score"))


def scaled_integers(vectors: DataFrame, column: str, scale: int = 1024, name: str = "vector") -> DataFrame:
    """Add ``name``: floor(scale * x) of each component; null for vectors with a null or non-finite one."""
    odd = F.exists(column, lambda x: x.isNull() | F.isnan(x) | (F.abs(x.cast("double")) == float("inf")))
    whole = F.transform(column, lambda x: F.floor(x.cast("double") * scale))
    return vectors.withColumn(name, F.when(~odd, whole))
