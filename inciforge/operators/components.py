"""Connected components of a graph whose edges do not fit one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_dir, checkpointed


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``component`` (its smallest node) of every node that an edge joins to another.

    Each round first links every node's larger neighbours to its smallest one, then every
    node's smaller neighbours. The links become stars around the smallest nodes, after a
    number of rounds that grows with the logarithm of a component's width. Rounds are
    checkpointed. Edges may repeat and run either way; null ends and loops are ignored.
    """
    checkpoint_dir(edges.sparkSession)
    links = edges.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"), F.col(a).alias("x"), F.col(b).alias("y")).where(
        "x is not null and y is not null and high <> low").select("high", "low").distinct().transform(checkpointed)
    state = _fingerprint(links)
    while True:
        both = links.select(F.col("high").alias("u"), F.col("low").alias("v")).unionAll(
            links.select(F.col("low").alias("u"), F.col("high").alias("v")))
        smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(smallest, "u").select(F.col("v").alias("high"), F.col("m").alias("low")).distinct()
        least = large.groupBy("high").agg(F.min("low").alias("m"))
        joined = large.join(least, "high")
        links = (joined.where("low <> m").select(F.col("low").alias("high"), F.col("m").alias("low"))
                 .unionAll(least.select("high", F.col("m").alias("low"))).distinct().transform(checkpointed))
        before, state = state, _fingerprint(links)
        if state == before:
            break
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).unionAll(
        links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())
