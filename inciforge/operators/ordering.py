"""Dense row numbering over a global order without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task. Here the
rows are range-partitioned and sorted by the order columns, each row's position
inside its partition comes from ``monotonically_increasing_id``, and the partition
offsets come from a table with one row per partition. The tagged rows are
saved first so that partition ids and positions cannot change if a task is
recomputed after an executor loss. Order keys should be unique; ties get distinct
positions in an arbitrary order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_dir, fresh_output_dir, remove, saved


def _sort_col(c: Column | str) -> Column:
    return F.col(c).asc_nulls_first() if isinstance(c, str) else c


def assign_order(df: DataFrame, order_by: list[Column | str], name: str = "ord",
                 start: int = 1, path: str | None = None) -> DataFrame:
    """Add ``name`` = 1-based (or ``start``-based) dense position of each row in ``order_by``.

    Strings in ``order_by`` sort ascending with nulls first; pass Column sort
    expressions for other directions. Ties get distinct positions in arbitrary order.
    The result reads a table that is saved to ``path``, by default a new folder.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    keys = [_sort_col(c) for c in order_by]
    # Materialise the input once: range partitioning samples it before shuffling, and
    # would otherwise recompute everything upstream (file parsing, cleaning) twice.
    unordered = fresh_output_dir(spark, "interim")
    source = saved(df, unordered)
    tagged = (source.repartitionByRange(*keys)
              .sortWithinPartitions(*keys)
              .withColumn("_ord_pid", F.spark_partition_id())
              .withColumn("_ord_mid", F.monotonically_increasing_id())
              .transform(saved, path))
    remove(spark, unordered)
    local = F.col("_ord_mid") - F.shiftleft(F.col("_ord_pid").cast("long"), 33)
    # One row per partition: bounded by the partition count, so broadcasting is safe.
    sizes = tagged.groupBy("_ord_pid").agg(F.count(F.lit(1)).alias("_ord_n"))
    offsets = sizes.select(
        "_ord_pid",
        F.coalesce(F.sum("_ord_n").over(
            Window.orderBy("_ord_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("_ord_off"))
    return (tagged.join(F.broadcast(offsets), "_ord_pid")
            .withColumn(name, (F.col("_ord_off") + local + F.lit(start)).cast("long"))
            .drop("_ord_pid", "_ord_mid", "_ord_off"))
