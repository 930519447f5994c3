"""Writers of exports: CSV with byte-order mark, run metrics as JSON, warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.quality import profile_table

BOM = "﻿"


def write_clean_csv(df: DataFrame, path: str, bom: bool = True) -> None:
    """Write ``df`` as CSV with a header row, replacing what ``path`` held.

    Nulls are empty fields; fields with the delimiter, quotes or line breaks are
    double-quoted; outer white space stays. With ``bom`` the first header name starts with U+FEFF, so each part
    file begins with the UTF-8 byte-order mark that spreadsheet tools expect.
    """
    out = df
    if bom and df.columns:
        out = df.withColumnRenamed(df.columns[0], BOM + df.columns[0])
    (out.write.mode("overwrite").option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("encoding", "UTF-8").csv(path))


def read_clean_csv(spark: SparkSession, path: str, schema: DataFrame | None = None) -> DataFrame:
    """Read a CSV export back: header row, quoted multi-line fields, byte-order mark removed.

    With ``schema`` (a DataFrame whose types to restore) columns are cast to its types.
    """
    df = (spark.read.option("header", True).option("multiLine", True).option("escape", '"')
          .option("encoding", "UTF-8").csv(path))
    first = df.columns[0] if df.columns else ""
    if first.startswith(BOM):
        df = df.withColumnRenamed(first, first[len(BOM):])
    if schema is not None:
        types = dict(schema.dtypes)
        df = df.select(*[F.col(f"`{c}`").try_cast(types[c]).alias(c) if c in types else F.col(f"`{c}`")
                         for c in df.columns])
    return df


def summary_metrics(df: DataFrame) -> DataFrame:
    """One row of export metrics: rows, columns, column names and null percentage per column."""
    prof = profile_table(df)
    return prof.agg(
        F.max("total").alias("total_rows"),
        F.map_from_entries(F.collect_list(F.struct("column", "null_pct"))).alias("null_pct")).select(
        F.coalesce("total_rows", F.lit(0)).cast("long").alias("total_rows"),
        F.lit(len(df.columns)).cast("int").alias("total_columns"),
        F.array(*[F.lit(c) for c in df.columns]).alias("columns"),
        "null_pct", F.current_timestamp().alias("generated_at"))


def write_summary_json(df: DataFrame, path: str) -> DataFrame:
    """Write the export metrics of ``df`` as one JSON object in ``path`` and return them.

    The metrics row is a single aggregate (one row per column before collecting into a
    map), so writing it through one task is bounded by the column count.
    """
    metrics = summary_metrics(df)
    metrics.coalesce(1).write.mode("overwrite").json(path)
    return df.sparkSession.read.schema(metrics.schema).json(path)


def write_table(df: DataFrame, path: str) -> None:
    """Replace a warehouse table with ``df`` (Parquet)."""
    df.write.mode("overwrite").parquet(path)
