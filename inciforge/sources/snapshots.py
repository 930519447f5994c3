"""Versioned table snapshots: each write goes to a new version folder.

A job that merges new rows into a stored table reads the latest version and writes
the next one, so it never overwrites the files it is reading, and a failed write
leaves the previous version intact. Versions are listed through the Hadoop
FileSystem of the session, so the same code works on local disks, HDFS or object
stores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_PREFIX = "version="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return fs.exists(p)


def versions(spark: SparkSession, table_dir: str) -> list[int]:
    """Committed versions of a snapshot table (those with a _SUCCESS marker), ascending."""
    p, fs = _fs(spark, table_dir)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(_PREFIX) and name[len(_PREFIX):].isdigit():
            marker, _ = _fs(spark, f"{st.getPath().toString()}/_SUCCESS")
            if fs.exists(marker):
                out.append(int(name[len(_PREFIX):]))
    return sorted(out)


def read_latest(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The latest committed version, or None when the table has none."""
    v = versions(spark, table_dir)
    if not v:
        return None
    return spark.read.parquet(f"{table_dir.rstrip('/')}/{_PREFIX}{v[-1]}")


def write_next(df: DataFrame, table_dir: str) -> str:
    """Write ``df`` as the next version and return its folder."""
    v = versions(df.sparkSession, table_dir)
    path = f"{table_dir.rstrip('/')}/{_PREFIX}{(v[-1] + 1) if v else 1}"
    df.write.mode("errorifexists").parquet(path)
    return path
