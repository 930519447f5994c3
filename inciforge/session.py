"""Spark session settings and shared storage locations.

Jobs never pick a machine-local folder on their own: lineage is cut with
``DataFrame.checkpoint()`` into the folder the cluster names in
``spark.checkpoint.dir``, and job outputs go below ``inciforge.output.dir`` (or a
subfolder of the checkpoint folder when that setting is absent).
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC timestamps, adaptive execution with skew
# splitting and partition coalescing, Arrow for the few Python stages.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "inciforge",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; fails when none is configured."""
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if path:
            spark.sparkContext.setCheckpointDir(path)
    if not path:
        raise RuntimeError(
            "No checkpoint folder: set spark.checkpoint.dir to a folder shared by all executors")
    return path


@contextmanager
def dropping_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete shuffle files at the end of each job, as its result has been written out by then."""
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    old = spark.conf.get(key, None)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.unset(key) if old is None else spark.conf.set(key, old)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` as a checkpoint, without the shuffle files that led to it."""
    with dropping_shuffles(df.sparkSession):
        return df.select("*").checkpoint(eager=True)  # The setting counts for tables made under it.


def output_root(spark: SparkSession) -> str:
    """Root folder for job outputs (exports, warehouse tables, caches)."""
    root = spark.conf.get("inciforge.output.dir", None)
    if root:
        return root.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/inciforge-output"


def fresh_output_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` below :func:`output_root`."""
    return f"{output_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


def saved(df: DataFrame, path: str | None = None) -> DataFrame:
    """``df`` written as a Parquet table and read back: for wide rows, of which a checkpoint takes far more disk.

    Callers that :func:`remove` the table later pass the new ``path`` that it goes to.
    """
    spark = df.sparkSession
    path = path or fresh_output_dir(spark, "interim")
    with dropping_shuffles(spark):
        df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def remove(spark: SparkSession, path: str) -> None:
    """Delete a table that this run has stored."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
