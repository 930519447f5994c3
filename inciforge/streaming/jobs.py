"""Continuous ingestion and upserts with Structured Streaming.

Each job reads a folder source (new files are picked up once, oldest modification
time first), keeps its progress in a checkpoint folder, and applies every micro-batch
with ``foreachBatch``:

* catalogue files are parsed with the batch parser and written under the batch id,
  so a batch replayed after a failure overwrites its own output instead of adding
  repeats;
* the lookup cache and the descriptor table are versioned snapshots: each batch
  merges its rows into the latest version by recency (largest (time, id) wins) and
  writes the next version. The merge is idempotent and order-free, so replays and
  late rows give the same final table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.descriptors import upsert_descriptors
from ..operators.enrich import with_definitive_flag, decode_lookups
from ..sources import catalogues as cat
from ..sources.snapshots import read_latest, write_next

LOOKUP_SCHEMA = ("request_id bigint, cas string, endpoint string, cid bigint, status int, "
                 "fetched_at timestamp, body string")
DESCRIPTOR_SCHEMA = ("update_id bigint, ingredient_id bigint, smiles string, mol_weight double, logp double, "
                     "tpsa double, hbd int, hba int, computed_at timestamp")


def _run(query: StreamingQuery, wait: bool) -> StreamingQuery:
    if wait:
        query.awaitTermination()
        if query.exception() is not None:
            raise RuntimeError(str(query.exception()))
    return query


# --------------------------------------------------------------- catalogues


def catalogue_files_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 100) -> DataFrame:
    """New files of a landing folder as rows (``_abs`` path, content, modified).

    Spark's file listing leaves out zero-byte files, so an empty upload never reaches
    the stream (and is not reported as rejected); every other file is read once.
    """
    root = landing_dir.rstrip("/")
    raw = (spark.readStream.format("binaryFile")
           .schema("path string, modificationTime timestamp, length long, content binary")
           .option("recursiveFileLookup", "true")
           .option("maxFilesPerTrigger", files_per_batch).load(root))
    return raw.select(F.col("path").alias("_abs"), "content", F.col("modificationTime").alias("modified"))


def ingest_catalogue_stream(files: DataFrame, landing_dir: str, output_dir: str, rejects_dir: str,
                            checkpoint: str, wait: bool = True, available_now: bool = True) -> StreamingQuery:
    """Parse each batch of landed catalogue files into offers; unreadable files go to rejects.

    ``files`` is a stream of catalogue file rows (path, content, modified), for example
    a Parquet folder of such rows, or :func:`catalogue_files_stream` over a drop folder
    (whose absolute paths are then reported relative to ``landing_dir``). Each batch
    writes ``output_dir/batch=<id>``, overwritten if the batch is replayed.
    """
    root = (landing_dir or "").rstrip("/")

    def apply(batch: DataFrame, batch_id: int) -> None:
        b = batch
        if "_abs" in b.columns:
            b = b.withColumn("path", F.expr(f"substring(_abs, instr(_abs, '{root}/') + {len(root) + 1})")).drop("_abs")
        offers = cat.scan_catalogue_csv(b)
        offers.write.mode("overwrite").parquet(f"{output_dir}/batch={batch_id}")
        cat.catalogue_rejects(b, b.sparkSession.createDataFrame(
            [], "file string, sheet string, page int, row_no int, cells array<string>")) \
            .write.mode("overwrite").parquet(f"{rejects_dir}/batch={batch_id}")

    writer = files.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return _run(writer.start(), wait)


def read_stream_output(spark: SparkSession, output_dir: str) -> DataFrame:
    """All rows written by a batch-partitioned stream output, without the batch column."""
    return spark.read.parquet(output_dir).drop("batch")


# ------------------------------------------------------------- lookup cache


def merge_lookup_state(state: DataFrame | None, rows: DataFrame) -> DataFrame:
    """Latest definitive answer per CAS key (id lookups) and per compound id (properties).

    Only these rows ever decide a decoded record, so decoding the state equals
    decoding every response received so far.
    """
    cols = [c.split()[0] for c in LOOKUP_SCHEMA.split(", ")]
    both = rows.select(*cols) if state is None else rows.select(*cols).unionByName(state.select(*cols))
    d = with_definitive_flag(both).where("_definitive")
    group = F.when(F.col("endpoint") == "cids", F.concat(F.lit("k:"), F.col("key"))) \
        .otherwise(F.concat(F.lit("c:"), F.col("cid").cast("string")))
    latest = F.max_by(F.struct(*cols), F.struct("fetched_at", "request_id"))
    return (d.where((F.col("endpoint") == "cids") | F.col("cid").isNotNull())
            .groupBy(group.alias("_g")).agg(latest.alias("_r")).select("_r.*"))


def maintain_lookup_cache(responses: DataFrame, state_dir: str, checkpoint: str, wait: bool = True,
                          available_now: bool = True) -> StreamingQuery:
    """Fold each batch of responses into the lookup state (next snapshot version)."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        write_next(merge_lookup_state(read_latest(spark, state_dir), batch), state_dir)

    writer = responses.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return _run(writer.start(), wait)


def lookup_cache(spark: SparkSession, state_dir: str) -> DataFrame:
    """The current cache: one decoded record per CAS key."""
    state = read_latest(spark, state_dir)
    if state is None:
        state = spark.createDataFrame([], LOOKUP_SCHEMA)
    return decode_lookups(state)


# -------------------------------------------------------------- descriptors


def upsert_descriptor_stream(updates: DataFrame, table_dir: str, checkpoint: str, wait: bool = True,
                             available_now: bool = True) -> StreamingQuery:
    """Merge each batch of descriptor updates into the descriptor table (next snapshot)."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        write_next(upsert_descriptors(batch, read_latest(spark, table_dir)), table_dir)

    writer = updates.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return _run(writer.start(), wait)


def parquet_stream(spark: SparkSession, folder: str, schema: str, files_per_batch: int = 1) -> DataFrame:
    """New Parquet files of a folder as a stream, a few files per micro-batch."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(folder)
