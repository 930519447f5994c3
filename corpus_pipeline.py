"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes the session, the documents that the step
before kept, and the data folder with the other tables; all but the last return documents
with the same columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inciforge.llm.decontaminate import without_passages
from inciforge.llm.packing import pack_documents
from inciforge.llm.personal_data import find_personal_data, fit_span_judge, redact
from inciforge.llm.shingles import one_of_each
from inciforge.llm.tokens import vocabulary_path
from inciforge.llm.toxicity import fit_toxicity, without_toxic
from inciforge.session import fresh_output_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents with offending sentences, as learnt from the labelled ones."""
    return without_toxic(docs, fit_toxicity(docs, _table(spark, folder, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares three quarters of its five-word shingles."""
    return one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that quote a benchmark text, edited or not."""
    return without_passages(docs, _table(spark, folder, "benchmark"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace addresses and numbers of persons by their kind."""
    columns = docs.columns
    clean = redact(find_personal_data(docs, fit_span_judge(spark)))
    if "n_chars" in columns:
        clean = clean.withColumn("n_chars", F.when(F.size("spans") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return clean.select(*columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 1,024 tokens."""
    return pack_documents(docs, vocabulary_path("byte_bpe_50k.json"), with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written and read back by the next."""
    docs, root = _table(spark, folder, "documents"), fresh_output_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.mode("errorifexists").parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs
