"""Corpus jobs over a data folder, one per operator: ``(spark, base_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import fresh_output_dir
from .alignment import align_tokens
from .collocations import collocations
from .decontaminate import find_passages
from .language_model import fit_katz, score_katz_in_passes
from .licenses import find_licenses
from .mixing import mix_sources
from .packing import pack_documents
from .personal_data import KINDS, find_personal_data, fit_span_judge, spans_text
from .shingles import near_duplicates
from .token_counts import count_tokens
from .token_files import read_token_files, write_token_files
from .tokens import vocabulary_path
from .top_k import exact_top_k, scaled_integers
from .toxicity import fit_toxicity, score_toxicity


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def _fold(key: str, folds: int) -> Column:
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def token_files_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents as token-id files and digest what the files hold."""
    path = fresh_output_dir(spark, "token_files")
    write_token_files(_table(spark, base_dir, "documents"), path, vocabulary_path("word_bpe_49k.json"))
    return read_token_files(spark, path, with_ids=False)


def nearest_vectors_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten best inner products of every hundredth vector with all others, in integers."""
    vectors = scaled_integers(_table(spark, base_dir, "embeddings"), "embedding")
    return exact_top_k(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def token_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token counts of all documents, to see which exceed a context of 4,096."""
    return count_tokens(_table(spark, base_dir, "documents"), vocabulary_path("piece_bpe_32k.model"))


def packing_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pack all documents into training sequences of 1,024 tokens."""
    return pack_documents(_table(spark, base_dir, "documents"), vocabulary_path("byte_bpe_50k.json"))


def toxicity_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of all documents; a third of the labels is held out for evaluation."""
    docs = _table(spark, base_dir, "documents")
    labels = _table(spark, base_dir, "labels").where(_fold("doc_id", 3) != 1)
    return score_toxicity(docs, fit_toxicity(docs, labels)).select(
        "doc_id", (_fold("doc_id", 3) == 1).alias("held_out"), "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"), "sentences")


def benchmark_passages_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every occurrence of a benchmark text in the documents, with up to a tenth of it edited."""
    return find_passages(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))


def personal_data_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in all documents: counts of the exact rules, and all spans."""
    found = find_personal_data(_table(spark, base_dir, "documents").select("doc_id", "text"), fit_span_judge(spark))
    counts = [F.size(F.filter("base_spans", lambda s: s["kind"] == k)).cast("long").alias(f"n_{name}")
              for k, name in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(spans_text("base_spans"), 256).alias("base_sha256"),
                        spans_text("spans").alias("spans"))


def licenses_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    return find_licenses(_table(spark, base_dir, "documents"))


def near_duplicates_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents whose five-word shingles are at least 75% the same."""
    return near_duplicates(_table(spark, base_dir, "documents"))


def language_model_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log probabilities of all documents; a seventh of them is held out of the training."""
    docs = _table(spark, base_dir, "documents")
    model = fit_katz(docs.where(_fold("doc_id", 7) != 2), fresh_output_dir(spark, "language_model"))
    return score_katz_in_passes(docs, model).select(
        "doc_id", (_fold("doc_id", 7) == 2).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.trained).cast("long").alias("train_tokens"), "base_score", "score")


def source_mix_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that a mix of all sources, weighed 5, 2 and 1 in turn, takes from each document."""
    return mix_sources(_table(spark, base_dir, "documents"))


def token_alignment_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the tokens of a byte-level and of a piece vocabulary fit together in all documents."""
    return align_tokens(_table(spark, base_dir, "documents"), vocabulary_path("byte_bpe_50k.json"), vocabulary_path("piece_bpe_32k.model"),
                        fresh_output_dir(spark, "token_alignment"))


def collocations_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words go together most."""
    return collocations(_table(spark, base_dir, "documents"))
