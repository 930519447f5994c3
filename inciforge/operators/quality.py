"""Quality reports: coverage, repeated rows, null profiles, CAS conflicts, run summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import percent

from ..functions.text import canonical_cas
from ..sources.registry import REGISTRY_COLUMNS

# Coverage above which the registry is considered healthy.
CAS_COVERAGE_MIN = 0.70
FUNCTION_COVERAGE_MIN = 0.80


def _pct(num, den, places):
    return percent(num, den, places)


def registry_quality(registry: DataFrame) -> DataFrame:
    """Coverage counts of the clean registry, with warnings on CAS and function coverage."""
    a = registry.agg(
        F.count(F.lit(1)).alias("total"), F.count("cas").alias("with_cas"), F.count("ec").alias("with_ec"),
        F.count("restriction").alias("with_restriction"), F.count("function").alias("with_function"),
        F.count_distinct("inci_name").alias("_distinct"), F.count_if(F.col("inci_name").isNull()).alias("null_names"))
    frac = lambda c: F.when(F.col("total") > 0, F.col(c) / F.col("total")).otherwise(F.lit(0.0))
    return a.select(
        "total", "with_cas", "with_ec", "with_restriction", "with_function",
        (F.col("total") - F.col("_distinct")).alias("duplicate_names"),
        "null_names", frac("with_cas").alias("cas_coverage"), frac("with_function").alias("function_coverage"),
        (frac("with_cas") > CAS_COVERAGE_MIN).alias("cas_ok"),
        (frac("with_function") > FUNCTION_COVERAGE_MIN).alias("function_ok"))


def count_duplicate_rows(entries: DataFrame, columns=REGISTRY_COLUMNS) -> DataFrame:
    """Total rows, distinct rows over ``columns`` (nulls equal) and rows repeating an earlier one."""
    groups = entries.groupBy(*columns).count()
    return groups.agg(F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("total"),
                      F.count(F.lit(1)).alias("distinct_rows")) \
        .select("total", "distinct_rows", (F.col("total") - F.col("distinct_rows")).alias("duplicate_rows"))


def profile_table(df: DataFrame, columns=None) -> DataFrame:
    """One row per column: position, total rows, null count and null percentage (2 places)."""
    columns = list(columns or df.columns)
    agg = df.agg(F.count(F.lit(1)).alias("_total"),
                 *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"_n{i}") for i, c in enumerate(columns)])
    stacked = agg.select("_total", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.lit(i + 1).alias("position"), F.col(f"_n{i}").alias("null_count"))
        for i, c in enumerate(columns)])).alias("s"))
    return stacked.select("s.column", F.col("s.position").cast("int").alias("position"),
                          F.col("_total").alias("total"), "s.null_count",
                          _pct(F.col("s.null_count"), F.col("_total"), 2).alias("null_pct"))


def cas_conflicts(registry: DataFrame) -> DataFrame:
    """Canonical CAS numbers carried by two or more distinct names, with those names sorted."""
    r = registry.withColumn("canonical_cas", canonical_cas("cas")).where(F.col("canonical_cas") != "")
    pairs = r.select("canonical_cas", "inci_name").where(F.col("inci_name").isNotNull()).distinct()
    return (pairs.groupBy("canonical_cas")
            .agg(F.count(F.lit(1)).alias("n_names"), F.array_sort(F.collect_list("inci_name")).alias("names"))
            .where(F.col("n_names") >= 2))


def run_summary(curated: DataFrame) -> DataFrame:
    """Rows per source, with total rows and structure (SMILES) coverage on every row."""
    has_smiles = (F.col("smiles").isNotNull() & (F.col("smiles") != "")) if "smiles" in curated.columns else F.lit(False)
    totals = curated.agg(F.count(F.lit(1)).alias("total_rows"), F.count_if(has_smiles).alias("with_smiles"))
    per = curated.where(F.col("source").isNotNull()).groupBy("source").agg(F.count(F.lit(1)).alias("n_rows"))
    return per.crossJoin(totals).select(
        "source", "n_rows", "total_rows", "with_smiles",
        _pct(F.col("with_smiles"), F.col("total_rows"), 1).alias("smiles_pct"))


def stage_row(stage: str, rows_in: DataFrame, rows_out: DataFrame, extra: DataFrame | None = None) -> DataFrame:
    """One audit row: rows entering and leaving a stage, removed, and an optional one-value extra."""
    a = rows_in.agg(F.count(F.lit(1)).alias("rows_in"))
    b = rows_out.agg(F.count(F.lit(1)).alias("rows_out"))
    row = a.crossJoin(b)
    if extra is not None:
        row = row.crossJoin(extra.select(F.col(extra.columns[0]).cast("long").alias("extra")))
    else:
        row = row.withColumn("extra", F.lit(None).cast("long"))
    return row.select(F.lit(stage).alias("stage"), "rows_in", "rows_out",
                      (F.col("rows_in") - F.col("rows_out")).alias("removed"), "extra")
