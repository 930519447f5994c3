"""Jobs over the registry export: scanning, cleaning, quality, classification, exports."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.classify import main_category as main_category_expr
from ..functions.classify import matter_type as matter_type_expr
from ..functions.classify import name_metrics as name_metrics_expr
from ..functions.classify import size_category as size_category_expr
from ..functions.text import canonical_cas, canonical_name, split_roles
from ..operators import classify as classify_ops
from ..operators import quality
from ..operators.registry import clean_registry, dedup_first, drop_unnamed
from ..session import fresh_output_dir
from ..sources import registry as reg
from ..sources.sinks import read_clean_csv, write_clean_csv, write_summary_json
from ..tables import read_table

log = logging.getLogger(__name__)


def entries(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "registry_entries")


def scanned(spark, base_dir):
    return reg.scan_registry(entries(spark, base_dir))


def clean_registry_rows(spark, base_dir):
    return clean_registry(scanned(spark, base_dir))


def clean_registry_with_position(spark, base_dir):
    """Clean registry (one row per name) still carrying src_file and line_no."""
    return dedup_first(drop_unnamed(clean_registry_rows(spark, base_dir)))


def clean_registry_table(spark, base_dir):
    return clean_registry_with_position(spark, base_dir).select(*reg.REGISTRY_COLUMNS)


# ----------------------------------------------------------------------- jobs


def scan_registry_job(spark, base_dir):
    return scanned(spark, base_dir)


def registry_files_without_header_job(spark, base_dir):
    return reg.registry_files_without_header(entries(spark, base_dir))


def project_registry_job(spark, base_dir):
    return reg.project_registry(reg.with_export_headers(scanned(spark, base_dir)))


def clean_registry_job(spark, base_dir):
    return clean_registry_rows(spark, base_dir)


def drop_unnamed_job(spark, base_dir):
    return drop_unnamed(clean_registry_rows(spark, base_dir))


def dedup_first_job(spark, base_dir):
    return clean_registry_with_position(spark, base_dir)


def registry_etl_job(spark, base_dir, out_dir: str | None = None):
    """Clean registry export, written as CSV with byte-order mark; per-stage counts logged."""
    raw = entries(spark, base_dir)
    rejects = reg.registry_files_without_header(raw)
    for r in rejects.collect():  # one row per export file without a header line
        log.warning("registry file without header line: %s", r["src_file"])
    for r in registry_stages(spark, base_dir).collect():  # three stage rows
        log.info("stage %s: %d in, %d out, %d removed", r["stage"], r["rows_in"], r["rows_out"], r["removed"])
    clean = clean_registry_table(spark, base_dir)
    out_dir = out_dir or fresh_output_dir(spark, "registry_etl")
    write_clean_csv(clean, f"{out_dir}/clean_registry")
    return read_clean_csv(spark, f"{out_dir}/clean_registry", schema=clean)


def registry_stages(spark, base_dir):
    """Audit rows of the registry stages: scan (all entries in), drop_unnamed, dedup_first."""
    raw = entries(spark, base_dir)
    header = reg.registry_header_lines(raw).where(F.col("header_line").isNotNull())
    all_entries = raw.join(header, "src_file").where(F.col("line_no") > F.col("header_line"))
    scan = scanned(spark, base_dir)
    clean = clean_registry(scan)
    named = drop_unnamed(clean)
    first = dedup_first(named)
    return (quality.stage_row("scan_registry", all_entries, scan)
            .unionByName(quality.stage_row("drop_unnamed", clean, named))
            .unionByName(quality.stage_row("dedup_first", named, first)))


def canonical_name_job(spark, base_dir):
    return scanned(spark, base_dir).select("src_file", "line_no", canonical_name("inci_name").alias("canonical_name"))


def canonical_cas_job(spark, base_dir):
    return scanned(spark, base_dir).select("src_file", "line_no", canonical_cas("cas").alias("canonical_cas"))


def split_roles_job(spark, base_dir):
    return clean_registry_rows(spark, base_dir).select("src_file", "line_no", split_roles("function").alias("roles"))


def registry_quality_job(spark, base_dir):
    return quality.registry_quality(clean_registry_table(spark, base_dir))


def count_duplicate_rows_job(spark, base_dir):
    return quality.count_duplicate_rows(scanned(spark, base_dir))


def profile_table_job(spark, base_dir):
    return quality.profile_table(clean_registry_table(spark, base_dir))


def cas_conflicts_job(spark, base_dir):
    return quality.cas_conflicts(clean_registry_table(spark, base_dir))


def name_metrics_job(spark, base_dir):
    m = name_metrics_expr(F.col("inci_name"), F.col("function"))
    return clean_registry_table(spark, base_dir).select("inci_name", *[v.alias(k) for k, v in m.items()])


def size_category_job(spark, base_dir):
    return clean_registry_table(spark, base_dir).select(
        "inci_name", F.length("inci_name").cast("int").alias("name_length"),
        size_category_expr("inci_name").alias("size_category"))


def main_category_job(spark, base_dir):
    return clean_registry_table(spark, base_dir).select("inci_name", main_category_expr("function").alias("main_category"))


def matter_type_job(spark, base_dir):
    return clean_registry_table(spark, base_dir).select("inci_name", matter_type_expr("inci_name").alias("matter_type"))


def explode_components_job(spark, base_dir):
    return classify_ops.explode_components(clean_registry_table(spark, base_dir))


def classify_and_slice_job(spark, base_dir, out_dir: str | None = None):
    """Classified registry; components table and per-label slices are written alongside."""
    clean = clean_registry_table(spark, base_dir)
    classified = classify_ops.classify(clean)
    out_dir = out_dir or fresh_output_dir(spark, "classify_and_slice")
    classify_ops.explode_components(clean).write.mode("overwrite").parquet(f"{out_dir}/components")
    classify_ops.write_category_slices(classified, f"{out_dir}/slices")
    return classified


def write_category_slices_job(spark, base_dir, out_dir: str | None = None):
    classified = classify_ops.classify(clean_registry_table(spark, base_dir))
    out_dir = out_dir or fresh_output_dir(spark, "category_slices")
    return classify_ops.write_category_slices(classified, out_dir)


def write_clean_csv_job(spark, base_dir, out_dir: str | None = None):
    clean = clean_registry_table(spark, base_dir)
    out_dir = out_dir or fresh_output_dir(spark, "clean_csv")
    write_clean_csv(clean, out_dir)
    return read_clean_csv(spark, out_dir, schema=clean)


def write_summary_json_job(spark, base_dir, out_dir: str | None = None):
    out_dir = out_dir or fresh_output_dir(spark, "summary_json")
    return write_summary_json(clean_registry_table(spark, base_dir), f"{out_dir}/export_summary")


# Reference SQL (DuckDB) for registry entries: lines after each file's header line,
# over-long lines skipped.
REGISTRY_ENTRIES_AFTER_HEADER_SQL = """
WITH h AS (
  SELECT src_file, min(line_no) FILTER (WHERE lower(trim(inci_name)) = 'inci name') AS header_line
  FROM registry_entries GROUP BY src_file)
SELECT e.src_file, e.line_no, ref_no, inci_name, inn_name, ph_eur_name, cas, ec, description,
       restriction, function, update_date
FROM registry_entries e JOIN h USING (src_file)
WHERE h.header_line IS NOT NULL AND e.line_no > h.header_line AND e.overflow IS NULL
"""

# Reference SQL (DuckDB) for repeated registry entries over the ten text fields.
REPEATED_ENTRIES_SQL = """
WITH h AS (
  SELECT src_file, min(line_no) FILTER (WHERE lower(trim(inci_name)) = 'inci name') AS header_line
  FROM registry_entries GROUP BY src_file),
s AS (
  SELECT e.* FROM registry_entries e JOIN h USING (src_file)
  WHERE h.header_line IS NOT NULL AND e.line_no > h.header_line AND e.overflow IS NULL),
g AS (
  SELECT count(*) AS n FROM s
  GROUP BY ref_no, inci_name, inn_name, ph_eur_name, cas, ec, description, restriction, function, update_date)
SELECT sum(n)::BIGINT AS total, count(*)::BIGINT AS distinct_rows, (sum(n) - count(*))::BIGINT AS duplicate_rows
FROM g
"""
