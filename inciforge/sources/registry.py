"""Registry exports: rows of all-text CSV lines with their file and line number.

Each export starts with a few preamble lines and one header line; only the lines
after the header are entries. Lines with text past the tenth field are skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import strip_ws

# Canonical registry columns, in export order.
REGISTRY_COLUMNS = ("ref_no", "inci_name", "inn_name", "ph_eur_name", "cas", "ec",
                    "description", "restriction", "function", "update_date")
# Export header labels of those columns, in the same order.
REGISTRY_HEADERS = ("COSING Ref No", "INCI name", "INN name", "Ph. Eur. Name", "CAS No",
                    "EINECS/ELINCS No", "Chem/IUPAC Name / Description", "Restriction",
                    "Function", "Update Date")


def registry_header_lines(entries: DataFrame) -> DataFrame:
    """Per export file, the line number of its header line (null when it has none).

    The header line is the first line whose name field, trimmed, reads 'INCI name'
    in any case. One row per file; a partial aggregate, so a huge file costs no skew.
    """
    is_header = F.lower(strip_ws(F.col("inci_name"))) == "inci name"
    return (entries.groupBy("src_file")
            .agg(F.min(F.when(is_header, F.col("line_no"))).alias("header_line")))


def registry_files_without_header(entries: DataFrame) -> DataFrame:
    """Export files that have no header line; they contribute no entries."""
    return (registry_header_lines(entries).where(F.col("header_line").isNull())
            .select("src_file", F.lit("no header line").alias("reason")))


def scan_registry(entries: DataFrame) -> DataFrame:
    """Entries after each file's header line, minus over-long lines, values untouched."""
    headers = registry_header_lines(entries).where(F.col("header_line").isNotNull())
    return (entries.join(headers, "src_file")
            .where((F.col("line_no") > F.col("header_line")) & F.col("overflow").isNull())
            .select("src_file", "line_no", *REGISTRY_COLUMNS))


def with_export_headers(scanned: DataFrame) -> DataFrame:
    """Name the registry columns by their export header labels, as a raw export reads."""
    renames = dict(zip(REGISTRY_COLUMNS, REGISTRY_HEADERS))
    return scanned.select(*[F.col(c).alias(renames.get(c, c)) for c in scanned.columns])


def project_registry(raw: DataFrame, keep=("src_file", "line_no")) -> DataFrame:
    """Keep the known export headers, renamed to canonical names; fail when none is present.

    Headers compare ignoring case and outer white space; other columns are dropped and
    absent ones omitted. Columns in ``keep`` pass through unchanged.
    """
    wanted = {h.strip().lower(): c for h, c in zip(REGISTRY_HEADERS, REGISTRY_COLUMNS)}
    picked = {}
    for name in raw.columns:
        target = wanted.get(name.strip().lower())
        if target and target not in picked:
            picked[target] = name
    if not picked:
        raise ValueError("no known registry header among columns: " + ", ".join(raw.columns))
    passthrough = [F.col(f"`{c}`") for c in keep if c in raw.columns]
    return raw.select(*passthrough, *[F.col(f"`{picked[c]}`").alias(c)
                                      for c in REGISTRY_COLUMNS if c in picked])
