"""Cleaning the scanned registry: trim, null spellings, first row per name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import IDENTIFIER_MISSING, REGISTRY_MISSING, WS, blank_to_null, strip_ws
from ..sources.registry import REGISTRY_COLUMNS


def clean_registry(df: DataFrame) -> DataFrame:
    """Trim text, turn '', 'nan' and '-' into null, upper-case names, squeeze CAS and EC.

    ``ref_no`` becomes a 64-bit integer (null unless the trimmed text is a plain
    integer); ``update_date`` stays text. Row count is unchanged.
    """
    out = {}
    for c in REGISTRY_COLUMNS:
        if c not in df.columns:
            continue
        v = blank_to_null(strip_ws(F.col(c)), REGISTRY_MISSING)
        if c == "inci_name":
            v = F.upper(v)
        elif c in ("cas", "ec"):
            v = blank_to_null(F.regexp_replace(v, WS, ""), IDENTIFIER_MISSING)
        elif c == "ref_no":
            v = F.when(v.rlike(r"^[+-]?[0-9]+\z"), v.try_cast("long"))
        out[c] = v
    return df.withColumns(out)


def drop_unnamed(df: DataFrame) -> DataFrame:
    """Keep rows whose cleaned name is present and not the text 'NAN'."""
    return df.where(F.col("inci_name").isNotNull() & (F.col("inci_name") != "NAN"))


def dedup_first(df: DataFrame, key: str = "inci_name",
                order: tuple[str, ...] = ("src_file", "line_no")) -> DataFrame:
    """First row per ``key`` in ``order``, all its columns unchanged.

    One hash aggregate with ``min_by`` over a struct of the order columns: partial
    aggregation runs before the shuffle, so a name repeated millions of times costs
    one row per map task rather than a skewed sort.
    """
    others = [c for c in df.columns if c != key]
    ordering = F.struct(*[F.col(c) for c in order])
    picked = F.min_by(F.struct(*[F.col(c) for c in others]), ordering).alias("_first")
    return (df.groupBy(key).agg(picked)
            .select(*[F.col(f"_first.{c}").alias(c) if c != key else F.col(key) for c in df.columns]))


def registry_etl(entries: DataFrame) -> DataFrame:
    """Raw export lines to the clean registry: one row per name, with its file position."""
    from ..sources.registry import scan_registry
    return dedup_first(drop_unnamed(clean_registry(scan_registry(entries))))
