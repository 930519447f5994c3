"""Stacking registry entries with supplier offers and harmonising their names by CAS."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import canonical_cas, canonical_name
from ..reports import StageCounts
from ..session import checkpoint_dir, checkpointed
from .ordering import assign_order

# Authority of each source when rows sharing a CAS number disagree on the name
# (lower wins); any other source, null included, ranks last.
SOURCE_RANK = {"COSING": 0, "PubChem": 1, "ECHA": 2, "supplier": 3}
OTHER_SOURCE_RANK = 99

# A CAS number is hot if it holds more than one in so many of the rows with a CAS number.
HOT_SHARE = 1000

# Columns of the stacked table after ord, source and name, in order.
UNION_COLUMNS = ("ref_no", "inci_name", "inn_name", "ph_eur_name", "cas", "ec", "description",
                 "restriction", "function", "update_date", "file", "sheet", "page", "row_no",
                 "supplier", "ingredient_name", "price_raw", "unit", "currency", "min_order")


def union_sources(registry: DataFrame, offers: DataFrame, path: str | None = None) -> DataFrame:
    """Bag union of registry rows (source 'COSING') and catalogue offers, aligned by name.

    ``ord`` is dense from 1: registry rows first in (src_file, line_no) order, then
    offers in (file, sheet, page, row_no) order, nulls first. ``name`` is the registry
    name, else the offer's ingredient name. Extra registry columns (enrichment) are
    carried along after the standard ones. The rows are saved to ``path``, by default a
    new folder.
    """
    reg = (registry.withColumn("source", F.lit("COSING"))
           .withColumn("_g", F.lit(0)).withColumn("_f", F.col("src_file")).withColumn("_l", F.col("line_no"))
           .drop("src_file", "line_no"))
    off = (offers.withColumn("source", F.coalesce(F.col("source"), F.lit("supplier")))
           .withColumn("_g", F.lit(1)).withColumn("_f", F.col("file"))
           .withColumn("_l", F.lit(None).cast("long")))
    stacked = reg.unionByName(off, allowMissingColumns=True)
    ordered = assign_order(stacked, ["_g", "_f", "_l", "sheet", "page", "row_no"], name="ord", path=path)
    extra = [c for c in registry.columns
             if c not in UNION_COLUMNS and c not in ("src_file", "line_no", "source", "name", "ord")]
    return ordered.select(
        "ord", "source", F.coalesce(F.col("inci_name"), F.col("ingredient_name")).alias("name"),
        *UNION_COLUMNS, *extra)


def _rank(source_rank: dict[str, int]):
    expr = None
    for k, v in source_rank.items():
        expr = F.when(F.col("source") == k, F.lit(v)) if expr is None else expr.when(F.col("source") == k, F.lit(v))
    return expr.otherwise(F.lit(OTHER_SOURCE_RANK))


def harmonize(df: DataFrame, source_rank: dict[str, int] | None = None, counts: StageCounts | None = None) -> DataFrame:
    """Add ``canonical_cas`` and ``canonical_name`` to every row (input needs ord, source, name, cas).

    Rows sharing a non-empty canonical CAS take the canonical name of the member with
    the smallest (source rank, ord); rows without a CAS keep their own. Keyless rows
    bypass the join entirely, so the empty key never becomes one hot shuffle partition.
    The per-CAS winner is a partial aggregate. Winners of CAS numbers with more than one
    in ``HOT_SHARE`` of the keyed rows, at most ``HOT_SHARE`` of them, are broadcast, so
    their rows stay where they are; the others are joined by a shuffle. ``counts`` gets the
    number of distinct CAS numbers as stage ``harmonize``.
    """
    checkpoint_dir(df.sparkSession)
    rank = _rank(source_rank or SOURCE_RANK)
    canon = df.withColumns({"canonical_cas": canonical_cas("cas"), "canonical_name": canonical_name("name")})
    keyed = canon.where(F.col("canonical_cas") != "")
    keyless = canon.where(F.col("canonical_cas") == "")
    best = keyed.groupBy("canonical_cas").agg(F.min_by("canonical_name", F.struct(rank, F.col("ord"))).alias("_best"), F.count(F.lit(1)).alias("_n"))
    best = (counts or StageCounts()).watch(best, "harmonize", distinct_cas=F.count(F.lit(1))).transform(checkpointed)
    total = best.agg(F.sum("_n")).first()[0] or 0
    is_hot = F.col("_n") * HOT_SHARE > total
    hot, rest = best.where(is_hot).drop("_n"), best.where(~is_hot).drop("_n")
    resolved = keyed.join(F.broadcast(hot), "canonical_cas").unionByName(
        keyed.join(F.broadcast(hot.select("canonical_cas")), "canonical_cas", "left_anti").join(rest, "canonical_cas"))
    return resolved.withColumn("canonical_name", F.col("_best")).select(*canon.columns).unionByName(keyless)


def resolve_synonyms(df: DataFrame, source_rank: dict[str, int] | None = None, counts: StageCounts | None = None) -> DataFrame:
    """ord, source, canonical_cas and the authoritative canonical_name of every row."""
    return harmonize(df, source_rank, counts).select("ord", "source", "canonical_cas", "canonical_name")


def distinct_canonical_cas(harmonized: DataFrame) -> DataFrame:
    """One-row count of distinct non-empty canonical CAS numbers."""
    return (harmonized.where(F.col("canonical_cas") != "")
            .agg(F.count_distinct("canonical_cas").alias("distinct_cas")))
