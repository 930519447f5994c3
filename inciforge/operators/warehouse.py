"""The published warehouse: ingredient and role tables, the search view and audits.

The warehouse is stored as Parquet, which enforces no keys, so the declared rules
(keys, uniqueness, not-null, foreign keys) are checked by audit queries instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from ..functions.numeric import percent

from ..functions.text import split_roles, strip_ws

INGREDIENT_COLUMNS = ("ingredient_id", "inci_name", "cas_no", "ec_no", "smiles", "inchikey", "formula",
                      "iupac_name")


def ingredient_key(name) -> F.Column:
    """Surrogate key of an ingredient: a 64-bit hash of its name alone, stable across reloads."""
    return F.xxhash64(F.col(name) if isinstance(name, str) else name)


def ingredients_from_registry(registry: DataFrame) -> DataFrame:
    """One warehouse ingredient row per distinct registry name, keyed by :func:`ingredient_key`."""
    cols = set(registry.columns)

    def opt(c):
        return F.col(c) if c in cols else F.lit(None).cast("string")
    rows = registry.where(F.col("inci_name").isNotNull())
    order = F.struct(*[F.col(c) for c in ("ord", "src_file", "line_no") if c in cols]) if cols & {"ord", "src_file", "line_no"} else F.lit(0)
    first = F.min_by(F.struct(opt("cas").alias("cas_no"), opt("ec").alias("ec_no"), opt("smiles").alias("smiles"),
                              opt("formula").alias("formula"), opt("iupac_name").alias("iupac_name")), order)
    return (rows.groupBy("inci_name").agg(first.alias("_r"))
            .select(ingredient_key("inci_name").alias("ingredient_id"), "inci_name", "_r.cas_no", "_r.ec_no",
                    "_r.smiles", F.lit(None).cast("string").alias("inchikey"), "_r.formula", "_r.iupac_name"))


def role_bridge(registry: DataFrame, ingredients: DataFrame) -> DataFrame:
    """Distinct (ingredient_id, role) of the export's role tokens, joined on the exact name."""
    ids = ingredients.select("ingredient_id", "inci_name").where(F.col("inci_name").isNotNull())
    tokens = (registry.where(F.col("function").isNotNull())
              .select("inci_name", F.explode(split_roles("function")).alias("role")))
    return tokens.join(ids, "inci_name").select("ingredient_id", "role").distinct()


def roles_table(bridge: DataFrame) -> DataFrame:
    """The stored role table: bridge rows with a stable ``role_id``."""
    return bridge.select(F.xxhash64("ingredient_id", "role").alias("role_id"), "ingredient_id", "role")


def ingredient_view(ingredients: DataFrame, roles: DataFrame) -> DataFrame:
    """One row per ingredient id with its distinct roles sorted and joined by ', ' (null if none)."""
    one = (ingredients.groupBy("ingredient_id")
           .agg(F.min(F.struct("inci_name", "cas_no", "smiles", "iupac_name")).alias("_r"))
           .select("ingredient_id", "_r.*"))
    per_id = (roles.groupBy("ingredient_id")
              .agg(F.array_join(F.array_sort(F.collect_set("role")), ", ").alias("roles")))
    return one.join(per_id, "ingredient_id", "left")


def integrity_report(ingredients: DataFrame, roles: DataFrame) -> DataFrame:
    """Repeated names, rows without CAS, total, CAS coverage and role rows with no ingredient."""
    names = (ingredients.where(F.col("inci_name").isNotNull()).groupBy("inci_name").count()
             .agg(F.count_if(F.col("count") > 1).alias("duplicates")))
    rows = ingredients.agg(F.count(F.lit(1)).alias("total"),
                           F.count_if(F.col("cas_no").isNull() | (F.col("cas_no") == "")).alias("missing_cas"))
    fk = (roles.join(ingredients.select("ingredient_id").distinct(), "ingredient_id", "left_anti")
          .agg(F.count(F.lit(1)).alias("fk_violations")))
    cov = percent(F.col("total") - F.col("missing_cas"), F.col("total"), 1)
    return (names.crossJoin(rows).crossJoin(fk)
            .select("duplicates", "missing_cas", "total", cov.alias("cas_coverage"), "fk_violations"))


def _unique_violations(df: DataFrame, keys: list[str], rule: str) -> DataFrame:
    nonnull = df.where(" AND ".join(f"`{k}` IS NOT NULL" for k in keys))
    per_key = nonnull.groupBy(*keys).count()
    return per_key.agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).cast("long").alias("violations")) \
        .select(F.lit(rule).alias("rule"), "violations")


def constraint_violations(ingredients: DataFrame, roles: DataFrame, descriptors: DataFrame) -> DataFrame:
    """One row per declared rule of the warehouse with its violation count and ``ok``."""
    ids = ingredients.select("ingredient_id").distinct()

    def fk(df, rule):
        return (df.select("ingredient_id").join(ids, "ingredient_id", "left_anti")
                .agg(F.count(F.lit(1)).alias("violations")).select(F.lit(rule).alias("rule"), "violations"))
    parts = [
        _unique_violations(ingredients, ["ingredient_id"], "ingredients_id_unique"),
        ingredients.agg(F.count_if(F.col("inci_name").isNull()).alias("violations"))
        .select(F.lit("ingredients_name_not_null").alias("rule"), "violations"),
        _unique_violations(ingredients, ["inci_name"], "ingredients_name_unique"),
        _unique_violations(roles, ["role_id"], "roles_id_unique"),
        _unique_violations(roles, ["ingredient_id", "role"], "roles_pair_unique"),
        fk(roles, "roles_fk_ingredient"),
        fk(descriptors, "descriptors_fk_ingredient"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("rule", F.col("violations").cast("long"), (F.col("violations") == 0).alias("ok"))


def role_frequency(ingredients: DataFrame, roles: DataFrame) -> DataFrame:
    """Distinct ingredients per normalised role token, and their share of all ingredients."""
    ids = ingredients.select("ingredient_id").distinct()
    total = ids.agg(F.count(F.lit(1)).alias("_total"))
    r = (roles.join(ids, "ingredient_id", "left_semi")
         .select("ingredient_id", F.lower(strip_ws("role")).alias("role")))
    counts = r.groupBy("role").agg(F.count_distinct("ingredient_id").alias("n_ingredients"))
    return counts.crossJoin(total).select("role", "n_ingredients",
                                          (F.col("n_ingredients") / F.col("_total")).alias("share"))


#: Errors that mean a source does not exist, as opposed to one that cannot be read.
_MISSING = ("PATH_NOT_FOUND", "TABLE_OR_VIEW_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def load_ingredients(readers, fallback: DataFrame | None = None) -> DataFrame:
    """The first non-empty ingredient table among ``readers`` (callables returning a
    DataFrame, or raising that there is no such table or path), else ``fallback``. Typical order: warehouse table, then the
    clean CSV export; a UTF-8 byte-order mark on the first CSV header is removed."""
    for read in readers:
        try:
            df = read()
        except AnalysisException as error:
            if error.getCondition() not in _MISSING:
                raise
            continue
        if df is None:
            continue
        first = df.columns[0] if df.columns else ""
        if first.startswith("﻿"):
            df = df.withColumnRenamed(first, first[1:])
        if not df.isEmpty():
            return df
    if fallback is None:
        raise RuntimeError("no usable ingredient source")
    return fallback
