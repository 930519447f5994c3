"""Faceted search over the ingredient view: text, category, material and role filters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.classify import main_category, matter_type
from ..functions.text import split_roles
from .ordering import assign_order


def with_facets(view: DataFrame) -> DataFrame:
    """View rows with functional_category (from the roles text) and matter_type (from the name)."""
    return view.withColumns({"functional_category": main_category("roles"), "matter_type": matter_type("inci_name")})


def text_condition(query: str | None, literal: bool = False, columns=("inci_name", "iupac_name")):
    """Case-insensitive (Unicode) regex, or plain-text, match on any of ``columns``; None when no query."""
    if not query:
        return None
    pattern = "(?iu)" + (r"\Q" + query.replace(r"\E", r"\E\\E\Q") + r"\E" if literal else query)
    cond = None
    for c in columns:
        m = F.coalesce(F.col(c).rlike(pattern), F.lit(False))
        cond = m if cond is None else cond | m
    return cond


def role_condition(functions) -> F.Column | None:
    wanted = [f.strip().lower() for f in (functions or []) if f is not None]
    if not functions:
        return None
    return F.arrays_overlap(split_roles("roles"), F.array(*[F.lit(w) for w in wanted]).cast("array<string>"))


def facet_condition(categories=None, matters=None) -> F.Column | None:
    cond = None
    if categories:
        cond = F.col("functional_category").isin(list(categories))
    if matters:
        m = F.col("matter_type").isin(list(matters))
        cond = m if cond is None else cond & m
    return cond


def _apply(df: DataFrame, cond) -> DataFrame:
    return df if cond is None else df.where(F.coalesce(cond, F.lit(False)))


def search_text(view: DataFrame, query: str | None = "GLY", literal: bool = False) -> DataFrame:
    return _apply(view, text_condition(query, literal))


def filter_facets(view: DataFrame, categories=None, matters=None) -> DataFrame:
    return _apply(with_facets(view), facet_condition(categories, matters))


def filter_roles(view: DataFrame, functions=None) -> DataFrame:
    return _apply(view, role_condition(functions))


def search(view: DataFrame, query: str | None = None, categories=None, matters=None, functions=None,
           literal: bool = False) -> DataFrame:
    """Rows passing all given filters, each carrying the view total and the match count.

    One filter over the view; the two counts come from one-row aggregates joined to
    every result row, so no unpartitioned window is needed.
    """
    v = with_facets(view)
    out = v
    for cond in (text_condition(query, literal), facet_condition(categories, matters), role_condition(functions)):
        out = _apply(out, cond)
    total = v.agg(F.count(F.lit(1)).alias("total"))
    matched = out.agg(F.count(F.lit(1)).alias("matched"))
    return (out.crossJoin(total).crossJoin(matched)
            .select("ingredient_id", "inci_name", "roles", "functional_category", "matter_type", "total", "matched"))


def facet_values(view: DataFrame) -> DataFrame:
    """Distinct non-null values of each facet with their 1-based rank in code-point order."""
    v = with_facets(view)
    vals = (v.select(F.lit("category").alias("facet"), F.col("functional_category").alias("value"))
            .unionByName(v.select(F.lit("matter").alias("facet"), F.col("matter_type").alias("value")))
            .unionByName(v.select(F.lit("name").alias("facet"), F.col("inci_name").alias("value")))
            .unionByName(v.select(F.lit("role").alias("facet"), F.explode(split_roles("roles")).alias("value")))
            .where(F.col("value").isNotNull()).distinct())
    # Global dense order by (facet, value), then subtract each facet's start (4 rows).
    ordered = assign_order(vals, ["facet", F.col("value").asc()], name="_o")
    starts = ordered.groupBy("facet").agg(F.min("_o").alias("_s"))
    return (ordered.join(F.broadcast(starts), "facet")
            .select("facet", "value", (F.col("_o") - F.col("_s") + 1).alias("ordinal")))
