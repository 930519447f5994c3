"""Supplier offers linked to warehouse ingredients, and the warehouse's supplier tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import canonical_cas, canonical_name
from ..reports import StageCounts
from ..session import checkpointed
from .dedup import DEFAULT_THRESHOLD, similar_names_between

OFFER_KEY = ("file", "sheet", "page", "row_no")
#: Rules that link an offer to an ingredient, in the order they are tried.
METHODS = ("cas", "name", "near")


def match_names(wanted: DataFrame, ingredients: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """``cas``, ``name``, ``ingredient_id`` and ``method`` of the canonical (cas, name) pairs that have an ingredient.

    The first rule with a candidate decides: ``cas``, the same CAS number, where an
    ingredient that has the name as well goes first; ``name``, the same name; ``near``, the
    most similar name, at ``threshold`` or more by ratio(ingredient's, wanted) in lower
    case. Then the smallest id wins. Ingredients without a name are no candidates. Pairs in
    ``wanted`` are distinct; names are compared with ingredients only, not with each other.
    """
    known = (ingredients.select("ingredient_id", canonical_cas("cas_no").alias("cas"), canonical_name("inci_name").alias("name"))
             .where("name <> ''").transform(checkpointed))
    numbered = known.where("cas <> ''")
    # One row for each key, so no join makes more rows than there are pairs.
    exact = (wanted.join(numbered.groupBy("cas").agg(F.min("ingredient_id").alias("of_cas")), "cas", "left")
             .join(numbered.groupBy("cas", "name").agg(F.min("ingredient_id").alias("of_both")), ["cas", "name"], "left")
             .join(known.groupBy("name").agg(F.min("ingredient_id").alias("of_name")), "name", "left")
             .select("cas", "name", F.coalesce("of_both", "of_cas", "of_name").alias("ingredient_id"),
                     F.when(F.col("of_cas").isNotNull(), METHODS[0]).when(F.col("of_name").isNotNull(), METHODS[1]).alias("method"))
             .transform(checkpointed))

    open_ = exact.where("method is null and name <> ''").select("cas", "name", F.lower("name").alias("lower"))
    lowered = known.groupBy(F.lower("name").alias("name_a")).agg(F.min("ingredient_id").alias("id"))
    near = (similar_names_between(lowered.select(F.col("name_a").alias("name")), open_.select(F.col("lower").alias("name")), threshold)
            .join(lowered, "name_a").groupBy(F.col("name_b").alias("lower")).agg(F.min(F.struct(-F.col("ratio"), "id")).alias("best")))
    return exact.where("method is not null").unionByName(
        open_.join(near, "lower").select("cas", "name", F.col("best.id").alias("ingredient_id"), F.lit(METHODS[2]).alias("method")))


def link_offers(offers: DataFrame, ingredients: DataFrame, threshold: float = DEFAULT_THRESHOLD,
                counts: StageCounts | None = None) -> DataFrame:
    """All offers with ``ingredient_id`` and ``method``, null where no rule of :func:`match_names` finds one.

    Each distinct CAS number and name is matched once, however many offers have it.
    ``counts`` gets the number of offers per method as stage ``link_offers``.
    """
    keyed = offers.withColumns({"_cas": canonical_cas("cas"), "_name": canonical_name("ingredient_name")})
    found = match_names(keyed.select(F.col("_cas").alias("cas"), F.col("_name").alias("name")).distinct(), ingredients, threshold)
    found = found.select(F.col("cas").alias("_cas"), F.col("name").alias("_name"), "ingredient_id", "method")
    linked = keyed.join(found, ["_cas", "_name"], "left").select(*offers.columns, "ingredient_id", "method")
    per_method = {m: F.count_if(F.col("method") == m) for m in METHODS}
    return (counts or StageCounts()).watch(linked, "link_offers", **per_method, none=F.count_if(F.col("method").isNull()))


def supplier_key(supplier: str = "supplier"):
    """A 64-bit key that depends on the supplier's exact name alone."""
    return F.xxhash64(supplier)


def supplier_tables(linked: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The tables suppliers, pricing and quarantine from linked and priced offers.

    Every offer is in one of the last two: in pricing if it has an ingredient and a price,
    else in quarantine with what it lacks. Suppliers without a priced offer are listed, too.
    """
    suppliers = linked.select("supplier").distinct().select(
        supplier_key().alias("supplier_id"), F.col("supplier").alias("name"), F.lit(None).cast("string").alias("country"))
    lacks = F.concat_ws(", ", F.when(F.col("ingredient_id").isNull(), "no ingredient"), F.when(F.col("price_eur_per_kg").isNull(), "no price"))
    judged = linked.withColumn("reason", lacks)
    pricing = judged.where("reason = ''").select(*OFFER_KEY, "ingredient_id", supplier_key().alias("supplier_id"), "supplier",
                                                 "price_eur_per_kg", F.col("currency_used").alias("currency_src"))
    quarantine = judged.where("reason <> ''").select(*OFFER_KEY, "supplier", "ingredient_name", "cas", "price_raw", "reason")
    return suppliers, pricing, quarantine
