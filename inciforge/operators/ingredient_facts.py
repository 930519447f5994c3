"""What other tables say about warehouse ingredients: restrictions, synonyms, changes and data sheets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import WS, canonical_cas, canonical_name, is_blank, split_roles, strip_ws

#: Where a synonym comes from; one found in several sources takes the first.
SYNONYM_SOURCES = ("COSING", "INCI", "PubChem")


def restrictions_by_name(entries: DataFrame) -> DataFrame:
    """Distinct ``name`` (canonical, '' if unusable) and ``restriction`` of cleaned registry entries.

    Takes all entries, not one for each name, as later ones can state further restrictions.
    """
    return (entries.where(F.col("restriction").isNotNull())
            .select(canonical_name("inci_name").alias("name"), "restriction").distinct())


def regulatory_status(ingredients: DataFrame, restrictions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows (ingredient_id, restriction, regulation_ref), and the restrictions that no ingredient has.

    A restriction belongs to every ingredient with its canonical name. The registry names no
    regulation, so ``regulation_ref`` is null until someone fills it in.
    """
    named = ingredients.select("ingredient_id", canonical_name("inci_name").alias("name")).where("name <> ''").distinct()
    status = (restrictions.join(named, "name").select("ingredient_id", "restriction").distinct()
              .withColumn("regulation_ref", F.lit(None).cast("string")))
    return status, restrictions.join(named, "name", "left_anti")


def synonyms(ingredients: DataFrame, entries: DataFrame, lookups: DataFrame) -> DataFrame:
    """Distinct (ingredient_id, synonym) with the first of :data:`SYNONYM_SOURCES` that has it.

    Registry entries give their other names to ingredients of the same canonical name, and
    their main name to those of the same CAS number; looked-up structures give their IUPAC
    name by CAS number. Blank names, and those that only spell the ingredient's own
    differently, are left out. Each distinct name is joined once, however often it is stated.
    """
    def named(rows: DataFrame, by: str, key: Column, source: int, synonym: str) -> DataFrame:
        return rows.select(F.lit(by).alias("by"), key.alias("key"), F.lit(source).alias("source"), strip_ws(synonym).alias("synonym"))

    name, cas = canonical_name("inci_name"), canonical_cas("cas")
    stated = (named(entries, "name", name, 0, "inn_name").unionAll(named(entries, "name", name, 0, "ph_eur_name"))
              .unionAll(named(entries, "cas", cas, 1, "inci_name")).unionAll(named(lookups, "cas", cas, 2, "iupac_name"))
              .where("key <> '' and synonym <> ''").distinct())
    keys = (ingredients.select("ingredient_id", canonical_name("inci_name").alias("own"), canonical_cas("cas_no").alias("cas")).distinct()
            .select("ingredient_id", "own", F.explode(F.create_map(F.lit("name"), "own", F.lit("cas"), "cas")).alias("by", "key"))
            .where("key <> ''"))
    return (stated.join(keys, ["by", "key"]).where(canonical_name("synonym") != F.col("own"))
            .groupBy("ingredient_id", "synonym").agg(F.min("source").alias("source"))
            .withColumn("source", F.element_at(F.array(*map(F.lit, SYNONYM_SOURCES)), F.col("source") + 1)))


def _none_if_empty(text: Column) -> Column:
    return F.when(text != "", text)


def registry_delta(registry: DataFrame, ingredients: DataFrame, roles: DataFrame) -> DataFrame:
    """Differences between the clean registry and the published warehouse, one row per name and change.

    ``change`` is ``new`` (only in the registry), ``gone`` (only in the warehouse), or the
    field that differs: ``cas_no``, ``ec_no`` or ``roles``, with its old and new value in
    comparable form. Names are compared trimmed and upper-cased; of several ingredients with
    one name the smallest id counts. Spelling of CAS and EC numbers, and case, order and
    repeats of roles make no difference. Ingredients without a name take no part.
    """
    def side(name: str, cas: str, ec: str) -> list[Column]:
        return [F.upper(strip_ws(name)).alias("inci_name"), _none_if_empty(canonical_cas(cas)).alias("cas_no"),
                _none_if_empty(F.regexp_replace(ec, WS, "")).alias("ec_no")]

    def joined(tokens: Column) -> Column:
        return _none_if_empty(F.array_join(F.array_sort(tokens), ", "))

    new = registry.select(*side("inci_name", "cas", "ec"), joined(F.array_distinct(split_roles("function"))).alias("roles"))
    per_id = (roles.select("ingredient_id", F.lower(strip_ws("role")).alias("role")).where("role <> ''")
              .groupBy("ingredient_id").agg(joined(F.collect_set("role")).alias("roles")))
    old = (ingredients.where(~is_blank("inci_name")).select("ingredient_id", *side("inci_name", "cas_no", "ec_no"))
           .groupBy("inci_name").agg(F.min(F.struct("ingredient_id", "cas_no", "ec_no")).alias("first"))
           .select("inci_name", "first.*").join(per_id, "ingredient_id", "left"))

    fields = ("cas_no", "ec_no", "roles")
    both = (old.select("inci_name", F.struct(*fields).alias("old"))
            .join(new.select("inci_name", F.struct(*fields).alias("new")), "inci_name", "full"))

    def change(kind: str, before: Column, after: Column) -> Column:
        return F.struct(F.lit(kind).alias("change"), before.alias("old_value"), after.alias("new_value"))

    none = F.lit(None).cast("string")
    changed = F.filter(F.array(*(change(f, F.col(f"old.{f}"), F.col(f"new.{f}")) for f in fields)),
                       lambda c: ~c["old_value"].eqNullSafe(c["new_value"]))
    found = (F.when(F.col("old").isNull(), F.array(change("new", none, none)))
             .when(F.col("new").isNull(), F.array(change("gone", none, none))).otherwise(changed))
    return both.select("inci_name", F.inline(found))


def ingredient_sheets(view: DataFrame, status: DataFrame, descriptors: DataFrame, pricing: DataFrame) -> DataFrame:
    """One data sheet per row of the ingredient view, whatever else is known about it.

    Adds its restrictions, joined in order; its descriptors; the number of suppliers with a
    price above zero; and the lowest such price with its supplier, the first by name on ties.
    """
    restrictions = (status.select("ingredient_id", "restriction").distinct().groupBy("ingredient_id")
                    .agg(F.array_join(F.array_sort(F.collect_list("restriction")), ", ").alias("restrictions")))
    # First by supplier, so an ingredient that most offers are for is spread over its suppliers.
    best = (pricing.where("price_eur_per_kg > 0").groupBy("ingredient_id", "supplier").agg(F.min("price_eur_per_kg").alias("price"))
            .groupBy("ingredient_id").agg(F.count("supplier").alias("n_suppliers"), F.min(F.struct("price", "supplier")).alias("best")))
    return (view.select("ingredient_id", "inci_name", "cas_no", "roles")
            .join(restrictions, "ingredient_id", "left")
            .join(descriptors.select("ingredient_id", "mol_weight", "logp", "tpsa"), "ingredient_id", "left")
            .join(best, "ingredient_id", "left")
            .select("ingredient_id", "inci_name", "cas_no", "roles", "restrictions", "mol_weight", "logp", "tpsa",
                    F.coalesce("n_suppliers", F.lit(0)).alias("n_suppliers"), F.col("best.price").alias("min_price_eur_per_kg"),
                    F.col("best.supplier").alias("best_supplier")))
