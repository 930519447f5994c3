"""End-to-end curation jobs: stacking sources, harmonising names, deduplicating, pricing.

The harmonised union is saved once per job (below the shared output folder):
every later branch (exact merge, fuzzy pairs, components, pricing) reuses it instead
of re-running file parsing and name standardisation.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import canonical_cas, canonical_name
from ..operators import dedup, pricing, quality
from ..operators.enrich import run_enrichment
from ..operators.resolve import distinct_canonical_cas, harmonize, resolve_synonyms, union_sources
from ..operators.warehouse import ingredients_from_registry, integrity_report, role_bridge, roles_table
from ..reports import StageCounts
from ..session import fresh_output_dir, remove, saved
from ..sources.sinks import write_clean_csv, write_summary_json, write_table
from ..sources.snapshots import write_next
from ..tables import read_table
from . import catalogue, registry

log = logging.getLogger(__name__)

CURATED_COLUMNS = ("ord", "source", "name", "canonical_cas", "canonical_name", "inci_name", "cas", "function",
                   "smiles", "supplier", "price_raw", "price_eur_per_kg")


def stacked(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    return union_sources(registry.clean_registry_with_position(spark, base_dir), catalogue.offers(spark, base_dir), path)


def harmonized_union(spark: SparkSession, base_dir: str) -> DataFrame:
    """union_sources rows with canonical_cas and canonical_name, saved."""
    path = fresh_output_dir(spark, "interim")
    harmonized = harmonize(stacked(spark, base_dir, path)).transform(saved)
    remove(spark, path)
    return harmonized


def union_sources_job(spark, base_dir):
    return stacked(spark, base_dir)


def resolve_synonyms_job(spark, base_dir, counts: StageCounts | None = None):
    """The authoritative name of every row; logs how many distinct CAS numbers there are."""
    counts = counts or StageCounts()
    resolved = resolve_synonyms(stacked(spark, base_dir), counts=counts)
    log.info("distinct CAS numbers: %d", counts["harmonize"]["distinct_cas"])
    return resolved


def price_per_ingredient_job(spark, base_dir):
    return pricing.price_per_ingredient(harmonized_union(spark, base_dir))


def cheapest_offer_per_ingredient_job(spark, base_dir):
    return pricing.cheapest_offer_per_ingredient(pricing.price_per_ingredient(harmonized_union(spark, base_dir)))


def price_spread_per_ingredient_job(spark, base_dir):
    return pricing.price_spread_per_ingredient(pricing.price_per_ingredient(harmonized_union(spark, base_dir)))


def _deduplicated(spark, base_dir, rule: Callable[[DataFrame], DataFrame], counts: StageCounts | None) -> DataFrame:
    """The rows of the harmonised union that ``rule`` keeps; logs how many it removes."""
    counts, rows = counts or StageCounts(), F.count(F.lit(1))
    path = fresh_output_dir(spark, "interim")
    union = counts.watch(harmonize(stacked(spark, base_dir, path)), "union", rows=rows).transform(saved)
    remove(spark, path)
    kept = counts.watch(rule(union), "kept", rows=rows).transform(saved)
    log.info("%d of %d rows removed", counts["union"]["rows"] - counts["kept"]["rows"], counts["union"]["rows"])
    return kept


def dedup_merge_job(spark, base_dir, counts: StageCounts | None = None):
    return _deduplicated(spark, base_dir, dedup.dedup_merge, counts)


def fuzzy_pairs_job(spark, base_dir, threshold: float = dedup.DEFAULT_THRESHOLD):
    """Near-equal names among rows without a CAS number, which keep their own names: no order or harmonising is needed."""
    entries = registry.clean_registry_with_position(spark, base_dir).select("cas", F.col("inci_name").alias("name"))
    named = entries.unionAll(catalogue.offers(spark, base_dir).select("cas", F.col("ingredient_name").alias("name")))
    return dedup.fuzzy_pairs(named.select(canonical_cas("cas").alias("canonical_cas"), canonical_name("name").alias("canonical_name")), threshold)


def dedup_fuzzy_job(spark, base_dir, threshold: float = dedup.DEFAULT_THRESHOLD, counts: StageCounts | None = None):
    return _deduplicated(spark, base_dir, lambda union: dedup.dedup_fuzzy(union, threshold), counts)


def dedup_hybrid_job(spark, base_dir, threshold: float = dedup.DEFAULT_THRESHOLD):
    return dedup.dedup_hybrid(harmonized_union(spark, base_dir), threshold)


def name_clusters_job(spark, base_dir, threshold: float = dedup.DEFAULT_THRESHOLD):
    return dedup.name_clusters(harmonized_union(spark, base_dir), threshold)


# --------------------------------------------------------------------- curate


def curation_frames(spark, base_dir, threshold=dedup.DEFAULT_THRESHOLD, rates=None, vat=None,
                    cache_dir: str | None = None) -> dict[str, DataFrame]:
    """Every intermediate table of a curation run, by stage name."""
    reg = registry.clean_registry_with_position(spark, base_dir)
    responses = read_table(spark, base_dir, "lookup_responses")
    enriched, _ = run_enrichment(reg, responses, cache_dir=cache_dir)
    return _frames(reg, enriched.drop("checked_in_run", "source"), catalogue.offers(spark, base_dir), threshold, rates, vat)


def _frames(reg: DataFrame, entries: DataFrame, offers: DataFrame, threshold=dedup.DEFAULT_THRESHOLD,
            rates=None, vat=None) -> dict[str, DataFrame]:
    spark, path = entries.sparkSession, fresh_output_dir(entries.sparkSession, "interim")
    union = union_sources(entries, offers, path)
    harmonized = harmonize(union).transform(saved)
    # The harmonised table has all that the union has, so only one of them stays on disk.
    union = harmonized.select(*union.columns)
    remove(spark, path)
    deduped = dedup.dedup_hybrid(harmonized, threshold).transform(saved)
    priced = pricing.normalize_prices(deduped, rates, vat)
    return {"registry": reg, "offers": offers, "union": union, "harmonized": harmonized,
            "deduped": deduped, "priced": priced}


def curated_table(frames: dict[str, DataFrame]) -> DataFrame:
    return frames["priced"].select(*CURATED_COLUMNS)


def stage_audit_from(spark, base_dir, frames: dict[str, DataFrame]) -> DataFrame:
    reg_stages = registry.registry_stages(spark, base_dir)
    union, deduped, priced = frames["union"], frames["deduped"], frames["priced"]
    # The offers are the union's supplier rows; counting them there avoids parsing every file again.
    offers = union.where(F.col("source") == "supplier").select(F.col("ingredient_name"))
    rest = [
        quality.stage_row("catalogue_ingest", offers, offers),
        quality.stage_row("union_sources", frames["registry"].select("inci_name").unionByName(
            offers.select(F.col("ingredient_name").alias("inci_name"))), union,
            distinct_canonical_cas(frames["harmonized"])),
        quality.stage_row("dedup_hybrid", union, deduped),
        quality.stage_row("normalize_prices", deduped, priced, pricing.converted_prices(priced)),
    ]
    out = reg_stages
    for r in rest:
        out = out.unionByName(r)
    return out


def curate_job(spark, base_dir, out_dir: str | None = None, threshold: float = dedup.DEFAULT_THRESHOLD,
               rates=None, vat=None):
    """Curated table; also writes the CSV export, the summary JSON and the stage audit."""
    out_dir = out_dir or fresh_output_dir(spark, "curate")
    frames = curation_frames(spark, base_dir, threshold, rates, vat, cache_dir=f"{out_dir}/lookup_cache")
    curated = curated_table(frames).transform(saved)
    write_clean_csv(curated, f"{out_dir}/export")
    write_summary_json(curated, f"{out_dir}/export_summary")
    stage_audit_from(spark, base_dir, frames).write.mode("overwrite").parquet(f"{out_dir}/stage_audit")
    return curated


def run_summary_job(spark, base_dir):
    return quality.run_summary(curated_table(curation_frames(spark, base_dir)))


def stage_audit_job(spark, base_dir):
    """Row counts of every stage from registry and catalogues alone, without looked-up structures."""
    reg = registry.clean_registry_with_position(spark, base_dir)
    return stage_audit_from(spark, base_dir, _frames(reg, reg, catalogue.offers(spark, base_dir)))


def _named(curated: DataFrame) -> DataFrame:
    """Rows with a name: the registry's, else the upper-cased canonical one."""
    name = F.coalesce(*(F.when(c != "", c) for c in (F.col("inci_name"), F.upper("canonical_name"))))
    return curated.withColumn("inci_name", name).where(F.col("inci_name").isNotNull())


def published_ingredients_job(spark, base_dir, out_dir: str | None = None):
    """Publish the curated ingredients with EC number, structure, formula and IUPAC name.

    Each run writes the next version of the table; keys depend on the names alone.
    """
    out_dir = out_dir or fresh_output_dir(spark, "published_ingredients")
    curated = curation_frames(spark, base_dir, cache_dir=f"{out_dir}/lookup_cache")["deduped"]
    return spark.read.parquet(write_next(ingredients_from_registry(_named(curated)), f"{out_dir}/ingredients"))


def publish_from(curated: DataFrame, out_dir: str) -> DataFrame:
    """Write ingredients and roles from a curated table, then audit what was written."""
    spark = curated.sparkSession
    named = _named(curated)
    ingredients = ingredients_from_registry(named)
    roles = roles_table(role_bridge(named, ingredients))
    write_table(ingredients, f"{out_dir}/ingredients")
    write_table(roles, f"{out_dir}/functional_roles")
    return integrity_report(spark.read.parquet(f"{out_dir}/ingredients"),
                            spark.read.parquet(f"{out_dir}/functional_roles"))


def publish_job(spark, base_dir, out_dir: str | None = None):
    out_dir = out_dir or fresh_output_dir(spark, "publish")
    curated = curated_table(curation_frames(spark, base_dir, cache_dir=f"{out_dir}/lookup_cache"))
    return publish_from(curated.transform(saved), f"{out_dir}/warehouse")
