"""Jobs that price supplier offers in full, link them to ingredients and load the supplier tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from ..operators.offers import OFFER_KEY, link_offers, supplier_tables
from ..operators.pricing import normalize_prices, with_price_details
from ..reports import StageCounts
from ..session import fresh_output_dir, saved
from ..sources.catalogues import catalogue_ingest
from ..tables import read_table
from . import catalogue

log = logging.getLogger(__name__)


def fully_priced(spark: SparkSession, base_dir: str, counts: StageCounts | None = None) -> DataFrame:
    """All offers, priced with the density, VAT flag and country that their catalogues state."""
    offers = catalogue_ingest(catalogue.files(spark, base_dir), catalogue.cells(spark, base_dir), details=True)
    return normalize_prices(with_price_details(offers), counts=counts)


def offer_prices_full_job(spark: SparkSession, base_dir: str, counts: StageCounts | None = None) -> DataFrame:
    """Euros per kilogram of every offer, volume prices included where a density is stated."""
    return fully_priced(spark, base_dir, counts).select(
        *OFFER_KEY, "density", "price_includes_vat", "country", "price_eur_per_kg").withColumnRenamed("price_includes_vat", "vat_included")


def match_offers_to_ingredients_job(spark: SparkSession, base_dir: str, threshold: float = 0.95) -> DataFrame:
    """The warehouse ingredient of every offer and the rule that found it; logs the offers per rule."""
    counts = StageCounts()
    linked = link_offers(catalogue.offers(spark, base_dir).select(*OFFER_KEY, "cas", "ingredient_name"),
                         read_table(spark, base_dir, "ingredients"), threshold, counts)
    linked = linked.select(*OFFER_KEY, "ingredient_id", "method").transform(saved)
    log.info("offers per method: %s", counts["link_offers"])
    return linked


def load_supplier_pricing_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the tables suppliers, pricing and quarantine; returns pricing as stored.

    Keys depend on the suppliers' names alone, so loading the same catalogues again gives
    the same tables. ``out_dir`` must not hold them yet.
    """
    out_dir, counts = out_dir or fresh_output_dir(spark, "supplier_pricing"), StageCounts()
    linked = link_offers(fully_priced(spark, base_dir, counts), read_table(spark, base_dir, "ingredients"), counts=counts)
    tables = supplier_tables(linked.transform(saved))
    log.info("offers per method: %s; prices: %s", counts["link_offers"], counts["normalize_prices"])
    for name, table in zip(("suppliers", "pricing", "quarantine"), tables):
        table.write.mode("errorifexists").parquet(f"{out_dir}/{name}")
    return spark.read.parquet(f"{out_dir}/pricing")
