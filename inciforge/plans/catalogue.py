"""Jobs over supplier catalogues: file profiling, parsing, prices and supplier views."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import pricing
from ..session import fresh_output_dir
from ..sources import catalogues as cat
from ..tables import read_table

log = logging.getLogger(__name__)
OFFER_KEY = ("file", "sheet", "page", "row_no")


def files(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "catalogue_files")


def cells(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "catalogue_cells")


def offers(spark, base_dir):
    return cat.catalogue_ingest(files(spark, base_dir), cells(spark, base_dir))


def priced_offers(spark, base_dir, rates=None, vat=None):
    return pricing.normalize_prices(offers(spark, base_dir), rates, vat)


def profile_catalogue_files_job(spark, base_dir):
    return cat.profile_catalogue_files(files(spark, base_dir))


def scan_catalogue_csv_job(spark, base_dir):
    return cat.scan_catalogue_csv(files(spark, base_dir))


def scan_catalogue_sheets_job(spark, base_dir):
    c = cells(spark, base_dir)
    return cat.scan_catalogue_sheets(c.where(cat.file_extension(F.col("file")).isin("xlsx", "xls")))


def scan_catalogue_tables_job(spark, base_dir):
    c = cells(spark, base_dir)
    return cat.scan_catalogue_tables(c.where(cat.file_extension(F.col("file")) == "pdf"))


def map_headers_job(spark, base_dir):
    return cat.map_headers(files(spark, base_dir), cells(spark, base_dir))


def conform_schema_job(spark, base_dir):
    return cat.conform_schema(offers(spark, base_dir))


def catalogue_ingest_job(spark, base_dir, out_dir: str | None = None):
    """All offers; files that give none are written with their reason to a rejects table."""
    out_dir = out_dir or fresh_output_dir(spark, "catalogue_ingest")
    rejects = cat.catalogue_rejects(files(spark, base_dir), cells(spark, base_dir))
    rejects.write.mode("overwrite").parquet(f"{out_dir}/rejects")
    return offers(spark, base_dir)


def catalogue_rejects_job(spark, base_dir):
    """Catalogue files that give no offers, with the reason."""
    return cat.catalogue_rejects(files(spark, base_dir), cells(spark, base_dir))


def price_amount_job(spark, base_dir):
    return priced_offers(spark, base_dir).select(*OFFER_KEY, "amount")


def price_currency_job(spark, base_dir):
    from ..functions.prices import price_currency
    return offers(spark, base_dir).select(*OFFER_KEY, price_currency("price_raw").alias("detected_currency"))


def price_unit_job(spark, base_dir):
    from ..functions.prices import price_unit
    return offers(spark, base_dir).select(*OFFER_KEY, price_unit("price_raw").alias("detected_unit"))


def eur_per_kg_job(spark, base_dir):
    return priced_offers(spark, base_dir).select(*OFFER_KEY, "price_eur_per_kg")


def normalize_prices_job(spark, base_dir):
    priced = priced_offers(spark, base_dir)
    return priced.select(*OFFER_KEY, "amount", "currency_used", "unit_used", "price_eur_per_kg")


def catalogue_overview_job(spark, base_dir):
    return pricing.catalogue_overview(priced_offers(spark, base_dir))


def price_quantiles_approx_job(spark, base_dir):
    return pricing.price_quantiles_approx(priced_offers(spark, base_dir))


def distinct_cas_approx_job(spark, base_dir):
    return pricing.distinct_cas_approx(offers(spark, base_dir))
