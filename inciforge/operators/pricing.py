"""Prices of supplier offers in euros per kilogram, and per-ingredient / per-supplier views."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.prices import DEFAULT_COUNTRY, eur_per_kg, price_amount, price_currency, price_unit
from ..functions.text import canonical_cas, is_blank, strip_ws
from ..reports import StageCounts


def normalize_prices(offers: DataFrame, rates: dict[str, float] | None = None,
                     vat: dict[str, float] | None = None, counts: StageCounts | None = None) -> DataFrame:
    """Add amount, currency_used, unit_used and price_eur_per_kg to every offer.

    A stated currency or unit (non-blank) beats the one detected in the price text.
    Density, VAT flag and country are used when the offers carry them (columns
    ``density``, ``price_includes_vat``, ``country``); otherwise no density, VAT
    excluded, country FR. Row count is unchanged. ``counts`` gets the number of offers and
    of converted prices as stage ``normalize_prices``.
    """
    cols = set(offers.columns)
    raw = F.col("price_raw") if "price_raw" in cols else F.lit(None).cast("string")
    stated_cur = F.col("currency") if "currency" in cols else F.lit(None).cast("string")
    stated_unit = F.col("unit") if "unit" in cols else F.lit(None).cast("string")
    cur = F.when(~is_blank(stated_cur), F.upper(strip_ws(stated_cur))).otherwise(price_currency(raw))
    unit = F.when(~is_blank(stated_unit), F.lower(strip_ws(stated_unit))).otherwise(price_unit(raw))
    out = offers.withColumns({"amount": price_amount(raw), "currency_used": cur, "unit_used": unit})
    priced = out.withColumn("price_eur_per_kg", eur_per_kg(
        "amount", "currency_used", "unit_used",
        density=F.col("density") if "density" in cols else None,
        includes_vat=F.col("price_includes_vat") if "price_includes_vat" in cols else None,
        country=F.col("country") if "country" in cols else None,
        rates=rates, vat=vat))
    return (counts or StageCounts()).watch(priced, "normalize_prices", offers=F.count(F.lit(1)), converted=F.count("price_eur_per_kg"))


# Texts that mark a price as including VAT, in lower case.
VAT_INCLUDED = ("oui", "yes", "true", "1", "ttc")


def with_price_details(offers: DataFrame) -> DataFrame:
    """Offers with ``density`` (kg per litre), ``price_includes_vat`` and ``country`` from their catalogue texts.

    A density is digits with at most one decimal mark, comma or dot, and positive; else it
    is null. A blank or absent country is France.
    """
    text = strip_ws(F.col("density"))
    density = F.when(text.rlike("^(?=.*[0-9])[0-9]*[.,]?[0-9]*$"), F.replace(text, F.lit(","), F.lit(".")).try_cast("double"))
    return offers.withColumns({
        "density": F.when(density > 0, density),
        "price_includes_vat": F.coalesce(F.lower(strip_ws(F.col("vat_flag"))).isin(*VAT_INCLUDED), F.lit(False)),
        "country": F.when(is_blank(F.col("country")), DEFAULT_COUNTRY).otherwise(F.upper(strip_ws(F.col("country"))))}).drop("vat_flag")


def converted_prices(priced: DataFrame) -> DataFrame:
    """One-row count of offers whose price converted to EUR/kg."""
    return priced.agg(F.count("price_eur_per_kg").alias("converted"))


def price_per_ingredient(harmonized: DataFrame, rates=None, vat=None) -> DataFrame:
    """Supplier rows of the harmonised union with a euro-per-kilogram price."""
    priced = normalize_prices(harmonized.where(F.col("source") == "supplier"), rates, vat)
    return (priced.where(F.col("price_eur_per_kg").isNotNull())
            .select("ord", "supplier", "canonical_cas", "canonical_name", "price_eur_per_kg"))


def cheapest_offer_per_ingredient(prices: DataFrame) -> DataFrame:
    """Per canonical CAS: lowest positive price, its supplier (earliest), offers and suppliers.

    A single hash aggregate: partial aggregation before the shuffle keeps a CAS that
    holds a large share of all offers from landing in one task.
    """
    p = prices.where((F.col("canonical_cas") != "") & (F.col("price_eur_per_kg") > 0))
    return p.groupBy("canonical_cas").agg(
        F.min("canonical_name").alias("canonical_name"),
        F.min("price_eur_per_kg").alias("min_price"),
        F.min_by("supplier", F.struct("price_eur_per_kg", "ord")).alias("supplier"),
        F.count(F.lit(1)).alias("n_offers"),
        F.count_distinct("supplier").alias("n_suppliers"))


def price_quantiles_approx(priced: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per supplier: exact offer count and approximate median and 90th-percentile price.

    ``percentile_approx`` keeps a bounded sketch per supplier (rank error about
    n / accuracy), so a supplier with a third of all offers still aggregates in parallel.
    """
    p = priced.where(F.col("price_eur_per_kg").isNotNull())
    q = F.percentile_approx("price_eur_per_kg", [0.5, 0.9], accuracy)
    return (p.groupBy("supplier").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("supplier", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))


def distinct_cas_approx(offers: DataFrame) -> DataFrame:
    """Per supplier: offers and distinct canonical CAS numbers ('' excluded).

    The distinct count is computed in two aggregation levels, (supplier, CAS) then
    supplier, which Catalyst plans with partial aggregation. It is exact, and so well
    within the tolerance of an approximate count, including small counts where
    a HyperLogLog estimate can miss by one.
    """
    c = offers.withColumn("_cas", canonical_cas("cas"))
    return c.groupBy("supplier").agg(
        F.count(F.lit(1)).alias("n_offers"),
        F.count_distinct(F.when(F.col("_cas") != "", F.col("_cas"))).alias("approx_distinct_cas"))


def catalogue_overview(priced: DataFrame) -> DataFrame:
    """Per supplier: offers, offers with a CAS, offers with a converted price, files."""
    return priced.groupBy("supplier").agg(
        F.count(F.lit(1)).alias("n_offers"),
        F.count_if(canonical_cas("cas") != "").alias("with_cas"),
        F.count("price_eur_per_kg").alias("with_price"),
        F.count_distinct("file").alias("n_files"))


def price_spread_per_ingredient(prices: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per canonical CAS offered by two or more suppliers at a positive price: the lowest,
    approximate median and highest EUR/kg, and max / min as a spread to flag outlier offers.

    One partial-aggregate ``groupBy``; the median comes from a bounded sketch, so a CAS
    holding a large share of all offers needs no single task holding its prices.
    """
    p = prices.where((F.col("canonical_cas") != "") & (F.col("price_eur_per_kg") > 0))
    agg = p.groupBy("canonical_cas").agg(
        F.min("canonical_name").alias("canonical_name"),
        F.count_distinct("supplier").alias("n_suppliers"),
        F.count(F.lit(1)).alias("n_offers"),
        F.min("price_eur_per_kg").alias("min_price"),
        F.percentile_approx("price_eur_per_kg", 0.5, accuracy).alias("median_price"),
        F.max("price_eur_per_kg").alias("max_price"))
    return (agg.where(F.col("n_suppliers") >= 2)
            .withColumn("spread", F.bround(F.col("max_price") / F.col("min_price"), 4)))
