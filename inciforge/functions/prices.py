"""Parsing free-text prices and converting them to euros per kilogram, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exchange rates to EUR used when no other table is given.
DEFAULT_RATES = {"EUR": 1.0, "USD": 0.922, "GBP": 1.168, "CHF": 1.013}
# Standard VAT rates per country used when no other table is given.
DEFAULT_VAT = {"FR": 0.20, "DE": 0.19, "GB": 0.20, "US": 0.0}
# Rate for a currency missing from the table, VAT for a country missing from it.
UNKNOWN_RATE = 1.0
UNKNOWN_VAT = 0.20
DEFAULT_COUNTRY = "FR"

# Amount notations, tried in this order; the first that occurs anywhere wins.
FRENCH_THOUSANDS = r"\d{1,3}(?:\.\d{3})+,\d{1,2}"    # 1.234,56
ENGLISH_THOUSANDS = r"\d{1,3}(?:,\d{3})+\.\d{1,2}"   # 1,234.56
SIMPLE_DECIMAL = r"\d+[.,]\d+"                       # 12,50 or 12.50
INTEGER = r"\d+"                                     # 12


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _found(s: Column, pattern: str) -> Column:
    m = F.regexp_extract(s, pattern, 0)
    return F.when(m != "", m)


def price_amount(c: Column | str) -> Column:
    """Numeric amount of a price text; null when no number is present. Signs are ignored."""
    s = F.regexp_replace(_col(c), "[$€£¥]", "")
    french = _found(s, FRENCH_THOUSANDS)
    english = _found(s, ENGLISH_THOUSANDS)
    simple = _found(s, SIMPLE_DECIMAL)
    integer = _found(s, INTEGER)
    return F.coalesce(
        F.regexp_replace(F.regexp_replace(french, r"\.", ""), ",", ".").try_cast("double"),
        F.regexp_replace(english, ",", "").try_cast("double"),
        F.regexp_replace(simple, ",", ".").try_cast("double"),
        integer.try_cast("double"),
    )


def price_currency(c: Column | str) -> Column:
    """Currency written in a price text: USD, GBP, CHF, else EUR (null included)."""
    u = F.upper(F.coalesce(_col(c), F.lit("")))
    return (F.when(u.contains("$") | u.contains("USD"), F.lit("USD"))
            .when(u.contains("£") | u.contains("GBP"), F.lit("GBP"))
            .when(u.contains("CHF"), F.lit("CHF"))
            .otherwise(F.lit("EUR")))


def price_unit(c: Column | str) -> Column:
    """Pricing unit written in a price text: l, g, ml, else kg ('/lb' reads as litres)."""
    s = F.lower(F.coalesce(_col(c), F.lit("")))
    return (F.when(s.contains("/l") | s.contains("per l"), F.lit("l"))
            .when(s.contains("/g") | s.contains("per g"), F.lit("g"))
            .when(s.contains("/ml") | s.contains("per ml"), F.lit("ml"))
            .otherwise(F.lit("kg")))


def _lookup(table: dict[str, float], key: Column, default: float) -> Column:
    expr = None
    for k, v in table.items():
        expr = (F.when(key == k, F.lit(float(v))) if expr is None
                else expr.when(key == k, F.lit(float(v))))
    return F.lit(float(default)) if expr is None else expr.otherwise(F.lit(float(default)))


def eur_per_kg(amount: Column | str, currency: Column | str, unit: Column | str,
               density: Column | str | None = None, includes_vat: Column | str | None = None,
               country: Column | str | None = None, rates: dict[str, float] | None = None,
               vat: dict[str, float] | None = None, unknown_rate: float = UNKNOWN_RATE,
               unknown_vat: float = UNKNOWN_VAT) -> Column:
    """Euros per kilogram excluding VAT, rounded half-even to 4 places.

    Volume units need a positive density (kg per litre); without one, and for any
    unit other than kg, g, l and ml, the result is null.
    """
    amount, currency, unit = _col(amount), _col(currency), _col(unit)
    density = F.lit(None).cast("double") if density is None else _col(density)
    includes_vat = F.lit(False) if includes_vat is None else F.coalesce(_col(includes_vat), F.lit(False))
    country = F.lit(DEFAULT_COUNTRY) if country is None else F.coalesce(_col(country), F.lit(DEFAULT_COUNTRY))
    eur = amount * _lookup(DEFAULT_RATES if rates is None else rates, currency, unknown_rate)
    eur = F.when(includes_vat, eur / (1.0 + _lookup(DEFAULT_VAT if vat is None else vat, country, unknown_vat))).otherwise(eur)
    good_density = density.isNotNull() & (density != 0)
    per_kg = (F.when(unit == "kg", eur)
              .when(unit == "g", eur * 1000.0)
              .when((unit == "l") & good_density, eur / density)
              .when((unit == "ml") & good_density, eur / (density / 1000.0)))
    return F.bround(per_kg, 4)
