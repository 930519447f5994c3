"""Price parsing and conversion against the documented examples."""

from pyspark.sql import functions as F

from inciforge.functions.prices import eur_per_kg, price_amount, price_currency, price_unit
from inciforge.operators.pricing import normalize_prices


def test_amount_notations(spark):
    vals = ["1.234,56 €/kg", "$1,234.56/kg", "12,50", "1,234", "1 234,56", "on request", None, "-3.5", "¥800"]
    df = spark.createDataFrame([(v,) for v in vals], "p string")
    got = [r[0] for r in df.select(price_amount("p")).collect()]
    assert got == [1234.56, 1234.56, 12.5, 1.234, 234.56, None, None, 3.5, 800.0]


def test_currency_and_unit_detection(spark):
    vals = ["$3/kg", "12 usd", "£3.20 per kg", "CHF 9.80/kg", "¥800/kg", None, "5/lb", "2/ml", "2 per g", "3/L"]
    df = spark.createDataFrame([(v,) for v in vals], "p string")
    got = [(r[0], r[1]) for r in df.select(price_currency("p"), price_unit("p")).collect()]
    assert got == [("USD", "kg"), ("USD", "kg"), ("GBP", "kg"), ("CHF", "kg"), ("EUR", "kg"), ("EUR", "kg"),
                   ("EUR", "l"), ("EUR", "ml"), ("EUR", "g"), ("EUR", "l")]


def test_eur_per_kg_examples(spark):
    rows = [(10.0, "USD", "kg", None, False, None), (0.05, "EUR", "g", None, False, None),
            (12.0, "EUR", "kg", None, True, "FR"), (12.5, "EUR", "l", 1.25, False, None),
            (12.5, "EUR", "l", None, False, None), (12.5, "EUR", "ml", 0.0, False, None),
            (5.0, "EUR", "lb", None, False, None), (None, "EUR", "kg", None, False, None),
            (10.0, "XYZ", "kg", None, True, "ZZ")]
    df = spark.createDataFrame(rows, "a double, c string, u string, d double, v boolean, k string")
    got = [r[0] for r in df.select(eur_per_kg("a", "c", "u", "d", "v", "k")).collect()]
    assert got == [9.22, 50.0, 10.0, 10.0, None, None, None, None, round(10 / 1.2, 4)]


def test_normalize_prices_prefers_stated_values(spark):
    # made-up offers: stated currency/unit beat detection, blanks fall back to it
    rows = [("10.00 USD/kg", " eur ", None), ("$2/g", "  ", "KG"), ("3", None, "\t"), (None, None, None)]
    df = spark.createDataFrame(rows, "price_raw string, currency string, unit string")
    got = [tuple(r) for r in normalize_prices(df).select("amount", "currency_used", "unit_used",
                                                         "price_eur_per_kg").collect()]
    assert got == [(10.0, "EUR", "kg", 10.0), (2.0, "USD", "kg", 1.844), (3.0, "EUR", "kg", 3.0),
                   (None, "EUR", "kg", None)]
    assert normalize_prices(df.drop("price_raw")).where(F.col("amount").isNotNull()).count() == 0


def test_price_spread_against_python(spark):
    from inciforge.operators.pricing import price_spread_per_ingredient
    # made-up priced offers
    data = [(1, "a", "1-1-1", "Oil", 10.0), (2, "b", "1-1-1", "Oil", 30.0), (3, "b", "1-1-1", "Oil", 20.0),
            (4, "a", "2-2-2", "Water", 5.0), (5, "a", "2-2-2", "Water", 6.0), (6, "c", "", "X", 1.0),
            (7, "c", "3-3-3", "Y", 0.0), (8, "d", "3-3-3", "Y", 4.0)]
    df = spark.createDataFrame(data, "ord long, supplier string, canonical_cas string, canonical_name string, price_eur_per_kg double")
    got = [tuple(r) for r in price_spread_per_ingredient(df).collect()]
    assert got == [("1-1-1", "Oil", 2, 3, 10.0, 20.0, 30.0, 3.0)]
