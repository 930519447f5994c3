"""The flagship chain: price texts with known prices, and names and numbers against a plain model."""

from pyspark.sql import functions as F

from inciforge.functions.text import canonical_cas, canonical_name
from inciforge.operators.pricing import normalize_prices
from inciforge.plans import catalogue, curation, registry

RANK = {"COSING": 0, "PubChem": 1, "ECHA": 2, "supplier": 3}

# Price texts with stated currency and unit, and the price in euros per kilogram.
PRICES = [("1.234,56 €/kg", None, None, 1234.56), ("$1,234.56/kg", None, None, 1138.2643), ("12,50", None, None, 12.5),
          ("0,05 €/g", None, None, 50.0), ("10.00 USD/kg", None, None, 9.22), ("£3.20 per kg", None, None, 3.7376),
          ("CHF 9.80/kg", " ", "", 9.9274), ("12.50/L", None, None, None), ("5 /ml", None, None, None), ("on request", None, None, None),
          (None, None, None, None), ("", "usd", "kg", None), ("7", " usd ", " G ", 6454.0), ("8 €/g", "EUR", "KG", 8.0), ("3.5", "XYZ", "kg", 3.5),
          ("-4", None, None, 4.0), ("10", None, "lb", None)]


def test_price_texts(spark):
    offers = spark.createDataFrame([(i, t, c, u) for i, (t, c, u, _) in enumerate(PRICES)], "i int, price_raw string, currency string, unit string")
    got = {r.i: r.price_eur_per_kg for r in normalize_prices(offers).collect()}
    assert got == {i: p for i, (*_, p) in enumerate(PRICES)}


def standardised(spark, expression, values):
    """Standard form of each value; the rules themselves are tested on their own."""
    df = spark.createDataFrame([(v,) for v in set(values)], "v string")
    return {r.v: r.s for r in df.select("v", expression(F.col("v")).alias("s")).collect()}


def test_price_per_ingredient_matches_model(spark, sf001):
    reg = sorted((r.asDict() for r in registry.clean_registry_with_position(spark, sf001).collect()),
                 key=lambda r: (r["src_file"], r["line_no"]))
    key = lambda r: tuple((v is not None, v) for v in (r["file"], r["sheet"], r["page"], r["row_no"]))
    offers = sorted((r.asDict() for r in catalogue.offers(spark, sf001).collect()), key=key)
    stacked = ([dict(r, source="COSING", name=r["inci_name"]) for r in reg]
               + [dict(r, source="supplier", name=r["ingredient_name"]) for r in offers])
    cas_of = standardised(spark, canonical_cas, [r["cas"] for r in stacked])
    name_of = standardised(spark, canonical_name, [r["name"] for r in stacked])
    best = {}
    for o, r in enumerate(stacked, 1):
        r["ord"], r["ccas"], r["own"] = o, cas_of[r["cas"]], name_of[r["name"]]
        if r["ccas"]:
            cand = (RANK.get(r["source"], 99), o, r["own"])
            best[r["ccas"]] = min(best.get(r["ccas"], cand), cand)
    place = lambda r: (r["file"], r["sheet"], r["page"], r["row_no"])
    price = {place(r): r["price_eur_per_kg"] for r in catalogue.normalize_prices_job(spark, sf001).collect()}
    expected = {}
    for r in stacked:
        if r["source"] != "supplier":
            continue
        p = price[place(r)]
        if p is not None:
            name = best[r["ccas"]][2] if r["ccas"] else r["own"]
            expected[r["ord"]] = (r["supplier"], r["ccas"], name, p)
    got = {r["ord"]: (r["supplier"], r["canonical_cas"], r["canonical_name"], r["price_eur_per_kg"])
           for r in curation.price_per_ingredient_job(spark, sf001).collect()}
    assert got == expected


def test_cheapest_offer_and_merge_match_model(spark, sf001):
    from inciforge.operators import dedup, pricing
    h = curation.harmonized_union(spark, sf001)
    prices = pricing.price_per_ingredient(h)
    rows_ = [r.asDict() for r in prices.collect()]
    exp = {}
    for r in sorted(rows_, key=lambda r: r["ord"]):
        if r["canonical_cas"] and r["price_eur_per_kg"] > 0:
            e = exp.setdefault(r["canonical_cas"], {"min": None, "sup": None, "n": 0, "sups": set()})
            e["n"] += 1
            e["sups"].add(r["supplier"])
            if e["min"] is None or r["price_eur_per_kg"] < e["min"]:
                e["min"], e["sup"] = r["price_eur_per_kg"], r["supplier"]
    got = {r["canonical_cas"]: r for r in pricing.cheapest_offer_per_ingredient(prices).collect()}
    assert got.keys() == exp.keys()
    for k, e in exp.items():
        g = got[k]
        assert (g["min_price"], g["supplier"], g["n_offers"], g["n_suppliers"]) == (e["min"], e["sup"], e["n"], len(e["sups"]))

    data = [r.asDict() for r in h.collect()]
    cols = [c for c in h.columns if c != "ord"]
    groups = {}
    for r in sorted(data, key=lambda r: r["ord"]):
        if r["canonical_cas"]:
            groups.setdefault(r["canonical_cas"], []).append(r)
    expected = []
    for members in groups.values():
        score = lambda r: sum(r[c] is not None for c in cols)
        win = dict(min(members, key=lambda r: (-score(r), r["ord"])))
        for c in cols:
            if win[c] is None:
                win[c] = next((m[c] for m in members if m[c] is not None), None)
        expected.append(win)
    expected += [r for r in data if not r["canonical_cas"]]
    got = dedup.dedup_merge(h).collect()
    assert sorted((tuple(r) for r in got), key=repr) == sorted((tuple(r[c] for c in h.columns) for r in expected), key=repr)
