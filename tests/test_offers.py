"""Full prices, links from offers to ingredients, and the supplier tables."""

from difflib import SequenceMatcher

import pytest
from pyspark.sql import functions as F

from inciforge.operators.offers import link_offers
from inciforge.operators.pricing import normalize_prices, with_price_details
from inciforge.plans import catalogue, offers as jobs
from inciforge.reports import StageCounts
from inciforge.sources.catalogues import catalogue_ingest

# Made-up ingredients: two share a CAS number, two a name, some lack one of them.
INGREDIENTS = [(5, "GLYCERIN", "56-81-5"), (3, "Glycerol Vegetable", "56815"), (9, "Glycerin", None), (7, "Sodium Hyaluronate Crosspolymer", ""),
               (8, "sodium hyaluronate crosspolymer", None), (2, None, "50-00-0"), (1, " ", "7732-18-5"), (4, "Butyrospermum Parkii Butter", None),
               (6, "Butyrospermum Parkii Buttes", None)]
# Offers (cas, name) and the link expected for each.
OFFERS = [("56-81-5", "glycerin ", (5, "cas")), ("56-81-5", "Something Else", (3, "cas")), ("56-81-5", None, (3, "cas")), ("", "GLYCERIN", (5, "name")),
          (None, "Glycerol Vegetable", (3, "name")), ("50-00-0", "Formaldehyde", None), ("99-99-9", "sodium hyaluronate crosspolymer", (7, "name")),
          (None, "Sodium Hyaluronate Crosspolymers", (7, "near")), (None, "butyrospermum parkii butterr", (4, "near")), (None, None, None),
          ("", " ", None), (None, "unrelated", None), ("7732-18-5", "", None)]


@pytest.fixture(scope="module")
def linked(spark):
    counts = StageCounts()
    ingredients = spark.createDataFrame(INGREDIENTS, "ingredient_id long, inci_name string, cas_no string")
    offers = spark.createDataFrame([(i % len(OFFERS), *OFFERS[i % len(OFFERS)][:2]) for i in range(3 * len(OFFERS))], "row_no int, cas string, ingredient_name string")
    return link_offers(offers, ingredients, counts=counts).collect(), counts


def test_first_rule_with_a_candidate_decides(linked):
    rows, counts = linked
    assert len(rows) == 3 * len(OFFERS)
    for r in rows:
        assert (r.ingredient_id, r.method) == (OFFERS[r.row_no][2] or (None, None)), OFFERS[r.row_no]
    assert counts["link_offers"] == {"cas": 9, "name": 9, "near": 6, "none": 15}


def test_links_of_the_catalogues_equal_brute_force(spark, sf0001):
    from inciforge.functions.text import canonical_cas, canonical_name
    offers = catalogue.offers(spark, sf0001)
    known = [r for r in spark.read.parquet(f"{sf0001}/ingredients.parquet").select(
        "ingredient_id", canonical_cas("cas_no").alias("cas"), canonical_name("inci_name").alias("name")).collect() if r.name]
    got = jobs.match_offers_to_ingredients_job(spark, sf0001)
    assert got.count() == offers.count()
    place = list(jobs.OFFER_KEY)
    texts = offers.select(*place, canonical_cas("cas").alias("cas"), canonical_name("ingredient_name").alias("name"))
    same = [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in place]
    joined = got.alias("a").join(texts.alias("b"), same).select("ingredient_id", "method", "cas", "name").distinct().collect()
    for r in joined:
        by_cas = [(k.name != r.name, k.ingredient_id) for k in known if r.cas and k.cas == r.cas]
        by_name = [k.ingredient_id for k in known if r.name and k.name == r.name]
        if by_cas:
            want = min(by_cas)[1], "cas"
        elif by_name:
            want = min(by_name), "name"
        else:
            near = []
            for k in known if r.name else []:
                m = SequenceMatcher(None, k.name.lower(), r.name.lower())
                if m.real_quick_ratio() >= 0.95 and m.quick_ratio() >= 0.95 and m.ratio() >= 0.95:
                    near.append((-m.ratio(), k.ingredient_id))
            want = (min(near)[1], "near") if near else (None, None)
        assert (r.ingredient_id, r.method) == want, r


def test_details_stated_in_catalogues(spark):
    # Made-up catalogue; its headers are French, and one VAT column comes twice.
    text = ("Nom;Prix;Densité;TVA incluse;VAT;Pays\nHuile;12.50/l;1,25;non;oui;\nHuile;12.50/l;1.25;TTC;;fr\nEau;3 €/kg;abc;1;; de \n"
            "Sel;3 €/kg;0;;;XX\nBaume;5 /ml;1.2.3;Yes;;\n")
    files = spark.createDataFrame([("a/acme.csv", bytearray(text.encode())), ("a/plain.csv", bytearray(b"name;price\nx;12.50/l\ny;4"))], "path string, content binary")
    cells = spark.createDataFrame([("b/beta.pdf", None, 1, 1, ["Name", "Price", "Density", "Country"]), ("b/beta.pdf", None, 1, 2, ["Oil", "10/l", " 0.8 ", "gb"])],
                                  "file string, sheet string, page int, row_no int, cells array<string>")
    counts = StageCounts()
    priced = normalize_prices(with_price_details(catalogue_ingest(files, cells, details=True)), counts=counts)
    got = {(r.supplier, r.row_no): (r.density, r.price_includes_vat, r.country, r.price_eur_per_kg) for r in priced.collect()}
    assert got == {("acme", 2): (1.25, False, "FR", 10.0), ("acme", 3): (1.25, True, "FR", 8.3333), ("acme", 4): (None, True, "DE", 2.521),
                   ("acme", 5): (None, False, "XX", 3.0), ("acme", 6): (None, True, "FR", None), ("plain", 2): (None, False, "FR", None),
                   ("plain", 3): (None, False, "FR", 4.0), ("beta", 2): (0.8, False, "GB", 12.5)}
    assert counts["normalize_prices"] == {"offers": 8, "converted": 6}


def test_every_offer_is_priced_or_quarantined(spark, sf0001, scratch):
    pricing = jobs.load_supplier_pricing_job(spark, sf0001, f"{scratch}/first")
    again = jobs.load_supplier_pricing_job(spark, sf0001, f"{scratch}/second")
    assert pricing.exceptAll(again).isEmpty() and again.exceptAll(pricing).isEmpty()
    suppliers, quarantine = (spark.read.parquet(f"{scratch}/first/{t}") for t in ("suppliers", "quarantine"))
    offers = catalogue.offers(spark, sf0001)
    place = list(jobs.OFFER_KEY)
    all_places = pricing.select(*place).unionAll(quarantine.select(*place))
    assert all_places.exceptAll(offers.select(*place)).isEmpty() and offers.select(*place).exceptAll(all_places).isEmpty()
    assert {r.reason for r in quarantine.select("reason").distinct().collect()} == {"no ingredient", "no price", "no ingredient, no price"}
    names = [r.name for r in suppliers.collect()]
    assert sorted(names) == sorted(r.supplier for r in offers.select("supplier").distinct().collect())
    assert suppliers.select("supplier_id").distinct().count() == len(names)
