"""Restrictions, synonyms, registry changes and data sheets, on made-up rows and the stored tables."""

from inciforge.operators import ingredient_facts as facts
from inciforge.plans import curation, ingredient_facts as jobs
from inciforge.sources.snapshots import read_latest
from tests.conftest import rows

ENTRY = "inci_name string, inn_name string, ph_eur_name string, cas string, ec string, restriction string, function string"
INGREDIENT = "ingredient_id long, inci_name string, cas_no string, ec_no string"


def test_restrictions_reach_every_ingredient_of_the_name(spark):
    entries = spark.createDataFrame([("ACID–A", None, None, None, None, r, None) for r in ("max 2%", "max 2%", "III/1", None)]
                                    + [("OTHER", None, None, None, None, "banned", None), ("***", None, None, None, None, "odd", None)], ENTRY)
    ingredients = spark.createDataFrame([(1, " acid-a", None, None), (1, " acid-a", None, None), (2, "Acid-A", None, None), (3, None, None, None)], INGREDIENT)
    status, unmatched = facts.regulatory_status(ingredients, facts.restrictions_by_name(entries))
    assert rows(status) == [(1, "III/1", None), (1, "max 2%", None), (2, "III/1", None), (2, "max 2%", None)]
    assert rows(unmatched, "restriction") == [("banned",), ("odd",)]


def test_synonyms_take_the_first_source_and_skip_own_spellings(spark):
    entries = spark.createDataFrame([
        ("GLYCERIN", "glycerol", " ", "56-81-5", None, None, None), ("GLYCERIN", "Glycerol", "glycerin", "56815", None, None, None),
        ("GLYCEROL VEGETABLE", None, None, "56 81 5", None, None, None), ("GLYCERIN", "glycerol", None, None, None, None, None)], ENTRY)
    lookups = spark.createDataFrame([("56-81-5", "propane-1,2,3-triol"), ("56-81-5", "glycerol"), ("", "nothing"), ("7-7-7", None)], "cas string, iupac_name string")
    ingredients = spark.createDataFrame([(1, "Glycerin", "56-81-5", None), (2, None, "56-81-5", None), (3, "GLYCERIN", "", None), (4, None, None, None)], INGREDIENT)
    assert rows(facts.synonyms(ingredients, entries, lookups)) == [
        (1, "GLYCEROL VEGETABLE", "INCI"), (1, "Glycerol", "COSING"), (1, "glycerol", "COSING"), (1, "propane-1,2,3-triol", "PubChem"),
        (2, "GLYCERIN", "INCI"), (2, "GLYCEROL VEGETABLE", "INCI"), (2, "glycerol", "PubChem"), (2, "propane-1,2,3-triol", "PubChem"),
        (3, "Glycerol", "COSING"), (3, "glycerol", "COSING")]


def test_delta_names_each_changed_field(spark):
    registry = spark.createDataFrame([
        ("SAME", None, None, "56815", "200-289-5", None, "Solvent, humectant,solvent"), ("ADDED", None, None, None, None, None, None),
        ("MOVED", None, None, "50-00-0", None, None, "solvent"), ("BARE", None, None, None, None, None, None)], ENTRY)
    ingredients = spark.createDataFrame([
        (5, " same", "56-81-5", "200-289- 5"), (7, "Same ", "1-1-1", None), (2, "moved", None, "1"), (3, "Left", "56-81-5", None),
        (3, "Left", "56-81-5", None), (4, None, "1-1-1", None), (6, " ", None, None), (8, "bare", "", " ")], INGREDIENT)
    roles = spark.createDataFrame([(5, "humectant"), (5, " SOLVENT"), (2, "b"), (2, "a"), (2, "A"), (9, "x"), (8, " ")], "ingredient_id long, role string")
    assert rows(facts.registry_delta(registry, ingredients, roles)) == [
        ("ADDED", "new", None, None), ("LEFT", "gone", None, None), ("MOVED", "cas_no", None, "50-00-0"), ("MOVED", "ec_no", "1", None),
        ("MOVED", "roles", "a, b", "solvent")]
    assert facts.registry_delta(registry.limit(0), ingredients.limit(0), roles).isEmpty()


def test_sheets_keep_every_ingredient_once(spark):
    view = spark.createDataFrame([(1, "A", "1-1-1", "x, y"), (2, "B", None, None)], "ingredient_id long, inci_name string, cas_no string, roles string")
    status = spark.createDataFrame([(1, "b"), (1, "a"), (1, "a"), (9, "c")], "ingredient_id long, restriction string")
    descriptors = spark.createDataFrame([(1, 18.0, None, 1.5)], "ingredient_id long, mol_weight double, logp double, tpsa double")
    pricing = spark.createDataFrame([(1, "zeta", 2.0), (1, "beta", 2.0), (1, "beta", 9.0), (1, "free", 0.0), (2, "beta", None)],
                                    "ingredient_id long, supplier string, price_eur_per_kg double")
    assert rows(facts.ingredient_sheets(view, status, descriptors, pricing)) == [
        (1, "A", "1-1-1", "x, y", "a, b", 18.0, None, 1.5, 2, 2.0, "beta"), (2, "B", None, None, None, None, None, None, 0, None, None)]


def test_tables_are_published_in_versions(spark, sf0001, scratch):
    for job, table in ((jobs.load_regulatory_status_job, "regulatory_status"), (jobs.load_synonyms_job, "synonyms")):
        first, again = (rows(job(spark, sf0001, f"{scratch}/w")) for _ in range(2))
        assert first and first == again == rows(read_latest(spark, f"{scratch}/w/{table}"))
        keys = [r[:2] for r in first]
        assert len(keys) == len(set(keys))


def test_sheets_of_the_stored_tables(spark, sf0001):
    sheets = jobs.ingredient_sheet_job(spark, sf0001).collect()
    assert len(sheets) == len({r.ingredient_id for r in sheets}) == jobs.warehouse.view(spark, sf0001).count()
    assert any(r.restrictions for r in sheets) and any(r.best_supplier for r in sheets)
    assert all((r.n_suppliers > 0) == (r.min_price_eur_per_kg is not None) for r in sheets)


def test_published_ingredients_carry_structures(spark, sf0001, scratch):
    first, again = (rows(curation.published_ingredients_job(spark, sf0001, f"{scratch}/p")) for _ in range(2))
    assert first == again and len(first) == len({r[1] for r in first}) == len({r[0] for r in first})
    assert any(r[3] for r in first) and any(r[7] for r in first)
    assert all(r[4] is not None or r[6] is None and r[7] is None for r in first)
