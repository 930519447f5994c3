"""Warehouse loading, audits and search checked on small built tables and the stored tables."""


from inciforge.operators import search as S
from inciforge.operators import warehouse as W
from inciforge.plans import warehouse as jobs
from tests.conftest import rows


def _ing(spark, data):
    return spark.createDataFrame(data, "ingredient_id long, inci_name string, cas_no string, smiles string, iupac_name string")


def _roles(spark, data):
    return spark.createDataFrame(data, "role_id long, ingredient_id long, role string")


def test_star_schema_is_idempotent(spark, sf001, scratch):
    a = rows(jobs.write_star_schema_job(spark, sf001, out_dir=f"{scratch}/a"))
    b = rows(jobs.write_star_schema_job(spark, sf001, out_dir=f"{scratch}/a"))
    assert a == b
    roles = spark.read.parquet(f"{scratch}/a/functional_roles")
    ing = spark.read.parquet(f"{scratch}/a/ingredients")
    audit = {r["rule"]: r["violations"] for r in W.constraint_violations(ing, roles, roles.limit(0)).collect()}
    assert all(v == 0 for v in audit.values()), audit


def test_audits_count_each_rule(spark):
    # made-up warehouse rows with a repeated id, a repeated name, a null name and dangling roles
    ing = _ing(spark, [(1, "WATER", "7732-18-5", None, None), (1, "WATER", "7732-18-5", None, None),
                       (2, "WATER", "", "O", None), (3, None, None, None, None)])
    roles = _roles(spark, [(10, 1, "solvent"), (11, 1, "solvent"), (11, 9, "x"), (12, 2, " Solvent ")])
    desc = spark.createDataFrame([(1, 1), (2, 7)], "update_id long, ingredient_id long")
    got = {r["rule"]: (r["violations"], r["ok"]) for r in W.constraint_violations(ing, roles, desc).collect()}
    assert got == {"ingredients_id_unique": (1, False), "ingredients_name_not_null": (1, False),
                   "ingredients_name_unique": (2, False), "roles_id_unique": (1, False),
                   "roles_pair_unique": (1, False), "roles_fk_ingredient": (1, False),
                   "descriptors_fk_ingredient": (1, False)}
    rep = W.integrity_report(ing, roles).first().asDict()
    assert rep == {"duplicates": 1, "missing_cas": 2, "total": 4, "cas_coverage": 50.0, "fk_violations": 1}
    freq = rows(W.role_frequency(ing, roles))
    assert freq == [("solvent", 2, 2 / 3)]


def test_search_filters(spark):
    # made-up ingredients and roles
    ing = _ing(spark, [(1, "GLYCERIN", None, "OCC(O)CO", "propane-1,2,3-triol"), (2, "PROPYLENE GLYCOL", None, None, None),
                       (3, "JOJOBA OIL", None, None, "gly-ester"), (4, "ÉTHANOL", None, None, None)])
    roles = _roles(spark, [(1, 1, "humectant"), (2, 1, "solvent"), (3, 2, "oil absorbing"), (4, 3, "emollient")])
    view = W.ingredient_view(ing, roles)
    assert rows(view, "ingredient_id", "roles") == [(1, "humectant, solvent"), (2, "oil absorbing"), (3, "emollient"), (4, None)]
    assert [r[0] for r in rows(S.search_text(view, "GLY"), "ingredient_id")] == [1, 2, 3]
    assert [r[0] for r in rows(S.search_text(view, "éth"), "ingredient_id")] == [4]
    assert [r[0] for r in rows(S.search_text(view, "1,2,3", literal=True), "ingredient_id")] == [1]
    assert S.search_text(view, "").count() == 4
    assert [r[0] for r in rows(S.filter_roles(view, [" OIL", "Humectant"]), "ingredient_id")] == [1]
    f = rows(S.filter_facets(view, ["Émollient / Conditioning"], ["Huile"]), "ingredient_id", "functional_category", "matter_type")
    assert f == [(3, "Émollient / Conditioning", "Huile")]
    s = rows(S.search(view, query="gly", functions=["solvent"]), "ingredient_id", "total", "matched")
    assert s == [(1, 4, 1)]
    assert S.search(view).count() == 4
    fv = rows(S.facet_values(view))
    names = [r for r in fv if r[0] == "name"]
    assert names == [("name", "GLYCERIN", 1), ("name", "JOJOBA OIL", 2), ("name", "PROPYLENE GLYCOL", 3), ("name", "ÉTHANOL", 4)]


def test_descriptor_upsert_is_order_free(spark, sf001, scratch):
    upd = spark.read.parquet(f"{sf001}/descriptor_updates.parquet")
    from inciforge.operators.descriptors import upsert_descriptors
    once = upsert_descriptors(upd)
    twice = upsert_descriptors(upd.unionByName(upd), once)
    assert rows(once) == rows(twice)
    a = rows(jobs.upsert_descriptors_job(spark, sf001, table_dir=f"{scratch}/d"))
    b = rows(jobs.upsert_descriptors_job(spark, sf001, table_dir=f"{scratch}/d"))
    assert a == b == rows(once)


def test_load_ingredients_falls_back(spark, scratch):
    from inciforge.sources.sinks import read_clean_csv, write_clean_csv
    first = _ing(spark, [(1, "WATER", None, None, None)])
    write_clean_csv(first, f"{scratch}/export")

    def missing():
        return spark.read.parquet(f"{scratch}/no-such-table")
    got = W.load_ingredients([missing, lambda: first.limit(0), lambda: read_clean_csv(spark, f"{scratch}/export")])
    assert got.columns[0] == "ingredient_id" and got.count() == 1


def test_publish_is_idempotent(spark, sf0001, scratch):
    from inciforge.plans import curation
    curated = curation.curated_table(curation.curation_frames(spark, sf0001)).checkpoint(eager=True)
    a = curation.publish_from(curated, f"{scratch}/w").first().asDict()
    keys_a = rows(spark.read.parquet(f"{scratch}/w/ingredients"), "ingredient_id", "inci_name")
    b = curation.publish_from(curated, f"{scratch}/w").first().asDict()
    keys_b = rows(spark.read.parquet(f"{scratch}/w/ingredients"), "ingredient_id", "inci_name")
    assert a == b and keys_a == keys_b
    assert a["duplicates"] == 0 and a["fk_violations"] == 0
