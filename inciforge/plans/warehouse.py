"""Jobs over the published warehouse: loading, descriptors, audits and search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import descriptors as desc
from ..operators import search as srch
from ..operators import warehouse as wh
from ..session import fresh_output_dir
from ..sources.sinks import read_clean_csv, write_table
from ..sources.snapshots import read_latest, write_next
from ..tables import read_table
from . import registry


def ingredients(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "ingredients")


def roles(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "functional_roles")


def updates(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "descriptor_updates")


def view(spark, base_dir):
    return wh.ingredient_view(ingredients(spark, base_dir), roles(spark, base_dir))


def write_star_schema_job(spark, base_dir, out_dir: str | None = None):
    """Reload ingredients and roles from the clean registry; keys depend on names only."""
    out_dir = out_dir or fresh_output_dir(spark, "star_schema")
    reg = registry.clean_registry_with_position(spark, base_dir)
    ing = wh.ingredients_from_registry(reg)
    write_table(ing, f"{out_dir}/ingredients")
    stored = spark.read.parquet(f"{out_dir}/ingredients")
    write_table(wh.roles_table(wh.role_bridge(reg, stored)), f"{out_dir}/functional_roles")
    return stored


def role_bridge_job(spark, base_dir):
    reg = registry.clean_registry_with_position(spark, base_dir)
    return wh.role_bridge(reg, wh.ingredients_from_registry(reg))


def ingredient_view_job(spark, base_dir):
    return view(spark, base_dir)


def integrity_report_job(spark, base_dir):
    return wh.integrity_report(ingredients(spark, base_dir), roles(spark, base_dir))


def constraint_violations_job(spark, base_dir):
    return wh.constraint_violations(ingredients(spark, base_dir), roles(spark, base_dir), updates(spark, base_dir))


def role_frequency_job(spark, base_dir):
    return wh.role_frequency(ingredients(spark, base_dir), roles(spark, base_dir))


def load_ingredients_job(spark, base_dir, export_csv: str | None = None):
    """Ingredients from the warehouse table, else from a clean CSV export."""
    readers = [lambda: ingredients(spark, base_dir)]
    if export_csv:
        readers.append(lambda: read_clean_csv(spark, export_csv))
    return wh.load_ingredients(readers)


def search_text_job(spark, base_dir, query: str = "GLY", literal: bool = False):
    return srch.search_text(view(spark, base_dir), query, literal).select("ingredient_id", "inci_name")


def filter_facets_job(spark, base_dir, categories=None, matters=None):
    return (srch.filter_facets(view(spark, base_dir), categories, matters)
            .select("ingredient_id", "functional_category", "matter_type"))


def filter_roles_job(spark, base_dir, functions=None):
    return srch.filter_roles(view(spark, base_dir), functions).select("ingredient_id", "roles")


def search_job(spark, base_dir, query=None, categories=None, matters=None, functions=None):
    return srch.search(view(spark, base_dir), query, categories, matters, functions)


def facet_values_job(spark, base_dir):
    return srch.facet_values(view(spark, base_dir))


def add_descriptors_job(spark, base_dir):
    ing = ingredients(spark, base_dir)
    return desc.add_descriptors(ing).select("ingredient_id", "inci_name", "smiles", *desc.DESCRIPTOR_COLUMNS, "error")


def upsert_descriptors_job(spark, base_dir, table_dir: str | None = None):
    """Current descriptor rows, written as a new snapshot after any stored one."""
    table_dir = table_dir or fresh_output_dir(spark, "descriptors")
    current = read_latest(spark, table_dir)
    path = write_next(desc.upsert_descriptors(updates(spark, base_dir), current), table_dir)
    return spark.read.parquet(path)


def descriptor_coverage_job(spark, base_dir):
    return desc.descriptor_coverage(ingredients(spark, base_dir), desc.upsert_descriptors(updates(spark, base_dir)))


def descriptor_refresh_job(spark, base_dir, table_dir: str | None = None):
    """Apply updates for known ingredients to the descriptor table; others are rejected."""
    table_dir = table_dir or fresh_output_dir(spark, "descriptor_refresh")
    ing = ingredients(spark, base_dir)
    upd = updates(spark, base_dir)
    known = upd.join(ing.select("ingredient_id").distinct(), "ingredient_id", "left_semi")
    upd.join(ing.select("ingredient_id").distinct(), "ingredient_id", "left_anti") \
        .write.mode("overwrite").parquet(f"{table_dir}/rejected")
    current = read_latest(spark, f"{table_dir}/table")
    path = write_next(desc.upsert_descriptors(known, current), f"{table_dir}/table")
    stored = spark.read.parquet(path)
    desc.descriptor_coverage(ing, stored).write.mode("overwrite").json(f"{table_dir}/coverage")
    return stored.select("ingredient_id", "mol_weight", "logp", "tpsa", "update_id")


# Reference SQL (DuckDB) for the current descriptor row per ingredient.
LATEST_VALID_DESCRIPTORS_SQL = """
SELECT ingredient_id,
       arg_max_null(mol_weight, (computed_at, update_id)) AS mol_weight,
       arg_max_null(logp, (computed_at, update_id)) AS logp,
       arg_max_null(tpsa, (computed_at, update_id)) AS tpsa,
       arg_max_null(hbd, (computed_at, update_id)) AS hbd,
       arg_max_null(hba, (computed_at, update_id)) AS hba,
       arg_max(update_id, (computed_at, update_id)) AS update_id,
       arg_max(computed_at, (computed_at, update_id)) AS computed_at
FROM descriptor_updates WHERE mol_weight IS NOT NULL GROUP BY ingredient_id
"""

# Reference SQL (DuckDB) for the warehouse integrity figures.
WAREHOUSE_INTEGRITY_SQL = """
WITH d AS (SELECT count(*) AS duplicates FROM (
             SELECT inci_name FROM ingredients WHERE inci_name IS NOT NULL GROUP BY inci_name HAVING count(*) > 1)),
t AS (SELECT count(*) AS total, count(*) FILTER (WHERE cas_no IS NULL OR cas_no = '') AS missing_cas FROM ingredients),
f AS (SELECT count(*) AS fk_violations FROM functional_roles r
      WHERE NOT EXISTS (SELECT 1 FROM ingredients i WHERE i.ingredient_id = r.ingredient_id))
SELECT duplicates::BIGINT AS duplicates, missing_cas::BIGINT AS missing_cas, total::BIGINT AS total,
       CASE WHEN total > 0 THEN round_even(100.0 * (total - missing_cas) / total, 1) ELSE 0.0 END AS cas_coverage,
       fk_violations::BIGINT AS fk_violations
FROM d, t, f
"""

# Reference SQL (DuckDB) for the ingredient search view.
INGREDIENT_ROLES_VIEW_SQL = """
WITH one AS (
  SELECT ingredient_id, min((inci_name, cas_no, smiles, iupac_name)) AS r FROM ingredients GROUP BY ingredient_id),
roles AS (
  SELECT ingredient_id, string_agg(DISTINCT role, ', ' ORDER BY role) AS roles
  FROM functional_roles GROUP BY ingredient_id)
SELECT one.ingredient_id, r[1] AS inci_name, r[2] AS cas_no, r[3] AS smiles, r[4] AS iupac_name, roles.roles
FROM one LEFT JOIN roles USING (ingredient_id)
"""

# Reference SQL (DuckDB) for distinct ingredients per normalised role.
ROLE_FREQUENCY_SQL = """
WITH ids AS (SELECT DISTINCT ingredient_id FROM ingredients),
r AS (SELECT lower(trim(role)) AS role, ingredient_id FROM functional_roles WHERE ingredient_id IN (SELECT * FROM ids))
SELECT role, count(DISTINCT ingredient_id)::BIGINT AS n_ingredients,
       count(DISTINCT ingredient_id) / (SELECT count(*) FROM ids) AS share
FROM r GROUP BY role
"""
