"""Jobs that fill the warehouse's restriction and synonym tables and report on its ingredients.

Tables are written as versions (see ``sources/snapshots``): a rerun publishes the next one.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import ingredient_facts as facts
from ..operators.descriptors import upsert_descriptors
from ..operators.enrich import decode_lookups
from ..operators.registry import drop_unnamed
from ..reports import StageCounts
from ..session import fresh_output_dir
from ..sources.snapshots import write_next
from ..tables import read_table
from . import offers, registry, warehouse

log = logging.getLogger(__name__)


def named_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    """All cleaned registry entries with a name, repeated names included."""
    return drop_unnamed(registry.clean_registry_rows(spark, base_dir))


def load_regulatory_status_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the tables regulatory_status and unmatched_restrictions; returns the first as stored."""
    out_dir, counts = out_dir or fresh_output_dir(spark, "regulatory_status"), StageCounts()
    restrictions = facts.restrictions_by_name(named_entries(spark, base_dir))
    status, unmatched = facts.regulatory_status(warehouse.ingredients(spark, base_dir), restrictions)
    path = write_next(status, f"{out_dir}/regulatory_status")
    write_next(counts.watch(unmatched, "unmatched", restrictions=F.count(F.lit(1))), f"{out_dir}/unmatched_restrictions")
    log.info("restrictions without an ingredient: %s", counts["unmatched"])
    return spark.read.parquet(path)


def load_synonyms_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the table synonyms, so that ingredients are found under their other names."""
    found = facts.synonyms(warehouse.ingredients(spark, base_dir), named_entries(spark, base_dir),
                           decode_lookups(read_table(spark, base_dir, "lookup_responses")))
    return spark.read.parquet(write_next(found, f"{out_dir or fresh_output_dir(spark, 'synonyms')}/synonyms"))


def registry_delta_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """What a new registry export would change in the published warehouse."""
    return facts.registry_delta(registry.clean_registry_table(spark, base_dir), warehouse.ingredients(spark, base_dir),
                                warehouse.roles(spark, base_dir))


def ingredient_sheet_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Roles, restrictions, descriptors, suppliers and best price of every warehouse ingredient."""
    return facts.ingredient_sheets(warehouse.view(spark, base_dir), load_regulatory_status_job(spark, base_dir),
                                   upsert_descriptors(warehouse.updates(spark, base_dir)), offers.load_supplier_pricing_job(spark, base_dir))
