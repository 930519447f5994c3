"""Molecular descriptors: computing them per distinct structure and keeping one current row."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import percent

from ._workers import ship_to_workers
from .enrich import formula_weight

ship_to_workers(__name__)

DESCRIPTOR_COLUMNS = ("mol_weight", "logp", "tpsa", "hbd", "hba")
DESCRIPTOR_SCHEMA = "smiles string, mol_weight double, logp double, tpsa double, hbd int, hba int, error string"


def toolkit_descriptors(smiles: str) -> dict:
    """Descriptors of one structure with RDKit when it is installed; empty otherwise."""
    try:
        from rdkit import Chem
        from rdkit.Chem import Crippen, Descriptors, Lipinski, rdMolDescriptors
    except ImportError:
        return {"error": "chemistry toolkit not installed"}
    mol = Chem.MolFromSmiles(smiles) if smiles else None
    if mol is None:
        return {"error": "invalid structure"}
    return {"mol_weight": round(Descriptors.MolWt(mol), 2), "logp": round(Crippen.MolLogP(mol), 2),
            "tpsa": round(rdMolDescriptors.CalcTPSA(mol), 2), "hbd": Lipinski.NumHDonors(mol),
            "hba": Lipinski.NumHAcceptors(mol)}


def map_distinct(df: DataFrame, column: str, fn: Callable[[str], dict], schema: str) -> DataFrame:
    """Run a per-value Python function once per distinct value of ``column``.

    The distinct values are spread over tasks and processed in Arrow batches with
    ``mapInPandas``; a failure yields nulls and an ``error`` text instead of failing
    the job. Join the result back on ``column``.
    """
    names = [f.split()[0] for f in schema.split(",")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for v in batch[column]:
                try:
                    r = fn(v) or {}
                except Exception as exc:
                    r = {"error": f"{type(exc).__name__}: {exc}"}
                rows.append({column: v, **{k: r.get(k) for k in names if k != column}})
            yield pd.DataFrame(rows, columns=names)

    distinct = df.select(column).where(F.col(column).isNotNull()).distinct()
    return distinct.mapInPandas(run, schema=schema)


def add_descriptors(ingredients: DataFrame, fn: Callable[[str], dict] = toolkit_descriptors) -> DataFrame:
    """Ingredients with weight, logP, TPSA and H-bond counts per structure.

    Descriptors are computed once per distinct SMILES by ``fn`` (RDKit by default) and
    joined back. Without a toolkit, the weight falls back to the molecular formula.
    """
    computed = map_distinct(ingredients, "smiles", fn, DESCRIPTOR_SCHEMA)
    joined = ingredients.join(computed, "smiles", "left")
    return joined.withColumn("mol_weight", F.coalesce(F.col("mol_weight"), formula_weight("formula")))


def upsert_descriptors(updates: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """One current descriptor row per ingredient from its latest valid update.

    Valid updates have a weight; the latest is the largest (computed_at, update_id).
    ``current`` (a previous result) is merged in the same way, so applying the same
    updates again, in any order or repeated, gives the same rows.
    """
    cols = ("ingredient_id", *DESCRIPTOR_COLUMNS, "update_id", "computed_at")
    rows = updates.select(*cols)
    if current is not None:
        rows = rows.unionByName(current.select(*cols))
    rows = rows.where(F.col("mol_weight").isNotNull())
    latest = F.max_by(F.struct(*[c for c in cols if c != "ingredient_id"]), F.struct("computed_at", "update_id"))
    return (rows.groupBy("ingredient_id").agg(latest.alias("_r"))
            .select("ingredient_id", *[F.col(f"_r.{c}").alias(c) for c in cols if c != "ingredient_id"]))


def descriptor_coverage(ingredients: DataFrame, descriptors: DataFrame) -> DataFrame:
    """Ingredients rows, with a structure, with a stored descriptor row; coverage and missing."""
    ids = descriptors.select("ingredient_id").distinct().withColumn("_has", F.lit(True))
    j = ingredients.join(ids, "ingredient_id", "left")
    agg = j.agg(F.count(F.lit(1)).alias("total"),
                F.count_if(F.col("smiles").isNotNull() & (F.col("smiles") != "")).alias("with_smiles"),
                F.count_if(F.coalesce("_has", F.lit(False))).alias("with_descriptors"))
    cov = percent(F.col("with_descriptors"), F.col("total"), 1)
    return agg.select("total", "with_smiles", "with_descriptors", cov.alias("coverage"),
                      (F.col("total") - F.col("with_descriptors")).alias("missing"))
