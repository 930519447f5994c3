"""Ordered keyword rules that label ingredients, and name-shape metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import split_roles

# Functional category by keywords of the upper-cased function text; first match wins.
MAIN_CATEGORY_RULES = (
    (("UV ABSORBER", "UV FILTER"), "Filtre UV"),
    (("COLORANT",), "Colorant"),
    (("PERFUMING",), "Fragrance / Parfum"),
    (("ANTIMICROBIAL",), "Conservateur"),
    (("SURFACTANT",), "Tensioactif"),
    (("EMULSIFYING", "EMULSION STABILISING"), "Émulsifiant"),
    (("HUMECTANT",), "Humectant"),
    (("EMOLLIENT",), "Émollient / Conditioning"),
    (("ANTIOXIDANT",), "Antioxydant"),
    (("FILM FORMING",), "Agent filmogène"),
    (("VISCOSITY",), "Agent de viscosité"),
    (("HAIR CONDITIONING", "ANTISTATIC"), "Soin capillaire"),
    (("NAIL CONDITIONING",), "Soin ongles"),
)
MAIN_CATEGORY_DEFAULT = "Autre"

# Material type by keywords of the upper-cased name; first match wins.
MATTER_TYPE_RULES = (
    (("WAX",), "Cire"),
    (("BUTTER",), "Beurre végétal"),
    (("OIL",), "Huile"),
    (("PEPTIDE",), "Peptide"),
    (("METHICONE",), "Silicone"),
    (("POLYMER",), "Polymère"),
    (("ACID",), "Acide"),
    (("EXTRACT",), "Extrait"),
    (("WATER",), "Eau / Hydrolat"),
    (("PEG-", "PPG-"), "PEG/PPG"),
    (("LEAF", "FLOWER", "BARK", "FRUIT"), "Botanique"),
)
MATTER_TYPE_DEFAULT = "Molécule chimique"

# Name-length buckets: (largest length in the bucket, label); longer names get the last label.
SIZE_BUCKETS = ((15, "Très courte (≤15)"), (25, "Courte (16-25)"), (50, "Moyenne (26-50)"),
                (100, "Longue (51-100)"))
SIZE_LONGEST = "Très longue (>100)"

# Shorter category labels used for the components of a compound name.
COMPONENT_CATEGORY_LABELS = {"Agent filmogène": "Filmogène", "Émollient / Conditioning": "Émollient"}


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def keyword_label(text: Column | str, rules, default: str) -> Column:
    """Label of the first rule with a keyword contained in the upper-cased text."""
    u = F.upper(_col(text))
    expr = None
    for keywords, label in rules:
        cond = None
        for kw in keywords:
            c = u.contains(kw)
            cond = c if cond is None else cond | c
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.coalesce(expr.otherwise(F.lit(default)), F.lit(default)) if expr is not None else F.lit(default)


def main_category(function: Column | str, rules=MAIN_CATEGORY_RULES, default=MAIN_CATEGORY_DEFAULT) -> Column:
    return keyword_label(function, rules, default)


def matter_type(name: Column | str, rules=MATTER_TYPE_RULES, default=MATTER_TYPE_DEFAULT) -> Column:
    return keyword_label(name, rules, default)


def size_category(name: Column | str, buckets=SIZE_BUCKETS, longest=SIZE_LONGEST) -> Column:
    n = F.length(_col(name))
    expr = None
    for limit, label in buckets:
        expr = F.when(n <= limit, F.lit(label)) if expr is None else expr.when(n <= limit, F.lit(label))
    return expr.otherwise(F.lit(longest))


def name_metrics(name: Column | str, function: Column | str) -> dict[str, Column]:
    """Length, role count, '/'-separated part count and grouped flag of a name."""
    n = _col(name)
    return {
        "name_length": F.length(n).cast("int"),
        "num_functions": F.size(split_roles(function)).cast("int"),
        "num_sources": F.size(F.split(n, "/", -1)).cast("int"),
        "is_grouped": F.when(n.contains("/"), F.lit("Oui")).otherwise(F.lit("Non")),
    }


def component_category(parent_category: Column | str) -> Column:
    c = _col(parent_category)
    expr = None
    for k, v in COMPONENT_CATEGORY_LABELS.items():
        expr = F.when(c == k, F.lit(v)) if expr is None else expr.when(c == k, F.lit(v))
    return expr.otherwise(c)
