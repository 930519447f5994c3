"""Classification of clean registry ingredients, compound-name components and label slices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import classify as C
from ..functions.text import split_roles


def classify(registry: DataFrame, category_rules=C.MAIN_CATEGORY_RULES,
             matter_rules=C.MATTER_TYPE_RULES) -> DataFrame:
    """Registry rows with main_category, matter_type, size_category and name metrics."""
    m = C.name_metrics(F.col("inci_name"), F.col("function"))
    return registry.withColumns({
        "main_category": C.main_category("function", category_rules),
        "matter_type": C.matter_type("inci_name", matter_rules),
        "size_category": C.size_category("inci_name"),
        "name_length": m["name_length"], "num_functions": m["num_functions"],
        "num_sources": m["num_sources"], "is_grouped": m["is_grouped"],
    })


def explode_components(registry: DataFrame, category_rules=C.MAIN_CATEGORY_RULES,
                       matter_rules=C.MATTER_TYPE_RULES) -> DataFrame:
    """One labelled row per '/'-separated part of compound names.

    Parts lose outer spaces and parentheses (inner ones stay) and carry their 1-based
    position, the part count and their own material type and size labels.
    """
    parent_cat = C.main_category("function", category_rules)
    parts = (registry.where(F.col("inci_name").contains("/"))
             .select(F.col("ref_no").alias("parent_ref_no"), F.col("inci_name").alias("parent_inci_name"),
                     F.col("function").alias("parent_function"), parent_cat.alias("parent_main_cat"),
                     F.col("cas").alias("parent_cas"),
                     F.size(F.split("inci_name", "/", -1)).cast("int").alias("total_dans_groupe"),
                     F.posexplode(F.split("inci_name", "/", -1)).alias("_i", "_part")))
    part = F.regexp_replace(F.col("_part"), r"^[ ()]+|[ ()]+$", "")
    return (parts.withColumn("sub_molecule", part)
            .select("parent_inci_name", (F.col("_i") + 1).cast("int").alias("position_dans_groupe"),
                    "parent_ref_no", "parent_function", "parent_main_cat", "parent_cas", "total_dans_groupe",
                    "sub_molecule", C.matter_type("sub_molecule", matter_rules).alias("sub_matter_type"),
                    C.size_category("sub_molecule").alias("sub_size_category"),
                    F.length("sub_molecule").cast("int").alias("sub_name_length"),
                    C.component_category("parent_main_cat").alias("sub_main_function")))


def slice_labels(classified: DataFrame) -> DataFrame:
    """(dimension, label) of every classified row; one row per role token for 'function'."""
    fixed = classified.select(F.explode(F.array(
        F.struct(F.lit("category").alias("dimension"), F.col("main_category").alias("label")),
        F.struct(F.lit("matter").alias("dimension"), F.col("matter_type").alias("label")),
        F.struct(F.lit("size").alias("dimension"), F.col("size_category").alias("label")))).alias("s"))
    roles = classified.select(F.explode(F.array_distinct(split_roles("function"))).alias("label"))
    return (fixed.select("s.dimension", "s.label")
            .unionByName(roles.select(F.lit("function").alias("dimension"), "label")))


def slice_manifest(classified: DataFrame) -> DataFrame:
    """Rows per (dimension, label), listing every category, material type and size label
    even when no row carries it, plus every role token present."""
    spark = classified.sparkSession
    all_labels = ([("category", l) for _, l in C.MAIN_CATEGORY_RULES] + [("category", C.MAIN_CATEGORY_DEFAULT)]
                  + [("matter", l) for _, l in C.MATTER_TYPE_RULES] + [("matter", C.MATTER_TYPE_DEFAULT)]
                  + [("size", l) for _, l in C.SIZE_BUCKETS] + [("size", C.SIZE_LONGEST)])
    known = spark.createDataFrame(all_labels, "dimension string, label string")
    counts = slice_labels(classified).groupBy("dimension", "label").agg(F.count(F.lit(1)).alias("n_rows"))
    return (known.join(counts, ["dimension", "label"], "full")
            .select("dimension", "label", F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows")))


# Characters Spark escapes as %XX in partition folder names.
_PATH_ESCAPED = set('"#%\'*/:=?\\\x7f{[]^')


def escape_path_value(value: str) -> str:
    """Partition value as Spark writes it in a folder name (``label=Fragrance %2F Parfum``)."""
    return "".join(f"%{ord(ch):02X}" if ch in _PATH_ESCAPED or ord(ch) < 0x20 else ch for ch in value)


def write_category_slices(classified: DataFrame, out_dir: str) -> DataFrame:
    """Write one CSV extract per (dimension, label) below ``out_dir`` and return the manifest.

    Rows are written with ``partitionBy(dimension, label)`` in one pass; labels
    without rows get a header-only file, so every slice exists.
    """
    rows = classified.withColumn("_k", F.explode(F.array(
        F.struct(F.lit("category").alias("dimension"), F.col("main_category").alias("label")),
        F.struct(F.lit("matter").alias("dimension"), F.col("matter_type").alias("label")),
        F.struct(F.lit("size").alias("dimension"), F.col("size_category").alias("label")))))
    fixed = rows.select("*", "_k.dimension", "_k.label").drop("_k")
    by_role = (classified.withColumn("label", F.explode(F.array_distinct(split_roles("function"))))
               .withColumn("dimension", F.lit("function")))
    data = fixed.unionByName(by_role)
    data.write.mode("overwrite").option("header", True).partitionBy("dimension", "label").csv(out_dir)
    manifest = slice_manifest(classified)
    empty = manifest.where(F.col("n_rows") == 0)
    header_only = classified.limit(0)
    for row in empty.collect():  # the fixed label lists bound this loop (at most 31 labels)
        (header_only.write.mode("overwrite").option("header", True)
         .csv(f"{out_dir}/dimension={escape_path_value(row['dimension'])}/label={escape_path_value(row['label'])}"))
    return manifest
