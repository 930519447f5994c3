"""Registry scanning, cleaning, first-row selection and classification against plain Python."""

import os
import re

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from inciforge.operators.classify import classify, explode_components, slice_manifest
from inciforge.operators.quality import cas_conflicts, profile_table, registry_quality
from inciforge.operators.registry import clean_registry, dedup_first, drop_unnamed
from inciforge.plans import registry as jobs
from inciforge.sources.registry import REGISTRY_COLUMNS, project_registry, scan_registry, with_export_headers
from tests.conftest import rows

WS = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())


def py_clean(r):
    out = dict(r)
    for c in REGISTRY_COLUMNS:
        v = r[c]
        if v is not None:
            v = v.strip()
            v = None if v in ("", "nan", "-") else v
        if c == "inci_name" and v is not None:
            v = v.upper()
        if c in ("cas", "ec") and v is not None:
            v = re.sub(f"[{re.escape(WS)}]", "", v)
            v = None if v in ("None", "-", "") else v
        if c == "ref_no":
            v = int(v) if v is not None and re.fullmatch(r"[+-]?[0-9]+", v) and abs(int(v)) < 2**63 else None
        out[c] = v
    return out


def py_registry(path):
    lines = pq.read_table(path).to_pylist()
    header = {}
    for r in lines:
        if r["inci_name"] is not None and r["inci_name"].strip().lower() == "inci name":
            header[r["src_file"]] = min(header.get(r["src_file"], r["line_no"]), r["line_no"])
    scanned = [r for r in lines if r["src_file"] in header and r["line_no"] > header[r["src_file"]]
               and r["overflow"] is None]
    cleaned = [py_clean(r) for r in scanned]
    named = [r for r in cleaned if r["inci_name"] is not None and r["inci_name"] != "NAN"]
    first = {}
    for r in sorted(named, key=lambda r: (r["src_file"], r["line_no"])):
        first.setdefault(r["inci_name"], r)
    return scanned, cleaned, named, list(first.values())


def _t(rs, cols=("src_file", "line_no") + REGISTRY_COLUMNS):
    return sorted((tuple(r[c] for c in cols) for r in rs), key=repr)


def test_registry_pipeline_equals_python(spark, data_root):
    for folder in ("sf0.01", "odd"):
        path = f"{data_root}/{folder}/registry_entries.parquet"
        scanned, cleaned, named, first = py_registry(path)
        entries = spark.read.parquet(path)
        s = scan_registry(entries)
        assert rows(s) == _t(scanned)
        c = clean_registry(s)
        assert rows(c) == _t(cleaned)
        assert rows(drop_unnamed(c)) == _t(named)
        assert rows(dedup_first(drop_unnamed(c))) == _t(first)


def test_project_registry(spark, sf001):
    s = jobs.scanned(spark, sf001)
    raw = with_export_headers(s).withColumnRenamed("INCI name", " inci NAME ").withColumn("Other", F.lit(1))
    p = project_registry(raw)
    assert p.columns == s.columns
    assert rows(p) == rows(s)
    try:
        project_registry(s.select(F.col("src_file").alias("x")))
        raise AssertionError("expected a failure without known headers")
    except ValueError:
        pass


def test_classification_rules(spark):
    # made-up registry rows covering the rule order and the size buckets
    df = spark.createDataFrame([
        ("BEHENYL BEESWAX", "SKIN CONDITIONING, VISCOSITY CONTROLLING", 1, "12-34-5"),
        ("NUTMEG KERNEL OIL/FLOWER WAX GLYCERIDES", None, 2, None),
        ("CERIA/SILICA TALC", "uv filter", 3, None),
        ("(ALPHA)/ BUTTERMILK (POWDER)", "film forming", 4, None),
        ("X" * 101, "EMOLLIENT", 5, None),
    ], "inci_name string, function string, ref_no long, cas string")
    got = rows(classify(df), "inci_name", "main_category", "matter_type", "size_category", "name_length",
               "num_functions", "num_sources", "is_grouped")
    assert ("BEHENYL BEESWAX", "Agent de viscosité", "Cire", "Très courte (≤15)", 15, 2, 1, "Non") in got
    assert ("NUTMEG KERNEL OIL/FLOWER WAX GLYCERIDES", "Autre", "Cire", "Moyenne (26-50)", 39, 0, 2, "Oui") in got
    assert ("X" * 101, "Émollient / Conditioning", "Molécule chimique", "Très longue (>100)", 101, 1, 1, "Non") in got
    comp = rows(explode_components(df), "parent_inci_name", "position_dans_groupe", "total_dans_groupe",
                "sub_molecule", "sub_matter_type", "sub_main_function")
    assert ("CERIA/SILICA TALC", 1, 2, "CERIA", "Molécule chimique", "Filtre UV") in comp
    assert ("CERIA/SILICA TALC", 2, 2, "SILICA TALC", "Molécule chimique", "Filtre UV") in comp
    assert ("(ALPHA)/ BUTTERMILK (POWDER)", 1, 2, "ALPHA", "Molécule chimique", "Filmogène") in comp
    assert ("(ALPHA)/ BUTTERMILK (POWDER)", 2, 2, "BUTTERMILK (POWDER", "Beurre végétal", "Filmogène") in comp
    man = {(r[0], r[1]): r[2] for r in slice_manifest(classify(df)).collect()}
    assert sum(1 for k in man if k[0] == "category") == 14
    assert sum(1 for k in man if k[0] == "matter") == 12
    assert sum(1 for k in man if k[0] == "size") == 5
    assert man[("category", "Colorant")] == 0 and man[("function", "skin conditioning")] == 1


def test_quality_reports(spark, sf001):
    reg = jobs.clean_registry_table(spark, sf001)
    local = [r.asDict() for r in reg.collect()]
    n = len(local)
    q = registry_quality(reg).first()
    assert q["total"] == n
    assert q["with_cas"] == sum(r["cas"] is not None for r in local)
    assert q["cas_ok"] == (q["with_cas"] / n > 0.70)
    prof = {r["column"]: r for r in profile_table(reg).collect()}
    for i, c in enumerate(REGISTRY_COLUMNS, 1):
        nulls = sum(r[c] is None for r in local)
        assert (prof[c]["position"], prof[c]["null_count"], prof[c]["null_pct"]) == (i, nulls, round(100 * nulls / n, 2))
    conf = {r["canonical_cas"]: r["names"] for r in cas_conflicts(reg).collect()}
    assert all(len(v) >= 2 and v == sorted(v) for v in conf.values())


def test_clean_csv_round_trip(spark, sf001, scratch):
    out = jobs.write_clean_csv_job(spark, sf001, out_dir=f"{scratch}/csv")
    assert rows(out) == rows(jobs.clean_registry_table(spark, sf001))
    first = next(p for p in os.listdir(f"{scratch}/csv") if p.endswith(".csv"))
    assert open(f"{scratch}/csv/{first}", "rb").read(3) == b"\xef\xbb\xbf"
