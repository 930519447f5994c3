"""Catalogue parsing checked against a plain-Python reading of the same bytes."""

import csv
import datetime as dt
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from inciforge.sources import catalogues as cat
from tests.conftest import rows

MISSING = {"", "N/A", "NA", "n/a", "NULL", "null", "NaN", "nan", "-NaN", "-nan", "None", "<NA>", "#N/A",
           "#N/A N/A", "#NA", "1.#IND", "1.#QNAN", "-1.#IND", "-1.#QNAN"}
RULES = [("ingr[ée]dient|nom|name|product|produit", "ingredient_name"), ("cas|cas.?n|cas.?number", "cas"),
         ("prix|price|tarif|cost|coût", "price_raw"), ("unit[ée]?|uom", "unit"),
         ("devise|currency|curr", "currency"), ("qté.?min|min.?order|commande.?min", "min_order")]


def py_encoding(content: bytes) -> str:
    if content.startswith(b"\xef\xbb\xbf"):
        return "utf-8-sig"
    try:
        content[:50000].decode("utf-8")
        return "utf-8"
    except UnicodeDecodeError as e:
        if len(content) > 50000 and e.reason == "unexpected end of data":
            return "utf-8"
        return "latin-1"


def py_target(h):
    h = h.strip().lower()
    for p, t in RULES:
        if re.search(p, h):
            return t
    return None


def py_scan(path, content):
    """(profile row, offer rows) of one CSV file, read with Python's csv module."""
    enc = py_encoding(content)
    text = content.decode(enc, errors="replace") if enc != "latin-1" else content.decode("latin-1").replace("\x80", "€")
    lines = re.split("\r\n|\n|\r", text)
    idx = next((i for i, l in enumerate(lines) if l != ""), None)
    delim = None
    if idx is not None:
        delim = next((d for d in (";", ",", "\t", "|") if d in lines[idx]), None)
    readable = len(content) > 0 and delim is not None
    out = []
    if readable:
        header = next(csv.reader([lines[idx]], delimiter=delim))
        targets = [py_target(h) for h in header]
        stem = path.rsplit("/", 1)[-1].rsplit(".", 1)[0]
        for i in range(idx + 1, len(lines)):
            if lines[i] == "":
                continue
            cells = next(csv.reader([lines[i]], delimiter=delim))
            rec = {}
            for t in ("ingredient_name", "cas", "price_raw", "unit", "currency", "min_order"):
                v = None
                if t in targets:
                    p = targets.index(t)
                    v = cells[p] if p < len(cells) else None
                    v = None if v is None or v in MISSING else v
                rec[t] = v
            out.append((path, i + 1, stem, rec["ingredient_name"], rec["cas"], rec["price_raw"], rec["unit"],
                        rec["currency"], rec["min_order"], "supplier"))
    return (path, enc, delim, readable), out


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1"])
def test_csv_scan_matches_python_reader(spark, data_root, sf):
    path = f"{data_root}/{sf}/catalogue_files.parquet"
    files = pq.read_table(path).to_pylist()
    exp_prof, exp_rows = [], []
    for f in files:
        if f["path"].lower().endswith(".csv"):
            p, r = py_scan(f["path"], f["content"])
            exp_prof.append(p)
            exp_rows.extend(r)
    df = spark.read.parquet(path)
    assert rows(cat.profile_catalogue_files(df)) == sorted(exp_prof, key=repr)
    assert rows(cat.scan_catalogue_csv(df)) == sorted(exp_rows, key=repr)


def _files(spark, items):
    # made-up catalogue files for the test
    ts = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(p, bytearray(c), ts) for p, c in items], "path string, content binary, modified timestamp")


def test_odd_csv_files(spark):
    items = [
        ("s/a_b.csv", "﻿Nom;CAS;Prix;Devise\r\n\r\nGlycerin;56-81-5;12,50 €/kg;EUR\r\n\"X;Y\";;\"1\"\"2\";N/A\r\n".encode()),
        ("s/latin.CSV", "Ingrédient|Unité|Prix\nHuile|kg|3,5 \x80/kg\n".encode("latin-1")),
        ("s/title.csv", b"Catalogue 2026\nname,price\nA,1\n"),
        ("s/empty.csv", b""),
        ("s/short.csv", b"name\tcas\tprice\nA\n\nB\t1-2\t3\textra\n"),
        ("s/doc.docx", b"PK\x03\x04"),
    ]
    df = _files(spark, items)
    prof = {r["path"]: (r["encoding"], r["delimiter"], r["readable"]) for r in cat.profile_catalogue_files(df).collect()}
    assert prof == {"s/a_b.csv": ("utf-8-sig", ";", True), "s/latin.CSV": ("latin-1", "|", True),
                    "s/title.csv": ("utf-8", None, False), "s/empty.csv": ("utf-8", None, False),
                    "s/short.csv": ("utf-8", "\t", True)}
    got = rows(cat.scan_catalogue_csv(df), "path", "line_no", "supplier", "ingredient_name", "cas", "price_raw",
               "unit", "currency")
    assert got == sorted([
        ("s/a_b.csv", 3, "a_b", "Glycerin", "56-81-5", "12,50 €/kg", None, "EUR"),
        ("s/a_b.csv", 4, "a_b", "X;Y", None, '1"2', None, None),
        ("s/latin.CSV", 2, "latin", "Huile", None, "3,5 €/kg", "kg", None),
        ("s/short.csv", 2, "short", "A", None, None, None, None),
        ("s/short.csv", 4, "short", "B", "1-2", "3", None, None),
    ], key=repr)
    rej = {r["file"]: r["reason"] for r in cat.catalogue_rejects(df, spark.createDataFrame([], "file string, sheet string, page int, row_no int, cells array<string>")).collect()}
    assert rej == {"s/title.csv": "no delimiter in first line", "s/empty.csv": "empty file",
                   "s/doc.docx": "unsupported extension .docx"}


def _cells(spark, items):
    return spark.createDataFrame(items, "file string, sheet string, page int, row_no int, cells array<string>")


def test_sheet_header_choice(spark):
    # made-up spreadsheet grids: a title row above the header in one sheet
    g = _cells(spark, [
        ("w/s1.xlsx", "A", None, 1, ["Tarifs 2026", None]),
        ("w/s1.xlsx", "A", None, 2, ["Product name", "Price"]),
        ("w/s1.xlsx", "A", None, 3, ["Oil", "NA"]),
        ("w/s1.xlsx", "B", None, 1, ["Nom", "Cas", "Prix"]),
        ("w/s1.xlsx", "B", None, 2, ["CASTOR OIL", "8001-79-4", "3"]),
        ("w/s1.xlsx", "B", None, 3, [None, "", None, "ignored"]),
    ])
    got = rows(cat.scan_catalogue_sheets(g), "sheet", "row_no", "ingredient_name", "cas", "price_raw")
    # row 2 of sheet B mentions 'CAS', so it is taken as the header, as the rule says
    assert got == sorted([("A", 3, "Oil", None, None), ("B", 3, None, None, None)], key=repr)


def test_pdf_tables(spark):
    # made-up PDF table rows: padding, empty rows, a file without header
    g = _cells(spark, [
        ("p/x.pdf", None, 1, 1, [None, ""]),
        ("p/x.pdf", None, 1, 2, [" Ingrédient ", " Prix "]),
        ("p/x.pdf", None, 1, 3, [" Oil ", None]),
        ("p/x.pdf", None, 2, 1, ["  ", ""]),
        ("p/y.pdf", None, 1, 1, ["Oil", "8001-79-4", "3"]),
    ])
    got = rows(cat.scan_catalogue_tables(g), "file", "page", "row_no", "ingredient_name", "price_raw")
    assert got == sorted([("p/x.pdf", 1, 3, "Oil", ""), ("p/x.pdf", 2, 1, "", ""),
                          ("p/y.pdf", 1, 1, None, None)], key=repr)


def test_ingest_keys_are_unique(spark, sf001):
    off = cat.catalogue_ingest(spark.read.parquet(f"{sf001}/catalogue_files.parquet"),
                               spark.read.parquet(f"{sf001}/catalogue_cells.parquet"))
    keys = off.groupBy("file", "sheet", "page", "row_no").count()
    assert keys.where(F.col("count") > 1).count() == 0
    assert off.select("supplier").where(F.col("supplier").contains("/")).count() == 0


from hypothesis import given, settings
from hypothesis import strategies as st


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(alphabet='ab;,"| x\t', min_size=1, max_size=14), min_size=1, max_size=12),
       st.sampled_from([";", ",", "\t", "|"]))
def test_line_split_matches_csv_module(spark, lines, delim):
    df = spark.createDataFrame([(l,) for l in lines], "line string")
    got = [r[0] for r in df.select(cat._split_cells(F.col("line"), F.lit(delim))).collect()]
    assert got == [next(csv.reader([l], delimiter=delim)) if l else [""] for l in lines]


def test_long_quoted_cell_is_one_field(spark):
    from pyspark.sql import functions as F

    from inciforge.sources.catalogues import _split_cells
    cell = 'x;""' * 50_000  # made up: longer than any stack could follow character by character
    df = spark.createDataFrame([(f'a;"{cell}";b',)], "line string")
    assert df.select(_split_cells(F.col("line"), F.lit(";")).alias("c")).first().c == ["a", cell.replace('""', '"'), "b"]


def test_csv_export_keeps_outer_white_space(spark, scratch):
    from inciforge.sources.sinks import read_clean_csv, write_clean_csv
    write_clean_csv(spark.createDataFrame([("  padded name ", "b")], "name string, other string"), f"{scratch}/out")
    assert read_clean_csv(spark, f"{scratch}/out").first().name == "  padded name "


def test_every_sheet_has_its_own_header(spark):
    files = spark.createDataFrame([("a/acme.csv", b"Name;Price;unit price\nx;1;2\n")], "path string, content binary")
    cells = spark.createDataFrame(
        [("b.xlsx", "one", None, 1, ["Produit", "CAS"]), ("b.xlsx", "two", None, 1, ["CAS", "Devise", None]),
         ("c.pdf", None, 1, 1, ["Nom", "Pays"])],
        "file string, sheet string, page int, row_no int, cells array<string>")
    found = cat.map_headers(files, cells).collect()
    got = {(r.file, r.sheet, r.position): (r.target, r.used) for r in found}
    assert len(found) == len(got)
    assert got == {
        ("a/acme.csv", None, 1): ("ingredient_name", True), ("a/acme.csv", None, 2): ("price_raw", True),
        ("a/acme.csv", None, 3): ("price_raw", False),
        ("b.xlsx", "one", 1): ("ingredient_name", True), ("b.xlsx", "one", 2): ("cas", True),
        ("b.xlsx", "two", 1): ("cas", True), ("b.xlsx", "two", 2): ("currency", True), ("b.xlsx", "two", 3): (None, False),
        ("c.pdf", None, 1): ("ingredient_name", True), ("c.pdf", None, 2): (None, False)}
