"""Supplier catalogues: CSV files stored as bytes, and decoded spreadsheet / PDF cell grids.

Everything is expressed on whole tables. A CSV file is decoded, split into lines and
parsed inside the task that reads its row: the header is picked from the file's own
line array, so no join or shuffle is needed to attach it to the data lines.
Spreadsheets and PDFs arrive as cell grids (one row per table row); their header row
is chosen by a per-sheet or per-file aggregate joined back to the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import CELL_MISSING_TOKENS, strip_ws

# The eight catalogue columns, in their fixed order.
CATALOGUE_COLUMNS = ("supplier", "ingredient_name", "cas", "price_raw", "unit", "currency",
                     "min_order", "source")
# Columns a header can map to.
TARGETS = ("ingredient_name", "cas", "price_raw", "unit", "currency", "min_order")
# French and English header patterns, tried in this order on the lower-cased, trimmed
# header; the first pattern found anywhere in it decides the target.
HEADER_RULES = (
    ("ingr[ée]dient|nom|name|product|produit", "ingredient_name"),
    ("cas|cas.?n|cas.?number", "cas"),
    ("prix|price|tarif|cost|coût", "price_raw"),
    ("unit[ée]?|uom", "unit"),
    ("devise|currency|curr", "currency"),
    ("qté.?min|min.?order|commande.?min", "min_order"),
)
# What some catalogues add to their prices: tried after the patterns above, in this order.
DETAILS = ("density", "vat_flag", "country")
DETAIL_RULES = (("densit", "density"), ("tva|vat", "vat_flag"), ("pays|country", "country"))
# A sheet's second row is its header when one of its cells matches this (case-sensitive).
SHEET_HEADER_HINT = "[Nn]ame|[Ii]ngr|[Cc]AS"
# A PDF's first row is data, not a header, when a cell holds a CAS-like number.
CAS_LIKE = r"\p{Nd}{2,7}-\p{Nd}{2}-\p{Nd}"
# Candidate CSV delimiters, in the order they are tried.
DELIMITERS = (";", ",", "\t", "|")
# Bytes of a CSV file examined to choose its encoding.
ENCODING_SAMPLE_BYTES = 50_000
SOURCE_SUPPLIER = "supplier"

_UTF8_CUT_TAILS = {  # an incomplete UTF-8 character cut by the sample boundary
    1: r"^(C[2-9A-F]|D[0-9A-F]|E[0-9A-F]|F[0-4])$",
    2: r"^(E[0-9A-F]|F[0-4])[89AB][0-9A-F]$",
    3: r"^F[0-4]([89AB][0-9A-F]){2}$",
}


def file_basename(path: Column) -> Column:
    return F.regexp_extract(path, r"[^/]*$", 0)


def file_stem(path: Column) -> Column:
    """File name without its last extension: the supplier of a catalogue."""
    return F.regexp_replace(file_basename(path), r"(?<=.)\.[^.]*$", "")


def file_extension(path: Column) -> Column:
    """Lower-case extension without the dot ('' when there is none)."""
    return F.lower(F.regexp_extract(file_basename(path), r"(?<=.)\.([^.]*)$", 1))


def header_target(header: Column, rules: tuple[tuple[str, str], ...] = HEADER_RULES) -> Column:
    """Target column of a header cell, or null when no pattern is found in it."""
    h = F.lower(strip_ws(header))
    expr = None
    for pattern, target in rules:
        expr = F.when(h.rlike(pattern), F.lit(target)) if expr is None else expr.when(h.rlike(pattern), F.lit(target))
    return expr


def missing_to_null(c: Column) -> Column:
    """Null for empty cells and the default missing-value tokens, else the cell."""
    return F.when(c.isin(*CELL_MISSING_TOKENS), F.lit(None).cast("string")).otherwise(c)


def header_positions(header_cells: Column) -> Column:
    """Struct of the 1-based position of each target's leftmost header (0 when absent).

    Evaluated once per file or sheet header, never per data row.
    """
    targets = F.transform(header_cells, lambda h: header_target(h, HEADER_RULES + DETAIL_RULES))
    return F.struct(*[F.coalesce(F.array_position(targets, t), F.lit(0)).cast("int").alias(t) for t in TARGETS + DETAILS])


def _pick_targets(cells: Column, positions: Column, details: bool, clean=missing_to_null) -> list[Column]:
    """Each target's cell by its header position, and with ``details`` those too; absent ones are null."""
    return [F.when(positions[t] > 0, clean(F.try_element_at(cells, positions[t]))).alias(t)
            for t in (TARGETS + DETAILS if details else TARGETS)]


# ---------------------------------------------------------------------------- CSV


def _valid_utf8(b: Column) -> Column:
    return F.is_valid_utf8(b.cast("string"))


def _utf8_sample_ok(content: Column) -> Column:
    """True when the sample decodes as UTF-8, allowing one character cut at its end."""
    n = ENCODING_SAMPLE_BYTES
    ok = _valid_utf8(F.substring(content, 1, n))
    for k, tail in _UTF8_CUT_TAILS.items():
        ok = ok | ((F.length(content) > n) & _valid_utf8(F.substring(content, 1, n - k))
                   & F.hex(F.substring(content, n - k + 1, k)).rlike(tail))
    return ok


def _decode(content: Column, encoding: Column) -> Column:
    body = F.when(encoding == "utf-8-sig", F.substring(content, F.lit(4), F.length(content))).otherwise(content)
    latin = F.translate(F.decode(content, "ISO-8859-1"), "\u0080", "€")
    return F.when(encoding == "latin-1", latin).otherwise(F.make_valid_utf8(body.cast("string")))


# Per delimiter: (regex for the delimiter, the same character inside a [...] class).
_DELIM_REGEX = {";": (";", ";"), ",": (",", ","), "\t": ("\\t", "\\t"), "|": ("\\|", "|")}


def _field_pattern(d: str) -> str:
    """One field and its terminator, anchored where the previous field ended (\\G).

    A field starting with a double quote runs to the closing quote (doubled quotes
    stay inside), then any text up to the delimiter; an unterminated quote runs to
    the end of the line. Other fields run to the delimiter; quotes inside are literal.
    Possessive repeats keep the matcher from recursing on every character of a long field.
    """
    de, dc = _DELIM_REGEX[d]
    return rf'\G("(?:[^"]++|"")*+(?:"|\z)[^{dc}]*|[^{dc}]*)({de}|\z)'


def _unquote(c: Column) -> Column:
    """Value of a field as a CSV reader gives it: quotes removed, doubled quotes undoubled."""
    quoted = r'(?s)^"((?:[^"]++|"")*+)"?(.*)\z'
    body, tail = F.regexp_extract(c, quoted, 1), F.regexp_extract(c, quoted, 2)
    return F.when(c.startswith('"'), F.concat(F.replace(body, F.lit('""'), F.lit('"')), tail)).otherwise(c)


def _split_cells(line: Column, delimiter: Column) -> Column:
    """Fields of one CSV line (double-quote quoting), left to right.

    Fields and terminators are extracted by the same anchored pattern; the fields up
    to the first one ended by the end of the line are the line's fields.
    """
    expr = None
    for d in DELIMITERS:
        pat = _field_pattern(d)
        fields = F.regexp_extract_all(line, F.lit(pat), 1)
        ends = F.regexp_extract_all(line, F.lit(pat), 2)
        part = F.slice(fields, 1, F.array_position(ends, "").cast("int"))
        expr = F.when(delimiter == d, part) if expr is None else expr.when(delimiter == d, part)
    return F.transform(expr, _unquote)


def _profiled(files: DataFrame) -> DataFrame:
    """CSV catalogue files with encoding, decoded lines, first non-empty line and delimiter."""
    content = F.col("content")
    encoding = (F.when(F.hex(F.substring(content, 1, 3)) == "EFBBBF", F.lit("utf-8-sig"))
                .when(_utf8_sample_ok(content), F.lit("utf-8"))
                .otherwise(F.lit("latin-1")))
    lines = F.split(_decode(content, F.col("encoding")), "\r\n|\n|\r", -1)
    first_idx = F.array_min(F.transform(F.col("lines"), lambda l, i: F.when(l != "", i)))
    first_line = F.try_element_at(F.col("lines"), (F.col("header_idx") + 1).cast("int"))
    delim = None
    for d in DELIMITERS:
        delim = (F.when(F.col("header_line").contains(d), F.lit(d)) if delim is None
                 else delim.when(F.col("header_line").contains(d), F.lit(d)))
    return (files.where(file_extension(F.col("path")) == "csv")
            .select("path", "content", encoding.alias("encoding"))
            .withColumn("lines", lines)
            .withColumn("header_idx", first_idx)
            .withColumn("header_line", first_line)
            .withColumn("delimiter", delim)
            .withColumn("readable", F.coalesce((F.length(content) > 0) & F.col("delimiter").isNotNull(), F.lit(False))))


def profile_catalogue_files(files: DataFrame) -> DataFrame:
    """Encoding and delimiter of every '.csv' catalogue file, and whether it can be read.

    Encoding: 'utf-8-sig' with a byte-order mark, else 'utf-8' when the first 50,000
    bytes are valid UTF-8, else 'latin-1'. Delimiter: the first of ; , tab | present in
    the first non-empty line (quoting ignored).
    """
    return _profiled(files).select("path", "encoding", "delimiter", "readable")


def _csv_rows(files: DataFrame) -> DataFrame:
    p = (_profiled(files).where("readable")
         .withColumn("_pos", header_positions(_split_cells(F.col("header_line"), F.col("delimiter")))))
    return (p.select("path", "delimiter", "header_idx", "_pos", F.posexplode("lines").alias("idx", "line"))
            .where((F.col("idx") > F.col("header_idx")) & (F.col("line") != "")))


def scan_catalogue_csv(files: DataFrame, details: bool = False) -> DataFrame:
    """Rows of readable CSV catalogues, mapped to the eight catalogue columns.

    The header is the first non-empty line; each later non-empty line is one row,
    ``line_no`` being its 1-based physical line. Cell text is kept as read.
    """
    rows = _csv_rows(files)
    cells = _split_cells(F.col("line"), F.col("delimiter"))
    mapped = _pick_targets(cells, F.col("_pos"), details)
    return rows.select(
        "path", (F.col("idx") + 1).cast("int").alias("line_no"),
        file_stem(F.col("path")).alias("supplier"),
        *mapped,
        F.lit(SOURCE_SUPPLIER).alias("source"))


def catalogue_csv_rejects(files: DataFrame) -> DataFrame:
    """CSV catalogue files that cannot be read, with the reason."""
    p = _profiled(files).where(~F.col("readable"))
    reason = (F.when(F.coalesce(F.length("content"), F.lit(0)) == 0, F.lit("empty file"))
              .otherwise(F.lit("no delimiter in first line")))
    return p.select(F.col("path").alias("file"), reason.alias("reason"))


def _csv_header_cells(files: DataFrame) -> DataFrame:
    p = _profiled(files).where("readable")
    return p.select(F.col("path").alias("file"),
                    _split_cells(F.col("header_line"), F.col("delimiter")).alias("header_cells"))


# ------------------------------------------------------------------ spreadsheets


def _sheet_headers(cells: DataFrame) -> DataFrame:
    """Header row and its cells for every (file, sheet) of the spreadsheet grids."""
    row1 = F.first(F.when(F.col("row_no") == 1, F.col("cells")), ignorenulls=True)
    row2 = F.first(F.when(F.col("row_no") == 2, F.col("cells")), ignorenulls=True)
    hdr = (cells.where(F.col("page").isNull())
           .groupBy("file", "sheet").agg(row1.alias("row1"), row2.alias("row2")))
    use2 = F.coalesce(F.exists("row2", lambda c: c.isNotNull() & c.rlike(SHEET_HEADER_HINT)), F.lit(False))
    return (hdr.select("file", "sheet",
                       F.when(use2, F.lit(2)).otherwise(F.lit(1)).alias("header_row"),
                       F.when(use2, F.col("row2")).otherwise(F.col("row1")).alias("header_cells"))
            .withColumn("_pos", header_positions(F.coalesce("header_cells", F.array().cast("array<string>")))))


def scan_catalogue_sheets(cells: DataFrame, details: bool = False) -> DataFrame:
    """Spreadsheet grid rows after each sheet's header row, mapped to the catalogue columns.

    Row 1 is the header unless a cell of row 2 looks like a header ('name', 'ingr',
    'CAS'); then row 2 is the header and row 1 is dropped.
    """
    grid = cells.where(F.col("page").isNull())
    rows = grid.join(_sheet_headers(cells), ["file", "sheet"]).where(F.col("row_no") > F.col("header_row"))
    mapped = _pick_targets(F.col("cells"), F.col("_pos"), details)
    return rows.select("file", "sheet", "row_no", file_stem(F.col("file")).alias("supplier"),
                       *mapped, F.lit(SOURCE_SUPPLIER).alias("source"))


# -------------------------------------------------------------------------- PDF


def _pdf_rows(cells: DataFrame) -> DataFrame:
    """Non-empty PDF table rows with trimmed cells (null cells become '')."""
    pdf = cells.where(F.col("page").isNotNull())
    keep = F.exists("cells", lambda c: c.isNotNull() & (c != ""))
    return (pdf.where(keep)
            .withColumn("cells", F.transform("cells", lambda c: F.coalesce(strip_ws(c), F.lit("")))))


def _pdf_headers(rows: DataFrame) -> DataFrame:
    pos = F.struct("page", "row_no")
    first = rows.groupBy("file").agg(F.min_by("cells", pos).alias("first_cells"), F.min(pos).alias("first_pos"))
    has_cas = F.exists("first_cells", lambda c: c.rlike(CAS_LIKE))
    return (first.select("file", "first_pos", F.when(~has_cas, F.col("first_cells")).alias("header_cells"))
            .withColumn("_pos", header_positions(F.coalesce("header_cells", F.array().cast("array<string>")))))


def scan_catalogue_tables(cells: DataFrame, details: bool = False) -> DataFrame:
    """PDF table rows of each file, the first non-empty row being the header unless it holds a CAS."""
    rows = _pdf_rows(cells)
    hdr = _pdf_headers(rows)
    joined = rows.join(hdr, "file")
    is_header_row = F.col("header_cells").isNotNull() & (F.struct("page", "row_no") == F.col("first_pos"))
    mapped = _pick_targets(F.col("cells"), F.col("_pos"), details, clean=lambda c: c)
    return (joined.where(~is_header_row)
            .select("file", "page", "row_no", file_stem(F.col("file")).alias("supplier"),
                    *mapped, F.lit(SOURCE_SUPPLIER).alias("source")))


# ----------------------------------------------------------------- combinations


def map_headers(files: DataFrame, cells: DataFrame) -> DataFrame:
    """Every header cell of every catalogue file with its 1-based position and target.

    Every sheet of a workbook has its own header; ``sheet`` is null for other files.
    ``used`` marks the leftmost position of each target within its file and sheet.
    """
    sheets = _sheet_headers(cells.where(file_extension(F.col("file")).isin("xlsx", "xls"))).select("file", "sheet", "header_cells")
    pdf = (_pdf_headers(_pdf_rows(cells.where(file_extension(F.col("file")) == "pdf")))
           .where(F.col("header_cells").isNotNull()).select("file", "header_cells"))
    headers = _csv_header_cells(files).unionByName(pdf).unionByName(sheets, allowMissingColumns=True)
    targets = F.transform("header_cells", lambda h: header_target(h))
    exploded = headers.select("file", "sheet", targets.alias("targets"),
                              F.posexplode("header_cells").alias("idx", "header"))
    target = F.col("targets")[F.col("idx")]
    return exploded.select(
        "file", "sheet", (F.col("idx") + 1).cast("int").alias("position"), "header", target.alias("target"),
        (target.isNotNull() & (F.array_position("targets", target) == F.col("idx") + 1)).alias("used"))


def conform_schema(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Exactly the eight catalogue columns in fixed order; absent ones null, extras dropped.

    Columns named in ``keep`` (for example location columns) are placed first.
    """
    cols = [F.col(c) for c in keep if c in df.columns]
    for c in CATALOGUE_COLUMNS:
        cols.append(F.col(c) if c in df.columns else F.lit(None).cast("string").alias(c))
    return df.select(*cols)


LOCATION_COLUMNS = ("file", "sheet", "page", "row_no")


def catalogue_ingest(files: DataFrame, cells: DataFrame, details: bool = False) -> DataFrame:
    """All catalogue offers, whatever the file format, with their location columns.

    With ``details``, also the texts of the density, VAT flag and country columns.

    Dispatches on the extension (ignoring case): '.csv' from the stored files,
    '.xlsx'/'.xls' and '.pdf' from the cell grids; other extensions are skipped (see
    :func:`catalogue_rejects`). Offers are keyed by (file, sheet, page, row_no).
    """
    more = DETAILS if details else ()
    csv = (scan_catalogue_csv(files, details)
           .select(F.col("path").alias("file"), F.lit(None).cast("string").alias("sheet"),
                   F.lit(None).cast("int").alias("page"), F.col("line_no").alias("row_no"),
                   *CATALOGUE_COLUMNS, *more))
    ext = file_extension(F.col("file"))
    sheets = (scan_catalogue_sheets(cells.where(ext.isin("xlsx", "xls")), details)
              .withColumn("page", F.lit(None).cast("int")))
    tables = (scan_catalogue_tables(cells.where(ext == "pdf"), details)
              .withColumn("sheet", F.lit(None).cast("string")))
    parts = [conform_schema(p, keep=LOCATION_COLUMNS + more) for p in (csv, sheets, tables)]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def catalogue_rejects(files: DataFrame, cells: DataFrame) -> DataFrame:
    """Catalogue files that give no offers: unreadable CSV files and unsupported formats."""
    supported = ("csv", "xlsx", "xls", "pdf")
    stored = files.select(F.col("path").alias("file"))
    grid = cells.select("file").distinct()
    other = (stored.unionByName(grid).distinct()
             .where(~file_extension(F.col("file")).isin(*supported))
             .select("file", F.concat(F.lit("unsupported extension ."), file_extension(F.col("file"))).alias("reason")))
    return catalogue_csv_rejects(files).unionByName(other)
