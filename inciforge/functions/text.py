"""Text standardisation of names, CAS numbers and role lists, as native column expressions.

All rules run inside Spark's code generation; none of them needs a Python UDF.
Regular expressions use Java syntax with explicit Unicode classes, because Spark's
``\\s`` and ``\\w`` are ASCII-only while the rules are defined on Unicode text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One Unicode white-space character: the White_Space property plus the four
# information separators U+001C..U+001F, i.e. exactly what Python's str.isspace accepts.
WS = r"[\p{IsWhite_Space}\x{1C}-\x{1F}]"

# Spellings that mean "missing" in the registry export after trimming.
REGISTRY_MISSING = ("", "nan", "-")
# Spellings that mean "missing" in CAS and EC columns after removing white space.
IDENTIFIER_MISSING = ("None", "-", "")
# Default missing-value tokens of spreadsheet and CSV catalogue cells.
CELL_MISSING_TOKENS = (
    "", "N/A", "NA", "n/a", "NULL", "null", "NaN", "nan", "-NaN", "-nan", "None",
    "<NA>", "#N/A", "#N/A N/A", "#NA", "1.#IND", "1.#QNAN", "-1.#IND", "-1.#QNAN",
)

# A well-formed CAS registry number, matched against the whole value.
CAS_PATTERN = r"\p{Nd}{2,7}-\p{Nd}{2}-\p{Nd}"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove Unicode white space at both ends (tabs and no-break spaces included)."""
    return F.regexp_replace(_col(c), rf"^{WS}+|{WS}+$", "")


def blank_to_null(c: Column | str, tokens=REGISTRY_MISSING) -> Column:
    """Null when the value equals one of ``tokens`` exactly, else the value."""
    c = _col(c)
    return F.when(c.isin(*tokens), F.lit(None).cast("string")).otherwise(c)


def is_blank(c: Column | str) -> Column:
    """True for null, empty or white-space-only text."""
    c = _col(c)
    return c.isNull() | (strip_ws(c) == "")


def title_letter_runs(c: Column | str) -> Column:
    """Upper-case the first letter of every maximal run of letters, others unchanged.

    Unlike ``initcap`` this also capitalises after digits and punctuation
    ("o/w 2nd" becomes "O/W 2Nd"), matching title-casing of Unicode text.
    """
    runs = F.regexp_extract_all(_col(c), F.lit(r"(\p{L}+|\P{L}+)"), 1)
    return F.array_join(
        F.transform(runs, lambda r: F.concat(F.upper(F.substring(r, 1, 1)), F.substring(r, F.lit(2), F.length(r)))),
        "")


def canonical_name(c: Column | str) -> Column:
    """Standard form of an ingredient name; null gives ''.

    Steps: strip, lower-case, soft hyphen and U+2011..U+2014 to '-', collapse white
    space, delete everything but letters, digits, '_', white space and - , . ( ) /,
    then title-case each letter run. Deleted symbols can leave outer or double spaces.
    """
    s = F.lower(strip_ws(c))
    s = F.regexp_replace(s, r"[\x{AD}\x{2011}-\x{2014}]", "-")
    s = F.regexp_replace(s, rf"{WS}+", " ")
    s = F.regexp_replace(s, rf"[^\p{{L}}\p{{N}}_\-,.()/\p{{IsWhite_Space}}\x{{1C}}-\x{{1F}}]", "")
    return F.coalesce(title_letter_runs(s), F.lit(""))


def canonical_cas(c: Column | str) -> Column:
    """Standard CAS number; null or unusable gives ''.

    Spaces are removed; a value that is a well-formed CAS number is kept, otherwise
    its digits (five or more) are regrouped as ``all-but-3 - 2 - 1``. There is no
    check-digit test, so several CAS numbers joined by '/' fuse into one key.
    """
    s = F.regexp_replace(strip_ws(c), " ", "")
    digits = F.regexp_replace(s, r"\P{Nd}", "")
    n = F.length(digits)
    rebuilt = F.concat(F.substring(digits, 1, n - 3), F.lit("-"),
                       F.substring(digits, n - 2, 2), F.lit("-"), F.substring(digits, n, 1))
    return (F.when(s.isNull(), F.lit(""))
            .when(s.rlike(rf"^{CAS_PATTERN}\z"), s)
            .when(n >= 5, rebuilt)
            .otherwise(F.lit("")))


def split_roles(c: Column | str) -> Column:
    """Comma-joined roles to trimmed lower-case tokens; empties dropped, order and repeats kept."""
    parts = F.split(F.coalesce(_col(c), F.lit("")), ",")
    return F.filter(F.transform(parts, lambda p: F.lower(strip_ws(p))), lambda p: p != "")
