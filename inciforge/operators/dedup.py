"""Exact and near-duplicate removal over the harmonised union of registry and offers.

* Exact: rows sharing a canonical CAS collapse into their most complete member, whose
  gaps are filled from the group (one partial-aggregate ``groupBy``).
* Near: keyless rows whose lower-cased names are at least ``threshold`` similar by the
  Ratcliff/Obershelp ratio of :mod:`difflib`. All-pairs comparison is avoided with a
  lossless filter: a ratio of ``t`` bounds the insert/delete distance by
  ``(1 - t) * (len a + len b)``, and edits spare all groups of letters that they do not
  touch. Candidates come from an equi-join on the letters of two such groups; a
  Levenshtein bound prunes them inside the join and the exact ratio is computed in an
  Arrow-batched pandas UDF for the survivors only. Names over ``LONG_NAME`` characters
  use an exact q-gram prefix filter instead.
* Greedy survivors: of the rows with one name, only those more complete than all
  earlier ones matter for the "less complete row loses" rule, so an aggregate first
  leaves at most one row per name and completeness value. The rule itself runs in
  rounds of joins over matching rows; each settles the rows that wait for no other.
"""

from __future__ import annotations

from itertools import combinations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpointed
from ._workers import ship_to_workers
from .components import connected_components

ship_to_workers(__name__)

DEFAULT_THRESHOLD = 0.95
_EPS = 1e-9


def completeness(df: DataFrame, exclude: tuple[str, ...] = ("ord",)) -> Column:
    """Number of non-null columns of a row, other than those in ``exclude``."""
    cols = [c for c in df.columns if c not in exclude]
    return sum((F.col(f"`{c}`").isNotNull().cast("int") for c in cols), F.lit(0))


def _keyless(c: Column) -> Column:
    return c.isNull() | (c == "")


# --------------------------------------------------------------------------- exact


def dedup_merge(df: DataFrame, key: str = "canonical_cas") -> DataFrame:
    """One row per non-empty ``key``: the most complete member (smallest ord on ties),
    its nulls filled from the earliest member holding a value. Keyless rows pass through.
    """
    keyed = df.where(~_keyless(F.col(key)))
    keyless = df.where(_keyless(F.col(key)))
    others = [c for c in df.columns if c != key]
    score = completeness(df)
    winner = F.min_by(F.struct(*[F.col(f"`{c}`") for c in others]), F.struct(-score, F.col("ord")))
    fills = [F.min_by(F.col(f"`{c}`"), F.when(F.col(f"`{c}`").isNotNull(), F.col("ord"))).alias(f"_fill_{i}")
             for i, c in enumerate(others)]
    merged = keyed.groupBy(key).agg(winner.alias("_win"), *fills)
    cols = []
    for i, c in enumerate(others):
        v = F.col(f"_win.`{c}`") if c == "ord" else F.coalesce(F.col(f"_win.`{c}`"), F.col(f"_fill_{i}"))
        cols.append(v.alias(c))
    return merged.select(*cols, F.col(key)).select(*df.columns).unionByName(keyless)


# ------------------------------------------------------------------- fuzzy pairs


def _max_distance(total_len: Column | int, threshold: float):
    """Largest insert/delete distance compatible with a ratio of ``threshold``."""
    if isinstance(total_len, int):
        return int((1.0 - threshold) * total_len + _EPS)
    return F.floor(F.lit(1.0 - threshold) * total_len + F.lit(_EPS)).cast("int")


def _ratio_udf():
    @F.pandas_udf("rxy double, ryx double")
    def ratios(a: pd.Series, b: pd.Series) -> pd.DataFrame:
        from difflib import SequenceMatcher
        return pd.DataFrame({"rxy": [SequenceMatcher(None, x, y).ratio() for x, y in zip(a, b)],
                             "ryx": [SequenceMatcher(None, y, x).ratio() for x, y in zip(a, b)]})
    return ratios


# Names longer than this use the q-gram filter: the letter filter needs more groups than there are letters.
LONG_NAME = 200
QGRAM = 7

# Characters from the most to the least common in names, dealt to the groups in turn.
_COMMON = " eiaortnlscudmpyhgbfvkxzwjq-/1234567890"


# Characters counted in long names. Every difference in a count takes an insert or delete.
_COUNTED = _COMMON[:27]


# Bits of ``sides``: the tables that a name is in. Two names pair up across the tables.
LEFT, RIGHT = 1, 2


def _across(a: str, b: str) -> Column:
    """Whether one name is in the left table and the other in the right one."""
    return (((F.col(a).bitwiseAND(LEFT) > 0) & (F.col(b).bitwiseAND(RIGHT) > 0))
            | ((F.col(a).bitwiseAND(RIGHT) > 0) & (F.col(b).bitwiseAND(LEFT) > 0)))


class _Kept(dict):
    """A table for ``str.translate`` that keeps the characters of some of ``n`` groups."""

    def __init__(self, groups: tuple[int, ...], n: int):
        super().__init__()
        self.groups, self.n = groups, n

    def __missing__(self, code: int) -> int | None:
        place = _COMMON.find(chr(code))
        self[code] = code if (code if place < 0 else place) % self.n in self.groups else None
        return self[code]


def _letter_keys(threshold: float):
    """UDF: the keys of which a name has at least one in common with every name that ``threshold`` allows."""
    tables: dict[int, list[_Kept]] = {}

    def kept(edits: int) -> list[_Kept]:
        if edits not in tables:
            spared = 2 if edits <= 20 else 1
            n = edits + spared
            tables[edits] = [_Kept(groups, n) for groups in combinations(range(n), spared)]
        return tables[edits]

    def rounded(edits: int) -> int:
        """Larger distances are rounded up, by a quarter at most, to have fewer of them."""
        step = 1 << max(edits.bit_length() - 3, 0)
        return -(-edits // step) * step

    @F.pandas_udf("array<string>")
    def keys(names: pd.Series) -> pd.Series:
        def of(name: str) -> list[str]:
            n, ratio = len(name), (2.0 - threshold) / threshold
            least, most = (_max_distance(n + int(other), threshold) for other in (n / ratio, n * ratio + _EPS))
            return [f"{edits}:{i}:{name.translate(table)}"
                    for edits in sorted({rounded(e) for e in range(max(least, 1), most + 1)}) for i, table in enumerate(kept(edits))]
        return names.map(of)

    return keys


def _letter_candidates(names: DataFrame, threshold: float) -> DataFrame:
    """Unordered candidate pairs (x < y), some repeated, among ``names`` (name, sides) by groups of letters.

    Deal all characters to D + 2 groups. D inserts and deletes touch at most D of them, so
    two groups are left whose characters, in their order, are the same in both names. Such
    a key takes letters from everywhere in a name, so common endings make no large groups.
    """
    keyed = names.select("name", "sides", F.explode(_letter_keys(threshold)("name")).alias("key")).withColumn("key", F.xxhash64("key"))
    a, b = (keyed.select("key", F.col("name").alias(n), F.col("sides").alias(s)) for n, s in (("x", "sx"), ("y", "sy")))
    return a.join(b, "key").where((F.col("x") < F.col("y")) & _across("sx", "sy")).select("x", "y")


def _qgram_candidates(names: DataFrame, threshold: float, q: int = QGRAM) -> DataFrame:
    """Unordered candidate pairs (x < y) among ``names`` (name, len, sides) by q-gram prefix filtering.

    An insert or delete destroys at most q of a name's q-grams, so a pair within distance
    D shares at least max(n_a, n_b) - q + 1 - q * D q-grams (counted with repeats). With
    occurrence-numbered q-grams ordered rarest first, each name's first q * D_max + 1 of
    them must then meet the other name's (prefix filtering), D_max being the largest
    distance any partner length allows. Join groups are rare q-grams. Of the names that
    meet, those whose lengths or letter counts differ by more than D are left out, and
    each other pair is given once, however many q-grams it shares.
    """
    max_ratio = (2.0 - threshold) / threshold
    d_max = _max_distance(F.col("len") + F.floor(F.col("len") * F.lit(max_ratio) + F.lit(_EPS)), threshold)
    # Texts stay out of the search: pairs of ids are found, and take their names at the end.
    counts = F.struct(*((F.col("len") - F.length(F.replace("name", F.lit(c), F.lit("")))).alias(f"c{i}") for i, c in enumerate(_COUNTED)))
    names = (names.where(F.col("len") >= q).withColumns({"id": F.monotonically_increasing_id(), "counts": counts}).transform(checkpointed))
    grams = (names
             .select("id", "len", F.posexplode(F.expr(f"transform(sequence(1, len - {q - 1}), i -> substring(name, i, {q}))"))
                     .alias("pos", "g")))
    occ = F.row_number().over(Window.partitionBy("id", "g").orderBy("pos"))
    # q-grams have a fixed length, so "gram#occurrence" is unambiguous.
    tokens = grams.select("id", "len", F.xxhash64("g", occ).alias("tok"))
    freq = tokens.groupBy("tok").agg(F.count(F.lit(1)).alias("freq"))
    ranked = tokens.join(freq, "tok").withColumn(
        "_r", F.row_number().over(Window.partitionBy("id").orderBy("freq", "tok")))
    prefix = (ranked.where(F.col("_r") <= F.lit(q) * d_max + 1).select("id", "tok").transform(checkpointed)
              .join(names.drop("name"), "id"))
    a, b = (prefix.select("tok", *(F.col(c).alias(f"{c}_{x}") for c in ("id", "len", "sides", "counts"))) for x in "ab")
    # Names that share a word or two meet here far more often than near-equal ones.
    edits = sum((F.abs(F.col(f"counts_a.c{i}") - F.col(f"counts_b.c{i}")) for i in range(len(_COUNTED))), F.lit(0))
    near = (F.greatest(edits, F.abs(F.col("len_a") - F.col("len_b"))) <= _max_distance(F.col("len_a") + F.col("len_b"), threshold))
    pairs = a.join(b, "tok").where((F.col("id_a") < F.col("id_b")) & near & _across("sides_a", "sides_b")).select("id_a", "id_b").distinct()
    first, second = (names.select(F.col("id").alias(f"id_{x}"), F.col("name").alias(f"name_{x}")) for x in "ab")
    return (pairs.join(first, "id_a").join(second, "id_b")
            .select(F.least("name_a", "name_b").alias("x"), F.greatest("name_a", "name_b").alias("y")))


def _close_pairs(names: DataFrame, threshold: float, long_name: int) -> DataFrame:
    """Pairs (x, y) of ``names`` (name, sides) within the distance that ``threshold`` allows, and their ratios."""
    names = names.where(F.col("name").isNotNull()).select("name", F.length("name").alias("len"), "sides").transform(checkpointed)
    # The edits of two names of n characters destroy up to 2 * q * (1 - threshold) * n q-grams,
    # which has to leave one; where not even single characters do, letters serve all names.
    q = next((q for q in range(QGRAM, 0, -1) if long_name * (1 - 2 * q * (1 - threshold)) >= q), 0)
    cand = _letter_candidates(names.where(F.col("len") <= long_name) if q else names, threshold)
    if q:
        min_partner = int(long_name * threshold / (2.0 - threshold))
        longish = names.where(F.col("len") >= min_partner)
        cand = cand.unionByName(_qgram_candidates(longish, threshold, q)
                                .where((F.length("x") > long_name) | (F.length("y") > long_name)))
    # The distance is tested inside the joins, so that only near names are ever stored.
    bound = _max_distance(F.length("x") + F.length("y"), threshold)
    near = cand.where(F.abs(F.length("x") - F.length("y")) <= bound).where(F.call_function("levenshtein", "x", "y", bound) >= 0)
    return near.distinct().transform(checkpointed).select("x", "y", _ratio_udf()("x", "y").alias("r"))


def similar_name_pairs(names: DataFrame, threshold: float = DEFAULT_THRESHOLD,
                       long_name: int = LONG_NAME) -> DataFrame:
    """Ordered pairs (name_a, name_b, ratio) of distinct names with ratio(a, b) >= threshold.

    ``names`` has one column ``name`` of distinct values. Exact: no qualifying pair is
    lost by the filters, and every reported ratio is the one difflib computes. Names up
    to ``long_name`` characters use the letter filter; pairs involving a longer name
    use the q-gram filter over every name long enough to be its partner.
    """
    scored = _close_pairs(names.select("name", F.lit(LEFT | RIGHT).alias("sides")), threshold, long_name)
    # Both directions in one Python pass; one explode emits the two ordered pairs.
    both = F.array(
        F.struct(F.col("x").alias("name_a"), F.col("y").alias("name_b"), F.col("r.rxy").alias("ratio")),
        F.struct(F.col("y").alias("name_a"), F.col("x").alias("name_b"), F.col("r.ryx").alias("ratio")))
    return (scored.select(F.explode(both).alias("p")).select("p.*")
            .where(F.col("ratio") >= threshold))


def similar_names_between(left: DataFrame, right: DataFrame, threshold: float = DEFAULT_THRESHOLD,
                          long_name: int = LONG_NAME) -> DataFrame:
    """Pairs (name_a, name_b, ratio) of a name of ``left`` and one of ``right`` with ratio(a, b) >= threshold.

    Both tables have a column ``name``; repeats and nulls are ignored. As exact as
    :func:`similar_name_pairs`. Names in both tables also pair with themselves, at 1.0.
    Names are compared only across the tables, so a large ``left`` costs little by itself.
    """
    names = (left.select("name", F.lit(LEFT).alias("side")).unionAll(right.select("name", F.lit(RIGHT).alias("side")))
             .groupBy("name").agg(F.bit_or("side").alias("sides")).transform(checkpointed))
    of_left, of_right = (names.where(F.col("sides").bitwiseAND(side) > 0).select(F.col("name").alias(c)) for side, c in ((LEFT, "name_a"), (RIGHT, "name_b")))
    scored = _close_pairs(names, threshold, long_name)
    found = (scored.select(F.explode(F.array(
        F.struct(F.col("x").alias("name_a"), F.col("y").alias("name_b"), F.col("r.rxy").alias("ratio")),
        F.struct(F.col("y").alias("name_a"), F.col("x").alias("name_b"), F.col("r.ryx").alias("ratio")))).alias("p")).select("p.*")
        .where(F.col("ratio") >= threshold).join(of_left, "name_a", "left_semi").join(of_right, "name_b", "left_semi"))
    same = names.where((F.col("sides") == LEFT | RIGHT) & F.col("name").isNotNull())
    return found.select("name_a", "name_b", "ratio").unionAll(same.select("name", "name", F.lit(1.0)))


def keyless_rows(harmonized: DataFrame) -> DataFrame:
    """Rows without a canonical CAS, with their lower-cased canonical name and completeness."""
    return (harmonized.where(_keyless(F.col("canonical_cas")))
            .withColumn("_lname", F.lower(F.col("canonical_name")))
            .withColumn("_score", completeness(harmonized)))


def fuzzy_pairs(harmonized: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Ordered pairs of distinct keyless lower-cased names at least ``threshold`` similar."""
    names = (harmonized.where(_keyless(F.col("canonical_cas")))
             .select(F.lower(F.col("canonical_name")).alias("name")).distinct())
    return similar_name_pairs(names, threshold)


# ------------------------------------------------------------- components


def _name_components(rows: DataFrame, pairs: DataFrame) -> DataFrame:
    """(_lname, comp, n_names) where comp is the smallest ord of the component's rows."""
    found = connected_components(pairs, "name_a", "name_b").withColumnRenamed("node", "_lname")
    names = (rows.groupBy("_lname").agg(F.min("ord").alias("_first")).join(found, "_lname", "left")
             .withColumn("component", F.coalesce("component", "_lname")))
    groups = names.groupBy("component").agg(F.min("_first").alias("comp"), F.count(F.lit(1)).alias("n_names"))
    return names.join(groups, "component").select("_lname", "comp", "n_names")


def name_clusters(harmonized: DataFrame, threshold: float = DEFAULT_THRESHOLD,
                  pairs: DataFrame | None = None) -> DataFrame:
    """Keyless rows with the smallest ord and the row count of their near-duplicate component."""
    rows = keyless_rows(harmonized).select("ord", "_lname")
    pairs = fuzzy_pairs(harmonized, threshold) if pairs is None else pairs
    comps = _name_components(rows, pairs)
    labelled = rows.join(comps, "_lname")
    # Row counts per name first (partial aggregate), then per component.
    per_name = rows.groupBy("_lname").agg(F.count(F.lit(1)).alias("_n"))
    sizes = (per_name.join(comps, "_lname").groupBy("comp")
             .agg(F.sum("_n").cast("long").alias("cluster_size")))
    return (labelled.join(sizes, "comp")
            .select("ord", F.col("comp").cast("long").alias("cluster_id"), "cluster_size"))


# ------------------------------------------------------------------ greedy rule


def leading_rows(rows: DataFrame) -> DataFrame:
    """Of each name's rows (ord, _lname, _score), those more complete than all earlier ones.

    Another row is dropped together with, or before, the earlier row that is at least as
    complete, and drops nothing that this one would leave.
    """
    firsts = rows.groupBy("_lname", "_score").agg(F.min("ord").alias("ord"))
    earlier = Window.partitionBy("_lname").orderBy("ord").rowsBetween(Window.unboundedPreceding, -1)
    return (firsts.withColumn("_best", F.max("_score").over(earlier))
            .where(F.col("_best").isNull() | (F.col("_score") > F.col("_best"))).select("ord", "_lname", "_score"))


def _passed_over(stronger: DataFrame) -> DataFrame:
    """The rows ``j`` that an earlier, visited row removes, given the pairs (i, j) in which i would.

    A row is visited unless a visited one removes it. Each round settles the rows that no
    open row can remove any more: they are visited, and what they remove is settled, too.
    Rounds are checkpointed; their number is that of the longest chain of rows that wait
    for each other.
    """
    removed, open_pairs = None, stronger.select("i", "j").transform(checkpointed)
    while not open_pairs.isEmpty():
        waiting = open_pairs.select(F.col("j").alias("i")).distinct()
        out = open_pairs.join(waiting, "i", "left_anti").select("j").distinct().transform(checkpointed)
        removed = out if removed is None else removed.unionAll(out)
        open_pairs = (open_pairs.join(out, "j", "left_anti").join(out.select(F.col("j").alias("i")), "i", "left_anti")
                      .transform(checkpointed))
    return stronger.select("j").limit(0) if removed is None else removed


def greedy_survivors(rows: DataFrame, pairs: DataFrame) -> DataFrame:
    """``ord`` of the rows that the greedy rule keeps, of ``rows`` (ord, _lname, _score) by :func:`leading_rows`.

    Rows are visited by ord, removed ones skipped. A visited row removes every later match
    that is not more complete, and is removed itself if a later match still there is more
    complete; it finishes its scan either way. Rows match when their names are equal or
    (earlier name, later name) is a pair. So what is visited depends on earlier rows only,
    and with it, whether a more complete match was still there when a row was visited.
    """
    first, second = (rows.select(F.col("ord").alias(o), F.col("_lname").alias(n), F.col("_score").alias(s))
                     for o, n, s in (("i", "name_a", "s_i"), ("j", "name_b", "s_j")))
    same = rows.select(F.col("_lname").alias("name_a"), F.col("_lname").alias("name_b")).distinct()
    matches = (pairs.select("name_a", "name_b").unionAll(same).join(first, "name_a").join(second, "name_b")
               .where("i < j").select("i", "j", (F.col("s_i") >= F.col("s_j")).alias("wins")).transform(checkpointed))
    stronger, weaker = matches.where("wins").select("i", "j"), matches.where("not wins").select("i", "j")
    removed = _passed_over(stronger)
    skipped = removed.select(F.col("j").alias("i"))
    when = stronger.join(skipped, "i", "left_anti").groupBy("j").agg(F.min("i").alias("removed_by"))
    beaten = (weaker.join(skipped, "i", "left_anti").join(when, "j", "left")
              .where(F.col("removed_by").isNull() | (F.col("removed_by") > F.col("i"))).select(F.col("i").alias("ord")))
    return rows.select("ord").join(removed.select(F.col("j").alias("ord")).unionAll(beaten), "ord", "left_anti")


def dedup_fuzzy(harmonized: DataFrame, threshold: float = DEFAULT_THRESHOLD,
                pairs: DataFrame | None = None) -> DataFrame:
    """Keyless rows that survive the greedy near-duplicate rule, unchanged."""
    rows = keyless_rows(harmonized)
    pairs = (fuzzy_pairs(harmonized, threshold) if pairs is None else pairs).transform(checkpointed)
    keep = greedy_survivors(leading_rows(rows).transform(checkpointed), pairs)
    return rows.join(keep, "ord", "left_semi").drop("_lname", "_score")


def dedup_hybrid(harmonized: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Exact merge on canonical CAS for keyed rows, greedy near-duplicate rule for keyless rows."""
    keyed = dedup_merge(harmonized.where(~_keyless(F.col("canonical_cas"))))
    return keyed.unionByName(dedup_fuzzy(harmonized, threshold))
