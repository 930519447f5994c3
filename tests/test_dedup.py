"""Near-duplicate detection and removal checked against brute force on small built inputs."""

import random
from difflib import SequenceMatcher

from pyspark.sql import functions as F

from inciforge.operators import dedup
from tests.conftest import rows


def brute_pairs(names, t=0.95):
    out = []
    for a in names:
        for b in names:
            if a != b:
                r = SequenceMatcher(None, a, b).ratio()
                if r >= t:
                    out.append((a, b, r))
    return sorted(out, key=repr)


def test_similar_name_pairs_equals_brute_force(spark):
    rnd = random.Random(7)
    base = ["sodium chloride", "shea butter cetyl esters", "shea butter ethyl esters", "tide", "diet",
            "", "a", "peg-40 hydrogenated castor oil", "x" * 45]
    names = set(base)
    for b in base:
        for _ in range(4):
            s = list(b)
            op = rnd.choice("ids")
            i = rnd.randrange(len(s) + 1)
            if op == "i":
                s.insert(i, rnd.choice("abcxyz -"))
            elif op == "d" and s:
                s.pop(min(i, len(s) - 1))
            elif s:
                s[min(i, len(s) - 1)] = rnd.choice("abcxyz")
            names.add("".join(s))
    names |= {"sodium chloridee", "sodium chlorid", "tide", "diet"}
    df = spark.createDataFrame([(n,) for n in sorted(names)], "name string")
    got = rows(dedup.similar_name_pairs(df, 0.95), "name_a", "name_b", "ratio")
    assert got == brute_pairs(sorted(names))
    got80 = rows(dedup.similar_name_pairs(df, 0.8), "name_a", "name_b", "ratio")
    assert got80 == brute_pairs(sorted(names), 0.8)


def test_fuzzy_pairs_on_table_equal_brute_force(spark, sf0001):
    from inciforge.plans.curation import fuzzy_pairs_job, harmonized_union
    h = harmonized_union(spark, sf0001)
    names = sorted({r[0] for r in h.where((F.col("canonical_cas") == "") | F.col("canonical_cas").isNull())
                    .select(F.lower("canonical_name")).collect()})
    got = rows(dedup.fuzzy_pairs(h), "name_a", "name_b", "ratio")
    exp = []
    for a in names:
        for b in names:
            if a != b:
                m = SequenceMatcher(None, a, b)
                if m.real_quick_ratio() >= 0.95 and m.quick_ratio() >= 0.95 and m.ratio() >= 0.95:
                    exp.append((a, b, m.ratio()))
    assert got == sorted(exp, key=repr)
    assert rows(fuzzy_pairs_job(spark, sf0001), "name_a", "name_b", "ratio") == got


def naive_greedy(rows_, pairs):
    """Direct transcription of the rule: O(n^2) comparisons in ord order."""
    rows_ = sorted(rows_)
    pairset = set(pairs)
    dropped = set()
    for i, (oi, ni, si) in enumerate(rows_):
        if oi in dropped:
            continue
        for oj, nj, sj in rows_[i + 1:]:
            if oj in dropped:
                continue
            if ni == nj or (ni, nj) in pairset:
                if si < sj:
                    dropped.add(oi)
                else:
                    dropped.add(oj)
    return sorted(o for o, _, _ in rows_ if o not in dropped)


def _greedy(spark, data, pairs):
    """Survivors of (ord, name, completeness) rows by the rounds of joins."""
    lead = dedup.leading_rows(spark.createDataFrame(data, "ord long, _lname string, _score int"))
    return sorted(r.ord for r in dedup.greedy_survivors(
        lead, spark.createDataFrame(sorted(pairs), "name_a string, name_b string")).collect())


def test_greedy_rounds_equal_the_sequential_rule_on_random_graphs(spark):
    # Many small graphs side by side: names of different ones never match.
    rng, data, pairs = random.Random(9), [], set()
    for g in range(400):
        names = [f"{g}{c}" for c in "abcdefg"[:rng.randint(2, 7)]]
        pairs |= {(a, b) for a in names for b in names if a != b and rng.random() < rng.choice([0.1, 0.4, 0.8])}
        data += [(rng.random(), rng.choice(names), rng.randint(0, 3)) for _ in range(rng.randint(1, 25))]
    data = [(i, n, s) for i, (_, n, s) in enumerate(sorted(data), 1)]
    expected = []
    for g in range(400):
        own = [r for r in data if r[1][:-1] == str(g)]
        expected += naive_greedy(own, [p for p in pairs if p[0][:-1] == str(g)])
    assert _greedy(spark, data, pairs) == sorted(expected)


def test_greedy_rounds_settle_a_long_chain(spark):
    data = [(i, f"n{i:02d}", 1) for i in range(14)]
    pairs = {(f"n{i:02d}", f"n{i + 1:02d}") for i in range(13)}
    assert _greedy(spark, data, pairs) == list(range(0, 14, 2))


def _frame(spark, data):
    return spark.createDataFrame(data, "ord long, source string, canonical_cas string, canonical_name string, "
                                       "smiles string, mw double, supplier string")


def test_dedup_fuzzy_non_transitive_chain(spark):
    # made-up rows: A~B and B~C but not A~C, equal completeness -> A and C survive
    names = ["abcdefghijklmnopqrst", "abcdefghijklmnopqrsu", "abcdefghijklmnopqrvu"]
    r = [SequenceMatcher(None, names[0], names[2]).ratio(), SequenceMatcher(None, names[0], names[1]).ratio()]
    assert r[0] < 0.95 <= r[1]
    df = _frame(spark, [(1, "supplier", "", names[0], None, None, "s"), (2, "supplier", "", names[1], None, None, "s"),
                        (3, "supplier", None, names[2], None, None, "s")])
    assert sorted(r["ord"] for r in dedup.dedup_fuzzy(df).collect()) == [1, 3]


def test_dedup_merge_fills_gaps(spark):
    # made-up rows: two offers and a registry row sharing a CAS, two keyless rows
    df = _frame(spark, [(1, "COSING", "56-81-5", "Glycerin", None, 92.0, None),
                        (2, "supplier", "56-81-5", "Glycerin", "OCC(O)CO", None, "acme"),
                        (3, "supplier", "56-81-5", "Glycerin", "OCC(O)CO", None, "beta"),
                        (4, "supplier", "", "Water", None, None, None),
                        (5, "supplier", "", "Water", None, None, None)])
    got = rows(dedup.dedup_merge(df))
    assert got == sorted([(2, "supplier", "56-81-5", "Glycerin", "OCC(O)CO", 92.0, "acme"),
                          (4, "supplier", "", "Water", None, None, None),
                          (5, "supplier", "", "Water", None, None, None)], key=repr)


def test_dedup_hybrid_and_clusters(spark):
    # made-up rows mixing keyed and keyless names
    df = _frame(spark, [(1, "COSING", "151-21-3", "Sodium Lauryl Sulfate", None, None, None),
                        (2, "supplier", "151-21-3", "Sodium Lauryl Sulfate", "CCCC", None, "a"),
                        (3, "supplier", "", "Sodium Chloride", None, None, "b"),
                        (4, "supplier", "", "Sodium Chloridee", "Cl", None, "c"),
                        (5, "supplier", "", "Sodium Chloride", None, None, "d"),
                        (6, "supplier", "", "Water", None, None, None)])
    assert sorted(r["ord"] for r in dedup.dedup_hybrid(df).collect()) == [2, 4, 6]
    got = rows(dedup.name_clusters(df), "ord", "cluster_id", "cluster_size")
    assert got == [(3, 3, 3), (4, 3, 3), (5, 3, 3), (6, 6, 1)]


def test_components_spanning_batches(spark):
    # made-up names: many two-name components, small Arrow batches so components straddle batches
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        data = []
        o = 0
        for i in range(40):
            base = f"ingredient number {i:03d} extract"
            for name, score in ((base, None), (base + "s", "x"), (base, "y")):
                o += 1
                data.append((o, "supplier", "", name, score, None, None))
        df = _frame(spark, data)
        got = sorted(r["ord"] for r in dedup.dedup_fuzzy(df).collect())
        rows_ = [(r[0], r[3].lower(), int(r[4] is not None)) for r in data]
        pairs = {(a, b) for a in {r[1] for r in rows_} for b in {r[1] for r in rows_}
                 if a != b and SequenceMatcher(None, a, b).ratio() >= 0.95}
        assert got == naive_greedy([(o, n, s + 5) for o, n, s in rows_], pairs)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_hot_name_with_variants_matches_naive_rule(spark):
    # made-up skewed input: one keyless name on most rows, plus near-duplicate variants
    rnd = random.Random(3)
    hot = "cocos nucifera oil extract blend"
    variants = [hot + "s", hot[:-1] + "x", "cocos nucifera oil extract blends"]
    data, o = [], 0
    for i in range(1500):
        o += 1
        name = hot if rnd.random() < 0.9 else rnd.choice(variants)
        data.append((o, "supplier", "", name, "C" if rnd.random() < 0.5 else None, None, None))
    df = _frame(spark, data)
    got = sorted(r["ord"] for r in dedup.dedup_fuzzy(df).collect())
    names = {r[3].lower() for r in data}
    pairs = {(a, b) for a in names for b in names if a != b and SequenceMatcher(None, a, b).ratio() >= 0.95}
    rows_ = [(r[0], r[3].lower(), int(r[4] is not None)) for r in data]
    assert got == naive_greedy(rows_, pairs)
    clusters = rows(dedup.name_clusters(df), "cluster_id", "cluster_size")
    assert set(clusters) == {(1, 1500)}


def test_names_with_a_common_ending_are_hardly_compared(spark):
    # Made-up plant names that differ in front of one ending.
    rng = random.Random(3)
    names = {"".join(rng.choice("abcdefghilmnoprstuv") for _ in range(14)) + " fruit extract" for _ in range(2000)}
    names |= {n[:3] + "z" + n[4:] for n in sorted(names)[:50]}
    df = spark.createDataFrame([(n, dedup.LEFT | dedup.RIGHT) for n in sorted(names)], "name string, sides int")
    assert dedup._letter_candidates(df, 0.95).count() < 5 * len(names)
    assert dedup.similar_name_pairs(df.select("name"), 0.95).count() == 100


def test_long_names_use_exact_qgram_filter(spark):
    # made-up long names (over and around the cut-off) with one-character variants
    rnd = random.Random(11)
    alphabet = "abcdefghij klmnop"
    bases = ["".join(rnd.choice(alphabet) for _ in range(n)) for n in (60, 185, 210, 240, 400)]
    names = set(bases)
    for b in bases:
        for _ in range(3):
            s = list(b)
            i = rnd.randrange(len(s))
            rnd.choice([lambda: s.insert(i, "z"), lambda: s.pop(i), lambda: s.__setitem__(i, "y")])()
            names.add("".join(s))
        names.add(b + "q" * max(1, len(b) // 25))
    df = spark.createDataFrame([(n,) for n in sorted(names)], "name string")
    exp = brute_pairs(sorted(names))
    assert rows(dedup.similar_name_pairs(df, 0.95), "name_a", "name_b", "ratio") == exp
    assert rows(dedup.similar_name_pairs(df, 0.95, long_name=50), "name_a", "name_b", "ratio") == exp
    assert rows(dedup.similar_name_pairs(df, 0.9, long_name=50), "name_a", "name_b", "ratio") == brute_pairs(sorted(names), 0.9)


def test_long_names_with_common_words_are_compared_once_or_not_at_all(spark):
    # Made-up long names with some words in common; ten have a variant with one more letter.
    rng = random.Random(7)
    words = ["".join(rng.choice("abcdefghilmnoprstuv") for _ in range(rng.randint(6, 12))) for _ in range(60)]
    bases = [" ".join(rng.sample(words, 26)) for _ in range(60)]
    near = [(b, b + "s") for b in bases[:10]]
    names = spark.createDataFrame([(n, len(n), dedup.LEFT | dedup.RIGHT) for n in [*bases, *(v for _, v in near)]], "name string, len int, sides int")
    found = [tuple(r) for r in dedup._qgram_candidates(names, 0.95).collect()]
    assert len(found) == len(set(found)) and set(near) <= set(found)
    assert len(found) < len(bases)


def test_long_names_are_found_at_lower_thresholds(spark):
    rng = random.Random(5)
    letters = "abcdefghijklmnopqrstuvwxyz"
    base = "".join(rng.choice(letters) for _ in range(210))
    names = [base, base + "".join(rng.choice(letters) for _ in range(105))]  # made up: one continues the other
    names += ["".join(c if rng.random() > 0.12 else rng.choice(letters) for c in base) for _ in range(3)]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    for threshold in (0.8, 0.7):
        got = {(r.name_a, r.name_b) for r in dedup.similar_name_pairs(df, threshold).collect()}
        assert got == {(a, b) for a in names for b in names
                       if a != b and SequenceMatcher(None, a, b).ratio() >= threshold}


def test_names_of_hot_and_rare_cas_numbers(spark):
    from inciforge.operators.resolve import harmonize
    rows = [(i, "supplier", f"offer {i}", "50-00-0") for i in range(2, 3000)]
    rows += [(1, "COSING", "formaldehyde", "50-00-0"), (5000, "supplier", "glycerol", "56-81-5"),
             (5001, "COSING", "glycerin", "56815"), (5002, "supplier", "no number", None)]
    got = harmonize(spark.createDataFrame(rows, "ord long, source string, name string, cas string"))
    names = {r.ord: r.canonical_name for r in got.collect()}
    assert len(names) == len(rows) == got.count()
    assert {names[i] for i in range(1, 3000)} == {"Formaldehyde"}
    assert (names[5000], names[5001], names[5002]) == ("Glycerin", "Glycerin", "No Number")


def test_names_of_two_tables_pair_only_across(spark):
    left = ["sodium chloride", "sodium chlorides", "glycerin", "", None, "x" * 230, "only left here"]
    right = ["sodium chloride", "sodium chloridee", "glycerine", "glycerin", "", "x" * 228 + "yz", "glycerin"]
    frames = (spark.createDataFrame([(n,) for n in names], "name string") for names in (left, right))
    got = rows(dedup.similar_names_between(*frames, 0.9), "name_a", "name_b", "ratio")
    want = {(a, b, SequenceMatcher(None, a, b).ratio()) for a in left for b in right if a is not None}
    assert got == sorted((w for w in want if w[2] >= 0.9), key=repr)


def test_near_equal_names_leave_no_shuffle_files(spark):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffles():
        files = disk.getAllFiles()
        return {name for name in (files.apply(i).getName() for i in range(files.size())) if name.startswith("shuffle_")}

    before = shuffles()
    names = spark.range(300).select(F.concat(F.lit("rose oil of kind "), F.col("id").cast("string")).alias("name"))
    pairs = dedup.similar_name_pairs(names)
    assert not shuffles() - before
    assert pairs.count() > 0
