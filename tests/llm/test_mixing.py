"""Mixing sources: word budgets against a plain computation on made-up documents."""

import random
import re
from collections import defaultdict

from inciforge.llm.mixing import mix_sources


def _plain_targets(sizes, weights, most):
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, total = dict.fromkeys(order, 0.0), sum(sizes.values())
    spare, open_ = float(total), set(order)
    while spare > 1e-6 and open_:
        share = spare / sum(weight[s] for s in open_)
        for s in open_:
            target[s] += share * weight[s]
        spare = sum(max(0, target[s] - most * sizes[s]) for s in open_)
        for s in [*open_]:
            if target[s] >= most * sizes[s]:
                target[s] = most * sizes[s]
                open_.remove(s)
    return target


def _rows():
    rng = random.Random(3)
    sources = ["a"] * 30 + ["b", "c", "Z", "é", None, "d"]
    rows = [(i, " ".join(["word"] * rng.choice([0, 1, 3, 40, 200])), rng.choice(sources), "x") for i in range(6000)]
    return rows + [(7000, None, "a", None), (7001, "\t \n", "only blank", None), (7002, "two\x0bwords here", None, None), (None, "no key", "b", None)] \
        + [(7003, "a repeated row", "d", None)] * 2


def test_budgets_are_met_exactly(spark):
    rows = _rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, target string")
    got = mix_sources(docs).collect()
    assert len(got) == len(rows)
    size = lambda t: len(re.findall(r"[^\x20\x09-\x0d]+", t or ""))
    of = defaultdict(int)
    for _, text, source, _ in rows:
        of[source] += size(text)
    target = _plain_targets(of, (5, 2, 1), 3)
    text = {r[0]: r[1] for r in rows}
    taken, cut = defaultdict(int), defaultdict(int)
    for r in got:
        assert (r.size, r.source_size) == (size(text[r.doc_id]), of[r.source])
        assert abs(r.target - target[r.source]) < 1e-3 and 0 <= r.taken <= 3 * r.size
        taken[r.source] += r.taken
        cut[r.source] += r.size > 0 and r.taken % r.size > 0
    assert all(abs(taken[s] - target[s]) <= 0.501 for s in target)
    assert max(cut.values()) <= 1


def test_the_mix_does_not_depend_on_partitions(spark):
    docs = spark.createDataFrame(_rows(), "doc_id long, text string, source string, target string")
    first, second = (mix_sources(d).select("doc_id", "taken") for d in (docs, docs.repartition(7, "text")))
    assert first.exceptAll(second).isEmpty() and second.exceptAll(first).isEmpty()


def test_empty_table(spark):
    assert mix_sources(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0
