"""Benchmark passages: short texts, large benchmarks, and the alignment against a plain edit distance."""

import random

import numpy as np

from inciforge.llm.decontaminate import align, find_passages


def _plain(passage, text, budget):
    """Fewest edits of any occurrence, by the textbook recurrence."""
    row = [0] * (len(text) + 1)
    for i, c in enumerate(passage, 1):
        new = [i]
        for j, d in enumerate(text, 1):
            new.append(min(row[j - 1] + (c != d), row[j] + 1, new[-1] + 1))
        row = new
    return min(row) if min(row) <= budget else None


def test_banded_alignment_equals_the_whole_table():
    rng = random.Random(1)
    for _ in range(1500):
        passage = bytes(rng.choice(b"abc") for _ in range(rng.randint(4, 30)))
        edited = [c for c in passage if rng.random() > 0.05]
        for _ in range(rng.randint(0, 3)):
            edited.insert(rng.randint(0, len(edited)), rng.choice(b"abcx"))
        budget = rng.randint(0, 3)
        text = bytes(rng.choice(b"abx") for _ in range(rng.randint(0, 2 * budget))) + bytes(edited) + bytes(rng.choice(b"bcx") for _ in range(rng.randint(0, 2 * budget)))
        hit = align(np.frombuffer(passage, np.uint8), np.frombuffer(text, np.uint8), budget)
        want = _plain(passage, text, budget)
        assert (hit and hit[0]) == want, (passage, text, budget)
        if hit:
            assert _plain(passage, text[hit[1]:hit[2]], budget) == want and 0 <= hit[1] <= hit[2] <= len(text)


def test_a_large_benchmark_loses_no_match(spark):
    rng = random.Random(2)
    items = [(i, "".join(rng.choice("abcdefgh ijklmnop") for _ in range(60))) for i in range(20_000)]
    docs = [(i, "x" * 30) for i in range(3000)] + [(5000 + i, f"so {items[i * 1999][1]} it is") for i in range(10)] + [(9000, None), (9001, "")]
    got = find_passages(spark.createDataFrame(docs, "doc_id long, text string").coalesce(1), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id, r.start, r.end, r.edits) for r in got.collect()} == {(5000 + i, i * 1999, 3, 63, 0) for i in range(10)}


def test_short_texts_are_found_with_the_stated_budget(spark):
    items = [(1, "ok"), (2, "Quartz"), (3, "blue jays sing"), (4, "every tenth letter may differ"), (5, ""), (6, None)]
    docs = [(1, "an ok day"), (2, "QUARTZ!"), (3, "quarts"), (4, "so blue jayz sing"), (5, "blue jbyz sing"), (6, "every tanth lettr may differ, no"),
            (7, "every tanth lettr myy diffr"), (8, "o k"), (9, None)]
    got = find_passages(*(spark.createDataFrame(rows, f"{key} long, text string") for rows, key in ((docs, "doc_id"), (items, "item_id"))))
    assert {(r.doc_id, r.item_id, r.edits) for r in got.collect()} == {(1, 1, 0), (2, 2, 0), (4, 3, 1), (6, 4, 2)}
