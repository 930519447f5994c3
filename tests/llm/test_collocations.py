"""Collocations against a plain count of all phrases, on made-up texts."""

import random
import re
from collections import Counter

import pytest

from inciforge.llm import collocations as module
from inciforge.llm.collocations import collocations


def _plain(rows, longest, least, inside, top):
    f, total = Counter(), Counter()
    for _, text, lang, _ in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            f.update((lang, *words[i:i + m]) for m in range(1, longest + 1) for i in range(len(words) - m + 1))
    found = {p: a for p, a in f.items() if len(p) > 2 and a >= least}
    out = []
    for (lang, *words), a in found.items():
        if any(len(q) > len(words) + 1 and q[0] == lang and 100 * b >= inside * a and f" {' '.join(words)} " in f" {' '.join(q[1:])} "
               for q, b in found.items()):
            continue
        cuts = []
        for k in range(1, len(words)):
            left, right = f[lang, *words[:k]], f[lang, *words[k:]]
            cuts.append((1000000 * a * a // (left * right), k, left, right))
        score, _, left, right = min(cuts)
        out.append((lang, -score, -a, " ".join(words).encode(), left, right))
    ranked, place = [], Counter()
    for lang, score, a, phrase, left, right in sorted(out):
        place[lang] += 1
        if place[lang] <= top:
            ranked.append((lang, place[lang], phrase.decode(), -a, left, right, total[lang], -score))
    return ranked


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    words = ["the", "of", "New", "York", "city", "state", "é", "漢字", "over", "under", "blue", "sky", "a-b", "(x)", "ünder"]
    fixed = ["New York city", "blue sky", "of the", "state of the"]
    out = []
    for i in range(300):
        text = ""
        while len(text) < rng.choice([10, 200, 900]):
            text += (rng.choice(fixed) if rng.random() < 0.3 else rng.choice(words)) + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".\n", "!"])
        out.append((i, text, rng.choice(["en", "en", "fr", None, "und"]), "x"))
    return out + [(900, None, "en", None), (901, "", "en", None), (902, " \t.,\n", "zz", None), (903, "blue sky " * 500, "en", None), out[0], out[0]]


@pytest.mark.parametrize("longest, often", [(3, 64), (3, 2), (2, 64), (4, 5)])
def test_equal_to_plain_counts(spark, rows, longest, often, monkeypatch):
    monkeypatch.setattr(module, "_OFTEN", often)
    monkeypatch.setattr(module, "_SLICE_BYTES", 5000)
    monkeypatch.setattr(module, "_GROUP_BYTES", 20_000)
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, phrase string")
    got = collocations(docs, longest=longest, top=40)
    assert sorted(map(tuple, got.collect())) == sorted(_plain(rows, longest, 10, 50, 40))


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
