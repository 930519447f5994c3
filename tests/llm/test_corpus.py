"""Corpus operators on small made-up rows, against plain versions and round trips."""

import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from inciforge.llm import decontaminate, jobs, language_model, licenses, packing, personal_data, shingles, token_counts, token_files, top_k, toxicity
from inciforge.llm.tokens import vocabulary_path

WORDS = "the of river stone light under green house walks slowly seven birds over old bridge at noon and then rain".split()
ODD = [None, "", "  \n ", "one", "a   b\t\n c", "漢字 é 🙂 ,.!", "x" * 5000, " " * 300,
       "end.\r\nnext", "if (a) {\r\n\tb(c);\r\n}\r\n\r\n one,\r two \r\n", "a.\n\nb;\n c\r\r\n"]


def _texts(n, seed=1, low=5, high=400):
    rng = random.Random(seed)
    return [" ".join(rng.choice(WORDS) + rng.choice(["", "", "", ".", ","]) for _ in range(rng.randint(low, high))) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    texts = ODD + _texts(60)
    rows = [(i, t, "extra") for i, t in enumerate(texts)] + [(8, texts[8], "extra"), (None, "no key here", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, key string")


def _library_ids(name, text):
    from tokenizers import Tokenizer
    return Tokenizer.from_file(vocabulary_path(name)).encode(text or "", add_special_tokens=False).ids


def test_simple_8b_round_trip():
    rng = np.random.default_rng(1)
    for n in (0, 1, 1023, 1024, 1025, 9000):
        for top in (1, 2, 50_000, 2 ** 32 - 1):
            ids = rng.integers(0, top, n, dtype=np.uint32)
            ids[::97] = 2 ** 32 - 1
            assert (token_files.unpack_ids(*token_files.pack_ids(ids), n) == ids).all()


def test_token_files_hold_all_ids_in_order(spark, docs, scratch):
    token_files.write_token_files(docs, f"{scratch}/ids", vocabulary_path("word_bpe_49k.json"))
    rows = sorted(token_files.read_token_files(spark, f"{scratch}/ids").collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == sorted((r.doc_id for r in docs.collect()), key=lambda k: (k is not None, k))
    text = {r.doc_id: r.text for r in docs.collect()}
    start = 0
    for r in rows:
        ids = np.array(_library_ids("word_bpe_49k.json", text[r.doc_id]) + [2], "<u4")
        assert (r.start, r.n_tokens, bytes(r.ids), r.ids_crc32) == (start, len(ids), ids.tobytes(), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_token_counts_equal_the_library(docs):
    import sentencepiece
    path = vocabulary_path("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    text = {r.doc_id: r.text or "" for r in docs.collect()}
    got = token_counts.count_tokens(docs, path, limit=100).collect()
    assert len(got) == len(ODD) + 62
    for r in got:
        n = len(library.encode(text[r.doc_id]))
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(text[r.doc_id].encode()), n, n > 100)


def test_packing_places_every_id_once(docs):
    rows = packing.pack_documents(docs.where("doc_id <> 8"), vocabulary_path("byte_bpe_50k.json"), capacity=64, with_ids=True).collect()
    text = {r.doc_id: r.text for r in docs.collect()}
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
    for key, pieces in by_doc.items():
        joined = b"".join(bytes(p.ids) for p in sorted(pieces, key=lambda p: p.start))
        assert joined == np.array(_library_ids("byte_bpe_50k.json", text[key]) + [0], "<u4").tobytes()
    for pieces in by_sequence.values():
        at = 0
        for p in sorted(pieces, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= 64


def test_exact_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = rng.integers(-9, 9, (300, 6)).astype(float) / 8
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [1.0, None] + [0.0] * 4), (902, [float("nan")] * 6)]
    df = top_k.scaled_integers(spark.createDataFrame(rows, "vec_id long, e array<double>"), "e")
    got = {}
    for r in top_k.exact_top_k(df, df.where("vec_id % 50 = 0"), k=7, shard_rows=64, block_rows=2).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    whole = np.floor(1024 * vectors).astype(int)
    assert set(got) == set(range(0, 300, 50))
    for q, found in got.items():
        best = sorted((-int(whole[q] @ whole[i]), i) for i in range(300) if i != q)[:7]
        assert sorted(found) == [(n + 1, i, -s) for n, (s, i) in enumerate(best)]


def test_empty_vectors_meet_each_other(spark):
    df = spark.createDataFrame([(1, []), (2, []), (3, [4]), (4, None)], "vec_id long, vector array<long>")
    got = {tuple(r) for r in top_k.exact_top_k(df, df, k=2).collect()}
    assert got == {(1, 1, 2, 0), (2, 1, 1, 0)}


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(4)
    texts = ODD + _texts(25, 5, 20, 120)
    for t in list(texts[8:]):
        for rate in (0.0, 0.01, 0.03, 0.05):
            texts.append(" ".join(w if rng.random() >= rate else "changed" for w in t.split(" ")))
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets = []
    for t in texts:
        words = re.findall(r"[^\x20\x09-\x0d]+", (t or "").lower())
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    low = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b) and low[i] != low[j]:
                x, y = sorted((low[i], low[j]))
                low = [x if v == y else v for v in low]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in shingles.near_duplicates(df).collect()}
    assert got == {i: (len(s), low[i]) for i, s in enumerate(sets)}


def test_edited_benchmark_passages_are_found(spark):
    rng = random.Random(6)
    items = _texts(8, 7, 30, 50)
    rows, planted = [], set()
    for i, text in enumerate(_texts(40, 8, 60, 200)):
        if i % 4 == 0:
            letters = list(items[i // 4 % 8])
            for _ in range(len(letters) // 20):
                letters[rng.randrange(len(letters))] = "#"
            text, _ = text + " " + "".join(letters) + " end", planted.add((i, i // 4 % 8))
        rows.append((i, text))
    df = spark.createDataFrame(rows + [(99, None)], "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)) + [(50, None), (51, "short")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontaminate.find_passages(df, benchmark).collect()} == planted
    assert {r.doc_id for r in decontaminate.without_passages(df, benchmark).collect()} == {i for i in range(40) if i % 4} | {99}
    assert decontaminate.find_passages(df, benchmark.limit(0)).count() == 0


def _plain_katz(model, texts):
    """A function for the probability of a word after another, and the set of known words, from plain counts."""
    pairs = Counter(p for t in texts for p in _pairs_of(t))
    words, after = Counter(), defaultdict(dict)
    for (before, word), n in pairs.items():
        words[word] += n
        after[before][word] = n
    kept = lambda n, factors: n * (factors[n] if n < len(factors) else 1)
    alone = lambda w: kept(words[w], model.word_factors) / model.total if w in words else model.unknown_p
    weights = {}
    for before, seen in after.items():
        n, rest = sum(seen.values()), sum(c - kept(c, model.pair_factors) for c in seen.values())
        n, rest = (n, rest) if rest else (n + 1, 1)
        weights[before] = n, rest / n / (1 - sum(map(alone, seen)))

    def p(before, word):
        n, weight = weights.get(before, (1, 1))
        seen = after[before].get(word) if before in after else None
        return kept(seen, model.pair_factors) / n if seen else weight * alone(word)

    return p, set(words)


def _pairs_of(text):
    words = [*re.findall(r"[^ \t\n\r\v\f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None]
    return zip([None, *words], words)


def test_katz_probabilities_sum_to_one(spark, docs, scratch):
    model = language_model.fit_katz(docs, f"{scratch}/model")
    rows = language_model.score_katz(docs, model).collect()
    assert len(rows) == docs.count() and all(r.score < 0 and r.n_known == r.n_tokens for r in rows)
    texts = {r.doc_id: r.text for r in docs.collect()}
    p, known = _plain_katz(model, [r.text for r in docs.collect()])
    assert model.distinct == len(known)
    for before in [*known, "neverseen"]:
        assert abs(sum(p(before, w) for w in [*known, "neverseen"]) - 1) < 1e-9
    for r in rows:
        assert abs(r.score - sum(math.log10(p(*pair)) for pair in _pairs_of(texts[r.doc_id]))) < 1e-6
    unseen = spark.createDataFrame([(0, "neverseen neverseen")], "doc_id long, text string")
    row = language_model.score_katz(unseen, model).first()
    assert row.n_known == 1 and abs(row.score - sum(math.log10(p(*pair)) for pair in _pairs_of("neverseen neverseen"))) < 1e-6


def test_katz_scores_do_not_depend_on_passes(spark, docs, scratch):
    model = language_model.fit_katz(docs, f"{scratch}/model")
    once, twice = (sorted(((r.doc_id, r.n_tokens, r.n_known, round(r.score, 6), round(r.base_score, 6)) for r in scored.collect()), key=repr)
                   for scored in (language_model.score_katz(docs, model), language_model.score_katz_in_passes(docs, model)))
    assert once == twice


def test_katz_keeps_pairs_of_rare_words(spark, scratch):
    texts = ["the river " * 70_000, "amber falcon", "copper lantern", *_texts(20)]
    model = language_model.fit_katz(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), f"{scratch}/model")
    asked = ["amber falcon", "amber lantern", "copper falcon", "copper lantern", "the falcon", "river neverseen"]
    score = {r.doc_id: r.score for r in language_model.score_katz(
        spark.createDataFrame(list(enumerate(asked)), "doc_id long, text string"), model).collect()}
    p, _ = _plain_katz(model, texts)
    for i, text in enumerate(asked):
        assert abs(score[i] - sum(math.log10(p(*pair)) for pair in _pairs_of(text))) < 1e-6
    assert score[0] > score[1] + 1 and score[3] > score[2] + 1


def test_toxic_sentences_are_located(spark):
    rng = random.Random(9)
    rows, labels = [], []
    for i, text in enumerate(_texts(400, 10, 20, 60)):
        bad = i % 5 == 0
        # Made-up insults.
        rows.append((i, text + f". you {rng.choice(['grumblefop', 'snarkwit'] if bad else ['friend', 'neighbour'])} there. fine day"))
        labels.append((i, int(bad)))
    df = spark.createDataFrame(rows + [(1000, None)], "doc_id long, text string")
    model = toxicity.fit_toxicity(df.where("doc_id < 300"), spark.createDataFrame(labels, "doc_id long, toxic int"))
    text = dict(rows)
    for r in toxicity.score_toxicity(df, model).collect():
        assert (r.score >= 0.7) == (r.doc_id % 5 == 0 and r.doc_id < 1000)
        assert all(re.search("grumblefop|snarkwit", text[r.doc_id][a:b]) for a, b in r.sentences)


def test_only_uses_of_telling_words_are_fitted_in_one_place(spark, monkeypatch):
    # Made-up insults.
    texts = [f"{t}. you {'snarkwit' if i % 5 == 0 else 'friend'} there" for i, t in enumerate(_texts(300, 12, 200, 400))]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(300)], "doc_id long, toxic int")
    fetched, fetch = [], type(df).toArrow

    def watched(frame):
        fetched.append(fetch(frame))
        return fetched[-1]

    monkeypatch.setattr(type(df), "toArrow", watched)
    model = toxicity.fit_toxicity(df, labels)
    assert len(model.buckets) and sum(t.nbytes for t in fetched) < sum(map(len, texts)) / 2


def test_license_notices(spark):
    filler = _texts(4, 11, 50, 80)
    rows = [(0, filler[0] + " Released under the MIT License. " + filler[1]), (1, filler[2]), (2, "All rights reserved."), (3, None), (4, ""),
            (5, "licensed under the GNU General Public License, version 2")]
    got = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.license) for r in got} == {(0, "MIT"), (2, "all-rights-reserved"), (5, "GPL-2.0")}


def test_personal_data_is_redacted(spark):
    # Made-up addresses and numbers.
    rows = [(0, "write a@b.c_d@e.f or call (988) 555-2485"), (1, "1.2.3.4.5 and 300.1.1.1"), (2, "4111 1111-1111 1111, +1 (988) 555-2485"),
            (3, None), (4, ""), (5, "on 2024-05-06 order 12345678"), (6, "é🙂 jo (at) host (dot) org")]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), personal_data.fit_span_judge(spark))
    got = {r.doc_id: r.text for r in personal_data.redact(found).collect()}
    assert got == {0: "write <email><email> or call <phone>", 1: "<ip>.5 and 300.1.1.1", 2: "<card>, <phone>", 3: None, 4: "",
                   5: "on 2024-05-06 order 12345678", 6: "é🙂 <email>"}


def test_texts_with_very_many_numbers(spark):
    # Made-up address behind 200,000 short numbers.
    text = "1.5 x " * 200_000 + "write to ann@host.example"
    found = personal_data.find_personal_data(spark.createDataFrame([(0, text)], "doc_id long, text string"), personal_data.fit_span_judge(spark))
    assert [tuple(s) for s in found.first().base_spans] == [(0, len(text) - 16, len(text))]


def test_personal_data_is_counted_by_kind(spark, scratch):
    # Made-up addresses and numbers.
    texts = ["a@b.co, c@d.org and 1.2.3.4", "4111 1111 1111 1111", "1.2.3.4 or +49 30 1234567 or +49 30 7654321", "a@b.co 1.2.3.4, 4111 1111 1111 1111", None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    got = {r.doc_id: (r.n_email, r.n_ip, r.n_card, r.n_phone) for r in jobs.personal_data_job(spark, scratch).collect()}
    assert got == {0: (2, 1, 0, 0), 1: (0, 0, 1, 0), 2: (0, 1, 0, 2), 3: (1, 1, 1, 0), 4: (0, 0, 0, 0)}
