"""Token alignment against a plain version that walks over both libraries' tokens."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from inciforge.llm.alignment import align_tokens, common_ends, merge_cuts
from inciforge.llm.tokens import vocabulary_path

PATHS = [vocabulary_path("byte_bpe_50k.json"), vocabulary_path("piece_bpe_32k.model")]
# Made-up texts with odd characters and the strings of special tokens.
ODD = [None, "", " ", "  \n ", "one", "a   b\t\n c", "漢字 é 🙂 ,.!", "x" * 5000, " " * 70, "end.\r\nnext", "if (a) {\r\n\tb(c);\r\n}\r\n\r\n one,\r two \r\n",
       "a<|endoftext|>b <s> </s><unk>", "has ▁ in it", " wide　blank ", "nul \x00 byte", "don't we'll 1234567 ½", "é ﻿mark"]


@pytest.mark.parametrize("n, m, work", [(0, 5, 4), (5, 0, 4), (7, 9, 3), (500, 700, 64), (900, 10, 7), (1, 1, 1)])
def test_pieces_have_equal_work_and_find_all_common_ends(n, m, work):
    rng = np.random.default_rng(n)
    a, b = (np.unique(rng.integers(0, 1000, k)) for k in (n, m))
    cut_a, cut_b = merge_cuts(a, b, work)
    assert (np.diff(cut_a + cut_b)[:-1] == work).all() and cut_a[-1] + cut_b[-1] == len(a) + len(b)
    in_a, in_b = common_ends(a, b, work)
    assert (a[in_a] == np.intersect1d(a, b)).all() and (b[in_b] == a[in_a]).all()


def _tokens(texts):
    """Ids with the bytes each covers, from the libraries on whole texts."""
    import sentencepiece
    from tokenizers import Tokenizer
    from tokenizers.pre_tokenizers import ByteLevel
    a, b = Tokenizer.from_file(PATHS[0]), sentencepiece.SentencePieceProcessor(model_file=PATHS[1])
    a.encode_special_tokens = True
    letters = {}
    for i in range(0x250):
        for letter, byte in zip(ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(chr(i))[0][0], chr(i).encode()):
            letters[letter] = byte
    letters |= {c: b for b, c in zip(range(0xC0, 0x100), map(chr, range(0xC0, 0x100)))}
    for text in texts:
        if not text:
            yield [], []
            continue
        of_a = [(i, bytes(letters[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids]
        of_b = [(i, bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()) for i in b.encode(text) for p in [b.id_to_piece(i)]]
        right = all(b"".join(x for _, x in side) == b" " + text.encode() for side in (of_a, of_b))
        yield (of_a, of_b) if right else ([], [])


def _groups(a, b):
    ends, at = [], 0
    for _, x in a:
        ends.append(at := at + len(x))
    out, group, at, rest = [], [], 0, 0
    of_end = {e: i + 1 for i, e in enumerate(ends)}
    for i, x in b:
        group.append(i)
        at += len(x)
        if at in of_end:
            out.append(([t for t, _ in a[rest:of_end[at]]], group))
            rest, group = of_end[at], []
    return out


def test_groups_and_counts_equal_a_plain_walk(spark, scratch):
    rng = random.Random(1)
    words = "the of river Stone lightning under, green-house walks. slowly ééé 17 über zażółć".split()
    texts = ODD + [" ".join(rng.choice(words) + str(rng.choice(["", "", rng.randint(0, 99)])) for _ in range(rng.randint(1, 90))) for _ in range(60)]
    rows = [(i, t, 1) for i, t in enumerate(texts)] + [(4, "one", 1), (None, "no key", 1)]
    got = align_tokens(spark.createDataFrame(rows, "doc_id long, text string, n_a int"), *PATHS, f"{scratch}/links").collect()
    sides = list(_tokens([t for _, t, _ in rows]))
    groups = [_groups(*s) for s in sides]
    count = Counter((a[-1], b[-1]) for g in groups for a, b in g)
    best = {}
    for (_, b), n in count.items():
        best[b] = max(best.get(b, 0), n)
    want = []
    for (key, _, _), (a, b), found in zip(rows, sides, groups):
        counts = [(count[x[-1], y[-1]], best[y[-1]]) for x, y in found]
        text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in found)
        want.append((key, len(a), len(b), len(found), len(found), sum(n == m for n, m in counts), sum(n for n, _ in counts),
                     hashlib.sha256(text.encode()).hexdigest() if found else ""))
    order = lambda r: (r[0] is not None, r[0] or 0, r[7])
    assert sorted(map(tuple, got), key=order) == sorted(want, key=order)
    assert sum(not w[1] for w in want) == 3  # null, empty, and the one that is not spelled out again


def test_empty_table(spark, scratch):
    assert align_tokens(spark.createDataFrame([], "doc_id long, text string"), *PATHS, f"{scratch}/none").count() == 0
