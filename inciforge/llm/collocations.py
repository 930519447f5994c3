"""Phrases whose words go together more often than their parts' frequencies suggest.

Every word starts one window: itself and the words that follow it in its piece of text, up
to the longest phrase's length, and fewer at the piece's end. Only these longest windows
are counted. Spark's ROLLUP sums them over their last words, then over the last two, and so
on, which gives the counts of all shorter phrases.

Most long windows are too rare for a phrase. Before the ROLLUP, windows that begin with the
same words are brought together, and lose the words behind which they are too rare. Their
sums over fewer words stay the same. A beginning that is frequent within one slice of text
is so in the corpus: its windows are not brought together, but dealt out by all their
words, so no group grows with it. It is announced to the group of its rarer slices, which
then cuts nothing there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_dir
from .ragged import text_slices, word_hashes

#: Bytes of text whose windows are counted together before they are sent.
_SLICE_BYTES = 4 << 20
#: Bytes of text for each group that windows are brought together in.
_GROUP_BYTES = 8 << 20
#: Occurrences of a beginning in one slice from which its windows are dealt out.
_OFTEN = 64
#: Takes the place of a window's last word where a frequent beginning is announced.
_ANNOUNCED = "\t"
_STOP = np.zeros(256, bool)
_STOP[[*b".,;:!?\n\v\f\r"]] = True
_GAP = _STOP.copy()
_GAP[[9, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_PACKET = "lang string, dealt boolean, part bigint, windows string, n array<bigint>"


def _words(data: np.ndarray, bounds: np.ndarray) -> tuple[pa.DictionaryArray, np.ndarray, np.ndarray]:
    """All words, the text of each, and a number for the piece of text that it is in."""
    solid, edge = np.append(~_GAP[data], False), np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    before = np.append(False, solid[:-1])
    starts, ends = np.flatnonzero(solid & (~before | edge)), np.flatnonzero(before & (~solid | edge))
    # The strings between all these places in turn are words and gaps.
    places = np.append(np.stack([starts, ends], 1).ravel(), len(data)).astype(np.int32)
    strings = pa.Array.from_buffers(pa.string(), len(places) - 1, [None, pa.py_buffer(places), pa.py_buffer(_LOWER[data])])
    text = np.searchsorted(bounds, starts, "right") - 1
    return strings.take(pa.array(np.arange(0, len(strings), 2)[:len(starts)])).dictionary_encode(), text, np.append(0, np.cumsum(_STOP[data]))[starts] + text


def _distinct(keys: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The place of one row of each kind in ``keys``, and the kind of every row; kinds ascend by key."""
    code = np.zeros(len(keys[0]), np.int64)
    for key in keys:  # kinds and keys are fewer than the rows of a slice, so their product fits 64 bits
        _, first, code = np.unique(code * (int(key.max(initial=0)) + 1) + key, return_index=True, return_inverse=True)
    return first, code


def _joined(names: pa.Array, codes: list[np.ndarray]) -> pa.Array:
    return pc.binary_join_element_wise(*(names.take(pa.array(c)) for c in codes), " ")


def _windows(longest: int, groups: int, often_from: int, slice_bytes: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, bounds in text_slices(batches, "text", slice_bytes):
        words, text, piece = _words(data, bounds)
        if not len(words):
            continue
        # Code 0 stands for what is behind the end of a piece.
        names = pa.concat_arrays([pa.array([""]), words.dictionary])
        joined = np.frombuffer(" ".join(words.dictionary.to_pylist()).encode(), np.uint8)
        hashes = np.append(np.uint64(0), word_hashes(joined, np.array([0, len(joined)]))[0])
        code, langs = np.asarray(words.indices).astype(np.int64) + 1, rows.column("lang").dictionary_encode()
        lead = [code]
        for k in range(1, longest):
            after = np.zeros(len(code), np.int64)
            after[:-k] = np.where(piece[k:] == piece[:-k], code[k:], 0)
            lead.append(after)
        lang = np.asarray(langs.indices)[text].astype(np.int64)
        first, kind = _distinct([lang, *lead])
        n, lang, lead = np.bincount(kind), lang[first], [c[first] for c in lead]
        head, begin = _distinct([lang, *lead[:-1]])
        often = np.bincount(begin, n) >= often_from

        spread = np.zeros(len(head), np.uint64)
        for c in lead[:-1]:
            spread = (spread ^ hashes[c[head]]) * np.uint64(0x9E3779B97F4A7C15)
        told = np.flatnonzero(often)
        last = names.take(pa.array(lead[-1]))
        tails = pa.concat_arrays([last, pa.array([_ANNOUNCED] * len(told), last.type)])
        begin, n = np.append(begin, told), np.append(n, np.zeros(len(told), np.int64))
        dealt = np.append(often[begin[:len(lead[0])]], np.zeros(len(told), bool))
        place = spread[begin] ^ np.where(dealt, np.append(hashes[lead[-1]], np.zeros(len(told), np.uint64)), np.uint64(0))
        part = ((place >> np.uint64(33)) % np.uint64(groups)).astype(np.int64)
        lang = lang[head][begin]
        order = np.lexsort((begin, part, dealt, lang))
        lang, dealt, part, n = lang[order], dealt[order], part[order], n[order]
        starts = np.flatnonzero(np.append(True, (np.diff(lang) != 0) | (np.diff(dealt) != 0) | (np.diff(part) != 0)))
        offsets = pa.array(np.append(starts, len(n)).astype(np.int32))
        lines = pc.binary_join_element_wise(_joined(names, [c[head] for c in lead[:-1]]).take(pa.array(begin[order])), tails.take(pa.array(order)), "\n")
        yield pa.record_batch([langs.dictionary.take(pa.array(lang[starts])), pa.array(dealt[starts]), pa.array(part[starts]),
                               pc.binary_join(pa.ListArray.from_arrays(offsets, lines), "\n"), pa.ListArray.from_arrays(offsets, pa.array(n))],
                              names=["lang", "dealt", "part", "windows", "n"])


def _frequent(longest: int, least: int, group: pa.Table) -> pa.Table:
    """Sums of the windows of a group, without the words behind which they are too rare."""
    lines = pc.list_flatten(pc.split_pattern(group["windows"], "\n")).combine_chunks()
    n = np.asarray(pc.list_flatten(group["n"]))
    heads, tails = (lines.take(pa.array(np.arange(i, len(lines), 2))).dictionary_encode() for i in (0, 1))
    head, tail = (np.asarray(x.indices).astype(np.int64) for x in (heads, tails))
    first, kind = _distinct([head, tail])
    n, head, tail = np.bincount(kind, n).astype(np.int64), head[first], tail[first]
    announced = np.asarray(pc.equal(tails.dictionary, _ANNOUNCED))[tail]
    whole = np.full(len(heads.dictionary), group["dealt"][0].as_py())
    whole[head[announced]] = True
    words = [pc.list_element(pc.split_pattern(heads.dictionary, " "), i) for i in range(longest - 1)]
    if longest > 2:
        words[-1] = pc.if_else(pa.array(whole | (np.bincount(head, n, len(whole)) >= least)), words[-1], "")
    rare = announced | ~(whole[head] | (n >= least))
    columns = [*(w.take(pa.array(head)) for w in words), pc.if_else(pa.array(rare), "", tails.dictionary.take(pa.array(tail)))]
    names = [f"w{i}" for i in range(longest)]
    out = pa.table([*columns, pa.array(n)], names=[*names, "n"]).group_by(names).aggregate([("n", "sum")])
    return pa.table([pa.array([group["lang"][0].as_py()] * len(out), pa.string()), *(out[c] for c in names), out["n_sum"]], names=["lang", *names, "n"])


def count_phrases(docs: DataFrame, longest: int = 3, least: int = 10, text: str = "text", lang: str = "lang") -> DataFrame:
    """``lang``, ``words``, ``phrase`` and ``n`` of all phrases of up to ``longest`` words with ``n >= least``.

    The row with an empty phrase has the number of all words of the language.
    """
    groups = (docs.agg(F.sum(F.octet_length(text))).first()[0] or 0) // _GROUP_BYTES + 1
    names, often_from, slice_bytes = [f"w{i}" for i in range(longest)], _OFTEN, _SLICE_BYTES
    sent = docs.select(F.coalesce(docs[lang], F.lit("und")).alias("lang"), docs[text].alias("text")).mapInArrow(
        lambda batches: _windows(longest, groups, often_from, slice_bytes, batches), _PACKET)
    windows = (sent.groupBy("lang", "dealt", "part")
               .applyInArrow(lambda group: _frequent(longest, least, group), f"lang string, {', '.join(f'{c} string' for c in names)}, n bigint")
               .groupBy("lang", *names).agg(F.sum("n").alias("n")))
    sums = windows.rollup("lang", *names).agg(F.sum("n").alias("n")).where("lang is not null")
    phrase = sums.select("lang", F.array_compact(F.array(*names)).alias("in"), "n")
    return (phrase.where((F.size("in") == 0) | (F.col("n") >= least) & (F.get("in", F.size("in") - 1) != ""))
            .select("lang", F.size("in").alias("words"), F.array_join("in", " ").alias("phrase"), "n"))


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, inside: int = 50, top: int = 2000,
                 text: str = "text", lang: str = "lang") -> DataFrame:
    """The ``top`` phrases of each language whose words go together most.

    A-Z count as a-z. Texts are cut into pieces at ``.,;:!?`` and line breaks, and pieces
    into words at spaces and tabs. Phrases have 2 to ``longest`` words within a piece and
    occur ``a >= least`` times. Cut in two, with parts that occur ``l`` and ``r`` times, a
    phrase scores ``1000000 * a * a / (l * r)``, rounded down; its lowest-scoring cut
    counts, and the shortest first part of equals. Phrases within a longer one that has
    ``inside`` percent of their occurrences or more are left out.

    Columns: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (words of the
    language) and ``score``. Ties go to the larger ``a``, then to the first phrase by code
    point. Rows without a language count as ``und``. Null, empty and blank texts have no
    words. Repeated rows count each; other columns are ignored.
    """
    checkpoint_dir(docs.sparkSession)
    counts = count_phrases(docs, longest, least, text, lang).checkpoint()
    found = counts.where("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"))

    def part(name: str) -> DataFrame:
        return counts.select("lang", F.col("phrase").alias(f"part_{name}"), F.col("n").cast("decimal(16,0)").alias(name))

    cuts = (found.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
            .withColumn("part_l", F.expr("substring_index(phrase, ' ', k)")).withColumn("part_r", F.expr("substring_index(phrase, ' ', k - words)")))
    scored = (cuts.join(part("l"), ["lang", "part_l"]).join(part("r"), ["lang", "part_r"])
              .withColumn("score", F.expr("(cast(a as decimal(16,0)) * cast(a as decimal(16,0)) * 1000000) div (l * r)"))
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))

    words = F.split("phrase", " ")
    shorter = F.flatten(F.transform(F.sequence(F.lit(2), F.col("words") - 1), lambda m: F.transform(
        F.sequence(F.lit(1), F.col("words") - m + 1), lambda i: F.array_join(F.slice(words, i, m), " "))))
    longer = (found.where("words > 2").select("lang", F.explode(shorter).alias("phrase"), "a")
              .groupBy("lang", "phrase").agg(F.max("a").alias("within")))
    totals = counts.where("words = 0").select("lang", "n")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (scored.join(longer, ["lang", "phrase"], "left").where(F.coalesce(F.col("within"), F.lit(0)) * 100 < F.col("a") * inside)
            .select("lang", "phrase", "a", F.col("cut.l").cast("long").alias("l"), F.col("cut.r").cast("long").alias("r"), "cut.score")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).join(totals, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
