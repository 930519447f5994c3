"""Find licence notices in documents with MinHash bands over overlapping text windows.

Texts and licence notices are rows of three-word shingles. Each window of two shingles
keeps its smallest hash under several orders (bands of one value). A text window and a
notice's window that share a smallest hash are a candidate, and the notice's shingles are
then looked up in the text around that window: the share found there must reach a bound.

Windows overlap by half, so a shingle is the smallest of one of its two windows with
probability 2/3 in each band, and six bands retrieve even a notice of a single shingle with
99.9%. Everything runs as native Spark functions on each text; only the few matches are
shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SHINGLE, WINDOW, STRIDE, BANDS = 3, 2, 1, 6

#: Wording of common licence notices: (licence, text).
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
            "the following conditions are met"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-4.0", "licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-SA-4.0", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-NC-4.0", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("GPL-2.0", "licensed under the GNU General Public License, version 2"),
    ("GPL-3.0", "licensed under the GNU General Public License, version 3"),
    ("GPL", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
            "Public License as published by the Free Software Foundation"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("all-rights-reserved", "All rights reserved"),
)


_ORDERS = tuple((i * 0x9E3779B97F4A7C15 + 0x1F83D9ABFB41BD6B) % (1 << 64) - (1 << 63) for i in range(BANDS))


def _with_shingles(rows: DataFrame, text: str) -> DataFrame:
    """Replace ``text`` by ``shingles``: the hash of the word triple from each word on.

    Words are runs of letters and digits in lower case. The last two shingles are
    incomplete and equal no shingle of a notice.
    """
    words = F.split(F.lower(text), "[^a-z0-9\u0080-\U0010ffff]+")
    triple = F.transform("words", lambda w, i: F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2)))
    return rows.withColumn("words", F.filter(words, lambda w: w != "")).withColumn("shingles", triple).drop("words", text)


def _windows(starts: Column) -> Column:
    return F.transform(starts, lambda i: F.struct(
        i.alias("at"), *(F.get("shingles", i + k).alias(f"h{k}") for k in range(WINDOW))))


def _minima(window: Column) -> list[Column]:
    """A window's smallest hash in the order of each band."""
    return [F.least(*(window[f"h{k}"].bitwiseXOR(F.lit(order)) for k in range(WINDOW))) for order in _ORDERS]


def _templates(spark: SparkSession, notices: tuple[tuple[str, str], ...]) -> tuple[DataFrame, list[int]]:
    """Smallest hashes of the notices' windows with the notices, and all these hashes."""
    listed = F.array(*(F.struct(F.lit(n).alias("license"), F.lit(t).alias("notice")) for n, t in notices))
    rows = _with_shingles(spark.range(1).select(F.explode(listed).alias("n")).select("n.*"), "notice")
    rows = rows.withColumn("shingles", F.slice("shingles", 1, F.greatest(F.size("shingles") - SHINGLE + 1, F.lit(0))))
    found = (rows.select("license", "shingles", F.explode(_windows(F.sequence(F.lit(0), F.greatest(F.size("shingles") - 1, F.lit(0))))).alias("w"))
             .select("license", F.array_distinct("shingles").alias("notice"), F.explode(F.array(*_minima(F.col("w")))).alias("value"))
             .distinct())
    return found, [r["value"] for r in found.select("value").distinct().collect()]


def find_licenses(docs: DataFrame, notices: tuple[tuple[str, str], ...] = NOTICES, text: str = "text",
                  key: str = "doc_id", min_share: float = 0.75) -> DataFrame:
    """Licences whose notice a document holds: ``key``, ``license``, ``share``, ``first_word``.

    ``share`` is the part of the notice's distinct shingles found near each other, at least
    ``min_share``; ``first_word`` tells where its best notice begins, counting words from 0.
    One row for each key and licence. Null, empty and very short texts hold none.
    Other columns are ignored. Notices need three words or more.
    """
    templates, values = _templates(docs.sparkSession, notices)
    rows = _with_shingles(docs.select(docs[key].alias("key"), docs[text].alias("text")).where("text is not null"), "text")

    def shared(window: Column) -> Column:
        return F.exists(F.array(*_minima(window)), lambda m: m.isin(values))

    starts = F.sequence(F.lit(0), F.greatest(F.size("shingles") - 1, F.lit(0)), F.lit(STRIDE))
    hits = rows.select("key", "shingles", F.explode(F.filter(_windows(starts), shared)).alias("w"))
    candidates = (hits.select("key", "shingles", "w.at", F.explode(F.array(*_minima(F.col("w")))).alias("value"))
                  # The notices are a short list given by the caller.
                  .join(F.broadcast(templates), "value"))
    size = F.size("notice")
    begin = F.greatest(F.col("at") - size, F.lit(0))
    near = F.slice("shingles", begin + 1, F.col("at") - begin + size + WINDOW)
    share = F.size(F.array_intersect("notice", near)) / size
    first = begin + F.array_position(F.transform(near, lambda h: F.array_contains("notice", h)), True) - 1
    return (candidates.select("key", first.alias("first_word"), F.struct(share.alias("share"), "license").alias("match"))
            .where(F.col("match.share") >= min_share)
            # Notices can differ in a version number only: the best one for each place counts.
            .groupBy("key", "first_word").agg(F.max("match").alias("match"))
            .groupBy(F.col("key").alias(key), "match.license")
            .agg(F.max("match.share").alias("share"), F.max_by("first_word", "match.share").alias("first_word")))
