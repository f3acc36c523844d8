"""License notices in texts, found by diagonal voting against known wordings.

All runs of three words of every text are hashed and joined with those of the wordings. A match votes for the
diagonal on which the wording would begin in the text. Votes of neighbouring diagonals are added up,
which allows for words put in or left out. Votes only pick the spans worth a look: each span's words are then
aligned with the wording, and it counts if enough of the wording's words stand there in order.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablesight.llm.common import small_side, written
from tablesight.llm.page_text import shared_lines
from tablesight.llm.words import slices
from tablesight.sources.tables import read_table

RUN_WORDS = 3
#: Phrases that name a license by themselves; every place where they stand word for word counts.
PHRASES = [
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
]
#: Opening or usual sentences of notices, of which words may be missing, changed or put in between.
WORDINGS = [
    ("gpl-3", "under the terms of the gnu general public license as published by the free software foundation either version 3"),
    ("gpl-3", "gnu general public license version 3"),
    ("gpl-2", "under the terms of the gnu general public license as published by the free software foundation either version 2"),
    ("gpl-2", "gnu general public license version 2"),
    ("lgpl-3", "under the terms of the gnu lesser general public license as published by the free software foundation either version 3"),
    ("lgpl-3", "gnu lesser general public license version 3"),
    ("agpl-3", "gnu affero general public license version 3"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("apache-2", "licensed under the apache license version 2 0 you may not use this file except in compliance with the license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
    ("cc-by", "creative commons attribution 4 0 international license"),
    ("cc-by-sa", "creative commons attribution sharealike 4 0 international license"),
    ("cc-by-nc", "creative commons attribution noncommercial 4 0 international license"),
]
#: Share of a wording's runs that must vote for a span to be looked at, and of its words that must stand there in order.
MIN_VOTES, MIN_COVERAGE = 0.2, 0.75
#: Diagonals this many words apart belong to one notice.
NEIGHBOURS = 3
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
_STEPS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


def _words(text: str) -> list[bytes]:
    return text.encode("utf-8", "surrogatepass").translate(_LOWER).split()


def _runs(texts: list[str]) -> tuple[np.ndarray, list[np.ndarray]]:
    """Number of words of each text, and the hashes of its runs of three."""
    split = [_words(t) for t in texts]
    known = {w: xxhash.xxh64_intdigest(w) for w in {w for words in split for w in words}}
    out = []
    for words in split:
        h = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
        n = max(len(h) - RUN_WORDS + 1, 0)
        sums = sum((h[i : i + n] ^ (h[i : i + n] >> np.uint64(29))) * _STEPS[i] for i in range(RUN_WORDS)) if n else h[:0]
        out.append((sums ^ (sums >> np.uint64(32))).view(np.int64))
    return np.array([len(w) for w in split], np.int64), out


def word_runs(text: Column) -> Column:
    """Struct of ``n_words`` and ``runs``, the hashes of all runs of three words in order."""

    @F.arrow_udf("n_words long, runs array<long>")
    def hashed(texts: pa.Array) -> pa.Array:
        counts, runs = [np.zeros(0, np.int64)], []
        for part in slices(texts):
            n, found = _runs(part.to_pylist())
            counts.append(n)
            runs.extend(found)
        ends = np.concatenate([[0], np.cumsum([len(r) for r in runs])]).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*runs, np.zeros(0, np.int64)])))
        return pa.StructArray.from_arrays([pa.array(np.concatenate(counts)), lists], ["n_words", "runs"])

    return hashed(text)


def _templates(spark: SparkSession) -> DataFrame:
    rows = []
    for i, (label, text) in enumerate([*PHRASES, *WORDINGS]):
        _, (runs,) = _runs([text])
        rows += [(int(h), i, label, i < len(PHRASES), len(runs), at) for at, h in enumerate(runs)]
    return spark.createDataFrame(rows, "run long, template int, label string, exact boolean, size int, at int")


def aligned_notices(words: list[bytes], spans: list[tuple[int, int]]) -> tuple[set[str], float]:
    """Labels of the wordings that stand in the text, and the largest share of one found, from (template, start) spans.

    Where notices overlap, the one with the most words in place counts, so that a short wording does not
    name a license whose longer name holds it.
    """
    found, best = [], 0.0
    for template, start in spans:
        label, text = WORDINGS[template - len(PHRASES)]
        wording, low = text.encode().split(), max(start - NEIGHBOURS, 0)
        near = words[low : start + len(wording) + len(wording) // 2 + NEIGHBOURS]
        there = shared_lines(near, wording)
        best = max(best, len(there) / len(wording))
        if len(there) >= MIN_COVERAGE * len(wording):
            found.append((len(there), len(there) / len(wording), low + min(there), low + max(there), label))
    kept: list[tuple] = []
    for notice in sorted(found, reverse=True):
        if all(notice[3] < other[2] or other[3] < notice[2] for other in kept):
            kept.append(notice)
    return {notice[-1] for notice in kept}, best


def aligned_column(text: Column, spans: Column) -> Column:
    """Struct of the ``labels`` and the best ``share`` that :func:`aligned_notices` gives."""

    @F.arrow_udf("labels array<string>, share double")
    def aligned(texts: pa.Array, spans: pa.Array) -> pa.Array:
        found = [aligned_notices(_words(t), [(s["template"], s["start"]) for s in at]) for t, at in zip(texts.to_pylist(), spans.to_pylist(), strict=True)]
        return pa.StructArray.from_arrays([pa.array([sorted(labels) for labels, _ in found], pa.list_(pa.string())), pa.array([share for _, share in found], pa.float64())], ["labels", "share"])

    return aligned(text, spans)


def license_notices(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with the licenses it names.

    Columns: ``id_col``, ``n_words``, ``n_base`` (places of the exact phrases), ``first_word`` and ``last_word``
    (smallest and largest start of these, in words from 0; null without any), ``base_labels``,
    ``labels`` (these and the longer wordings'; both sorted and comma-joined) and ``score`` (largest share of a
    wording that stands in the text). Words are runs of letters and digits with A-Z in lower case. Null texts have no words; repeated rows stay.
    """
    spark = docs.sparkSession
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("key"), F.col(text_col).alias("text"))
    rows = texts.select("row", "id", "key", word_runs(F.col("text")).alias("w"))
    each = rows.select("row", "id", "key", "w.n_words", F.posexplode_outer("w.runs").alias("place", "run"))
    votes = each.join(F.broadcast(_templates(spark)), "run", "left").where("template is not null or place is null or place = 0")
    start = F.col("place") - F.col("at")
    diagonals = votes.groupBy("row", "id", "key", "n_words", "template", "label", "exact", "size", start.alias("start")).agg(F.count("*").alias("votes"))

    order = Window.partitionBy("row", "template").orderBy("start")
    apart = F.coalesce(F.col("exact") | (F.col("start") - F.lag("start").over(order) > NEIGHBOURS), F.lit(True))
    notices = diagonals.withColumn("apart", apart.cast("int")).withColumn("notice", F.sum("apart").over(order))
    notices = notices.groupBy("row", "id", "key", "n_words", "template", "label", "exact", "size", "notice").agg(F.min("start").alias("start"), (F.sum("votes") / F.col("size")).alias("share"))

    base = F.col("exact") & (F.col("share") == 1)
    span = F.when(~F.col("exact") & (F.col("share") >= MIN_VOTES), F.struct("template", "start"))
    found = notices.groupBy("row", "id", "key", "n_words").agg(
        F.count_if(base).alias("n_base"), F.min(F.when(base, F.col("start"))).cast("long").alias("first_word"), F.max(F.when(base, F.col("start"))).cast("long").alias("last_word"),
        F.collect_set(F.when(base, F.col("label"))).alias("base"), F.collect_list(span).alias("spans"),
    )
    found = written(found, "license-votes")

    # equal texts have equal spans, so texts are looked up by their hash
    spans = written(found.where(F.size("spans") > 0).select("key", "n_words", "spans").dropDuplicates(["key", "n_words"]), "license-spans")
    looked_at = texts.select("key", "text").join(small_side(spans), "key").select("key", "n_words", aligned_column(F.col("text"), F.col("spans")).alias("a"))
    aligned = looked_at.select("key", "n_words", "a.*").dropDuplicates(["key", "n_words"])
    both = found.join(aligned, ["key", "n_words"], "left")
    labels = F.array_union("base", F.coalesce("labels", F.array().cast("array<string>")))
    return both.select(
        F.col("id").alias(id_col), "n_words", "n_base", "first_word", "last_word", F.array_join(F.array_sort("base"), ",").alias("base_labels"),
        F.array_join(F.array_sort(labels), ",").alias("labels"), F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"),
    )


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices of all documents."""
    return license_notices(read_table(spark, tables_dir, "documents"))
