"""Interpolated modified Kneser-Ney models of how words are spelled.

A word is read as its characters between two spaces, and n-grams stay within the word, so that
the probability of a text is the product of its words' probabilities and only distinct words need
scoring. The empty word stands for the end of a text. Unseen characters share the mass that
remains evenly over all Unicode characters, so every text has a probability above zero.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesight.llm.common import written
from tablesight.llm.sorted_arrays import SortedArrays

CHARACTERS = 1_112_064
PROBABILITY, BACKOFF = 0, 1
_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3], np.uint64)


def _spelled(word: Column, order: int) -> Column:
    """Each character of a word with up to ``order`` - 1 characters before it."""

    @F.arrow_udf("array<string>")
    def spell(words: pa.Array) -> pa.Array:
        texts = (f" {w} " for w in words.to_pylist())
        return pa.array([[t[max(0, i - order) : i] for i in range(2, len(t) + 1)] for t in texts], pa.list_(pa.string()))

    return spell(word)


def _discount(count: Column) -> Column:
    return F.when(count == 1, F.col("d1")).when(count == 2, F.col("d2")).otherwise(F.col("d3"))


def _discounts(level: DataFrame) -> DataFrame:
    """The three discounts of each model, from how many n-grams occur one to four times."""
    of = level.groupBy("model").agg(*[F.sum((F.col("n") == k).cast("double")).alias(f"t{k}") for k in (1, 2, 3, 4)])
    y = F.col("t1") / (F.col("t1") + 2 * F.col("t2"))
    ds = [F.coalesce(F.least(F.greatest(k - (k + 1) * y * F.try_divide(F.col(f"t{k + 1}"), F.col(f"t{k}")), F.lit(0.1)), F.lit(k - 0.1)), F.lit(k * 0.5)) for k in (1, 2, 3)]
    return of.where("t1 > 0").select("model", *[d.alias(f"d{k}") for k, d in enumerate(ds, 1)])


def fit(words: DataFrame, order: int) -> DataFrame:
    """Model table of (model, word, n) counts: (model, kind, gram, value) with log10 values.

    ``kind`` is PROBABILITY for the last character of ``gram`` after the others, or BACKOFF for the
    weight of the shorter context after ``gram``.
    """
    grams = words.select("model", "n", F.explode(_spelled(F.col("word"), order)).alias("gram"))
    seen = written(grams.groupBy("model", "gram").agg(F.sum("n").alias("n")), "spelling-counts")

    levels = {order: seen.where(F.length("gram") == order)}
    for m in range(order - 1, 0, -1):  # below the top, what counts is how many characters precede
        follows = levels[m + 1].groupBy("model", F.expr("substring(gram, 2)").alias("gram")).agg(F.count("*").alias("n"))
        levels[m] = written(follows.unionByName(seen.where(F.length("gram") == m)), "spelling-level")

    tables, shorter = [], None
    for m in range(1, order + 1):
        level = levels[m].withColumn("context", F.substring("gram", 1, m - 1)).join(_discounts(levels[m]), "model", "left").fillna({"d1": 0.5, "d2": 1.0, "d3": 1.5})
        taken = _discount(F.col("n"))
        contexts = level.groupBy("model", "context").agg(F.sum("n").alias("total"), F.sum(taken).alias("freed"))
        level = level.join(contexts, ["model", "context"])
        if shorter is None:
            level = level.withColumn("below", F.lit(1 / CHARACTERS))
        else:
            below = shorter.select(F.col("model").alias("of"), F.col("gram").alias("end"), F.col("p").alias("below"))
            level = level.join(below, (F.col("model") == F.col("of")) & (F.expr("substring(gram, 2)") == F.col("end")))
        shorter = written(level.select("model", "gram", "context", ((F.col("n") - taken + F.col("freed") * F.col("below")) / F.col("total")).alias("p"), (F.col("freed") / F.col("total")).alias("back")), "spelling-model")
        tables.append(shorter.select("model", F.lit(PROBABILITY).alias("kind"), "gram", F.log10("p").alias("value")))
        tables.append(shorter.groupBy("model", F.col("context").alias("gram")).agg(F.log10(F.max("back")).alias("value")).select("model", F.lit(BACKOFF).alias("kind"), "gram", "value"))
    out = tables[0]
    for t in tables[1:]:
        out = out.unionByName(t)
    return out


def _mixed(sums: np.ndarray, kind: int) -> np.ndarray:
    x = sums + np.uint64(0x632BE59BD9B4E019 * (kind + 1) & 0xFFFFFFFFFFFFFFFF)
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return (x ^ (x >> np.uint64(29))).view(np.int64)


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64) + np.uint64(1)


def gram_keys(grams: list[str], kinds: np.ndarray) -> np.ndarray:
    """Hash of each n-gram under which a model's arrays hold it."""
    sums = np.zeros(len(grams), np.uint64)
    for back in range(max(map(len, grams), default=0)):
        has = np.fromiter((len(g) > back for g in grams), bool, len(grams))
        sums[has] += _code_points("".join(g[-1 - back] for g in grams if len(g) > back)) * _MULTIPLIERS[back]
    return np.where(kinds == PROBABILITY, _mixed(sums, PROBABILITY), _mixed(sums, BACKOFF))


def word_log10(words: list[str], model: SortedArrays, order: int, at_once: int = 50_000) -> np.ndarray:
    """log10 probability of each word."""
    out = np.zeros(len(words))
    for at in range(0, len(words), at_once):
        part = words[at : at + at_once]
        out[at : at + at_once] = _score(part, model, order)
    return out


def _score(words: list[str], model: SortedArrays, order: int) -> np.ndarray:
    chars = _code_points("".join(f" {w} " for w in words))
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 2
    starts = np.cumsum(sizes) - sizes
    place = np.arange(len(chars)) - np.repeat(starts, sizes)
    sums = [np.zeros(len(chars), np.uint64)]  # of the last m characters, or of all since the word's start
    for m in range(order):
        more = np.zeros(len(chars), np.uint64)
        more[m:] = chars[: len(chars) - m] * _MULTIPLIERS[m]
        sums.append(sums[-1] + np.where(place >= m, more, np.uint64(0)))
    value, left = np.zeros(len(chars)), np.flatnonzero(place > 0)
    for m in range(order, 0, -1):
        now = left[place[left] + 1 >= m]
        found = model.find(_mixed(sums[m][now], PROBABILITY))
        hit = ~np.isnan(found)
        value[now[hit]] += found[hit]
        missed = now[~hit]
        value[missed] += model.find(_mixed(sums[m - 1][missed - 1], BACKOFF), 0.0)
        left = np.concatenate([left[place[left] + 1 < m], missed])
    value[left] -= np.log10(CHARACTERS)
    return np.add.reduceat(value, starts)
