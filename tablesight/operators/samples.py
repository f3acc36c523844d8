"""Samples of rows: head / tail by a named order, seeded, unseeded and bounded uniform.

Row order in Spark is not file order, so head and tail always name their order. All
samples here are top-n selections (``orderBy(...).limit(n)``): each task keeps its own
first n rows and only n rows per task meet in the final merge.
"""

from __future__ import annotations

import math
import random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def head(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    return df.orderBy(*order).limit(n)


def head_tail(df: DataFrame, key: str, n: int, cols: list[str]) -> DataFrame:
    """The n rows with the smallest key (part=head) and the n with the largest (part=tail)."""
    h = df.orderBy(F.col(key).asc()).limit(n).select(F.lit("head").alias("part"), *cols)
    t = df.orderBy(F.col(key).desc()).limit(n).select(F.lit("tail").alias("part"), *cols)
    return h.unionByName(t)


def seeded_hash(seed: int | str, key: Column) -> Column:
    """Lower-case hex MD5 of ``"<seed>:<key>"``: a sampling order independent of layout."""
    return F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))


def seeded_sample(df: DataFrame, key: str, n: int, seed: int = 42) -> DataFrame:
    """The n rows with the smallest seeded hash: the same rows on every run and layout."""
    return df.withColumn("h", seeded_hash(seed, F.col(key))).orderBy(F.col("h").asc(), F.col(key).asc()).limit(n)


def random_sample(df: DataFrame, n: int, seed: int | None = None) -> DataFrame:
    """min(n, rows) rows drawn uniformly without replacement (a new draw per seed)."""
    s = seed if seed is not None else random.randrange(1 << 30)
    return df.orderBy(F.rand(s)).limit(n)


def uniform_sample(df: DataFrame, n: int, key: list[str] | None, seed: int | None = None) -> DataFrame:
    """Exactly min(N, n) distinct rows, uniformly, by the smallest seeded hash of the key.

    Without a key each row gets an independent uniform draw. A counting pass gives N; rows whose hash falls below a threshold holding about
    n + 8 * sqrt(n) expected rows pass a cheap filter, and the n smallest hashes among
    them are kept. When N <= n all rows are returned.
    """
    total = df.count()
    if total <= n:
        return df
    s = seed if seed is not None else random.randrange(1 << 30)
    if key:
        u = (F.xxhash64(F.lit(s), *[F.col(k) for k in key]).bitwiseAND(F.lit((1 << 62) - 1))) / F.lit(float(1 << 62))
    else:
        # rows without a key (identical copies allowed): an independent draw per row
        u = F.rand(s)
    frac = min(1.0, (n + 8 * math.sqrt(n) + 16) / total)
    return (
        df.withColumn("__u", u)
        .where(F.col("__u") < F.lit(frac))
        .orderBy("__u", *(key or []))
        .limit(n)
        .drop("__u")
    )
