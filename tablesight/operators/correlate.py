"""Pearson and Spearman correlation of numeric column pairs with pairwise deletion.

Pearson: one aggregation with ``corr`` / counts / variances per pair, over values that
are present and finite in both columns of the pair.

Spearman: ranks are per pair (each pair keeps its own rows). Ranking a column globally
would put it in one window partition, so ranks are computed distributively: value counts
per (pair, side, value); per (pair, side) cut points from ``percentile_approx`` split
values into ranges; a range's offset is the count of all lower ranges (a small window
over range totals); inside a range a running sum gives each value's average rank. Ranks
join back to rows on (pair, side, value) and Pearson of the ranks is taken.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RANGES = 64


def strength(r) -> F.Column:
    a = F.abs(r)
    return F.when(a >= 0.9, "very strong").when(a >= 0.7, "strong").when(a >= 0.5, "moderate").otherwise("weak")


def direction(r) -> F.Column:
    return F.when(r > 0, "positive").otherwise("negative")


def pairs_of(columns: list[str]) -> list[tuple[str, str]]:
    return list(itertools.combinations(columns, 2))


def pearson(df: DataFrame, columns: list[str], min_n: int = 10) -> DataFrame:
    """column_a, column_b, n, r for every pair (a before b); finite values, both present."""
    if len(columns) < 2:
        return df.sparkSession.createDataFrame([], "column_a string, column_b string, n bigint, r double")
    aggs = []
    pairs = pairs_of(columns)
    for i, (a, b) in enumerate(pairs):
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        xa, xb = F.when(both, F.col(a)), F.when(both, F.col(b))
        aggs += [
            F.count_if(both).alias(f"n{i}"),
            F.corr(xa, xb).alias(f"r{i}"),
            F.var_pop(xa).alias(f"va{i}"),
            F.var_pop(xb).alias(f"vb{i}"),
        ]
    wide = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(a).alias("column_a"),
                F.lit(b).alias("column_b"),
                F.col(f"n{i}").alias("n"),
                F.col(f"r{i}").alias("r"),
                ((F.col(f"va{i}") > 0) & (F.col(f"vb{i}") > 0)).alias("varies"),
            )
            for i, (a, b) in enumerate(pairs)
        ]
    )
    long = wide.select(F.inline(rows))
    return long.where((F.col("n") >= min_n) & F.col("varies") & F.col("r").isNotNull()).select(
        "column_a", "column_b", "n", F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("r"))).alias("r")
    )


def average_ranks(values: DataFrame, group: list[str], value: str = "v") -> DataFrame:
    """(group..., v, rank) with the average 1-based rank of each distinct value per group.

    No window spans a whole group: groups are cut into value ranges first.
    """
    counts = values.groupBy(*group, value).agg(F.count(F.lit(1)).alias("__c"))
    probs = [i / RANGES for i in range(1, RANGES)]
    cuts = values.groupBy(*group).agg(F.percentile_approx(value, probs, 10000).alias("__cuts"))
    ranged = counts.join(F.broadcast(cuts), group).withColumn(
        "__range", F.size(F.filter("__cuts", lambda c: c < F.col(value)))
    )
    totals = ranged.groupBy(*group, "__range").agg(F.sum("__c").alias("__rc"))
    w_off = Window.partitionBy(*group).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("__off", F.coalesce(F.sum("__rc").over(w_off), F.lit(0))).drop("__rc")
    w_in = Window.partitionBy(*group, "__range").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    ranked = ranged.join(offsets, group + ["__range"]).withColumn("__cum", F.sum("__c").over(w_in))
    # values ranked off+cum-c+1 .. off+cum share their average
    avg_rank = F.col("__off") + F.col("__cum") - (F.col("__c") - 1) / 2.0
    return ranked.select(*group, value, avg_rank.alias("rank"))


def spearman(df: DataFrame, columns: list[str], key: list[str], min_n: int = 10, checkpoint: bool = True) -> DataFrame:
    """column_a, column_b, n, rho for every pair; per-pair average ranks, pairwise deletion.

    ``df`` holds the numeric columns (null where absent or not finite) and a row key.
    """
    pairs = pairs_of(columns)
    if not pairs:
        return df.sparkSession.createDataFrame([], "column_a string, column_b string, n bigint, rho double")
    rows = F.array(
        *[
            F.struct(F.lit(i).alias("pair"), F.col(a).alias("va"), F.col(b).alias("vb"))
            for i, (a, b) in enumerate(pairs)
        ]
    )
    long = df.select(*key, F.inline(rows)).where(F.col("va").isNotNull() & F.col("vb").isNotNull())
    if checkpoint:
        # every rank step reads these pair rows: materialise them once in the shared
        # checkpoint folder instead of re-deriving them from the source per step
        from tablesight.session import shared_dir

        shared_dir(df.sparkSession)
        long = long.checkpoint(eager=True)
    sides = long.select("pair", F.lit(0).alias("side"), F.col("va").alias("v")).unionByName(
        long.select("pair", F.lit(1).alias("side"), F.col("vb").alias("v"))
    )
    ranks = average_ranks(sides, ["pair", "side"])
    ra = ranks.where(F.col("side") == 0).select("pair", F.col("v").alias("va"), F.col("rank").alias("ra"))
    rb = ranks.where(F.col("side") == 1).select("pair", F.col("v").alias("vb"), F.col("rank").alias("rb"))
    joined = long.join(ra, ["pair", "va"]).join(rb, ["pair", "vb"])
    per_pair = joined.groupBy("pair").agg(
        F.count(F.lit(1)).alias("n"),
        F.corr("ra", "rb").alias("rho"),
        F.var_pop("ra").alias("v1"),
        F.var_pop("rb").alias("v2"),
    )
    names = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a, b in pairs])
    return per_pair.where((F.col("n") >= min_n) & (F.col("v1") > 0) & (F.col("v2") > 0)).select(
        F.element_at(names, F.col("pair") + 1)["a"].alias("column_a"),
        F.element_at(names, F.col("pair") + 1)["b"].alias("column_b"),
        "n",
        F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("rho"))).alias("rho"),
    )


def strongest(df: DataFrame, score: str, threshold: float = 0.3, top: int = 20) -> DataFrame:
    """Pairs with |score| >= threshold, strongest first (ties by names), first ``top``."""
    return (
        df.where(F.abs(F.col(score)) >= threshold)
        .withColumn("strength", strength(F.col(score)))
        .withColumn("direction", direction(F.col(score)))
        .orderBy(F.abs(F.col(score)).desc(), F.col("column_a"), F.col("column_b"))
        .limit(top)
    )
