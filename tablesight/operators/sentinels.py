"""Column types once values such as TBD or 999, which stand for missing data, count as nulls."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesight.functions import types as ty
from tablesight.operators.quality import SENTINEL_SHAPE, SENTINEL_WORDS

#: Share of a column's values that a sentinel holds at least, and in how many columns.
MIN_SHARE, MIN_COLUMNS = 0.005, 2


def looks_missing(value: Column) -> Column:
    return F.length(value).between(1, 12) & (F.lower(value).isin(SENTINEL_WORDS) | value.rlike(SENTINEL_SHAPE))


def sentinels_of(freq: DataFrame) -> DataFrame:
    """(token): sentinel-like values that are frequent in two columns or more, from (column_name, value, count) rows."""
    filled = freq.groupBy("column_name").agg(F.sum("count").alias("filled"))
    frequent = freq.where(looks_missing(F.col("value"))).join(filled, "column_name").where(F.col("count") >= MIN_SHARE * F.col("filled"))
    return frequent.groupBy(F.col("value").alias("token")).agg(F.count("*").alias("columns")).where(F.col("columns") >= MIN_COLUMNS).select("token")


def types_without_sentinels(freq: DataFrame, columns: list[str]) -> DataFrame:
    """One row per column: type_before, type_after, sentinel_count, non_null_after and violations_after.

    Works on the counts of distinct values (column_name, value, count), so the rows are read once. A sentinel counts as missing in
    every column, also where it is rare. A column without values is integer.
    """
    freq = freq.select("column_name", "value", "count").checkpoint()
    ranked = freq.join(F.broadcast(sentinels_of(freq)), F.col("value") == F.col("token"), "left").withColumn("rank", ty.type_rank("value"))
    missing, n = F.col("token").isNotNull(), F.col("count")

    def total(which: Column) -> Column:
        return F.coalesce(F.sum(F.when(which, n)), F.lit(0))

    per_rank = F.array(*[total(~missing & (F.col("rank") == r)) for r in range(len(ty.TYPE_NAMES))])
    found = ranked.groupBy("column_name").agg(F.max("rank").alias("before"), F.max(F.when(~missing, F.col("rank"))).alias("after"), total(missing).alias("sentinels"), total(~missing).alias("left"), per_rank.alias("own"))
    names = freq.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    zero = F.lit(0).cast("long")
    fitting = F.coalesce(F.get("own", F.coalesce("after", F.lit(0))), zero)
    return names.join(found, "column_name", "left").select(
        "column_name", ty.type_name("before").alias("type_before"), ty.type_name("after").alias("type_after"), F.coalesce("sentinels", zero).alias("sentinel_count"),
        F.coalesce("left", zero).alias("non_null_after"), (F.coalesce("left", zero) - fitting).alias("violations_after"),
    )
