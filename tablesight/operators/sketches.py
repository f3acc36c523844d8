"""Mergeable distinct-count sketches stored per day.

Per-day HLL sketches (binary, a few KB each) are the stored state: a new day adds its
own sketches, and any span is answered by ``hll_union_agg`` over stored sketches without
rescanning the calls. Sketches in list/set mode are exact for small counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LG_K = 14


def daily_session_sketches(calls: DataFrame, lg_k: int = LG_K) -> DataFrame:
    """(dataset, day, calls, sketch) per dataset and UTC day."""
    return calls.groupBy("dataset", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("calls"), F.hll_sketch_agg("session_id", lg_k).alias("sketch")
    )


def _exists(spark: SparkSession, path: str) -> bool:
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


def _add_arrivals(spark: SparkSession, calls: DataFrame, path: str, arrival: str, lg_k: int) -> DataFrame:
    if _exists(spark, path):
        newest = spark.read.parquet(path).agg(F.max("arrived")).first()[0]
        calls = calls if newest is None else calls.where(F.col(arrival) > F.lit(newest))
    new = calls.groupBy("dataset", F.to_date("ts").alias("day")).agg(F.count("*").alias("calls"), F.hll_sketch_agg("session_id", lg_k).alias("sketch"), F.max(arrival).alias("arrived"))
    new.write.mode("append").parquet(path)
    parts = spark.read.parquet(path)
    return parts.groupBy("dataset", "day").agg(F.sum("calls").alias("calls"), F.hll_union_agg("sketch").alias("sketch"))


def append_daily_sketches(spark: SparkSession, calls: DataFrame, path: str, lg_k: int = LG_K, arrival: str | None = None) -> DataFrame:
    """Add calls to the stored sketches; returns the whole table, one row per dataset and day.

    With ``arrival``, the column that tells when a call was logged, only calls logged after all stored ones are read, and
    their sketches are added to those of their days. They may be passed alone or within the whole log.
    Without it, ``calls`` must hold all calls of each day in it: days that are new or have other calls than when they were stored are
    sketched anew.
    """
    if arrival:
        return _add_arrivals(spark, calls, path, arrival, lg_k)
    days = calls.withColumn("day", F.to_date("ts"))
    if _exists(spark, path):
        stored = spark.read.parquet(path).groupBy(F.col("day").alias("of")).agg(F.sum("calls").alias("had"))
        now = days.groupBy("day").agg(F.count(F.lit(1)).alias("has"))
        changed = now.join(stored, F.col("day").eqNullSafe(F.col("of")), "left").where(~F.col("has").eqNullSafe(F.col("had")))
        days = days.join(F.broadcast(spark.createDataFrame(changed.select("day").collect(), "day date")), "day", "left_semi")
    new = days.groupBy("dataset", "day").agg(
        F.count(F.lit(1)).alias("calls"), F.hll_sketch_agg("session_id", lg_k).alias("sketch")
    )
    new.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)
    return spark.read.parquet(path)


def read_daily_sketches(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def merge_daily_sketches(sketches: DataFrame) -> DataFrame:
    """Per-day estimates plus one whole-span row per dataset (day null) from the union
    of its daily sketches."""
    daily = sketches.select("dataset", "day", "calls", F.hll_sketch_estimate("sketch").alias("approx_sessions"))
    span = sketches.groupBy("dataset").agg(
        F.sum("calls").alias("calls"), F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_sessions")
    )
    return daily.unionByName(span.select("dataset", F.lit(None).cast("date").alias("day"), "calls", "approx_sessions"))
