"""Profiles of each day's landed rows, stored as they arrive and read back as a history with drift.

Each micro-batch is loaded into the typed table and kept as cleaned lines below its day. The days that it touched are then
profiled anew from all their lines, so a day may arrive in several batches. Lines are stored by day and batch and
profiles by day, both with overwrite: a batch that is replayed changes nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tablesight.functions import types as ty
from tablesight.operators.columns import cells_long
from tablesight.sources.ingest import dealt, gathered, ingest_landed
from tablesight.sources.landing import TEXT_COLUMNS, clean_lines

#: Points of null share from which on a change counts as drift.
NULL_DRIFT = 1.0


def daily_column_profiles(lines: DataFrame, columns: list[str]) -> DataFrame:
    """(batch_date, column_name, row_count, type_rank, null_pct, cardinality) of cleaned lines with their ``batch_date``."""
    values = cells_long(lines, columns, ["batch_date"]).groupBy("batch_date", "column_name", "value").agg(F.count("*").alias("n"))
    nulls = F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0))
    return values.withColumn("rank", ty.type_rank("value")).groupBy("batch_date", "column_name").agg(
        F.sum("n").alias("row_count"), F.coalesce(F.max("rank"), F.lit(ty.INTEGER)).alias("type_rank"),
        F.round(100 * nulls / F.sum("n"), 1).alias("null_pct"), F.count("value").alias("cardinality"),
    )


def store_batch(batch: DataFrame, batch_id: int, state_dir: str, dataset: str, columns: list[str]) -> None:
    """Load one micro-batch and profile the days it touches."""
    spark, batch = batch.sparkSession, batch.persist()
    lines_path = os.path.join(state_dir, "lines")
    cleaned_lines = clean_lines(batch, columns, keep=["landed_at"]).persist()
    ingest_landed(spark, batch, dataset, os.path.join(state_dir, "store"), columns, lines=cleaned_lines)
    lines = cleaned_lines.withColumns({"batch_date": F.to_date("landed_at"), "batch_id": F.lit(batch_id)})
    gathered(lines, "batch_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_date", "batch_id").parquet(lines_path)
    days = [r.day for r in batch.select(F.to_date("landed_at").alias("day")).distinct().collect()]
    # the days' other lines came with earlier batches; only those are read back
    earlier = spark.read.parquet(lines_path).where(F.col("batch_id") != batch_id)
    whole = lines.unionByName(earlier).where(F.col("batch_date").isin(days)).drop("batch_id", "landed_at").distinct()
    profiles = daily_column_profiles(whole, columns)
    dealt(profiles, "batch_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_date").parquet(os.path.join(state_dir, "profiles"))
    cleaned_lines.unpersist()
    batch.unpersist()


def start_daily_profiles(spark: SparkSession, source_dir: str, schema: T.StructType, state_dir: str, dataset: str = "service_requests", columns: list[str] | None = None) -> StreamingQuery:
    """Start the stream over all files that have landed; its checkpoint and tables lie below ``state_dir``."""

    def run(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            store_batch(batch, batch_id, state_dir, dataset, columns or TEXT_COLUMNS)

    stream = spark.readStream.schema(schema).parquet(source_dir)
    return stream.writeStream.foreachBatch(run).option("checkpointLocation", os.path.join(state_dir, "checkpoint")).trigger(availableNow=True).start()


def profile_history(spark: SparkSession, state_dir: str) -> DataFrame:
    """One row per day and column: its profile, the table's type up to that day, and how it differs from the day before.

    A new type is ``breaking``, a null share that moved by a point or more ``additive``, else the column is ``identical``.
    """
    by_day = Window.partitionBy("column_name").orderBy("batch_date")
    stored = spark.read.parquet(os.path.join(state_dir, "profiles")).withColumn("logical_type", ty.type_name("type_rank"))
    history = stored.withColumns(
        {
            "table_type": ty.type_name(F.max("type_rank").over(by_day)),
            "previous_type": F.lag("logical_type").over(by_day),
            "null_pct_change": F.round(F.col("null_pct") - F.lag("null_pct").over(by_day), 1),
        }
    )
    drift = F.when(F.col("previous_type") != F.col("logical_type"), "breaking").when(F.abs("null_pct_change") >= NULL_DRIFT, "additive").otherwise("identical")
    return history.select(
        "batch_date", "column_name", "row_count", "logical_type", "null_pct", "cardinality", "table_type", "previous_type", "null_pct_change",
        F.when(F.col("previous_type").isNotNull(), drift).alias("drift"),
    )
