"""Calls whose answer was already known: the same request on data that has not been reloaded since."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_mark(events: DataFrame, marks: DataFrame, key: str, at: str) -> DataFrame:
    """``events`` with ``mark``: the time of the last of ``marks`` of their ``key`` at or before ``at``, else null.

    ``marks`` has the same two columns. A key's events are split by day, so a frequent key is never in one task; days before
    the event's own are looked up in a table of one row per key and day.
    """
    day = F.to_date(at)
    both = events.withColumn("_event", F.lit(True)).unionByName(marks.select(key, at).withColumn("_event", F.lit(False)), allowMissingColumns=True).withColumn("_day", day)
    so_far = Window.partitionBy(key, "_day").orderBy(at, "_event").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    same_day = both.withColumn("mark", F.max(F.when(~F.col("_event"), F.col(at))).over(so_far)).where("_event")

    days = events.select(key, day.alias("_day"), F.lit(None).cast("timestamp").alias("_at")).distinct().unionByName(marks.select(key, day.alias("_day"), F.col(at).alias("_at")))
    earlier = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    before = days.groupBy(key, "_day").agg(F.max("_at").alias("_at")).select(key, "_day", F.max("_at").over(earlier).alias("_before"))
    return same_day.join(before, [key, "_day"], "left").withColumn("mark", F.coalesce("mark", "_before")).drop("_day", "_event", "_before")


def repeated_calls(calls: DataFrame, reloads: DataFrame) -> DataFrame:
    """Per dataset and tool: calls, repeats and the time that stored results would have saved.

    ``calls`` has dataset, tool, request, ts, call_id and latency_ms, one row per call; ``reloads`` (dataset, ts) discard
    stored results. The first call of a request after each reload has to be answered, all later ones are repeats.
    """
    spent = F.when(F.abs("latency_ms") < float("inf"), F.col("latency_ms")).otherwise(0.0)
    known = latest_mark(calls.withColumn("latency_ms", spent), reloads, "dataset", "ts")
    first = F.min_by("latency_ms", F.struct("ts", "call_id"))
    requests = known.groupBy("dataset", "tool", "request", "mark").agg(F.count("*").alias("n"), F.sum("latency_ms").alias("all_ms"), first.alias("first_ms"))
    saved = F.when(F.col("n") > 1, F.col("all_ms") - F.col("first_ms")).otherwise(0.0)
    return requests.groupBy("dataset", "tool").agg(F.sum("n").alias("calls"), F.sum(F.col("n") - 1).alias("repeats"), F.sum(saved).alias("saved_ms"))
