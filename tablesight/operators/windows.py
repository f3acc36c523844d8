"""Event-log windows: repeated-call bursts and steady paging loops per (tool, dataset).

A trailing two-minute RANGE window per key. A hot key would put all of its calls in one
window partition, so calls are also split by hour: each (key, hour) partition carries
the last two minutes of the previous hour as context rows, which fill the windows but are
not emitted. Partitions are bounded by one hour of one key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WINDOW_SECONDS = 120
SLICE_SECONDS = 3600
BURST_LIMIT = 10
LOOP_CALLS = 5


def loop_warnings(calls: DataFrame, key: list[str] | None = None) -> DataFrame:
    """excessive_calls when > 10 calls of a key fall in the trailing 120 s (ordered by
    ts then call_id); else pagination_loop for get_rows when the last 5 offsets rise by
    at most 2 distinct steps. Input: one row per call (call_id, tool, dataset, ts,
    row_offset)."""
    key = key or ["tool", "dataset"]
    win_us = WINDOW_SECONDS * 1_000_000
    slice_us = SLICE_SECONDS * 1_000_000
    us = F.unix_micros(F.col("ts"))
    base = calls.withColumn("__us", us).withColumn("__slice", F.floor(F.col("__us") / slice_us))
    own = base.withColumn("__ctx", F.lit(False))
    # rows in the last 120 s of a slice also serve as context of the next slice
    ctx = (
        base.where(F.col("__us") >= (F.col("__slice") + 1) * slice_us - win_us)
        .withColumn("__slice", F.col("__slice") + 1)
        .withColumn("__ctx", F.lit(True))
    )
    rows = own.unionByName(ctx)
    # null dataset is its own key value: partition on a null-safe stand-in
    part = [F.coalesce(F.col(k).cast("string"), F.lit("\u0000null")) for k in key]
    rows = rows.withColumns({f"__k{i}": p for i, p in enumerate(part)})
    pk = [f"__k{i}" for i in range(len(key))] + ["__slice"]
    w_range = Window.partitionBy(*pk).orderBy("__us").rangeBetween(-win_us, 0)
    w_peers_after = Window.partitionBy(*pk, "__us").orderBy(F.col("call_id").desc()).rowsBetween(
        Window.unboundedPreceding, 0
    )
    w_order = Window.partitionBy(*pk).orderBy("__us", "call_id")
    rows = rows.withColumn("__in_range", F.count(F.lit(1)).over(w_range)).withColumn(
        "__after", F.count(F.lit(1)).over(w_peers_after) - 1
    )
    rows = rows.withColumn("window_count", (F.col("__in_range") - F.col("__after")).cast("bigint"))
    offs = [F.coalesce(F.lag("row_offset", i).over(w_order), F.lit(0)) if i else F.coalesce(F.col("row_offset"), F.lit(0)) for i in range(LOOP_CALLS)]
    rows = rows.withColumn("__offs", F.array(*reversed(offs)))
    diffs = F.transform(F.sequence(F.lit(1), F.lit(LOOP_CALLS - 1)), lambda i: F.element_at("__offs", i + 1) - F.element_at("__offs", i))
    steady = F.forall(diffs, lambda d: d > 0) & (F.size(F.array_distinct(diffs)) <= 2)
    warning = (
        F.when(F.col("window_count") > BURST_LIMIT, F.lit("excessive_calls"))
        .when((F.col("tool") == "get_rows") & (F.col("window_count") >= LOOP_CALLS) & steady, F.lit("pagination_loop"))
    )
    return (
        rows.where(~F.col("__ctx"))
        .withColumn("warning", warning)
        .where(F.col("warning").isNotNull())
        .select("call_id", "tool", "dataset", "ts", "window_count", "warning")
    )
