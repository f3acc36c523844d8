"""A table of current rows that landed lines update, beside the history of their earlier versions.

Each load writes the ``current`` table anew as its next state and adds the versions it closed to ``history``. Readers take the
last complete state and only the history up to it, so a load that stops halfway leaves the store as it was.

Below the store folder: ``current`` (a row per key), ``history`` (earlier versions) and ``unkeyed`` (lines without a key).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesight.operators.versions import LINE_ORDER, row_versions
from tablesight.session import shared_dir
from tablesight.sources.landing import LINE_KEY


def _loads(spark: SparkSession, store: str) -> int:
    """Number of the last complete load; 0 before the first."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(os.path.join(store, "current"))
    found = folder.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(spark._jvm.org.apache.hadoop.fs.Path(folder, "load=*/_SUCCESS"))
    return max((int(f.getPath().getParent().getName().removeprefix("load=")) for f in found or []), default=0)


def _up_to(spark: SparkSession, store: str, table: str, load: int) -> DataFrame:
    return spark.read.parquet(os.path.join(store, table)).where(F.col("load") <= load).drop("load")


def merge_lines(lines: DataFrame, store: str, key: str, columns: list[str]) -> None:
    """Update the stored rows by newly landed ``lines`` (landed_at, src_file, line_no, ``key`` and the other ``columns``).

    Files must be merged in the order in which they landed; lines up to the one that made a key's current row change nothing.
    """
    spark = lines.sparkSession
    load = _loads(spark, store)
    lines = lines.select(*LINE_ORDER, key, *columns)
    unkeyed = lines.where(F.col(key).isNull()).dropDuplicates(LINE_KEY)
    rows = lines.where(F.col(key).isNotNull()).withColumns({"version": F.lit(None).cast("int"), "changed_columns": F.lit(None).cast("array<string>")})
    if load:
        unkeyed = unkeyed.join(_up_to(spark, store, "unkeyed", load), LINE_KEY, "left_anti")
        current = read_current(spark, store)
        made = current.select(key, F.struct(*LINE_ORDER).alias("_made"))
        new = rows.join(made, key, "left").where(F.col("_made").isNull() | (F.struct(*LINE_ORDER) > F.col("_made"))).drop("_made")
        rows = new.unionByName(current.select(*new.columns))
    unkeyed.write.mode("overwrite").parquet(os.path.join(store, "unkeyed", f"load={load + 1}"))
    shared_dir(spark)
    versions = row_versions(rows, key, columns).checkpoint()
    versions.where("valid_to is not null").write.mode("overwrite").parquet(os.path.join(store, "history", f"load={load + 1}"))
    versions.where("valid_to is null").write.mode("overwrite").parquet(os.path.join(store, "current", f"load={load + 1}"))


def read_current(spark: SparkSession, store: str) -> DataFrame:
    """One row per key."""
    return spark.read.parquet(os.path.join(store, "current", f"load={_loads(spark, store)}"))


def read_versions(spark: SparkSession, store: str) -> DataFrame:
    """All versions of all keys, current ones included."""
    return _up_to(spark, store, "history", _loads(spark, store)).unionByName(read_current(spark, store))


def read_unkeyed(spark: SparkSession, store: str) -> DataFrame:
    return _up_to(spark, store, "unkeyed", _loads(spark, store))
