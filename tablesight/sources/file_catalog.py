"""A stored catalog of the data files in shared folders, kept in step with their listings.

After each listing new and changed files are loaded, unchanged ones keep their dataset as it is, and those of removed
files go. Every listing writes the whole catalog anew as its next version, and readers take the last
complete one: a run that stops halfway leaves the catalog as it was, and may simply be repeated.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablesight.sources.listing import is_data_file

_STATE = ["sha256", "size_bytes", "modified_at"]
CATALOG = "root string, path string, first_loaded_at timestamp, last_loaded_at timestamp, loads int, sha256 string, size_bytes long, modified_at timestamp, row_count long, columns array<struct<name:string,type:string,null_pct:double,cardinality:bigint>>"

#: Gives (path, row_count, columns) for those of the given (path) rows that can be read.
Loader = Callable[[DataFrame], DataFrame]


def same_content(sha256: tuple[Column, Column], size: tuple[Column, Column], modified: tuple[Column, Column]) -> Column:
    """Whether two sightings of a file hold the same: by hash if both have one, else by size and time."""
    both = sha256[0].isNotNull() & sha256[1].isNotNull()
    return F.when(both, sha256[0] == sha256[1]).otherwise((size[0] == size[1]) & (modified[0] == modified[1]))


def apply_listing(catalog: DataFrame, listing: DataFrame, load: Loader | None = None) -> DataFrame:
    """The catalog after one listing of each root in ``listing``; other roots keep their files.

    If a listing holds a path twice, the entry with the greatest ``entry_id`` counts.
    """
    held = [c for c in catalog.columns if c not in ("root", "path")]
    newest = listing.where(is_data_file(F.col("root"), F.col("path"))).groupBy("root", "path").agg(F.max_by(F.struct("listed_at", *_STATE), "entry_id").alias("now"))
    both = newest.join(catalog.select("root", "path", F.struct(*held).alias("old")), ["root", "path"], "left")
    same = F.coalesce(same_content(*[(F.col(f"old.{c}"), F.col(f"now.{c}")) for c in _STATE]), F.lit(False))
    files = both.withColumn("load", ~same)
    if load is None:
        found = files.withColumns({"row_count": F.lit(None).cast("long"), "columns": F.lit(None).cast(catalog.schema["columns"].dataType)})
    else:
        found = files.join(load(files.where("load").select("path").distinct()), "path", "left")
    kept = {
        "first_loaded_at": F.coalesce("old.first_loaded_at", "now.listed_at"),
        "last_loaded_at": F.when(F.col("load"), F.col("now.listed_at")).otherwise(F.col("old.last_loaded_at")),
        "loads": (F.coalesce("old.loads", F.lit(0)) + F.col("load").cast("int")).cast("int"),
        **{c: F.col(f"now.{c}") for c in _STATE},
        **{c: F.when(F.col("load"), F.col(c)).otherwise(F.col(f"old.{c}")) for c in ("row_count", "columns")},
    }
    current = found.select("root", "path", *[v.alias(k) for k, v in kept.items()])
    return current.unionByName(catalog.join(listing.select("root").distinct(), "root", "left_anti"))


def _versions(spark: SparkSession, store: str) -> list[int]:
    """Numbers of the complete versions, ascending."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(os.path.join(store, "catalog"))
    found = folder.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(spark._jvm.org.apache.hadoop.fs.Path(folder, "version=*/_SUCCESS"))
    return sorted(int(f.getPath().getParent().getName().removeprefix("version=")) for f in found or [])


def read_catalog(spark: SparkSession, store: str) -> DataFrame:
    """The catalog after the last listing that was applied in full; empty before the first."""
    versions = _versions(spark, store)
    return spark.read.schema(CATALOG).parquet(os.path.join(store, "catalog", f"version={versions[-1]}")) if versions else spark.createDataFrame([], CATALOG)


def sync_catalog(listings: DataFrame, store: str, load: Loader | None = None) -> DataFrame:
    """Apply all ``listings`` to the stored catalog, each root's in the order of ``listed_at``; returns the catalog.

    Roots advance together, so there are as many steps as the root with the most listings has.
    """
    spark = listings.sparkSession
    times = listings.select("root", "listed_at").distinct().withColumn("step", F.row_number().over(Window.partitionBy("root").orderBy("listed_at"))).persist()
    for step in range(1, (times.agg(F.max("step")).first()[0] or 0) + 1):
        listing = listings.join(F.broadcast(times.where(F.col("step") == step).drop("step")), ["root", "listed_at"])
        version = (_versions(spark, store) or [0])[-1] + 1
        apply_listing(read_catalog(spark, store), listing, load).write.mode("overwrite").parquet(os.path.join(store, "catalog", f"version={version}"))
    times.unpersist()
    return read_catalog(spark, store)
