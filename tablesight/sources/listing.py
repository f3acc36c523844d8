"""Folder listings: which files to index, and what changed between listings.

A listing is the set of entries of one root at one ``listed_at``. Both jobs are joins
and windows over listing entries; the files themselves are never opened.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablesight.operators.columns import top_k

DATA_EXTENSIONS = [".csv", ".tsv", ".xlsx", ".xls", ".parquet", ".jsonl", ".ndjson"]
SKIP_PARTS = [
    "node_modules/", ".git/", "__pycache__/", ".venv/", "venv/", ".tox/", ".pytest_cache/",
    "dist/", "build/", ".eggs/",
]
MAX_FILE_BYTES = 50 * 1024 * 1024
MAX_FILES = 20


def extension(path) -> F.Column:
    """Lower-case extension (with the dot) from the last dot of the file name, else null."""
    name = F.regexp_extract(path, r"([^/]*)$", 1)
    ext = F.regexp_extract(name, r"(\.[^.]*)$", 1)
    return F.when(ext != "", F.lower(ext))


def is_data_file(root: F.Column, path: F.Column) -> F.Column:
    """Whether a path has a data file's extension and lies in no tool folder below the root."""
    rel = F.when(path.startswith(root), F.substring(path, F.length(root) + 1, F.length(path))).otherwise(path)
    return F.coalesce(extension(path).isin(DATA_EXTENSIONS), F.lit(False)) & ~reduce(or_, [F.contains(rel, F.lit(s)) for s in SKIP_PARTS])


def latest_listing(listing: DataFrame) -> DataFrame:
    latest = listing.groupBy("root").agg(F.max("listed_at").alias("listed_at"))
    return listing.join(latest, ["root", "listed_at"])


def discover_files(listing: DataFrame, max_bytes: int = MAX_FILE_BYTES, max_files: int = MAX_FILES) -> DataFrame:
    """Data files of each root's latest listing, skipping tool folders and big files,
    the ``max_files`` smallest per root (ties by path)."""
    entries = latest_listing(listing)
    kept = entries.where(is_data_file(F.col("root"), F.col("path")) & (F.col("size_bytes") <= max_bytes)).withColumn("extension", extension(F.col("path")))
    ranked = top_k(
        kept.select("root", "path", "size_bytes", "extension"),
        ["root"],
        [F.col("size_bytes").asc(), F.col("path").asc()],
        max_files,
        rank_col="size_rank",
        salt=F.xxhash64("path"),
    )
    return ranked.withColumn("size_rank", F.col("size_rank").cast("int"))


def classify_changes(listing: DataFrame) -> DataFrame:
    """Each listing of a root against the root's previous listing: new, removed,
    changed or unchanged per path (the first listing of a root yields nothing).

    Previous-listing entries are re-keyed to the listing that follows them, so one full
    outer join on (root, listing time, path) compares every consecutive pair at once.
    """
    times = listing.select("root", "listed_at").distinct()
    w = Window.partitionBy("root").orderBy("listed_at")
    seq = times.withColumn("prev_at", F.lag("listed_at").over(w)).withColumn("next_at", F.lead("listed_at").over(w))
    cur = listing.join(seq.where(F.col("prev_at").isNotNull()).select("root", "listed_at"), ["root", "listed_at"]).select(
        "root", F.col("listed_at").alias("cmp_at"), "path",
        F.col("sha256").alias("h1"), F.col("size_bytes").alias("s1"), F.col("modified_at").alias("m1"),
    )
    prev = listing.join(seq.where(F.col("next_at").isNotNull()).select("root", "listed_at", "next_at"), ["root", "listed_at"]).select(
        "root", F.col("next_at").alias("cmp_at"), "path",
        F.col("sha256").alias("h0"), F.col("size_bytes").alias("s0"), F.col("modified_at").alias("m0"),
    )
    j = cur.join(prev, ["root", "cmp_at", "path"], "full")
    in_cur = F.col("s1").isNotNull()
    in_prev = F.col("s0").isNotNull()
    same = F.when(
        F.col("h0").isNotNull() & F.col("h1").isNotNull(), F.col("h0") == F.col("h1")
    ).otherwise((F.col("s0") == F.col("s1")) & (F.col("m0") == F.col("m1")))
    status = (
        F.when(in_cur & ~in_prev, "new")
        .when(in_prev & ~in_cur, "removed")
        .when(same, "unchanged")
        .otherwise("changed")
    )
    return j.select("root", F.col("cmp_at").alias("listed_at"), "path", status.alias("status"))
