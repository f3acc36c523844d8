"""Many files of different columns, profiled and stored in one job, each as a dataset of its own.

A folder per file would leave millions of small ones, so all records lie in one table sorted by file: a
dataset is a range of its row groups, which :func:`open_dataset` reads with the file's own column names and types.

Below the store folder: ``profiles`` (one row per file: columns with types and counts, or a warning) and ``records``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesight.functions import types as ty
from tablesight.sources.delimited import file_records

#: Where a typed cell is kept.
_FIELDS = {"integer": "bigint", "float": "double", "datetime": "timestamp", "string": "string"}


def profile_records(records: DataFrame) -> DataFrame:
    """(file_id, row_count, columns) for each file, from its records of names and cells.

    ``columns`` holds name, type, null_pct and cardinality in file order. Columns of a header line are told apart by
    place, so repeated names stay apart; those of JSON objects by name. One aggregation by value and one
    by column serve all files, and copies of a value are added up before the shuffle.
    """
    cells = records.select("file_id", "by_place", F.posexplode_outer(F.arrays_zip("columns", "cells")).alias("at", "c")).where("at is not null")
    place = F.when(F.col("by_place"), F.col("at"))
    values = cells.groupBy("file_id", place.alias("place"), F.col("c.columns").alias("name"), F.col("c.cells").alias("value")).agg(F.count("*").alias("n"), F.min("at").alias("at"))
    columns = values.withColumn("rank", ty.type_rank("value")).groupBy("file_id", "place", "name").agg(
        F.min("at").alias("at"), ty.type_name(F.max("rank")).alias("type"), F.count("value").alias("cardinality"),
        F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("n"))), F.lit(0)).alias("filled"),
    )
    rows = records.groupBy("file_id").agg(F.count("*").alias("row_count"))
    nulls = F.round(100 * (F.col("row_count") - F.col("filled")) / F.col("row_count"), 1)
    column = F.struct("at", "name", "type", nulls.alias("null_pct"), "cardinality")
    listed = columns.join(rows, "file_id").groupBy("file_id", "row_count").agg(F.array_sort(F.collect_list(column)).alias("columns"))
    # a file whose objects are all empty has rows but no columns
    named = F.transform("columns", lambda c: c.dropFields("at"))
    none = F.array().cast("array<struct<name:string,type:string,null_pct:double,cardinality:bigint>>")
    return rows.join(listed.select("file_id", named.alias("columns")), "file_id", "left").withColumn("columns", F.coalesce("columns", none))


def read_warning(content: Column, row_count: Column) -> Column:
    """Why a file has no profile, else null."""
    return F.when(content.isNull(), "the text could not be fetched").when(F.trim(content) == "", "the file is empty").when(row_count.isNull(), "no record could be read")


def typed_cell(cell: Column, kind: Column) -> Column:
    """The cell's value in the field named for its column's type ``kind``; as ``string`` if it doesn't fit."""
    typed = {t: F.when(kind == t, ty.cast_to_type(cell, t)).cast(spark_type) for t, spark_type in _FIELDS.items() if t != "string"}
    text = F.when(F.coalesce(*[v.cast("string") for v in typed.values()]).isNull(), cell)
    return F.struct(*[v.alias(t) for t, v in typed.items()], text.alias("string"))


def load_files(files: DataFrame, store: str) -> DataFrame:
    """Store every file of ``files`` (file_id, path, header_row, delimiter, content) as a dataset; returns the records.

    Files that can't be read only get a warning in their profile. Loading again replaces the store's tables.
    """
    spark = files.sparkSession
    records_path, profiles_path = os.path.join(store, "parsed"), os.path.join(store, "profiles")
    file_records(files).write.mode("overwrite").parquet(records_path)
    records = spark.read.parquet(records_path)
    profiles = profile_records(records)
    warned = files.select("file_id", "path", "content").join(profiles, "file_id", "left")
    warned.select("file_id", "path", "row_count", "columns", read_warning(F.col("content"), F.col("row_count")).alias("warning")).write.mode("overwrite").parquet(profiles_path)

    kinds = spark.read.parquet(profiles_path).where("warning is null").select("file_id", F.col("columns").alias("own"))
    joined = records.join(kinds, "file_id")

    def value(column: Column, i: Column) -> Column:
        place = F.when(F.col("by_place"), i).otherwise(F.array_position("columns", column["name"]) - 1)
        return typed_cell(F.get("cells", place.cast("int")), column["type"])

    typed = joined.select("file_id", "record_no", F.transform("own", value).alias("cells"))
    typed.repartitionByRange("file_id", "record_no").sortWithinPartitions("file_id", "record_no").write.mode("overwrite").parquet(os.path.join(store, "records"))
    return records


def file_profiles(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.parquet(os.path.join(store, "profiles"))


def open_dataset(spark: SparkSession, store: str, file_id: int) -> DataFrame:
    """The records of one stored file as a table of its own columns; repeated or empty names get their place added."""
    profile = file_profiles(spark, store).where(F.col("file_id") == file_id).first()
    if profile is None or profile["warning"]:
        raise ValueError(f"file {file_id} has no dataset: {profile['warning'] if profile else 'unknown file'}")
    names = [c["name"] for c in profile["columns"]]
    unique = [n if n and names.count(n) == 1 else f"{n or 'column'}_{i + 1}" for i, n in enumerate(names)]
    rows = spark.read.parquet(os.path.join(store, "records")).where(F.col("file_id") == file_id)
    return rows.select("record_no", *[F.col("cells")[i][c["type"]].alias(n) for i, (c, n) in enumerate(zip(profile["columns"], unique, strict=True))])
