"""Files that hold the same columns, whatever their format and column order, combined into one typed dataset each.

Files belong together if they have the same column names, trimmed and in lower case, each equally often. All datasets
are found, typed and written by the same few jobs. Below the store folder: ``columns`` (one row per dataset
and column), ``records`` (typed cells with their source file) and ``warnings`` (files that could not be read).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablesight.functions import types as ty
from tablesight.functions.text import trim_all
from tablesight.session import new_work_dir
from tablesight.sources.delimited import file_records
from tablesight.sources.file_datasets import read_warning, typed_cell

_COLUMN = ["dataset_id", "column_name", "occurrence"]


def _file_columns(records: DataFrame) -> DataFrame:
    """(file_id, place, name, column_name, occurrence, non_null, rank): each file's own columns and the type rank of their cells.

    A column of a header line is known by its ``place``, one of JSON objects by its ``name``.
    """
    cells = records.select("file_id", "record_no", "by_place", F.posexplode(F.arrays_zip("columns", "cells")).alias("at", "c"))
    own = cells.groupBy("file_id", F.when(F.col("by_place"), F.col("at")).alias("place"), F.col("c.columns").alias("name")).agg(
        F.min(F.struct("record_no", "at")).alias("first"), F.count("c.cells").alias("non_null"), F.max(ty.type_rank("c.cells")).alias("rank")
    )
    named = own.withColumn("column_name", F.lower(trim_all("name")))
    # the columns of one file only
    return named.withColumn("occurrence", F.row_number().over(Window.partitionBy("file_id", "column_name").orderBy("first"))).drop("first")


def merge_files(files: DataFrame, store: str) -> DataFrame:
    """Combine ``files`` (file_id, path, header_row, delimiter, content) into typed datasets; returns their columns.

    Per column: files, records, non_null, logical_type over all files, and differing_files, whose values alone give another
    type. ``dataset_id`` is the smallest file_id. Files without records are left out, with a warning if they can't be read.
    """
    spark = files.sparkSession
    parsed = new_work_dir(spark, "parsed-files")
    file_records(files).write.parquet(parsed)
    records = spark.read.parquet(parsed)
    counts = records.groupBy("file_id").agg(F.count("*").alias("records"))
    warned = files.select("file_id", "path", "content").join(counts, "file_id", "left")
    warned.select("file_id", "path", read_warning(F.col("content"), F.col("records")).alias("warning")).where("warning is not null").write.mode("overwrite").parquet(os.path.join(store, "warnings"))

    own = _file_columns(records).checkpoint()
    alike = own.groupBy("file_id").agg(F.array_sort(F.collect_list("column_name")).alias("names"))
    datasets = alike.join(alike.groupBy("names").agg(F.min("file_id").alias("dataset_id")), "names").select("file_id", "dataset_id")
    placed = own.join(datasets.join(counts, "file_id"), "file_id").checkpoint()

    ranks = placed.groupBy(*_COLUMN, "rank").agg(F.count("*").alias("files"), F.sum("records").alias("records"), F.sum("non_null").alias("non_null"))
    of_column = Window.partitionBy(*_COLUMN)  # a row per type
    ranked = ranks.withColumn("highest", F.max("rank").over(of_column))
    columns = ranked.groupBy(*_COLUMN).agg(
        F.sum("files").alias("files"), F.sum("records").alias("records"), F.sum("non_null").alias("non_null"), ty.type_name(F.max("highest")).alias("logical_type"),
        F.coalesce(F.sum(F.when(F.col("rank") < F.col("highest"), F.col("files"))), F.lit(0)).alias("differing_files"),
    )
    columns.write.mode("overwrite").parquet(os.path.join(store, "columns"))
    columns = spark.read.parquet(os.path.join(store, "columns"))

    # a file's columns in the order of its dataset, each with the type they share
    shared = placed.join(columns.select(*_COLUMN, "logical_type"), _COLUMN).groupBy("file_id", "dataset_id").agg(
        F.array_sort(F.collect_list(F.struct("column_name", "occurrence", "place", "name", F.col("logical_type").alias("type")))).alias("own")
    )
    place = lambda c: F.coalesce(c["place"], F.array_position("columns", c["name"]) - 1).cast("int")
    typed = records.join(shared, "file_id").select("dataset_id", "file_id", "record_no", F.transform("own", lambda c: typed_cell(F.get("cells", place(c)), c["type"])).alias("cells"))
    order = ["dataset_id", "file_id", "record_no"]
    typed.repartitionByRange(*order).sortWithinPartitions(*order).write.mode("overwrite").parquet(os.path.join(store, "records"))
    return columns


def open_merged(spark: SparkSession, store: str, dataset_id: int) -> DataFrame:
    """One dataset as a table: file_id, record_no, its typed columns, and ``_rejects`` with the texts that don't fit their type.

    Repeated names get their occurrence added, empty ones are called ``column``.
    """
    columns = spark.read.parquet(os.path.join(store, "columns")).where(F.col("dataset_id") == dataset_id).orderBy("column_name", "occurrence").collect()
    names = [(c["column_name"] or "column") + (f"_{c['occurrence']}" if c["occurrence"] > 1 else "") for c in columns]
    cells = [F.col("cells")[i] for i in range(len(columns))]
    misfits = [F.when(cell["string"].isNotNull(), F.struct(F.lit(n).alias("key"), cell["string"].alias("value"))) for c, n, cell in zip(columns, names, cells, strict=True) if c["logical_type"] != "string"]
    rejects = F.map_from_entries(F.array_compact(F.array(*misfits))) if misfits else F.create_map().cast("map<string,string>")
    rows = spark.read.parquet(os.path.join(store, "records")).where(F.col("dataset_id") == dataset_id)
    return rows.select("file_id", "record_no", *[cell[c["logical_type"]].alias(n) for c, n, cell in zip(columns, names, cells, strict=True)], rejects.alias("_rejects"))
