"""Discovery jobs: what to index in a folder tree, and the coarse domain of datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesight.functions.text import canonical_text
from tablesight.functions.types import logical_type_of_declared
from tablesight.operators import profile as pf
from tablesight.operators.quality import semantic_types
from tablesight.operators.summaries import domain_of
from tablesight.session import new_work_dir
from tablesight.sources.delimited import DELIMITED, file_records
from tablesight.sources.file_catalog import sync_catalog
from tablesight.sources.file_datasets import load_files, profile_records
from tablesight.sources.files import index_files
from tablesight.sources.landing import TEXT_COLUMNS, clean_lines
from tablesight.sources.listing import extension
from tablesight.sources.merged_files import merge_files
from tablesight.sources.tables import read_table

TYPED_DATASETS = ["tool_calls", "file_listing", "areas"]


def load_delimited_files(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Load every delimited text file of the shared folders as its own dataset; returns all their records.

    Typed datasets, profiles and warnings lie below ``store`` (a fresh folder under the shared checkpoint folder if not given).
    """
    texts = read_table(spark, tables_dir, "file_contents")
    records = load_files(texts.where(extension(F.col("path")).isin(DELIMITED)), store or new_work_dir(spark, "files"))
    return records.select("file_id", "record_no", "columns", "cells")


def merge_matching_files(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Combine the shared files that hold the same columns into one typed dataset each; returns the datasets' columns.

    Datasets and warnings lie below ``store`` (a fresh folder under the shared checkpoint folder if not given).
    """
    return merge_files(read_table(spark, tables_dir, "file_contents"), store or new_work_dir(spark, "merged-files"))


def index_file_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every data file of the shared folders as a dataset of its own, with its columns or a warning."""
    return index_files(read_table(spark, tables_dir, "file_listing"), read_table(spark, tables_dir, "file_contents"))


def sync_file_catalog(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """The shared folders' data files after their last listings: when each was loaded first and last, and how often.

    A file is loaded as the profile of its text, of which one version is stored. The catalog lies below ``store`` (a fresh
    folder under the shared checkpoint folder if not given).
    """
    store = store or new_work_dir(spark, "file-catalog")
    texts = read_table(spark, tables_dir, "file_contents")
    profiles = texts.select("file_id", "path").join(profile_records(file_records(texts)), "file_id").select("path", "row_count", "columns").checkpoint()

    def load(files: DataFrame) -> DataFrame:
        return profiles.join(files, "path", "left_semi")

    catalog = sync_catalog(read_table(spark, tables_dir, "file_listing"), store, load)
    return catalog.select("root", "path", "first_loaded_at", "last_loaded_at", "loads", "size_bytes")


def _typed_semantics(df: DataFrame) -> dict[str, str | None]:
    cols = df.columns
    text = df.select(*[canonical_text(c, df.schema[c].dataType).alias(c) for c in cols])
    text = text.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) for c in cols])
    sem = semantic_types(pf.value_frequencies(text, cols), cols)
    return {r["column_name"]: r["semantic_type"] for r in sem.collect()}


def domain_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """geo / financial / log / event / temporal label per dataset from names and types.

    Only per-column metadata (names, types, semantic types) reaches the driver.
    """
    rows = []
    lines = clean_lines(read_table(spark, tables_dir, "landing_rows"))
    types = {r["column_name"]: r["logical_type"] for r in pf.type_counts(lines, TEXT_COLUMNS).collect()}
    sem = {
        r["column_name"]: r["semantic_type"]
        for r in semantic_types(pf.value_frequencies(lines, TEXT_COLUMNS), TEXT_COLUMNS).collect()
    }
    rows.append(("service_requests", TEXT_COLUMNS, types, sem))
    for t in TYPED_DATASETS:
        df = read_table(spark, tables_dir, t)
        kinds = {f.name: logical_type_of_declared(f.dataType) or "string" for f in df.schema.fields}
        rows.append((t, df.columns, kinds, _typed_semantics(df)))
    out = []
    for name, cols, kinds, sems in rows:
        out.append(
            (
                name,
                domain_of(cols, sems, kinds),
                sorted({v for v in sems.values() if v}),
                sum(1 for v in kinds.values() if v == "datetime"),
            )
        )
    return spark.createDataFrame(out, "dataset string, domain string, semantic_types array<string>, datetime_columns int")
