"""Loading landed text rows into a typed dataset with history, file hashes and a catalog.

``ingest_landed`` runs the whole load of one dataset below a store folder:

1. fingerprints every source file (order-free content hash) and leaves out files whose
   fingerprint is already recorded for the dataset, so unchanged files are not re-read
   by later steps;
2. keeps one row per physical line, cleans the cells and infers each column's logical
   type over all new lines (one aggregation; only the per-column types reach the driver);
3. writes the typed table partitioned by source file with dynamic partition overwrite, so
   a re-landed file replaces exactly its own rows; a cell that does not fit its
   column's type is kept as text in the ``_rejects`` map column, never dropped;
4. adds one profile snapshot (row count and column digest) to the history table;
5. records the files' fingerprints, and upserts the dataset's catalog entry (the catalog
   is partitioned by dataset and overwritten per partition, which replaces the entry in
   place).

Every step overwrites what the same load wrote before, and fingerprints come last. A load that stopped
anywhere is simply run again, and leaves one snapshot.

Tables live under ``<store>/{tables/<dataset>, history, file_hashes, catalog}``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesight.functions import types as ty
from tablesight.operators import profile as pf
from tablesight.operators.quality import content_fingerprint
from tablesight.sources.landing import TEXT_COLUMNS, clean_lines


REPORT_SCHEMA = "column_name string, position int, logical_type string, non_null long, null_count long, violations long"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


def _dynamic(writer):
    return writer.option("partitionOverwriteMode", "dynamic")


def gathered(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Bring the rows of each partition folder together before they are written, so that not every task
    adds a file to every folder. Spark splits partitions that are too large for one task."""
    return df.hint("rebalance", *[F.col(c) for c in partition_cols])


def dealt(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Deal small partition folders of a few rows each over all cores: their number takes the time, not their size."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *partition_cols)


def ingest_landed(
    spark: SparkSession,
    raw: DataFrame,
    dataset: str,
    store: str,
    columns: list[str] | None = None,
    file_col: str = "src_file",
    lines: DataFrame | None = None,
) -> DataFrame:
    """Load ``raw`` (landed text rows) as ``dataset``; returns the per-column type report
    (column_name, position, logical_type, non_null, null_count, violations) of the rows
    loaded in this run. If no file is new or changed, nothing is written and the report is empty.

    ``lines`` are the ``clean_lines`` of ``raw`` with their ``landed_at``, if the caller has them. They are loaded as they
    are if every file is new or changed."""
    cols = columns or TEXT_COLUMNS
    hashes_path = os.path.join(store, "file_hashes")
    fps = content_fingerprint(raw, file_col, cols).select(file_col, "fingerprint").withColumn("dataset", F.lit(dataset))
    if _exists(spark, hashes_path):
        known = spark.read.schema(f"{file_col} string, fingerprint string, dataset string, loads int").parquet(hashes_path).where(F.col("dataset") == dataset)
        known = known.select(file_col, F.col("fingerprint").alias("old"), F.coalesce("loads", F.lit(1)).alias("loads"))
        fps = fps.join(known, file_col, "left").withColumn("is_new", ~F.col("fingerprint").eqNullSafe(F.col("old"))).drop("old")
    else:
        fps = fps.withColumns({"loads": F.lit(0), "is_new": F.lit(True)})
    files = fps.withColumn("loads", F.coalesce("loads", F.lit(0)) + 1).persist()
    fps = files.where("is_new").drop("is_new")
    if fps.isEmpty():
        files.unpersist()
        return spark.createDataFrame([], REPORT_SCHEMA)

    if lines is None or not files.where("not is_new").isEmpty():
        todo = raw.join(fps.select(file_col), file_col, "left_semi")
        lines = clean_lines(todo, cols, keep=["landed_at"] if "landed_at" in raw.columns else None).persist()
    else:
        lines = lines.where(F.col(file_col).isNotNull())
    # one row per column, for the types as well as for the snapshot's profile
    cells = pf.column_counts(lines, cols).persist()
    counts = pf.type_counts(lines, cols, cells)
    fixed = known_types(spark, store, dataset)
    if fixed:
        # the schema is fixed once a dataset exists: values are judged against it
        fixed_map = F.create_map(*[x for c in cols for x in (F.lit(c), F.lit(fixed.get(c, "string")))])
        own = F.element_at(
            F.array("n_integer", "n_float", "n_datetime", "n_string"),
            F.array_position(F.array(*[F.lit(t) for t in ty.TYPE_NAMES]), fixed_map[F.col("column_name")]).cast("int"),
        )
        counts = counts.withColumn("logical_type", fixed_map[F.col("column_name")]).withColumn(
            "violations", F.col("non_null") - own
        )
    report = counts.select("column_name", "position", "logical_type", "non_null", "null_count", "violations")
    report_rows = report.collect()
    types = {r["column_name"]: r["logical_type"] for r in report_rows}

    # cast once: the typed cell is both stored and tells whether the text has to be kept
    cast = lines.withColumns({f"_typed_{c}": ty.cast_to_type(F.col(c), types[c]) for c in cols})
    rejects = F.map_filter(
        F.create_map(*[x for c in cols for x in (F.lit(c), F.when(F.col(c).isNotNull() & F.col(f"_typed_{c}").isNull(), F.col(c)))]),
        lambda k, v: v.isNotNull(),
    )
    extra = [c for c in lines.columns if c not in cols]
    typed = cast.select(*extra, *[F.col(f"_typed_{c}").alias(c) for c in cols], rejects.alias("_rejects"))
    _dynamic(gathered(typed, file_col).write.mode("overwrite").partitionBy(file_col)).parquet(os.path.join(store, "tables", dataset))

    prof = pf.profile_columns(lines, cols, counts=cells)
    snapshot = prof.agg(
        F.max("row_count").alias("row_count"),
        F.transform(
            F.array_sort(F.collect_list(F.struct("position", "column_name", "logical_type", "null_pct", "cardinality"))),
            lambda s: F.struct(s["column_name"].alias("name"), s["logical_type"].alias("type"), s["null_pct"].alias("null_pct"), s["cardinality"].alias("cardinality")),
        ).alias("columns"),
    ).select(
        F.lit(dataset).alias("dataset"), F.current_timestamp().alias("taken_at"), "row_count", "columns",
        F.lit(None).cast("string").alias("source_hash"),
    )
    # the same for a load that is repeated after a stop, as its files' fingerprints and loads aren't recorded yet
    each = F.xxhash64(file_col, "fingerprint", "loads").cast("decimal(38,0)")
    source_hash = fps.agg(F.md5(F.concat_ws(",", F.sum(each), F.count("*"))).alias("source_hash"))
    snapshot = snapshot.drop("source_hash").crossJoin(source_hash).persist()
    _dynamic(snapshot.write.mode("overwrite").partitionBy("dataset", "source_hash")).parquet(os.path.join(store, "history"))
    entry = snapshot.select("dataset", "taken_at", "row_count", "columns", "source_hash").withColumn(
        "table_path", F.lit(os.path.join(store, "tables", dataset))
    ).withColumn("row_count", F.lit(read_dataset(spark, store, dataset).count()))
    if fixed:
        entry = entry.withColumn(
            "columns",
            F.transform("columns", lambda c: c.withField("type", F.coalesce(F.create_map(*[x for k, v in fixed.items() for x in (F.lit(k), F.lit(v))])[c["name"]], c["type"]))),
        )
    _dynamic(entry.write.mode("overwrite").partitionBy("dataset")).parquet(os.path.join(store, "catalog"))
    _record_files(fps, file_col, hashes_path)
    for d in (files, lines, cells, snapshot):
        d.unpersist()
    return spark.createDataFrame(report_rows, report.schema)


def _record_files(fingerprints: DataFrame, file_col: str, path: str) -> None:
    """The last step of a load: until it is done, the same files count as new."""
    _dynamic(dealt(fingerprints, file_col).write.mode("overwrite").partitionBy("dataset", file_col)).parquet(path)


def known_types(spark: SparkSession, store: str, dataset: str) -> dict[str, str]:
    """Column types recorded in the catalog entry of ``dataset`` (empty when new)."""
    path = os.path.join(store, "catalog")
    if not _exists(spark, path):
        return {}
    rows = spark.read.parquet(path).where(F.col("dataset") == dataset).select(F.explode("columns").alias("c")).collect()
    return {r["c"]["name"]: r["c"]["type"] for r in rows}


def read_catalog(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.parquet(os.path.join(store, "catalog"))


def read_history(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.parquet(os.path.join(store, "history"))


def read_dataset(spark: SparkSession, store: str, dataset: str) -> DataFrame:
    return spark.read.parquet(os.path.join(store, "tables", dataset))

