"""Continuous ingestion of landed CSV rows: each file once, resumable after a stop.

The stream reads the landing folder with Spark's file source; its checkpoint records
which files were read, so a restart resumes after the last committed batch and a rerun
with no new files reads nothing. Each micro-batch (``foreachBatch``):

* loads its files with ``tablesight.sources.ingest.ingest_landed``: cleaned, typed
  against the dataset's fixed types (misfits kept in ``_rejects``), one profile
  snapshot appended per batch, fingerprints recorded, catalog entry upserted,
* writes one summary row per file, from the same cleaned lines.

Batch outputs are written under ``batch_id=<n>`` with overwrite, so a batch replayed
after a failure replaces its own output instead of adding to it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesight.sources.landing import LINE_KEY, TEXT_COLUMNS, clean_lines, cleaned

SUMMARY = "file_summary"


def file_summaries(batch: DataFrame, lines: DataFrame) -> DataFrame:
    """Per src_file: landed_at, distinct lines, all rows, distinct rec_ids, null cells.

    ``lines`` are the distinct, cleaned lines of the ``batch``.
    """
    rows = cleaned(batch, ["rec_id"]).groupBy("src_file").agg(
        F.min("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("rec_id").alias("distinct_rec_ids"),
    )
    nulls = sum((F.col(x).isNull().cast("int") for x in TEXT_COLUMNS), F.lit(0))
    lines = lines.select(*LINE_KEY, nulls.alias("nulls")).dropDuplicates(LINE_KEY)
    per_line = lines.groupBy("src_file").agg(
        F.count(F.lit(1)).alias("line_count"), F.sum("nulls").cast("bigint").alias("null_cells")
    )
    return rows.join(per_line, "src_file").select(
        "src_file", "landed_at", "line_count", "row_count", "distinct_rec_ids", "null_cells"
    )


def start_file_ingest(
    spark: SparkSession,
    source_dir: str,
    schema: T.StructType,
    state_dir: str,
    dataset: str = "service_requests",
    files_per_batch: int | None = None,
):
    """Start the stream with an available-now trigger; returns the StreamingQuery.

    ``state_dir`` (on shared storage) holds the checkpoint and the output tables.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(source_dir)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        from tablesight.sources.ingest import ingest_landed

        part = f"batch_id={batch_id}"
        batch = batch.persist()
        lines = clean_lines(batch, TEXT_COLUMNS, keep=["landed_at"]).persist()
        # typed table, profile snapshot, file fingerprints and catalog entry per batch
        ingest_landed(batch.sparkSession, batch, dataset, os.path.join(state_dir, "store"), lines=lines)
        # after the load, as both sides of its join then find their rows in memory instead of reading the files again
        file_summaries(batch, lines).write.mode("overwrite").parquet(os.path.join(state_dir, SUMMARY, part))
        lines.unpersist()
        batch.unpersist()

    return (
        stream.writeStream.foreachBatch(per_batch)
        .option("checkpointLocation", os.path.join(state_dir, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )


def ingested_files(spark: SparkSession, state_dir: str) -> DataFrame:
    """The per-file summaries written so far (one row per file)."""
    return spark.read.parquet(os.path.join(state_dir, SUMMARY)).drop("batch_id")


# DuckDB reference SQL of the final per-file result after every file is ingested.
def _reference_sql() -> str:
    from tablesight.plans import sqltext as q

    nulls = " + ".join(f"CAST({c} IS NULL AS INTEGER)" for c in TEXT_COLUMNS)
    return f"""
WITH {q.CLEAN_ROWS},
per_row AS (SELECT src_file, min(landed_at) AS landed_at, count(*) AS row_count, count(DISTINCT rec_id) AS distinct_rec_ids FROM rows_clean GROUP BY src_file),
lines AS (SELECT * FROM rows_clean QUALIFY row_number() OVER (PARTITION BY src_file, line_no ORDER BY landed_at) = 1),
per_line AS (SELECT src_file, count(*) AS line_count, CAST(sum({nulls}) AS BIGINT) AS null_cells FROM lines GROUP BY src_file)
SELECT src_file, landed_at, line_count, row_count, distinct_rec_ids, null_cells FROM per_row JOIN per_line USING (src_file)
"""


FILE_SUMMARY_SQL = _reference_sql()
