"""Jobs over landed JSON-lines device events (``landing_json``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesight.operators.ordering import previous_row
from tablesight.sources.jsonl import file_key_sets, key_order, to_columns, with_objects
from tablesight.sources.tables import read_table

LINE_KEY = ["src_file", "line_no"]


def _parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_table(spark, tables_dir, "landing_json").dropDuplicates(LINE_KEY)
    return with_objects(raw)


def ingest_landing_jsonl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loaded lines with one string column per top-level key seen anywhere."""
    parsed = _parsed(spark, tables_dir)
    keys = key_order(parsed, ["landed_at", "src_file", "line_no"])
    return to_columns(parsed, keys, LINE_KEY)


def skipped_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source file: loaded and skipped (empty, comment, malformed) distinct lines."""
    parsed = _parsed(spark, tables_dir)
    return parsed.groupBy("src_file").agg(
        F.count_if(F.col("obj").isNotNull()).alias("loaded_lines"),
        F.count_if(F.col("obj").isNull()).alias("skipped_lines"),
    )


def jsonl_file_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key-set changes of each landed JSON-lines file against the file landed before it."""
    parsed = _parsed(spark, tables_dir)
    files = file_key_sets(parsed, ["src_file"]).join(
        parsed.groupBy("src_file").agg(F.min("landed_at").alias("landed_at")), "src_file"
    )
    paired = previous_row(files, ["landed_at", "src_file"], ["src_file", "keys"])
    added = F.array_sort(F.array_except("keys", "prev_keys"))
    removed = F.array_sort(F.array_except("prev_keys", "keys"))
    return paired.where(F.col("prev_src_file").isNotNull()).select(
        "src_file",
        F.col("prev_src_file").alias("previous_file"),
        added.alias("added_keys"),
        removed.alias("removed_keys"),
        F.when((F.size(added) == 0) & (F.size(removed) == 0), "identical")
        .when(F.size(removed) > 0, "breaking")
        .otherwise("additive")
        .alias("assessment"),
    )


# DuckDB reference SQL: what the jobs above return, stated independently over the same tables.

_OBJECT_LINES = """
lines AS (SELECT * FROM landing_json QUALIFY row_number() OVER (PARTITION BY src_file, line_no ORDER BY landed_at) = 1),
objs AS (
  SELECT *, coalesce(CASE WHEN trim(line) LIKE '{%}' AND json_valid(line) THEN json_type(line) = 'OBJECT' END, false) AS ok FROM lines
)"""

FILE_KEY_DRIFT_SQL = f"""
WITH {_OBJECT_LINES},
files AS (
  SELECT src_file, min(landed_at) AS landed_at, list_sort(list_distinct(flatten(list(CASE WHEN ok THEN json_keys(line) END)))) AS keys
  FROM objs WHERE ok GROUP BY src_file
),
seq AS (SELECT *, lag(src_file) OVER (ORDER BY landed_at, src_file) AS previous_file,
               lag(keys) OVER (ORDER BY landed_at, src_file) AS prev_keys FROM files)
SELECT src_file, previous_file, list_sort(list_filter(keys, lambda k: NOT list_contains(prev_keys, k))) AS added_keys,
       list_sort(list_filter(prev_keys, lambda k: NOT list_contains(keys, k))) AS removed_keys,
       CASE WHEN len(list_filter(prev_keys, lambda k: NOT list_contains(keys, k))) > 0 THEN 'breaking'
            WHEN len(list_filter(keys, lambda k: NOT list_contains(prev_keys, k))) > 0 THEN 'additive'
            ELSE 'identical' END AS assessment
FROM seq WHERE previous_file IS NOT NULL
"""

FILE_LOAD_REPORT_SQL = f"""
WITH {_OBJECT_LINES}
SELECT src_file, min(landed_at) AS landed_at, count(*) FILTER (WHERE ok) AS loaded_lines,
       count(*) FILTER (WHERE NOT ok) AS skipped_lines,
       coalesce(list_sort(list_distinct(flatten(list(CASE WHEN ok THEN json_keys(line) END) FILTER (WHERE ok)))), []) AS keys
FROM objs GROUP BY src_file
"""
