"""Jobs over the catalog side of a tables folder: stored profile snapshots, folder
listings, column embeddings, and cross-table key / foreign-key discovery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesight.functions import types as ty
from tablesight.operators import profile as pf
from tablesight.operators import quality as qa
from tablesight.operators.columns import top_k
from tablesight.operators.dependencies import functional_dependencies as dependencies_of
from tablesight.session import shared_dir
from tablesight.sources.landing import TEXT_COLUMNS, clean_lines
from tablesight.sources.tables import read_table

CATALOG_TABLES = [
    "areas", "landing_rows", "landing_json", "tool_calls", "file_listing",
    "profile_snapshots", "column_vectors", "search_requests",
]
KEY_TABLES = ["landing_rows", "areas", "tool_calls", "file_listing", "profile_snapshots", "column_vectors", "search_requests"]
SERVICE_DATASET = "service_requests"


def _snapshots(spark, tables_dir):
    return read_table(spark, tables_dir, "profile_snapshots")


def _newest_first(ds="dataset"):
    return Window.partitionBy(ds).orderBy(F.col("taken_at").desc(), F.col("snapshot_id").desc())


def newest_snapshots(snapshots: DataFrame, n: int, rank_col: str = "recency") -> DataFrame:
    """The n newest snapshots per dataset (ties by snapshot_id), ranked 1..n.

    A two-stage top-k: a dataset holding a large share of all snapshots is ranked in
    many salted buckets first, never in one task.
    """
    return top_k(
        snapshots, ["dataset"], [F.col("taken_at").desc(), F.col("snapshot_id").desc()], n,
        rank_col=rank_col, salt=F.xxhash64("snapshot_id"),
    )


def profile_history_last_n(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The n newest snapshots of each dataset, newest first (recency 1 = latest)."""
    s = newest_snapshots(_snapshots(spark, tables_dir), n)
    return s.select(
        "dataset",
        F.col("recency").cast("int"),
        "snapshot_id",
        "taken_at",
        "row_count",
        F.size("columns").cast("int").alias("column_count"),
        "source_hash",
    )


def snapshot_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest vs second-latest snapshot of each dataset: column changes and a verdict."""
    two = newest_snapshots(_snapshots(spark, tables_dir).select("dataset", "snapshot_id", "taken_at", "columns"), 2, "rn")
    pair = two.groupBy("dataset").agg(
        F.max_by("columns", "rn").alias("prev"), F.min_by("columns", "rn").alias("columns"), F.count(F.lit(1)).alias("n")
    ).where(F.col("n") == 2)
    d = qa.digest_diff(F.col("prev"), F.col("columns"))
    total = F.size(d["added"]) + F.size(d["removed"]) + F.size(d["retyped"]) + F.size(d["null_shift"])
    return pair.select(
        "dataset",
        F.size(qa.name_set(F.col("prev"))).cast("int").alias("columns_in_a"),
        F.size(qa.name_set(F.col("columns"))).cast("int").alias("columns_in_b"),
        d["added"].alias("added_columns"),
        d["removed"].alias("removed_columns"),
        d["retyped"].alias("type_changes"),
        d["null_shift"].alias("nullability_changes"),
        total.cast("int").alias("total_changes"),
        qa.verdict(total, d["removed"], d["retyped"]).alias("assessment"),
    )


def history_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column changes of each snapshot against its predecessor in the same dataset.

    Predecessors come from one global sort by (dataset, taken_at, snapshot_id) with
    per-partition counts and an equi-join on position, so a dataset with a very long
    history is not windowed inside one task.
    """
    from tablesight.operators.ordering import previous_row

    snaps = _snapshots(spark, tables_dir).select("dataset", "taken_at", "snapshot_id", "columns", "row_count")
    paired = previous_row(snaps, ["dataset", "taken_at", "snapshot_id"], ["dataset", "snapshot_id", "columns", "row_count"])
    same = F.col("prev_dataset") == F.col("dataset")
    s = paired.select(
        "dataset",
        "snapshot_id",
        "columns",
        "row_count",
        F.when(same, F.col("prev_snapshot_id")).alias("previous_snapshot_id"),
        F.when(same, F.col("prev_columns")).alias("prev"),
        F.when(same, F.col("prev_row_count")).alias("prev_rows"),
    )
    d = qa.digest_diff(F.col("prev"), F.col("columns"))
    return s.where(F.col("previous_snapshot_id").isNotNull()).select(
        "dataset",
        "snapshot_id",
        "previous_snapshot_id",
        F.size(d["added"]).cast("int").alias("added"),
        F.size(d["removed"]).cast("int").alias("removed"),
        F.size(d["retyped"]).cast("int").alias("retyped"),
        (F.col("row_count") - F.col("prev_rows")).alias("row_count_change"),
    )


def latest_snapshot(snapshots: DataFrame, dataset: str | None = None) -> DataFrame:
    s = snapshots if dataset is None else snapshots.where(F.col("dataset") == dataset)
    return newest_snapshots(s, 1, "__rn").drop("__rn")


def validate_table(spark: SparkSession, tables_dir: str, dataset: str = SERVICE_DATASET) -> DataFrame:
    """Stored lines vs the dataset's latest snapshot: row count and column list."""
    lines = read_table(spark, tables_dir, "landing_rows").select("src_file", "line_no").dropDuplicates()
    actual = lines.agg(F.count(F.lit(1)).cast("string").alias("rows"))
    snap = latest_snapshot(_snapshots(spark, tables_dir), dataset).select(
        F.col("row_count").cast("string").alias("exp_rows"),
        F.concat_ws(",", F.transform("columns", lambda x: x["name"])).alias("exp_cols"),
    )
    one = actual.join(snap, how="left")
    cols = ",".join(TEXT_COLUMNS)
    checks = F.array(
        F.struct(F.lit("row_count").alias("check"), F.col("exp_rows").alias("expected"), F.col("rows").alias("actual")),
        F.struct(F.lit("columns").alias("check"), F.col("exp_cols").alias("expected"), F.lit(cols).alias("actual")),
    )
    return one.select(F.inline(checks)).withColumn(
        "status", F.when(F.col("expected").eqNullSafe(F.col("actual")), "ok").otherwise("error")
    )


def discover_data_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per root, the 20 smallest indexable data files of its latest listing."""
    from tablesight.sources.listing import discover_files

    return discover_files(read_table(spark, tables_dir, "file_listing"))


def changed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """new / removed / changed / unchanged per path between consecutive listings."""
    from tablesight.sources.listing import classify_changes

    return classify_changes(read_table(spark, tables_dir, "file_listing"))


def join_self_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listing entry paired with later sightings of the same path."""
    from tablesight.operators.joins import join_tables

    fl = read_table(spark, tables_dir, "file_listing").select("entry_id", "listed_at", "path", "sha256")
    cond = (F.col("__a.path") == F.col("__b.path")) & (F.col("__a.listed_at") < F.col("__b.listed_at"))
    j = join_tables(
        fl, fl, None, None, "inner",
        columns_a=["entry_id", "listed_at", "path", "sha256"], columns_b=["entry_id", "listed_at", "sha256"],
        condition=cond,
    )
    same = F.coalesce(F.col("sha256") == F.col("sha256__b"), F.lit(False))
    return j.withColumn("same_hash", same)


def columns_to_embed(spark: SparkSession, tables_dir: str, model: str = "enc-small-v2") -> DataFrame:
    """Columns of each dataset's latest snapshot without a vector for the model."""
    from tablesight.operators.embed import missing_embeddings

    latest = latest_snapshot(_snapshots(spark, tables_dir))
    cols = latest.select("dataset", F.explode(F.transform("columns", lambda x: x["name"])).alias("column_name")).distinct()
    return missing_embeddings(cols, read_table(spark, tables_dir, "column_vectors"), model)


def _value_text(c: str, dtype: T.DataType):
    """Text standing for a value in equality tests: equal values, equal texts (lists and
    structs by their JSON, -0.0 as 0.0)."""
    col = F.col(f"`{c}`")
    if isinstance(dtype, (T.ArrayType, T.MapType, T.StructType)):
        return F.to_json(col)
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return F.when(col == 0, F.lit(0.0)).otherwise(col).cast("string")
    return col.cast("string")


def profile_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, nulls and exact distinct values of every column of the catalog tables.

    All tables go into one long (table, column, value text) layout: one aggregation by
    value, one by column; no per-column distinct aggregates.
    """
    cells, meta, sizes = None, [], None
    for t in CATALOG_TABLES:
        df = read_table(spark, tables_dir, t)
        fields = df.schema.fields
        names = [f.name for f in fields]
        text = df.select(*[_value_text(f.name, f.dataType).alias(f.name) for f in fields])
        long = text.unpivot([], names, "column_name", "value").withColumn("table_name", F.lit(t))
        cells = long if cells is None else cells.unionByName(long)
        meta += [(t, f.name, i, f.dataType.simpleString()) for i, f in enumerate(fields, start=1)]
        n = df.agg(F.count(F.lit(1)).alias("rows")).withColumn("table_name", F.lit(t))
        sizes = n if sizes is None else sizes.unionByName(n)
    per_value = cells.groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    stats = per_value.groupBy("table_name", "column_name").agg(
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("null_count"),
        F.count("value").alias("distinct_values"),
    )
    info = spark.createDataFrame(meta, "table_name string, column_name string, position int, declared_type string")
    return (
        info.join(sizes, "table_name")
        .join(stats, ["table_name", "column_name"], "left")
        .select(
            "table_name", "column_name", "position", "declared_type", "rows",
            F.coalesce("null_count", F.lit(0)).cast("bigint").alias("null_count"),
            F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values"),
        )
    )


def _declared_logical(dtype: T.DataType) -> str | None:
    t = ty.logical_type_of_declared(dtype)
    return t if t in ("integer", "string") else None


def key_inputs(
    spark: SparkSession,
    tables_dir: str,
    landing_types: dict[str, str] | None = None,
    landing_lines: DataFrame | None = None,
) -> list[tuple[str, DataFrame, dict[str, str]]]:
    """(table, DataFrame, {column: logical type}) for key discovery; landing rows as
    cleaned distinct lines typed by inference, other tables by declared types."""
    out = []
    for t in KEY_TABLES:
        if t == "landing_rows":
            lines = landing_lines if landing_lines is not None else clean_lines(read_table(spark, tables_dir, t))
            types = landing_types or {
                r["column_name"]: r["logical_type"] for r in pf.type_counts(lines, TEXT_COLUMNS).collect()
            }
            typed = lines.select(
                *[
                    (F.col(c).try_cast("bigint") if types[c] == "integer" else F.col(c)).alias(c)
                    for c in TEXT_COLUMNS
                    if types[c] in ("integer", "string")
                ]
            )
            out.append((t, typed, {c: types[c] for c in typed.columns}))
        else:
            df = read_table(spark, tables_dir, t)
            kinds = {f.name: _declared_logical(f.dataType) for f in df.schema.fields}
            kinds = {k: v for k, v in kinds.items() if v}
            out.append((t, df.select(*[F.col(f"`{c}`") for c in kinds]), kinds))
    return out


def suggest_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Primary-key candidates of every catalog table with a confidence score."""
    from tablesight.operators.keys import key_candidates

    return key_candidates(spark, key_inputs(spark, tables_dir))


def suggest_joins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Foreign-key links from landed request columns into key columns of other tables."""
    from tablesight.operators.keys import containment_links, key_candidates

    # the cleaned distinct lines feed four passes: written once to the shared checkpoint
    # folder instead of deduplicating the landed rows four times
    shared_dir(spark)
    lines = clean_lines(read_table(spark, tables_dir, "landing_rows")).checkpoint(eager=True)
    # the landing profile is small (one row per column): computed once, used twice
    profile = spark.createDataFrame(pf.profile_columns(lines, TEXT_COLUMNS).collect())
    types = {r["column_name"]: r["logical_type"] for r in profile.select("column_name", "logical_type").collect()}
    inputs = key_inputs(spark, tables_dir, types, lines)
    keys = key_candidates(spark, inputs)
    return containment_links(spark, lines, profile, keys, inputs, source_table="landing_rows")


def dataset_health(spark: SparkSession, tables_dir: str, dataset: str = SERVICE_DATASET) -> DataFrame:
    """Weighted health of the landed service requests with a letter grade."""
    lines = clean_lines(read_table(spark, tables_dir, "landing_rows"))
    profile, freq = pf.full_profile(lines, TEXT_COLUMNS)
    semantic = qa.semantic_types(freq, TEXT_COLUMNS)
    snaps = _snapshots(spark, tables_dir).where(F.col("dataset") == dataset)
    last10 = newest_snapshots(snaps, 10, "rn")
    ends = last10.agg(
        F.count(F.lit(1)).alias("n"),
        F.max_by(qa.name_set(F.col("columns")), F.struct("taken_at", "snapshot_id")).alias("newest"),
        F.min_by(qa.name_set(F.col("columns")), F.struct("taken_at", "snapshot_id")).alias("oldest"),
    )
    differs = (F.size(F.array_except(F.col("oldest"), F.col("newest"))) > 0) | (
        F.size(F.array_except(F.col("newest"), F.col("oldest"))) > 0
    )
    drift = ends.select(
        F.when((F.col("n") >= 2) & (F.size("oldest") > 0) & differs, 0.5).otherwise(1.0).alias("drift_free")
    )
    return qa.dataset_health(profile, None, semantic, drift)


# DuckDB reference SQL: what the jobs above return, stated independently over the same tables.

HISTORY_LAST_N_SQL = """
SELECT * FROM (
  SELECT dataset, CAST(row_number() OVER (PARTITION BY dataset ORDER BY taken_at DESC, snapshot_id DESC) AS INTEGER) AS recency,
         snapshot_id, taken_at, row_count, CAST(len(columns) AS INTEGER) AS column_count, source_hash
  FROM profile_snapshots
) WHERE recency <= 10
"""

_FIRST_OCCURRENCE = """
cols AS (
  SELECT snapshot_id, c.name AS name, c.type AS type, coalesce(c.null_pct, 0) AS null_pct, i
  FROM (SELECT snapshot_id, unnest(columns) AS c, generate_subscripts(columns, 1) AS i FROM profile_snapshots)
  QUALIFY row_number() OVER (PARTITION BY snapshot_id, c.name ORDER BY i) = 1
)"""

SNAPSHOT_DRIFT_SQL = f"""
WITH {_FIRST_OCCURRENCE},
pairs AS (
  SELECT dataset, snapshot_id AS b, lead(snapshot_id) OVER w AS a, row_number() OVER w AS rn
  FROM profile_snapshots WINDOW w AS (PARTITION BY dataset ORDER BY taken_at DESC, snapshot_id DESC)
),
p AS (SELECT dataset, a, b FROM pairs WHERE rn = 1 AND a IS NOT NULL),
j AS (
  SELECT p.dataset, ca.name AS na, cb.name AS nb, ca.type AS ta, cb.type AS tb, ca.null_pct AS pa, cb.null_pct AS pb
  FROM p LEFT JOIN cols ca ON ca.snapshot_id = p.a FULL JOIN cols cb ON cb.snapshot_id = p.b AND cb.name = ca.name
),
d AS (
  SELECT p.dataset,
    (SELECT count(*) FROM cols WHERE snapshot_id = p.a) AS columns_in_a,
    (SELECT count(*) FROM cols WHERE snapshot_id = p.b) AS columns_in_b,
    coalesce((SELECT list_sort(list(cb.name)) FROM cols cb WHERE cb.snapshot_id = p.b AND cb.name NOT IN (SELECT name FROM cols WHERE snapshot_id = p.a)), []) AS added_columns,
    coalesce((SELECT list_sort(list(ca.name)) FROM cols ca WHERE ca.snapshot_id = p.a AND ca.name NOT IN (SELECT name FROM cols WHERE snapshot_id = p.b)), []) AS removed_columns,
    coalesce((SELECT list_sort(list(ca.name)) FROM cols ca JOIN cols cb ON cb.snapshot_id = p.b AND cb.name = ca.name WHERE ca.snapshot_id = p.a AND ca.type IS DISTINCT FROM cb.type), []) AS type_changes,
    coalesce((SELECT list_sort(list(ca.name)) FROM cols ca JOIN cols cb ON cb.snapshot_id = p.b AND cb.name = ca.name WHERE ca.snapshot_id = p.a AND abs(cb.null_pct - ca.null_pct) >= 1.0), []) AS nullability_changes
  FROM p
)
SELECT dataset, CAST(columns_in_a AS INTEGER) AS columns_in_a, CAST(columns_in_b AS INTEGER) AS columns_in_b,
  added_columns, removed_columns, type_changes, nullability_changes,
  CAST(len(added_columns) + len(removed_columns) + len(type_changes) + len(nullability_changes) AS INTEGER) AS total_changes,
  CASE WHEN len(added_columns) + len(removed_columns) + len(type_changes) + len(nullability_changes) = 0 THEN 'identical'
       WHEN len(removed_columns) > 0 OR len(type_changes) > 0 THEN 'breaking' ELSE 'additive' END AS assessment
FROM d
"""

HISTORY_DRIFT_SQL = f"""
WITH {_FIRST_OCCURRENCE},
seq AS (
  SELECT dataset, snapshot_id, row_count,
         lag(snapshot_id) OVER w AS previous_snapshot_id, lag(row_count) OVER w AS prev_rows
  FROM profile_snapshots WINDOW w AS (PARTITION BY dataset ORDER BY taken_at, snapshot_id)
)
SELECT s.dataset, s.snapshot_id, s.previous_snapshot_id,
  CAST((SELECT count(*) FROM cols c WHERE c.snapshot_id = s.snapshot_id AND c.name NOT IN (SELECT name FROM cols WHERE snapshot_id = s.previous_snapshot_id)) AS INTEGER) AS added,
  CAST((SELECT count(*) FROM cols c WHERE c.snapshot_id = s.previous_snapshot_id AND c.name NOT IN (SELECT name FROM cols WHERE snapshot_id = s.snapshot_id)) AS INTEGER) AS removed,
  CAST((SELECT count(*) FROM cols c JOIN cols p ON p.snapshot_id = s.previous_snapshot_id AND p.name = c.name WHERE c.snapshot_id = s.snapshot_id AND c.type IS DISTINCT FROM p.type) AS INTEGER) AS retyped,
  s.row_count - s.prev_rows AS row_count_change
FROM seq s WHERE s.previous_snapshot_id IS NOT NULL
"""

VALIDATE_TABLE_SQL = """
WITH snap AS (
  SELECT row_count, array_to_string(list_transform(columns, lambda x: x.name), ',') AS cols FROM profile_snapshots
  WHERE dataset = 'service_requests' ORDER BY taken_at DESC, snapshot_id DESC LIMIT 1
),
actual AS (SELECT count(*) AS n FROM (SELECT DISTINCT src_file, line_no FROM landing_rows)),
checks AS (
  SELECT 'row_count' AS "check", (SELECT CAST(row_count AS VARCHAR) FROM snap) AS expected, (SELECT CAST(n AS VARCHAR) FROM actual) AS actual
  UNION ALL
  SELECT 'columns', (SELECT cols FROM snap), 'rec_id,opened_at,closed_at,status,category,area,amount,currency,discount,is_priority,country,zip,lat,lon,contact_email,contact_phone,client_ip,ref_url,ticket_uuid,reporter_age,score,notes'
)
SELECT "check", expected, actual, CASE WHEN expected IS NOT DISTINCT FROM actual THEN 'ok' ELSE 'error' END AS status FROM checks
"""

DISCOVER_FILES_SQL = """
WITH latest AS (SELECT * FROM file_listing QUALIFY listed_at = max(listed_at) OVER (PARTITION BY root)),
f AS (
  SELECT root, path, size_bytes, lower(regexp_extract(regexp_extract(path, '([^/]*)$', 1), '(\\.[^.]*)$', 1)) AS extension,
         substr(path, length(root) + 1) AS rel
  FROM latest
),
k AS (
  SELECT * FROM f WHERE extension IN ('.csv', '.tsv', '.xlsx', '.xls', '.parquet', '.jsonl', '.ndjson')
   AND size_bytes <= 52428800
   AND NOT (contains(rel, 'node_modules/') OR contains(rel, '.git/') OR contains(rel, '__pycache__/') OR contains(rel, '.venv/')
        OR contains(rel, 'venv/') OR contains(rel, '.tox/') OR contains(rel, '.pytest_cache/') OR contains(rel, 'dist/')
        OR contains(rel, 'build/') OR contains(rel, '.eggs/'))
)
SELECT * FROM (
  SELECT root, path, size_bytes, extension, CAST(row_number() OVER (PARTITION BY root ORDER BY size_bytes, path) AS INTEGER) AS size_rank FROM k
) WHERE size_rank <= 20
"""

CHANGED_FILES_SQL = """
WITH times AS (
  SELECT root, listed_at, lag(listed_at) OVER (PARTITION BY root ORDER BY listed_at) AS prev_at
  FROM (SELECT DISTINCT root, listed_at FROM file_listing)
),
cur AS (SELECT f.*, t.prev_at FROM file_listing f JOIN times t USING (root, listed_at) WHERE t.prev_at IS NOT NULL),
pairs AS (SELECT DISTINCT root, listed_at, prev_at FROM cur),
prev AS (SELECT p.root, p.listed_at AS cmp_at, f.path, f.sha256, f.size_bytes, f.modified_at FROM pairs p JOIN file_listing f ON f.root = p.root AND f.listed_at = p.prev_at),
j AS (
  SELECT coalesce(c.root, p.root) AS root, coalesce(c.listed_at, p.cmp_at) AS listed_at, coalesce(c.path, p.path) AS path,
         c.path IS NOT NULL AS in_cur, p.path IS NOT NULL AS in_prev,
         CASE WHEN c.sha256 IS NOT NULL AND p.sha256 IS NOT NULL THEN c.sha256 = p.sha256
              ELSE c.size_bytes = p.size_bytes AND c.modified_at = p.modified_at END AS same
  FROM cur c FULL JOIN prev p ON c.root = p.root AND c.listed_at = p.cmp_at AND c.path = p.path
)
SELECT root, listed_at, path,
  CASE WHEN in_cur AND NOT in_prev THEN 'new' WHEN in_prev AND NOT in_cur THEN 'removed' WHEN same THEN 'unchanged' ELSE 'changed' END AS status
FROM j
"""

SELF_LISTING_SQL = """
SELECT a.entry_id, a.listed_at, a.path, a.sha256, b.entry_id AS entry_id__b, b.listed_at AS listed_at__b, b.sha256 AS sha256__b,
       coalesce(a.sha256 = b.sha256, false) AS same_hash
FROM file_listing a JOIN file_listing b ON a.path = b.path AND a.listed_at < b.listed_at
"""

COLUMNS_TO_EMBED_SQL = """
WITH latest AS (SELECT * FROM profile_snapshots QUALIFY row_number() OVER (PARTITION BY dataset ORDER BY taken_at DESC, snapshot_id DESC) = 1),
cols AS (SELECT DISTINCT dataset, unnest(list_transform(columns, lambda x: x.name)) AS column_name FROM latest)
SELECT dataset, column_name FROM cols
WHERE NOT EXISTS (SELECT 1 FROM column_vectors v WHERE v.dataset = cols.dataset AND v.column_name = cols.column_name
                  AND v.model = 'enc-small-v2' AND v.vector IS NOT NULL)
"""


def functional_dependencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minimal determinants of every column of the catalog's typed tables, each table by itself."""
    found = [(t, *d) for t in ("areas", "file_listing", "tool_calls") for d in dependencies_of(read_table(spark, tables_dir, t))]
    return spark.createDataFrame(found, "table_name string, determinant string, dependent string, is_key boolean")
