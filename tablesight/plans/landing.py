"""Jobs over the landed service-request rows (``landing_rows``) of a tables folder.

Each function takes ``(spark, tables_dir)`` and returns a DataFrame; the folder holds one
Parquet dataset per table. Cells are cleaned (trimmed, null tokens -> null) and, where a
job says so, reduced to distinct physical lines first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesight.functions import types as ty
from tablesight.operators import profile as pf
from tablesight.operators.columns import cells_long, long_stats
from tablesight.plans import sqltext as _q
from tablesight.sources.landing import LINE_KEY, TEXT_COLUMNS, clean_lines, cleaned
from tablesight.sources.tables import read_table

QUANTILE_PROBS = [0.01, 0.25, 0.5, 0.75, 0.95, 0.99]
CATEGORICAL_COLUMNS = ["status", "category", "area", "currency", "country", "is_priority"]


def _landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landing_rows")


def _lines(spark: SparkSession, tables_dir: str, columns: list[str] | None = None, keep=None) -> DataFrame:
    return clean_lines(_landing(spark, tables_dir), columns or TEXT_COLUMNS, keep)


def clean_null_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed row with its 22 text cells trimmed and null tokens made real nulls."""
    raw = _landing(spark, tables_dir).select(*LINE_KEY, *TEXT_COLUMNS)
    return cleaned(raw, TEXT_COLUMNS)


def ingest_landing_csv(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Load the landed rows as the ``service_requests`` dataset and report each column's
    logical type over all rows (repeats included), with the values that do not fit it.

    The load writes the typed table (misfits kept in ``_rejects``), appends a profile
    snapshot, records file fingerprints so unchanged files are skipped next run and
    upserts the catalog entry, all below ``store`` (a fresh folder under the shared
    checkpoint folder when not given).
    """
    from tablesight.session import new_work_dir
    from tablesight.sources.ingest import ingest_landed

    raw_rows = _landing(spark, tables_dir)
    ingest_landed(spark, raw_rows, "service_requests", store or new_work_dir(spark, "ingest"))
    raw = cleaned(raw_rows.select(*TEXT_COLUMNS), TEXT_COLUMNS)
    return pf.type_counts(raw, TEXT_COLUMNS).select(
        "column_name", "position", "logical_type", "non_null", "null_count", "violations"
    )


def request_versions(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Merge the landed lines into one current row per request; returns all versions with what changed in each.

    Current rows, earlier versions and lines without a request id lie below ``store`` (a fresh folder under the shared
    checkpoint folder if not given). Files that land later are merged into the same store.
    """
    from tablesight.session import new_work_dir
    from tablesight.sources.versioned_table import merge_lines, read_versions

    store = store or new_work_dir(spark, "requests")
    lines = cleaned(_landing(spark, tables_dir).select("landed_at", *LINE_KEY, *TEXT_COLUMNS), TEXT_COLUMNS)
    merge_lines(lines, store, "rec_id", [c for c in TEXT_COLUMNS if c != "rec_id"])
    return read_versions(spark, store).select("rec_id", "version", "src_file", "line_no", "valid_from", "valid_to", "changed_columns")


def infer_column_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type inference over distinct lines: counts per rank, confidence, violation samples."""
    lines = _lines(spark, tables_dir)
    return pf.infer_types(lines, TEXT_COLUMNS).select(
        "column_name", "logical_type", "n_integer", "n_float", "n_datetime", "n_string",
        "type_confidence", "violations", "violation_samples",
    )


def profile_columns(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Full column profile of the distinct landed lines.

    The profile (one row per column) and the value-count table are written below
    ``store`` (a fresh folder under the shared checkpoint folder when not given) and the
    profile is returned from the written table.
    """
    from tablesight.session import new_work_dir

    lines = _lines(spark, tables_dir)
    freq = pf.value_frequencies(lines, TEXT_COLUMNS).persist()
    prof = pf.profile_columns(lines, TEXT_COLUMNS, freq)
    stored = pf.store_profile(spark, prof, freq, store or new_work_dir(spark, "profile"), "service_requests")
    freq.unpersist()
    return stored.orderBy("position").drop("position")


def column_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """p01..p99 of each numeric (integer or float) column, one pass."""
    lines = _lines(spark, tables_dir)
    types = pf.type_counts(lines, TEXT_COLUMNS).select("column_name", "logical_type")
    q = pf.quantiles(lines, TEXT_COLUMNS, QUANTILE_PROBS)
    names = ["p01", "p25", "p50", "p75", "p95", "p99"]
    return (
        q.join(F.broadcast(types), "column_name")
        .where(F.col("logical_type").isin("integer", "float") & (F.col("n") > 0))
        .select("column_name", "n", *[F.col("q")[i].alias(n) for i, n in enumerate(names)])
    )


def numeric_histogram(spark: SparkSession, tables_dir: str, bins: int = 10) -> DataFrame:
    """Ten equal-width bins of every numeric column, empty bins included."""
    lines = _lines(spark, tables_dir)
    types = pf.type_counts(lines, TEXT_COLUMNS).where(F.col("logical_type").isin("integer", "float"))
    numeric = [r["column_name"] for r in types.select("column_name").collect()]
    numeric = [c for c in TEXT_COLUMNS if c in numeric]
    if not numeric:
        return spark.createDataFrame([], "column_name string, bin int, lower double, upper double, count bigint")
    return pf.histogram(lines, numeric, bins).select("column_name", "bin", "lower", "upper", "count")


def value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranked value frequencies per column (all values up to 1,000 distinct, else top 50)."""
    freq = pf.value_frequencies(_lines(spark, tables_dir), TEXT_COLUMNS)
    return pf.value_counts(freq)


def sample_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten distinct example values per column, stable across runs and layouts."""
    cells = cleaned(_landing(spark, tables_dir).select(*TEXT_COLUMNS), TEXT_COLUMNS)
    return pf.sample_values(cells, TEXT_COLUMNS).select("column_name", "samples")


def datetime_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time range and dominant date layout of every column holding dates."""
    return pf.datetime_profile(_lines(spark, tables_dir), TEXT_COLUMNS).drop("position")


def datetime_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed dates per calendar month for opened_at and closed_at."""
    cols = ["opened_at", "closed_at"]
    return pf.month_distribution(_lines(spark, tables_dir, cols), cols).select("column_name", "bucket", "count")


def categorical_distribution(spark: SparkSession, tables_dir: str, bins: int = 20) -> DataFrame:
    """First 20 values of the categorical columns plus an ``<other>`` remainder row."""
    freq = pf.value_frequencies(_lines(spark, tables_dir, CATEGORICAL_COLUMNS), CATEGORICAL_COLUMNS)
    return pf.top_with_other(freq, bins).select("column_name", "value", "count")


def describe_column(spark: SparkSession, tables_dir: str, column: str = "status", top_n: int = 20) -> DataFrame:
    """Leading values of one column with their share of its non-null rows."""
    lines = _lines(spark, tables_dir, [column])
    freq = pf.value_frequencies(lines, [column])
    nulls = lines.agg(F.count_if(F.col(column).isNull()).alias("null_count"), F.count(column).alias("nn"))
    top = pf.top_values(freq, top_n)
    return top.crossJoin(F.broadcast(nulls)).select(
        "value",
        "count",
        F.col("rank").cast("int").alias("rank"),
        (100.0 * F.col("count") / F.col("nn")).alias("pct"),
        "null_count",
    )


def approx_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct values per column from HLL sketches in one pass."""
    cells = cleaned(_landing(spark, tables_dir).select(*TEXT_COLUMNS), TEXT_COLUMNS)
    est = long_stats(cells, TEXT_COLUMNS, {}, {"sk": F.hll_sketch_agg("value", 14)})
    return est.select("column_name", F.hll_sketch_estimate("sk").alias("approx_cardinality"))


def approx_top_values(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Ten most frequent values per column from frequent-items sketches (bounded memory)."""
    cells = cleaned(_landing(spark, tables_dir).select(*TEXT_COLUMNS), TEXT_COLUMNS)
    # the sketch also tracks null as an item: ask for k + 1 and drop it
    est = long_stats(cells, TEXT_COLUMNS, {}, {"top": F.expr(f"approx_top_k(value, {k + 1}, 50000)")})
    top = F.slice(F.filter("top", lambda t: t["item"].isNotNull()), 1, k)
    return est.select("column_name", F.explode(top).alias("t")).select(
        "column_name", F.col("t.item").alias("value"), F.col("t.count").cast("bigint").alias("approx_count")
    )


def duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """rec_id values on two or more distinct lines, and whether those lines disagree."""
    others = [c for c in TEXT_COLUMNS if c != "rec_id"]
    lines = _lines(spark, tables_dir, keep=["landed_at"])
    # 128-bit digest of the other cells; to_json leaves null fields out, so null and "" differ
    digest = F.md5(F.to_json(F.struct(*others)))
    per_line = lines.where(F.col("rec_id").isNotNull()).select("rec_id", "src_file", "landed_at", digest.alias("d"))
    return (
        per_line.groupBy("rec_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct("src_file").alias("files"),
            F.min("landed_at").alias("first_landed"),
            (F.min("d") != F.max("d")).alias("conflicting"),
        )
        .where(F.col("lines") >= 2)
    )


def rows_contains(spark: SparkSession, tables_dir: str, value: str = "EL") -> DataFrame:
    """Rows whose raw category contains a literal text, ignoring case (Unicode lower-case)."""
    rows = _landing(spark, tables_dir).select("src_file", "line_no", "category")
    return rows.where(F.contains(F.lower("category"), F.lower(F.lit(value))))


def rows_in_list_and_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned lines with status in (Open, Closed), no closed_at and an area other than CTR-01."""
    from tablesight.operators.filters import compile_filters

    lines = _lines(spark, tables_dir, ["status", "closed_at", "area"])
    cond = compile_filters(
        [
            {"column": "status", "op": "in", "value": ["Open", "Closed"]},
            {"column": "closed_at", "op": "is_null", "value": True},
            {"column": "area", "op": "neq", "value": "CTR-01"},
        ],
        lines.schema,
    )
    return lines.where(cond).select("src_file", "line_no", "status", "area")


def learned_null_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sentinel values (TBD, 999, ...) frequent in at least two columns."""
    from tablesight.operators.quality import learned_null_tokens as learn

    return learn(_lines(spark, tables_dir), TEXT_COLUMNS)


def sentinel_aware_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each column's type before and after learned sentinels count as missing."""
    from tablesight.operators.sentinels import types_without_sentinels

    return types_without_sentinels(pf.value_frequencies(_lines(spark, tables_dir), TEXT_COLUMNS), TEXT_COLUMNS)


def content_fingerprint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order-free fingerprint of each landed file's rows."""
    from tablesight.operators.quality import content_fingerprint as fp

    return fp(_landing(spark, tables_dir), "src_file", TEXT_COLUMNS)


def profile_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file and column: counts, exact distinct values and logical type, in one job."""
    lines = _lines(spark, tables_dir)
    cells = cells_long(lines, TEXT_COLUMNS, ids=["src_file"])
    per_value = cells.groupBy("src_file", "column_name", "position", "value").agg(F.count(F.lit(1)).alias("n"))
    per_value = per_value.withColumn("r", ty.type_rank("value"))
    return per_value.groupBy("src_file", "column_name").agg(
        F.sum(F.when(F.col("value").isNotNull(), F.col("n")).otherwise(0)).cast("bigint").alias("non_null"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).cast("bigint").alias("null_count"),
        F.count("value").alias("distinct_values"),
        ty.type_name(F.coalesce(F.max("r"), F.lit(0))).alias("logical_type"),
    )


def shallow_profile(spark: SparkSession, tables_dir: str, max_rows: int = 100_000, seed: int | None = None) -> DataFrame:
    """Null rates over a uniform random sample of at most 100,000 distinct lines."""
    from tablesight.operators.samples import uniform_sample

    lines = _lines(spark, tables_dir)
    sample = uniform_sample(lines, max_rows, key=LINE_KEY, seed=seed)
    long = long_stats(
        sample,
        TEXT_COLUMNS,
        {},
        {"non_null": F.count("value"), "nulls": F.count_if(F.col("value").isNull()), "sampled_rows": F.count(F.lit(1))},
    )
    return long.select(
        "column_name",
        "sampled_rows",
        F.when(F.col("sampled_rows") > 0, F.round(100.0 * F.col("nulls") / F.col("sampled_rows"), 1))
        .otherwise(0.0)
        .alias("null_pct"),
        "non_null",
    )


def _areas(spark, tables_dir):
    return read_table(spark, tables_dir, "areas")


def join_inner_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines enriched with their area's name and district; unmatched lines dropped."""
    from tablesight.operators.joins import join_tables

    lines = _lines(spark, tables_dir, ["rec_id", "area"])
    return join_tables(
        lines, _areas(spark, tables_dir), "area", "area_code", "inner",
        columns_a=["src_file", "line_no", "rec_id", "area"], columns_b=["area_name", "district"],
    )


def join_left_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line with its area's name and district (null when unknown)."""
    from tablesight.operators.joins import join_tables

    lines = _lines(spark, tables_dir, ["area"])
    return join_tables(
        lines, _areas(spark, tables_dir), "area", "area_code", "left",
        columns_a=["src_file", "line_no", "area"], columns_b=["area_name", "district"],
    )


def join_right_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Right join: matched pairs plus every area without any line."""
    from tablesight.operators.joins import join_tables

    lines = _lines(spark, tables_dir, ["area"])
    return join_tables(
        lines, _areas(spark, tables_dir), "area", "area_code", "right",
        columns_a=["src_file", "line_no", "area"], columns_b=["area_code", "area_name"],
    )


def join_filters_after(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Left join with per-side filters applied to the joined rows."""
    from tablesight.operators.joins import join_tables

    lines = _lines(spark, tables_dir, ["status", "area"])
    return join_tables(
        lines, _areas(spark, tables_dir), "area", "area_code", "left",
        columns_a=["src_file", "line_no", "status", "area"], columns_b=["district"],
        filters_a=[{"column": "status", "op": "eq", "value": "Open"}],
        filters_b=[{"column": "district", "op": "eq", "value": "north"}],
    )


def data_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns ranked by a risk score of nulls, odd cardinality and numeric spread."""
    from tablesight.operators.quality import hotspots

    return hotspots(pf.profile_columns(_lines(spark, tables_dir), TEXT_COLUMNS))


def _numeric_lines(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, list[str]]:
    """Distinct lines with the integer / float columns as finite doubles (else null)."""
    lines = _lines(spark, tables_dir)
    types = pf.type_counts(lines, TEXT_COLUMNS).where(F.col("logical_type").isin("integer", "float"))
    numeric = {r["column_name"] for r in types.select("column_name").collect()}
    cols = [c for c in TEXT_COLUMNS if c in numeric]
    nums = lines.select(
        *LINE_KEY, *[F.when(ty.is_finite(ty.numeric_value(c)), ty.numeric_value(c)).alias(c) for c in cols]
    )
    return nums, cols


def correlations_pearson(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strongest Pearson correlations between numeric columns (pairwise deletion)."""
    from tablesight.operators import correlate as cr

    nums, cols = _numeric_lines(spark, tables_dir)
    top = cr.strongest(cr.pearson(nums, cols), "r")
    return top.select("column_a", "column_b", "n", "r", "strength", "direction")


def correlations_spearman(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strongest Spearman rank correlations (average ranks for ties, per pair)."""
    from tablesight.operators import correlate as cr

    nums, cols = _numeric_lines(spark, tables_dir)
    top = cr.strongest(cr.spearman(nums, cols, LINE_KEY), "rho")
    return top.select("column_a", "column_b", "n", "rho", "strength", "direction")


def semantic_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Semantic type of each column judged on all of its distinct cleaned values."""
    from tablesight.operators.quality import semantic_types as detect

    freq = pf.value_frequencies(_lines(spark, tables_dir), TEXT_COLUMNS)
    sem = detect(freq, TEXT_COLUMNS)
    names = spark.createDataFrame([(c, i) for i, c in enumerate(TEXT_COLUMNS, 1)], "column_name string, position int")
    return names.join(sem, "column_name", "left").orderBy("position").select(
        "column_name", "semantic_type", "semantic_confidence", F.coalesce("n_values", F.lit(0)).alias("distinct_values")
    )


def _full_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full per-column profile with semantic types, from two passes over the lines."""
    from tablesight.operators.quality import semantic_types as detect

    prof, freq = pf.full_profile(_lines(spark, tables_dir), TEXT_COLUMNS)
    sem = detect(freq, TEXT_COLUMNS).select("column_name", "semantic_type")
    return prof.join(sem, "column_name", "left")


def column_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One plain-language sentence per column, written from its profile."""
    from tablesight.operators.summaries import column_sentence

    prof = _full_profile(spark, tables_dir)
    return prof.select("column_name", "position", column_sentence().alias("summary")).orderBy("position")


def dataset_summary(spark: SparkSession, tables_dir: str, dataset: str = "service_requests") -> DataFrame:
    """One record summarising the landed dataset: size, types, keys, time range, quality."""
    from tablesight.operators.summaries import dataset_record

    return dataset_record(_full_profile(spark, tables_dir), dataset)


# DuckDB reference SQL: what the jobs above return, stated independently over the same tables.

_R = _q.rank("value")
_TYPES = (
    "t AS (SELECT column_name, position, count(*) AS row_count, count(value) AS non_null, "
    "count(*) - count(value) AS null_count, max(r) AS mr, "
    "count(*) FILTER (WHERE r = 0) AS n0, count(*) FILTER (WHERE r = 1) AS n1, "
    "count(*) FILTER (WHERE r = 2) AS n2, count(*) FILTER (WHERE r = 3) AS n3 FROM ranked GROUP BY ALL)"
)
_RANKED = f"ranked AS (SELECT *, {_R} AS r FROM cells)"
_TYPE = _q.TYPE_NAME.format(r="mr")
_OWN = "[n0, n1, n2, n3][coalesce(mr, 0) + 1]"

INGEST_TYPES_SQL = f"""
WITH {_q.CLEAN_ROWS}, {_q.cells('rows_clean')}, {_RANKED}, {_TYPES}
SELECT column_name, CAST(position AS INTEGER) AS position, {_TYPE} AS logical_type, non_null, null_count,
       non_null - {_OWN} AS violations
FROM t
"""

INFER_TYPES_SQL = f"""
WITH {_q.CLEAN_LINES}, {_q.cells('lines')}, {_RANKED}, {_TYPES},
samples AS (
  SELECT r.column_name, list_sort(list(DISTINCT r.value))[1:5] AS s
  FROM ranked r JOIN t USING (column_name) WHERE r.value IS NOT NULL AND r.r <> coalesce(t.mr, 0) GROUP BY ALL
)
SELECT column_name, {_TYPE} AS logical_type, n0 AS n_integer, n1 AS n_float, n2 AS n_datetime, n3 AS n_string,
       CASE WHEN non_null > 0 THEN round({_OWN} / non_null, 3) ELSE 0.0 END AS type_confidence,
       non_null - {_OWN} AS violations, coalesce(s, []) AS violation_samples
FROM t LEFT JOIN samples USING (column_name)
"""

PROFILE_COLUMNS_SQL = f"""
WITH {_q.CLEAN_LINES}, {_q.cells('lines')}, {_RANKED},
num AS (SELECT *, {_q.finite('value', 'r')} AS n FROM ranked),
s AS (
  SELECT column_name, count(*) AS row_count, count(value) AS non_null, count(*) - count(value) AS null_count,
         max(r) AS mr, count(DISTINCT value) AS cardinality, min(n) AS mn, max(n) AS mx, avg(n) AS mean,
         var_samp(n) AS var, stddev_samp(n) AS sd
  FROM num GROUP BY ALL
),
dup AS (
  SELECT column_name, max(k) AS maxc FROM (SELECT column_name, value, count(*) AS k FROM cells WHERE value IS NOT NULL GROUP BY ALL) GROUP BY ALL
)
SELECT column_name, {_TYPE} AS logical_type, row_count, non_null, null_count,
       round(100.0 * null_count / row_count, 1) AS null_pct, cardinality,
       (null_count = 0 AND non_null > 0 AND coalesce(maxc, 0) <= 1) AS is_unique,
       (null_count = 0 AND non_null > 0 AND coalesce(maxc, 0) <= 1 AND {_TYPE} IN ('integer', 'string')) AS pk_candidate,
       CASE WHEN coalesce(mr, 0) <= 1 THEN mn END AS min_value, CASE WHEN coalesce(mr, 0) <= 1 THEN mx END AS max_value,
       CASE WHEN coalesce(mr, 0) <= 1 THEN mean END AS mean_value, CASE WHEN coalesce(mr, 0) <= 1 THEN var END AS variance,
       CASE WHEN coalesce(mr, 0) <= 1 THEN sd END AS std_dev
FROM s LEFT JOIN dup USING (column_name)
"""

VALUE_COUNTS_SQL = f"""
WITH {_q.CLEAN_LINES}, {_q.cells('lines')},
f AS (SELECT column_name, value, count(*) AS count FROM cells WHERE value IS NOT NULL GROUP BY ALL),
r AS (
  SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY count DESC, value ASC) AS rank,
         count(*) OVER (PARTITION BY column_name) AS card, sum(count) OVER (PARTITION BY column_name) AS nn
  FROM f
)
SELECT column_name, value, count, CAST(rank AS INTEGER) AS rank, 100.0 * count / nn AS pct FROM r
WHERE rank <= CASE WHEN card <= 1000 THEN 1000 ELSE 50 END
"""

NUMERIC_HISTOGRAM_SQL = f"""
WITH {_q.CLEAN_LINES}, {_q.cells('lines')}, {_RANKED},
typed AS (SELECT column_name, max(r) AS mr FROM ranked GROUP BY ALL),
num AS (SELECT r.column_name, {_q.finite('value', 'r')} AS n FROM ranked r JOIN typed t USING (column_name) WHERE coalesce(t.mr, 0) <= 1),
b AS (SELECT column_name, min(n) AS lo, max(n) AS hi FROM num WHERE n IS NOT NULL GROUP BY ALL),
binned AS (
  SELECT column_name, CAST(CASE WHEN hi = lo THEN 0 ELSE least(floor((n - lo) / ((hi - lo) / 10)), 9) END AS INTEGER) AS bin
  FROM num JOIN b USING (column_name) WHERE n IS NOT NULL
),
c AS (SELECT column_name, bin, count(*) AS count FROM binned GROUP BY ALL)
SELECT b.column_name, CAST(g.bin AS INTEGER) AS bin, lo + g.bin * ((hi - lo) / 10) AS lower,
       lo + (g.bin + 1) * ((hi - lo) / 10) AS upper, coalesce(c.count, 0) AS count
FROM b CROSS JOIN (SELECT range AS bin FROM range(10)) g LEFT JOIN c ON c.column_name = b.column_name AND c.bin = g.bin
"""

DATETIME_PROFILE_SQL = f"""
WITH {_q.CLEAN_LINES}, {_q.cells('lines')},
l AS (SELECT column_name, value, {_q.layout('value')} AS lay FROM cells WHERE value IS NOT NULL AND regexp_matches(value, {_q.sql_str(_q.ty.DATE_PATTERN)})),
p AS (SELECT *, {_q.parsed('value', 'lay')} AS ts FROM l),
fmt AS (
  SELECT column_name, arg_max(lay, struct_pack(n := n, neg := -lay)) AS best FROM (SELECT column_name, lay, count(*) AS n FROM p GROUP BY ALL) GROUP BY ALL
)
SELECT column_name, count(*) AS date_values, count(ts) AS parsed_values, min(ts) AS datetime_min, max(ts) AS datetime_max,
       ['YYYY-MM-DD', 'MM/DD/YYYY', 'YYYY-MM-DDTHH:MM:SS', 'YYYY-MM-DD HH:MM:SS', 'MM/DD/YYYY HH:MM:SS', 'M/D/YYYY H:MM:SS AM|PM'][any_value(best)] AS datetime_format
FROM p JOIN fmt USING (column_name) GROUP BY column_name
"""

DATETIME_DISTRIBUTION_SQL = f"""
WITH {_q.CLEAN_LINES}, {_q.cells('lines')},
l AS (SELECT column_name, value, {_q.layout('value')} AS lay FROM cells WHERE column_name IN ('opened_at', 'closed_at') AND value IS NOT NULL AND regexp_matches(value, {_q.sql_str(_q.ty.DATE_PATTERN)})),
p AS (SELECT column_name, {_q.parsed('value', 'lay')} AS ts FROM l)
SELECT column_name, strftime(ts, '%Y-%m') AS bucket, count(*) AS count FROM p WHERE ts IS NOT NULL GROUP BY ALL
"""

CATEGORICAL_DISTRIBUTION_SQL = f"""
WITH {_q.CLEAN_LINES}, {_q.cells('lines')},
f AS (SELECT column_name, value, count(*) AS count FROM cells WHERE value IS NOT NULL
      AND column_name IN ('status', 'category', 'area', 'currency', 'country', 'is_priority') GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY count DESC, value ASC) AS rk FROM f)
SELECT column_name, value, count FROM r WHERE rk <= 20
UNION ALL
SELECT column_name, '<other>' AS value, CAST(sum(count) AS BIGINT) AS count FROM r WHERE rk > 20 GROUP BY column_name
"""

DESCRIBE_STATUS_SQL = f"""
WITH {_q.CLEAN_LINES},
f AS (SELECT status AS value, count(*) AS count FROM lines WHERE status IS NOT NULL GROUP BY ALL),
n AS (SELECT count(*) FILTER (WHERE status IS NULL) AS null_count, count(status) AS nn FROM lines),
r AS (SELECT *, row_number() OVER (ORDER BY count DESC, value ASC) AS rank FROM f)
SELECT value, count, CAST(rank AS INTEGER) AS rank, 100.0 * count / nn AS pct, null_count FROM r CROSS JOIN n WHERE rank <= 20
"""

DUPLICATE_KEYS_SQL = f"""
WITH {_q.CLEAN_LINES}
SELECT rec_id, count(*) AS lines, count(DISTINCT src_file) AS files, min(landed_at) AS first_landed,
       count(DISTINCT struct_pack({', '.join(c for c in TEXT_COLUMNS if c != 'rec_id')})) > 1 AS conflicting
FROM lines WHERE rec_id IS NOT NULL GROUP BY rec_id HAVING count(*) >= 2
"""

ROWS_CONTAINS_SQL = """
SELECT src_file, line_no, category FROM landing_rows WHERE contains(lower(category), lower('EL'))
"""

ROWS_IN_LIST_SQL = f"""
WITH {_q.CLEAN_LINES}
SELECT src_file, line_no, status, area FROM lines
WHERE status IN ('Open', 'Closed') AND closed_at IS NULL AND area <> 'CTR-01'
"""

CLEAN_NULL_TOKENS_SQL = f"""
WITH {_q.CLEAN_ROWS} SELECT src_file, line_no, {_q.COLS} FROM rows_clean
"""

JOIN_INNER_AREAS_SQL = f"""
WITH {_q.CLEAN_LINES}
SELECT l.src_file, l.line_no, l.rec_id, l.area, a.area_name, a.district FROM lines l JOIN areas a ON l.area = a.area_code
"""

JOIN_LEFT_AREAS_SQL = f"""
WITH {_q.CLEAN_LINES}
SELECT l.src_file, l.line_no, l.area, a.area_name, a.district FROM lines l LEFT JOIN areas a ON l.area = a.area_code
"""

JOIN_RIGHT_AREAS_SQL = f"""
WITH {_q.CLEAN_LINES}
SELECT l.src_file, l.line_no, l.area, a.area_code, a.area_name FROM lines l RIGHT JOIN areas a ON l.area = a.area_code
"""

JOIN_FILTERS_AFTER_SQL = f"""
WITH {_q.CLEAN_LINES}
SELECT l.src_file, l.line_no, l.status, l.area, a.district FROM lines l LEFT JOIN areas a ON l.area = a.area_code
WHERE l.status = 'Open' AND a.district = 'north'
"""

LEARNED_NULL_TOKENS_SQL = f"""
WITH {_q.CLEAN_LINES}, {_q.cells('lines')},
nn AS (SELECT column_name, count(value) AS nn FROM cells GROUP BY ALL),
f AS (
  SELECT column_name, value, count(*) AS n FROM cells
  WHERE value IS NOT NULL AND length(value) BETWEEN 1 AND 12
    AND (lower(value) IN ('tbd', 'unknown', 'missing', 'pending', 'void', 'noinfo', 'no_info', 'none', 'blank', 'empty', 'redacted', 'anonymous')
         OR regexp_matches(value, '^(9{{2,}}|0{{2,}}|-{{2,}}|\\.{{2,}}|\\?+|[xX]+|_+)$'))
  GROUP BY ALL
),
c AS (SELECT f.* FROM f JOIN nn USING (column_name) WHERE n >= 0.005 * nn)
SELECT value AS token, list_sort(list(column_name)) AS columns, CAST(sum(n) AS BIGINT) AS total_count
FROM c GROUP BY value HAVING count(*) >= 2 ORDER BY total_count DESC, token ASC LIMIT 10
"""

PROFILE_PER_FILE_SQL = f"""
WITH {_q.CLEAN_LINES}, {_q.cells('lines', 'src_file')}
SELECT src_file, column_name, count(value) AS non_null, count(*) - count(value) AS null_count,
       count(DISTINCT value) AS distinct_values, {_q.TYPE_NAME.format(r='max(' + _R + ')')} AS logical_type
FROM cells GROUP BY ALL
"""

CORRELATIONS_PEARSON_SQL = f"""
WITH {_q.CLEAN_LINES}, {_q.cells('lines', 'src_file, line_no')}, {_RANKED},
typed AS (SELECT column_name, position, max(r) AS mr FROM ranked GROUP BY ALL HAVING coalesce(max(r), 0) <= 1),
num AS (SELECT r.src_file, r.line_no, r.column_name, t.position, {_q.finite('value', 'r')} AS n FROM ranked r JOIN typed t USING (column_name)),
pairs AS (
  SELECT a.column_name AS column_a, b.column_name AS column_b, count(*) AS n, corr(a.n, b.n) AS r,
         var_pop(a.n) AS va, var_pop(b.n) AS vb
  FROM num a JOIN num b ON a.src_file = b.src_file AND a.line_no = b.line_no AND a.position < b.position
  WHERE a.n IS NOT NULL AND b.n IS NOT NULL GROUP BY ALL
)
SELECT column_a, column_b, n, r,
       CASE WHEN abs(r) >= 0.9 THEN 'very strong' WHEN abs(r) >= 0.7 THEN 'strong' WHEN abs(r) >= 0.5 THEN 'moderate' ELSE 'weak' END AS strength,
       CASE WHEN r > 0 THEN 'positive' ELSE 'negative' END AS direction
FROM pairs WHERE n >= 10 AND va > 0 AND vb > 0 AND abs(r) >= 0.3
ORDER BY abs(r) DESC, column_a, column_b LIMIT 20
"""

CORRELATIONS_SPEARMAN_SQL = f"""
WITH {_q.CLEAN_LINES}, {_q.cells('lines', 'src_file, line_no')}, {_RANKED},
typed AS (SELECT column_name, position, max(r) AS mr FROM ranked GROUP BY ALL HAVING coalesce(max(r), 0) <= 1),
num AS (SELECT r.src_file, r.line_no, r.column_name, t.position, {_q.finite('value', 'r')} AS n FROM ranked r JOIN typed t USING (column_name)),
pr AS (
  SELECT a.column_name AS column_a, b.column_name AS column_b, a.n AS x, b.n AS y
  FROM num a JOIN num b ON a.src_file = b.src_file AND a.line_no = b.line_no AND a.position < b.position
  WHERE a.n IS NOT NULL AND b.n IS NOT NULL
),
rk AS (
  SELECT column_a, column_b,
         rank() OVER (PARTITION BY column_a, column_b ORDER BY x) + (count(*) OVER (PARTITION BY column_a, column_b, x) - 1) / 2.0 AS rx,
         rank() OVER (PARTITION BY column_a, column_b ORDER BY y) + (count(*) OVER (PARTITION BY column_a, column_b, y) - 1) / 2.0 AS ry
  FROM pr
),
pairs AS (SELECT column_a, column_b, count(*) AS n, corr(rx, ry) AS rho, var_pop(rx) AS va, var_pop(ry) AS vb FROM rk GROUP BY ALL)
SELECT column_a, column_b, n, rho,
       CASE WHEN abs(rho) >= 0.9 THEN 'very strong' WHEN abs(rho) >= 0.7 THEN 'strong' WHEN abs(rho) >= 0.5 THEN 'moderate' ELSE 'weak' END AS strength,
       CASE WHEN rho > 0 THEN 'positive' ELSE 'negative' END AS direction
FROM pairs WHERE n >= 10 AND va > 0 AND vb > 0 AND abs(rho) >= 0.3
ORDER BY abs(rho) DESC, column_a, column_b LIMIT 20
"""

HOTSPOTS_SQL = PROFILE_COLUMNS_SQL.replace(
    "SELECT column_name, " + _TYPE + " AS logical_type, row_count,",
    "SELECT column_name, " + _q.POSITION + " AS position, " + _TYPE + " AS logical_type, row_count,",
    1,
)
HOTSPOTS_SQL = f"""
WITH p AS ({HOTSPOTS_SQL}),
s AS (
  SELECT *, round(0.4 * null_pct / 100.0
     + 0.3 * CASE WHEN logical_type IN ('string', 'integer') AND cardinality <= 1 THEN 0.8
                  WHEN logical_type = 'string' AND cardinality / greatest(row_count, 1) > 0.95 THEN 0.5
                  ELSE least(cardinality / greatest(row_count, 1), 1.0) * 0.2 END
     + 0.3 * CASE WHEN logical_type IN ('integer', 'float') AND min_value IS NOT NULL AND max_value IS NOT NULL
                       AND mean_value IS NOT NULL AND mean_value <> 0
                  THEN least(abs(max_value - min_value) / abs(mean_value) / 5.0, 1.0) ELSE 0.0 END, 3) AS hotspot_score
  FROM p
)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY hotspot_score DESC, position ASC) AS INTEGER) AS rank, column_name, hotspot_score,
         CASE WHEN hotspot_score >= 0.6 THEN 'high' WHEN hotspot_score >= 0.3 THEN 'medium' ELSE 'low' END AS assessment, null_pct
  FROM s
) WHERE rank <= 10
"""

SHALLOW_PROFILE_WHOLE_SQL = f"""
WITH {_q.CLEAN_LINES}, {_q.cells('lines')}
SELECT column_name, count(*) AS sampled_rows, round(100.0 * (count(*) - count(value)) / count(*), 1) AS null_pct,
       count(value) AS non_null
FROM cells GROUP BY column_name
"""
