"""Jobs over the service's call log (``tool_calls``) of a tables folder.

Each function takes ``(spark, tables_dir)`` and returns a DataFrame. Repeated
deliveries of a call are identical rows with the same call_id; jobs that work on calls
rather than rows drop them first.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesight.functions.text import canonical_text as canon
from tablesight.operators import aggregate as ag
from tablesight.operators import distributions
from tablesight.operators import samples as sm
from tablesight.operators.estimates import group_estimates
from tablesight.operators.filters import compile_filters, validate_filter_specs
from tablesight.operators.joins import join_page
from tablesight.operators.replay import count_matches
from tablesight.operators.reuse import repeated_calls
from tablesight.operators.profile import type_counts
from tablesight.sources.jsonl import json_identity
from tablesight.sources.landing import TEXT_COLUMNS, clean_lines
from tablesight.sources.tables import read_table

CALL_COLUMNS = [
    "call_id", "ts", "received_at", "session_id", "tool", "dataset", "row_offset", "args", "latency_ms", "status",
]


def _calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "tool_calls")


def _distinct_calls(spark: SparkSession, tables_dir: str, cols: list[str], where=None) -> DataFrame:
    """One row per call_id (deliveries of a call are identical).

    Because copies are identical, a row filter can run before the deduplication, which
    keeps the rows it drops out of the shuffle (and reaches the Parquet scan).
    """
    calls = _calls(spark, tables_dir)
    if where is not None:
        calls = calls.where(where)
    return calls.select(*cols).dropDuplicates(["call_id"])


def reusable_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Analysis calls per dataset and tool that repeat one answered since the dataset was last profiled, and their time."""
    analysis = F.col("tool").isin("aggregate", "get_correlations", "get_data_hotspots") & (F.col("status") == "ok") & F.col("dataset").isNotNull()
    calls = _distinct_calls(spark, tables_dir, ["call_id", "dataset", "tool", "args", "ts", "latency_ms"], analysis)
    reloads = read_table(spark, tables_dir, "profile_snapshots").select("dataset", F.col("taken_at").alias("ts"))
    return repeated_calls(calls.withColumn("request", json_identity(F.col("args"))).drop("args"), reloads)


def group_aggregate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tool: rows, latency count, distinct sessions and latency statistics."""
    return ag.aggregate(
        _calls(spark, tables_dir),
        [
            {"function": "count", "column": "*"},
            {"function": "count", "column": "latency_ms"},
            {"function": "count_distinct", "column": "session_id"},
            {"function": "sum", "column": "latency_ms"},
            {"function": "avg", "column": "latency_ms"},
            {"function": "min", "column": "latency_ms"},
            {"function": "max", "column": "latency_ms"},
        ],
        group_by=["tool"],
        order_by="count_all",
        order_dir="desc",
        limit=50,
    )


def aggregate_having(spark: SparkSession, tables_dir: str, threshold: int = 1000) -> DataFrame:
    """Datasets with more than ``threshold`` calls, by a HAVING filter on an alias."""
    return ag.aggregate(
        _calls(spark, tables_dir),
        [{"function": "count", "column": "*"}, {"function": "avg", "column": "latency_ms"}],
        group_by=["dataset"],
        having=[{"column": "count_all", "op": "gt", "value": threshold}],
        order_by="count_all",
        order_dir="desc",
        limit=50,
    )


def exact_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """True median latency per tool (distributed; no group gathered in one task)."""
    calls = _calls(spark, tables_dir).select("tool", "latency_ms")
    tools = calls.select("tool").distinct()
    med = ag.exact_median(calls, ["tool"], "latency_ms", "median_latency_ms")
    return tools.join(med, "tool", "left")


def approx_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct sessions per tool from mergeable HLL sketches."""
    return ag.approx_distinct(_calls(spark, tables_dir), ["tool"], "session_id").withColumnRenamed(
        "approx", "approx_sessions"
    )


def approx_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median latency per tool (rank error under 1/10,000)."""
    calls = _calls(spark, tables_dir).where(F.col("latency_ms").isNotNull())
    return calls.groupBy("tool").agg(F.percentile_approx("latency_ms", 0.5, 10000).alias("approx_median_latency_ms"))


def approx_sum_avg(spark: SparkSession, tables_dir: str, sample_rows: int = 50_000) -> DataFrame:
    """Mean and sum of latency from a 50,000-row uniform sample with a 95 % half-width."""
    return ag.sampled_mean_sum(_calls(spark, tables_dir), "latency_ms", sample_rows)


ROLLUP_SQL = """
SELECT tool, status,
       CAST(CASE grouping_id(tool, status) WHEN 0 THEN 2 WHEN 1 THEN 1 ELSE 0 END AS INT) AS level,
       COUNT(*) AS calls,
       COUNT_IF(status = 'error') AS errors
FROM tool_calls
GROUP BY GROUPING SETS ((tool, status), (tool), ())
"""

WINDOW_SQL = """
WITH calls AS (
  SELECT call_id, session_id, ts, status FROM tool_calls
  GROUP BY call_id, session_id, ts, status
)
SELECT call_id, session_id,
       CAST(ROW_NUMBER() OVER w AS INT) AS call_seq,
       COUNT(*) OVER (PARTITION BY session_id) AS calls_in_session,
       (unix_micros(ts) - unix_micros(LAG(ts) OVER w)) / 1e6 AS gap_seconds,
       SUM(CASE WHEN status = 'error' THEN 1 ELSE 0 END) OVER (
         PARTITION BY session_id ORDER BY ts, call_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW
       ) AS running_errors
FROM calls
WINDOW w AS (PARTITION BY session_id ORDER BY ts, call_id)
"""

SET_OPERATIONS_SQL = """
WITH called AS (SELECT DISTINCT dataset FROM tool_calls WHERE dataset IS NOT NULL),
     profiled AS (SELECT DISTINCT dataset FROM profile_snapshots WHERE dataset IS NOT NULL),
     embedded AS (SELECT DISTINCT dataset FROM column_vectors WHERE dataset IS NOT NULL),
     all_names AS (SELECT dataset FROM called UNION SELECT dataset FROM profiled UNION SELECT dataset FROM embedded)
SELECT a.dataset,
       c.dataset IS NOT NULL AS called,
       p.dataset IS NOT NULL AS profiled,
       e.dataset IS NOT NULL AS embedded
FROM all_names a
LEFT JOIN called c ON a.dataset = c.dataset
LEFT JOIN profiled p ON a.dataset = p.dataset
LEFT JOIN embedded e ON a.dataset = e.dataset
"""


def sql_rollup_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calls by tool and status with tool subtotals and a grand total (GROUPING SETS)."""
    from tablesight.operators.sql import run_sql

    return run_sql(spark, ROLLUP_SQL, {"tool_calls": _calls(spark, tables_dir)}, limit=None)


def sql_window_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order of each call in its session, the gap to the previous call, running errors."""
    from tablesight.operators.sql import run_sql

    return run_sql(spark, WINDOW_SQL, {"tool_calls": _calls(spark, tables_dir)}, limit=None)


def sql_set_operations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which dataset names are called, profiled, embedded (UNION / EXCEPT / INTERSECT)."""
    from tablesight.operators.sql import run_sql

    views = {t: read_table(spark, tables_dir, t) for t in ["tool_calls", "profile_snapshots", "column_vectors"]}
    return run_sql(spark, SET_OPERATIONS_SQL, views, limit=None)


def sql_guard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every logged SQL request: is it one read-only query allowed to run?"""
    from tablesight.operators.sql import read_only_flags

    calls = _distinct_calls(spark, tables_dir, ["call_id", "args"], where=F.col("tool") == "run_sql")
    return calls.select("call_id", read_only_flags(F.get_json_object("args", "$.sql")).alias("allowed"))


def filtered_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One page of get_rows calls with latency 10..100 ms outside service_requests."""
    from tablesight.operators.rows import get_rows

    return get_rows(
        _calls(spark, tables_dir),
        filters=[
            {"column": "tool", "op": "eq", "value": "get_rows"},
            {"column": "latency_ms", "op": "between", "value": [10, 100]},
            {"column": "dataset", "op": "neq", "value": "service_requests"},
        ],
        columns=["call_id", "ts", "dataset", "row_offset", "latency_ms"],
        order_by="latency_ms",
        order_dir="desc",
        tie_breakers=["call_id"],
        limit=50,
        offset=0,
    )


def rows_paged(spark: SparkSession, tables_dir: str, offset: int = 1000, limit: int = 50) -> DataFrame:
    """Rows 1001-1050 of service_requests get_rows calls ordered by time."""
    from tablesight.operators.rows import page_with_position

    calls = _calls(spark, tables_dir).where(
        compile_filters(
            [
                {"column": "dataset", "op": "eq", "value": "service_requests"},
                {"column": "tool", "op": "eq", "value": "get_rows"},
            ],
            _calls(spark, tables_dir).schema,
        )
    )
    return page_with_position(
        calls.select("call_id", "ts", "session_id", "row_offset"), ["ts", "call_id"], offset, limit
    ).select("position", "call_id", "ts", "session_id", "row_offset")


def filter_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate each logged get_rows filter list against the landed columns."""
    calls = _distinct_calls(spark, tables_dir, ["call_id", "args"], where=F.col("tool") == "get_rows")
    checked = validate_filter_specs(calls, F.get_json_object("args", "$.filters"), TEXT_COLUMNS)
    return checked.select("call_id", "filter_count", "valid", "error_code")


def column_distributions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distribution of every column of the call log, in the form that suits its type."""
    return distributions.column_distributions(_calls(spark, tables_dir))


def approx_aggregates_with_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Call counts, sessions and latencies per dataset, each with its method and error."""
    return group_estimates(_calls(spark, tables_dir), "dataset", "session_id", "latency_ms")


def joined_page_with_total(spark: SparkSession, tables_dir: str, offset: int = 100, limit: int = 50) -> DataFrame:
    """A page of failed calls with the stored profiles of their dataset, largest profiles first, and the number of all such pairs."""
    failed = _distinct_calls(spark, tables_dir, ["call_id", "dataset", "ts"], where=F.col("status") == "error")
    profiles = read_table(spark, tables_dir, "profile_snapshots").where(F.col("row_count") >= 1000)
    return join_page(failed, profiles, "dataset", "row_count", "call_id", "snapshot_id", offset, limit, columns_b=["snapshot_id", "dataset", "row_count"])


JOINED_PAGE_SQL = """
SELECT c.call_id, c.dataset, c.ts, p.snapshot_id, p.dataset AS dataset__b, p.row_count, count(*) OVER () AS total_matching
FROM (SELECT DISTINCT call_id, dataset, ts FROM tool_calls WHERE status = 'error') c JOIN profile_snapshots p ON c.dataset = p.dataset
WHERE p.row_count >= 1000
ORDER BY p.row_count DESC, c.call_id, p.snapshot_id LIMIT 50 OFFSET 100
"""


def replay_row_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many landed service requests each logged get_rows call on them matches; calls with an invalid filter are left out."""
    asked = (F.col("tool") == "get_rows") & (F.col("dataset") == "service_requests")
    calls = _distinct_calls(spark, tables_dir, ["call_id", "args"], where=asked)
    checked = validate_filter_specs(calls, F.get_json_object("args", "$.filters"), TEXT_COLUMNS).where("valid")
    filters = F.coalesce(F.from_json(F.get_json_object("args", "$.filters"), "array<string>"), F.array().cast("array<string>"))
    lines = clean_lines(read_table(spark, tables_dir, "landing_rows"))
    types = {r["column_name"]: r["logical_type"] for r in type_counts(lines, TEXT_COLUMNS).collect()}
    return count_matches(checked.select(F.col("call_id").alias("id"), filters.alias("filters")), lines, types).withColumnRenamed("id", "call_id")


def seeded_sample(spark: SparkSession, tables_dir: str, seed: int = 42, n: int = 100) -> DataFrame:
    """100 calls with the smallest MD5 of "42:<call_id>": identical on every run."""
    calls = _distinct_calls(spark, tables_dir, ["call_id", "tool", "ts"])
    return sm.seeded_sample(calls, "call_id", n, seed).select("call_id", "tool", "ts", "h")


def head_tail_sample(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """First and last ten calls by call_id."""
    calls = _distinct_calls(spark, tables_dir, ["call_id", "tool", "ts"])
    return sm.head_tail(calls, "call_id", n, ["call_id", "tool", "ts"])


def random_sample(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """100 stored rows drawn uniformly without replacement."""
    return sm.random_sample(_calls(spark, tables_dir), n).select(*CALL_COLUMNS)


def canonical_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical profiling text of the typed call-log values."""
    calls = _calls(spark, tables_dir)
    types = {f.name: f.dataType for f in calls.schema.fields}
    return calls.select(
        "call_id",
        canon("ts", types["ts"]).alias("ts_text"),
        canon("dataset", types["dataset"]).alias("dataset_text"),
        canon("row_offset", types["row_offset"]).alias("row_offset_text"),
        canon("latency_ms", types["latency_ms"]).alias("latency_text"),
        canon("status", types["status"]).alias("status_text"),
    )


def profile_parquet_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile of the typed call log from its declared types (no inference)."""
    from tablesight.operators.typed_profile import profile_typed

    return profile_typed(_calls(spark, tables_dir))


def call_loop_warnings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calls in excessive bursts or steady paging loops within two minutes."""
    from tablesight.operators.windows import loop_warnings

    calls = _distinct_calls(spark, tables_dir, ["call_id", "tool", "dataset", "ts", "row_offset"])
    return loop_warnings(calls)


def daily_distinct_sessions(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Distinct sessions per dataset per day and overall, from stored per-day sketches.

    Calls already in the sketch table below ``store`` (a fresh folder under the shared
    checkpoint folder when not given) are not read again; the whole-span estimate
    is the union of the stored daily sketches.
    """
    from tablesight.operators.sketches import append_daily_sketches, merge_daily_sketches
    from tablesight.session import new_work_dir

    path = os.path.join(store or new_work_dir(spark, "session-sketches"), "daily_sessions")
    return merge_daily_sketches(append_daily_sketches(spark, _calls(spark, tables_dir), path, arrival="received_at"))


def join_cross_areas_tools(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every area paired with every distinct tool (grid; the tool list is small)."""
    from tablesight.operators.joins import join_tables

    tools = _calls(spark, tables_dir).select("tool").distinct()
    areas = read_table(spark, tables_dir, "areas").select("area_code", "district")
    return join_tables(areas, tools, None, None, "cross", columns_a=["area_code", "district"], columns_b=["tool"])



# DuckDB reference SQL: what the jobs above return, stated independently over the same tables.

GROUP_AGGREGATE_SQL = """
SELECT tool, count(*) AS count_all, count(latency_ms) AS count_latency_ms,
       count(DISTINCT session_id) AS count_distinct_session_id, sum(latency_ms) AS sum_latency_ms,
       avg(latency_ms) AS avg_latency_ms, min(latency_ms) AS min_latency_ms, max(latency_ms) AS max_latency_ms
FROM tool_calls GROUP BY tool ORDER BY count_all DESC, tool ASC LIMIT 50
"""

AGGREGATE_HAVING_SQL = """
SELECT dataset, count(*) AS count_all, avg(latency_ms) AS avg_latency_ms
FROM tool_calls GROUP BY dataset HAVING count(*) > 1000
ORDER BY count_all DESC, dataset ASC NULLS FIRST LIMIT 50
"""

EXACT_MEDIAN_SQL = """
SELECT tool, quantile_cont(latency_ms, 0.5) AS median_latency_ms FROM tool_calls GROUP BY tool
"""

ROLLUP_REFERENCE_SQL = """
SELECT tool, status,
       CAST(CASE grouping(tool, status) WHEN 0 THEN 2 WHEN 1 THEN 1 ELSE 0 END AS INTEGER) AS level,
       count(*) AS calls, count(*) FILTER (WHERE status = 'error') AS errors
FROM tool_calls GROUP BY GROUPING SETS ((tool, status), (tool), ())
"""

WINDOW_SESSIONS_SQL = """
WITH calls AS (SELECT DISTINCT call_id, session_id, ts, status FROM tool_calls)
SELECT call_id, session_id,
       CAST(row_number() OVER w AS INTEGER) AS call_seq,
       count(*) OVER (PARTITION BY session_id) AS calls_in_session,
       (epoch_us(ts) - epoch_us(lag(ts) OVER w)) / 1e6 AS gap_seconds,
       CAST(sum(CASE WHEN status = 'error' THEN 1 ELSE 0 END) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_errors
FROM calls
WINDOW w AS (PARTITION BY session_id ORDER BY ts, call_id)
"""

SET_OPERATIONS_REFERENCE_SQL = """
WITH c AS (SELECT DISTINCT dataset FROM tool_calls WHERE dataset IS NOT NULL),
     p AS (SELECT DISTINCT dataset FROM profile_snapshots WHERE dataset IS NOT NULL),
     e AS (SELECT DISTINCT dataset FROM column_vectors WHERE dataset IS NOT NULL),
     u AS (SELECT dataset FROM c UNION SELECT dataset FROM p UNION SELECT dataset FROM e)
SELECT u.dataset, u.dataset IN (SELECT dataset FROM c) AS called, u.dataset IN (SELECT dataset FROM p) AS profiled,
       u.dataset IN (SELECT dataset FROM e) AS embedded
FROM u
"""

FILTERED_ROWS_SQL = """
SELECT call_id, ts, dataset, row_offset, latency_ms FROM tool_calls
WHERE tool = 'get_rows' AND latency_ms BETWEEN 10 AND 100 AND dataset <> 'service_requests'
ORDER BY latency_ms DESC, call_id ASC LIMIT 50
"""

ROWS_PAGED_SQL = """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY ts, call_id) AS position, call_id, ts, session_id, row_offset
  FROM tool_calls WHERE dataset = 'service_requests' AND tool = 'get_rows'
) WHERE position BETWEEN 1001 AND 1050
"""

SEEDED_SAMPLE_SQL = """
WITH calls AS (SELECT DISTINCT call_id, tool, ts FROM tool_calls)
SELECT call_id, tool, ts, md5('42:' || CAST(call_id AS VARCHAR)) AS h FROM calls ORDER BY h LIMIT 100
"""

HEAD_TAIL_SQL = """
WITH calls AS (SELECT DISTINCT call_id, tool, ts FROM tool_calls)
(SELECT 'head' AS part, call_id, tool, ts FROM calls ORDER BY call_id ASC LIMIT 10)
UNION ALL
(SELECT 'tail' AS part, call_id, tool, ts FROM calls ORDER BY call_id DESC LIMIT 10)
"""

CROSS_GRID_SQL = """
SELECT a.area_code, a.district, t.tool FROM areas a CROSS JOIN (SELECT DISTINCT tool FROM tool_calls) t
"""

LOOP_WARNINGS_SQL = """
WITH calls AS (SELECT DISTINCT call_id, tool, dataset, ts, row_offset FROM tool_calls),
seq AS (
  SELECT *, row_number() OVER (PARTITION BY tool, dataset ORDER BY ts, call_id) AS rn FROM calls
),
win AS (
  SELECT c.call_id, count(*) AS window_count
  FROM seq c JOIN seq o ON c.tool = o.tool AND c.dataset IS NOT DISTINCT FROM o.dataset
   AND o.ts >= c.ts - INTERVAL 120 SECOND AND o.rn <= c.rn
  GROUP BY c.call_id
),
offs AS (
  SELECT c.call_id, list(coalesce(o.row_offset, 0) ORDER BY o.rn) AS o5
  FROM seq c JOIN seq o ON c.tool = o.tool AND c.dataset IS NOT DISTINCT FROM o.dataset
   AND o.rn BETWEEN c.rn - 4 AND c.rn
  GROUP BY c.call_id
),
flag AS (
  SELECT s.call_id, s.tool, s.dataset, s.ts, w.window_count,
         [o5[2] - o5[1], o5[3] - o5[2], o5[4] - o5[3], o5[5] - o5[4]] AS d
  FROM seq s JOIN win w USING (call_id) JOIN offs USING (call_id)
)
SELECT call_id, tool, dataset, ts, window_count,
  CASE WHEN window_count > 10 THEN 'excessive_calls' ELSE 'pagination_loop' END AS warning
FROM flag
WHERE window_count > 10
   OR (tool = 'get_rows' AND window_count >= 5 AND list_min(d) > 0 AND len(list_distinct(d)) <= 2)
"""

PROFILE_TYPED_CALLS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, CAST({i} AS INTEGER) AS position, '{kind}' AS logical_type, count({c}) AS non_null,
       count(*) - count({c}) AS null_count, round(100.0 * (count(*) - count({c})) / count(*), 1) AS null_pct,
       count(DISTINCT {c}) AS cardinality,
       {f"min(CAST({c} AS DOUBLE)) FILTER (WHERE NOT isnan(CAST({c} AS DOUBLE)))" if kind in ("integer", "float") else "CAST(NULL AS DOUBLE)"} AS min_value,
       {f"max(CAST({c} AS DOUBLE)) FILTER (WHERE NOT isnan(CAST({c} AS DOUBLE)))" if kind in ("integer", "float") else "CAST(NULL AS DOUBLE)"} AS max_value,
       {f"avg(CAST({c} AS DOUBLE)) FILTER (WHERE NOT isnan(CAST({c} AS DOUBLE)))" if kind in ("integer", "float") else "CAST(NULL AS DOUBLE)"} AS mean_value,
       {f"stddev_samp(CAST({c} AS DOUBLE)) FILTER (WHERE NOT isnan(CAST({c} AS DOUBLE)))" if kind in ("integer", "float") else "CAST(NULL AS DOUBLE)"} AS std_dev,
       {f"min({c})" if kind == "datetime" else "CAST(NULL AS TIMESTAMPTZ)"} AS datetime_min,
       {f"max({c})" if kind == "datetime" else "CAST(NULL AS TIMESTAMPTZ)"} AS datetime_max
FROM tool_calls"""
    for i, (c, kind) in enumerate(
        [("call_id", "integer"), ("ts", "datetime"), ("received_at", "datetime"), ("session_id", "string"),
         ("tool", "string"), ("dataset", "string"), ("row_offset", "integer"), ("args", "string"),
         ("latency_ms", "float"), ("status", "string")],
        start=1,
    )
)

DAILY_SESSIONS_EXACT_SQL = """
SELECT dataset, CAST(ts AS DATE) AS day, count(*) AS calls, count(DISTINCT session_id) AS approx_sessions
FROM tool_calls GROUP BY dataset, CAST(ts AS DATE)
UNION ALL
SELECT dataset, CAST(NULL AS DATE) AS day, count(*) AS calls, count(DISTINCT session_id) AS approx_sessions
FROM tool_calls GROUP BY dataset
"""
