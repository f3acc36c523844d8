"""Filtered, projected, ordered pages of rows.

Shallow pages use a top-n selection (each task keeps offset + limit rows). Deep pages
switch to a range-partitioned sort with per-partition row counts (``zipWithIndex``), so
no single task holds the rows before the page.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesight.operators.filters import column, compile_filters

TOP_N_PAGE_LIMIT = 100_000


def get_rows(
    df: DataFrame,
    filters: list[dict] | None = None,
    columns: list[str] | None = None,
    order_by: str | None = None,
    order_dir: str = "asc",
    tie_breakers: list[str] | None = None,
    limit: int = 50,
    offset: int = 0,
    max_columns: int | None = None,
) -> DataFrame:
    """Rows matching all filters, projected, ordered (nulls first ascending, last
    descending), one page of ``limit`` rows after ``offset``."""
    out = df.where(compile_filters(filters, df.schema)) if filters else df
    cols = columns or (out.columns[:max_columns] if max_columns else out.columns)
    order = []
    if order_by:
        key = column(order_by)
        order.append(key.desc_nulls_last() if order_dir == "desc" else key.asc_nulls_first())
    order += [column(c).asc() for c in tie_breakers or []]
    keep = list(dict.fromkeys(cols + ([order_by] if order_by else []) + (tie_breakers or [])))
    out = out.select(*[column(c) for c in keep])
    if order:
        out = out.orderBy(*order)
    if offset:
        out = out.offset(offset)
    return out.limit(limit).select(*[column(c) for c in cols])


def page_with_position(df: DataFrame, order_cols: list[str], offset: int, limit: int) -> DataFrame:
    """Rows at 1-based positions offset+1 .. offset+limit of the order, with ``position``."""
    order = [column(c).asc() for c in order_cols]
    if offset + limit <= TOP_N_PAGE_LIMIT:
        top = df.orderBy(*order).limit(offset + limit)
        w = Window.orderBy(*order)
        numbered = top.withColumn("position", F.row_number().over(w).cast("bigint"))
        return numbered.where(F.col("position") > offset)
    ordered = df.orderBy(*order)
    schema = T.StructType(ordered.schema.fields + [T.StructField("position", T.LongType(), False)])
    rdd = ordered.rdd.zipWithIndex().filter(lambda p: offset <= p[1] < offset + limit).map(
        lambda p: tuple(p[0]) + (p[1] + 1,)
    )
    return df.sparkSession.createDataFrame(rdd, schema)


def count_matching(df: DataFrame, filters: list[dict] | None = None) -> int:
    """Number of rows matching the filters (the optional total of a page; one job)."""
    out = df.where(compile_filters(filters, df.schema)) if filters else df
    return out.count()
