"""Per-column building blocks shared by the profilers.

* ``per_column_agg`` — one wide aggregation over columns of different types (typed
  tables), turned into one row per column.
* ``cells_long`` / ``long_stats`` — cells as (column_name, value) rows, and per-column
  statistics over them: one set of per-cell expressions whatever the width.
* ``top_k`` — exact top-k per group in two stages, so a group with millions of
  distinct values is never ranked inside one task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Salt buckets for the first stage of a top-k; the second stage ranks at most
# k * TOPK_BUCKETS rows per group.
TOPK_BUCKETS = 64


def per_column_agg(
    df: DataFrame,
    columns: list[str],
    stats: Callable[[str], dict[str, Column]],
    extra: dict[str, Column] | None = None,
) -> DataFrame:
    """One aggregation pass; returns one row per column with the named statistics.

    ``stats(name)`` gives {stat_name: aggregate Column}; every column must return the
    same stat names. ``extra`` holds table-wide aggregates repeated on each row.
    """
    aggs = []
    names: list[str] | None = None
    for i, c in enumerate(columns):
        s = stats(c)
        names = names or list(s)
        aggs += [expr.alias(f"c{i}__{k}") for k, expr in s.items()]
    extra = extra or {}
    aggs += [expr.alias(f"x__{k}") for k, expr in extra.items()]
    wide = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.lit(i + 1).alias("position"),
                *[F.col(f"c{i}__{k}").alias(k) for k in names or []],
                *[F.col(f"x__{k}").alias(k) for k in extra],
            )
            for i, c in enumerate(columns)
        ]
    )
    return wide.select(F.inline(rows))


def cells_long(df: DataFrame, columns: list[str], ids: list[str] | None = None, value: str = "value") -> DataFrame:
    """(ids..., column_name, position, value) with one row per cell; nulls kept.

    An Expand (unpivot) inside the scan's code-generated stage: the per-cell expressions
    that follow exist once, whatever the number of columns, which keeps plans small.
    """
    long = df.select(*(ids or []), *[F.col(f"`{c}`").alias(c) for c in columns]).unpivot(
        ids or [], columns, "column_name", value
    )
    pos = F.create_map(*[x for i, c in enumerate(columns) for x in (F.lit(c), F.lit(i + 1))])
    return long.withColumn("position", pos[F.col("column_name")].cast("int"))


def long_stats(
    df: DataFrame,
    columns: list[str],
    derive: dict[str, Callable[[Column], Column]],
    stats: dict[str, Column],
    ids: list[str] | None = None,
) -> DataFrame:
    """Per-column statistics over the long layout: one row per (ids..., column).

    ``derive`` adds per-cell columns computed from ``value``; ``stats`` are aggregates
    over ``value`` and the derived columns. Partial aggregation leaves a handful of rows
    per task before the exchange.
    """
    cells = cells_long(df, columns, ids)
    for name, fn in derive.items():
        cells = cells.withColumn(name, fn(F.col("value")))
    return cells.groupBy(*(ids or []), "column_name", "position").agg(*[v.alias(k) for k, v in stats.items()])


def top_k(
    df: DataFrame,
    group_cols: list[str],
    order: list[Column],
    k: int | str,
    rank_col: str = "rank",
    salt: Column | None = None,
) -> DataFrame:
    """Exact first-k rows per group under a total order, ranked 1..k.

    Stage one ranks within (group, salt bucket) and keeps k per bucket; stage two ranks
    the survivors per group. ``k`` is an int or the name of a per-row limit column.
    ``order`` must be a total order (add tie-breakers), else the result is not stable.
    """
    limit = F.lit(k) if isinstance(k, int) else F.col(k)
    if salt is None:
        # a deterministic hash of the whole row spreads one group over the buckets
        salt = F.hash(*[F.col(c) for c in df.columns])
    bucket = F.pmod(salt, F.lit(TOPK_BUCKETS))
    staged = df.withColumn("__bucket", bucket)
    w1 = Window.partitionBy(*group_cols, "__bucket").orderBy(*order)
    staged = staged.withColumn("__r1", F.row_number().over(w1)).where(F.col("__r1") <= limit)
    w2 = Window.partitionBy(*group_cols).orderBy(*order)
    out = staged.withColumn(rank_col, F.row_number().over(w2)).where(F.col(rank_col) <= limit)
    return out.drop("__bucket", "__r1")
