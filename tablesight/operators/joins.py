"""Two-table single-key joins with per-side projection and filters.

Catalyst picks the physical join (broadcast hash when one side is small by statistics,
else sort-merge with AQE skew splitting); nothing is forced here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablesight.operators.columns import top_k
from tablesight.operators.filters import compile_filters

JOIN_TYPES = ["inner", "left", "right", "cross", "full", "left_semi", "left_anti"]
CLASH_SUFFIX = "__b"


def join_tables(
    a: DataFrame,
    b: DataFrame,
    key_a: str | None,
    key_b: str | None,
    how: str = "inner",
    columns_a: list[str] | None = None,
    columns_b: list[str] | None = None,
    filters_a: list[dict] | None = None,
    filters_b: list[dict] | None = None,
    filter_when: str = "after",
    condition=None,
) -> DataFrame:
    """Join ``a`` and ``b`` on ``a[key_a] == b[key_b]`` (or ``condition``).

    Output columns: the chosen left columns, then the chosen right columns; a right
    column whose name is taken on the left gets the suffix ``__b``. Per-side filters are
    applied to the joined rows (``filter_when="after"``, so a left join filtered on the
    right drops unmatched rows) or to each input first (``"before"``).
    """
    if how not in JOIN_TYPES:
        raise ValueError(f"INVALID_JOIN: {how}")
    if filter_when == "before":
        a = a.where(compile_filters(filters_a, a.schema)) if filters_a else a
        b = b.where(compile_filters(filters_b, b.schema)) if filters_b else b
    la, lb = a.alias("__a"), b.alias("__b")
    if how == "cross":
        joined = la.crossJoin(lb)
    else:
        cond = condition if condition is not None else F.col(f"__a.`{key_a}`") == F.col(f"__b.`{key_b}`")
        joined = la.join(lb, cond, how)
    if filter_when == "after":
        if filters_a:
            joined = joined.where(compile_filters(filters_a, a.schema, "__a"))
        if filters_b:
            joined = joined.where(compile_filters(filters_b, b.schema, "__b"))
    cols_a = columns_a if columns_a is not None else a.columns
    cols_b = columns_b if columns_b is not None else b.columns
    if how in ("left_semi", "left_anti"):
        return joined.select(*[F.col(f"__a.`{c}`").alias(c) for c in cols_a])
    out = [F.col(f"__a.`{c}`").alias(c) for c in cols_a]
    taken = set(cols_a)
    for c in cols_b:
        out.append(F.col(f"__b.`{c}`").alias(c + CLASH_SUFFIX if c in taken else c))
    return joined.select(*out)


def join_page(
    a: DataFrame, b: DataFrame, key: str, order_by: str, id_a: str, id_b: str, offset: int = 0, limit: int = 50, columns_a: list[str] | None = None, columns_b: list[str] | None = None, descending: bool = True
) -> DataFrame:
    """One page of the inner join of ``a`` and ``b`` on ``key``, ordered by a column of ``b``, then both ids, with ``total_matching``.

    The join itself is never formed: the pairs behind each value of ``order_by`` are counted from the rows per key, and
    only rows that can lie on the page are joined. The work beyond one count of either side grows with ``offset + limit``,
    not with the number of pairs. Clashing columns of ``b`` get the suffix ``__b``; ids are unique; null keys match nothing, and
    null values of ``order_by`` come last.
    """
    cols_a, cols_b = columns_a or a.columns, columns_b or b.columns
    per_key = a.groupBy(F.col(key).alias("__key")).agg(F.count("*").alias("__n"))
    right = b.select(F.col(key).alias("__key"), F.col(order_by).alias("__value"), F.struct(*cols_b).alias("__b"), F.col(id_b).alias("__id_b"))
    values = right.join(per_key, "__key").groupBy("__value").agg(F.sum("__n").alias("__pairs")).checkpoint()
    total = values.agg(F.sum("__pairs")).first()[0] or 0

    # each value has a pair at least, so the first offset + limit values reach beyond the page
    order = F.col("__value").desc_nulls_last() if descending else F.col("__value").asc_nulls_last()
    first = values.orderBy(order).limit(offset + limit).withColumn("__end", F.sum("__pairs").over(Window.orderBy(order)))
    begin = F.col("__end") - F.col("__pairs")
    shown = first.where((begin < offset + limit) & (F.col("__end") > offset)).select("__value", begin.alias("__begin")).checkpoint()
    before = shown.agg(F.min("__begin")).first()[0] or 0
    needed = offset + limit - before

    on_page = right.join(F.broadcast(shown.select(F.col("__value").alias("__shown"))), F.col("__value").eqNullSafe(F.col("__shown"))).drop("__shown")
    on_page = top_k(on_page, ["__value", "__key"], [F.col("__id_b").asc()], needed, salt=F.xxhash64("__id_b")).drop("rank")
    left = a.select(F.col(key).alias("__key"), F.struct(*cols_a).alias("__a"), F.col(id_a).alias("__id_a")).join(on_page.select("__value", "__key").distinct(), "__key")
    left = top_k(left, ["__value"], [F.col("__id_a").asc()], needed, salt=F.xxhash64("__id_a")).select("__a", "__id_a", F.col("__value").alias("__of"), F.col("__key").alias("__own"))
    pairs = left.join(on_page, F.col("__of").eqNullSafe(F.col("__value")) & (F.col("__own") == F.col("__key")))
    page = pairs.orderBy(order, "__id_a", "__id_b").offset(offset - before).limit(limit) if total > offset else pairs.limit(0)
    own = [F.col(f"__b.{c}").alias(c + CLASH_SUFFIX if c in cols_a else c) for c in cols_b]
    return page.select("__a.*", *own, F.lit(total).cast("long").alias("total_matching"))
