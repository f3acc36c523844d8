"""Group-by aggregation from a declarative spec, HAVING on aliases, exact and
approximate statistics.

``aggregate(df, [{"function": "count", "column": "*"}, ...], group_by=[...])`` builds one
``groupBy().agg()``: Spark's partial (map-side) + final hash aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablesight.operators.filters import FilterError, column, compile_filters

FUNCTIONS = ["count", "count_distinct", "sum", "avg", "min", "max", "median"]
SAMPLE_ROWS = 50_000


def alias_of(spec: dict) -> str:
    """Default alias ``function_column``; ``*`` becomes ``all``, blanks become ``_``."""
    if spec.get("alias"):
        return spec["alias"]
    col = spec.get("column", "*")
    col = "all" if col == "*" else col
    return f"{spec['function']}_{col}".replace(" ", "_")


def _agg_expr(spec: dict) -> Column:
    fn, col = spec["function"], spec.get("column", "*")
    if fn not in FUNCTIONS:
        raise FilterError("INVALID_AGGREGATE", fn)
    if col == "*":
        if fn != "count":
            raise FilterError("INVALID_AGGREGATE", f"{fn}(*)")
        return F.count(F.lit(1))
    c = column(col)
    return {
        "count": F.count,
        "count_distinct": F.count_distinct,
        "sum": F.sum,
        "avg": F.avg,
        "min": F.min,
        "max": F.max,
        "median": F.median,
    }[fn](c)


def aggregate(
    df: DataFrame,
    aggregations: list[dict],
    group_by: list[str] | None = None,
    filters: list[dict] | None = None,
    having: list[dict] | None = None,
    order_by: str | None = None,
    order_dir: str = "desc",
    limit: int | None = 50,
) -> DataFrame:
    """Filter, group, aggregate, filter groups on aliases, order and limit.

    Ties of ``order_by`` are broken by the group keys ascending (nulls first), so the
    order is total. An unknown ``order_by`` or HAVING alias raises.
    """
    group_by = group_by or []
    if filters:
        df = df.where(compile_filters(filters, df.schema))
    aliases = [alias_of(s) for s in aggregations]
    exprs = [_agg_expr(s).alias(a) for s, a in zip(aggregations, aliases)]
    out = df.groupBy(*[column(g) for g in group_by]).agg(*exprs) if group_by else df.agg(*exprs)
    if having:
        for h in having:
            if h.get("column") not in aliases:
                raise FilterError("INVALID_HAVING", str(h.get("column")))
        out = out.where(compile_filters(having, out.schema))
    if order_by is not None:
        if order_by not in aliases and order_by not in group_by:
            raise FilterError("INVALID_ORDER_BY", order_by)
        key = column(order_by)
        first = key.desc() if order_dir == "desc" else key.asc()
        out = out.orderBy(first, *[column(g).asc_nulls_first() for g in group_by if g != order_by])
    if limit is not None:
        out = out.limit(limit)
    return out


def _join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` where a null key matches a null key (a null group is a group)."""
    r = right.select(*[F.col(c).alias(f"__r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"__r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*[f"__r_{k}" for k in keys])


def exact_median(df: DataFrame, group_cols: list[str], value: str, out: str = "median") -> DataFrame:
    """Exact median per group without gathering a group's values in one task.

    (1) value counts per (group, value) — map-side combined; (2) per group n and a
    bracket [lo, hi] around the middle rank from ``percentile_approx`` (rank error at
    most n / 10,000, so the bracket at 0.5 -+ 0.002 always holds the middle); (3) only
    the values inside the bracket are ordered, with their cumulative counts offset by
    the count below ``lo``; (4) the middle value(s) are read off and averaged.
    """
    v = F.col(value)
    counts = df.where(v.isNotNull()).groupBy(*group_cols, value).agg(F.count(F.lit(1)).alias("__c"))
    brackets = df.where(v.isNotNull()).groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("__n"),
        F.percentile_approx(value, [0.498, 0.502], 10000).alias("__b"),
    )
    j = _join_null_safe(counts, brackets, group_cols)
    lo, hi = F.col("__b")[0], F.col("__b")[1]
    below = j.where(v < lo).groupBy(*group_cols).agg(F.sum("__c").alias("__below"))
    inside = j.where((v >= lo) & (v <= hi))
    w = Window.partitionBy(*group_cols).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    inside = _join_null_safe(inside, below, group_cols, "left").withColumn(
        "__cum", F.coalesce(F.col("__below"), F.lit(0)) + F.sum("__c").over(w)
    )
    # 1-based middle ranks: k1 = floor((n+1)/2), k2 = floor(n/2) + 1
    k1 = F.floor((F.col("__n") + 1) / 2)
    k2 = F.floor(F.col("__n") / 2) + 1
    prev = F.col("__cum") - F.col("__c")
    picked = inside.select(
        *group_cols,
        F.when((prev < k1) & (F.col("__cum") >= k1), v).alias("__v1"),
        F.when((prev < k2) & (F.col("__cum") >= k2), v).alias("__v2"),
    )
    return picked.groupBy(*group_cols).agg(((F.max("__v1") + F.max("__v2")) / 2.0).alias(out))


def sampled_mean_sum(df: DataFrame, value: str, sample_rows: int = SAMPLE_ROWS, seed: int | None = None) -> DataFrame:
    """Mean and sum of a column from a uniform sample of ``sample_rows`` rows, with a 95 %
    half-width; exact when the table is no larger than the sample.

    approx_sum = sample mean x the exact non-null count of the whole table.
    """
    from tablesight.operators.samples import uniform_sample

    totals = df.agg(F.count(F.lit(1)).alias("N"), F.count(value).alias("nn"), F.sum(value).alias("exact_sum"))
    t = totals.collect()[0]
    exact = t["N"] <= sample_rows
    sample = df if exact else uniform_sample(df, sample_rows, key=None, seed=seed)
    s = sample.agg(
        F.avg(value).alias("approx_avg"),
        (F.lit(1.96) * F.stddev_samp(value) / F.sqrt(F.count(value))).alias("avg_ci95"),
    )
    return s.select(
        "approx_avg",
        "avg_ci95",
        (F.lit(t["exact_sum"]).cast("double") if exact else F.col("approx_avg") * F.lit(t["nn"])).alias("approx_sum"),
        F.lit(min(t["N"], sample_rows)).cast("bigint").alias("sampled_rows"),
        F.lit("exact" if exact else "sampled").alias("method"),
    )


def approx_distinct(df: DataFrame, group_cols: list[str], value: str, lg_k: int = 14) -> DataFrame:
    """Distinct estimate from mergeable HLL sketches (lg_k 14: about 0.8 % error)."""
    return df.groupBy(*group_cols).agg(F.hll_sketch_estimate(F.hll_sketch_agg(value, lg_k)).alias("approx"))

