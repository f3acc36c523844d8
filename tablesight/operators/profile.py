"""Column profiling of text tables: types, counts, cardinality, moments, values.

Inputs are DataFrames whose profiled columns hold *cleaned* text (see
``tablesight.functions.text.clean_text``). Scalar statistics come from one wide
aggregation (no row multiplication); value-level statistics come from one
``(column, value) -> count`` aggregation whose map-side partial aggregation absorbs
hot values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesight.functions import types as ty
from tablesight.functions.text import clean_text
from tablesight.operators.columns import cells_long, long_stats, top_k
from tablesight.sources.landing import with_position


def _fin(v, rank=None):
    d = ty.numeric_value(v, rank)
    return F.when(ty.is_finite(d), d)


def column_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per column: its cells, those without a value and those of each rank, and how many distinct values they hold.

    Equal cells are counted together first, so each distinct value is typed once. ``type_counts`` and
    ``profile_columns`` take the result, where both are needed.
    """
    value, n, r = F.col("value"), F.col("count"), F.col("rank")
    values = cells_long(df, columns).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))
    counted = {
        "non_null": value.isNotNull(), "null_count": value.isNull(),
        "n_integer": r == ty.INTEGER, "n_float": r == ty.FLOAT, "n_datetime": r == ty.DATETIME, "n_string": r == ty.STRING,
    }
    counts = values.withColumn("rank", ty.type_rank(value)).groupBy("column_name").agg(
        F.sum(n).alias("row_count"),
        *[F.sum(F.when(which, n).otherwise(0)).alias(k) for k, which in counted.items()],
        F.max(r).alias("max_rank"),
        F.count(value).alias("cardinality"),
        F.max(F.when(value.isNotNull(), n)).alias("max_count"),
    )
    return with_position(counts, columns)


def type_counts(df: DataFrame, columns: list[str], counts: DataFrame | None = None) -> DataFrame:
    """Per column: logical type, non-null/null counts, values per own rank, confidence.

    One pass over the long layout, or none if the ``column_counts`` are given; logical_type
    is the highest rank present (integer when the column has no values).
    """
    r = F.col("rank")
    long = counts if counts is not None else long_stats(
        df,
        columns,
        {"rank": ty.type_rank},
        {
            "non_null": F.count("value"),
            "null_count": F.count_if(F.col("value").isNull()),
            "n_integer": F.count_if(r == ty.INTEGER),
            "n_float": F.count_if(r == ty.FLOAT),
            "n_datetime": F.count_if(r == ty.DATETIME),
            "n_string": F.count_if(r == ty.STRING),
            "max_rank": F.max(r),
        },
    )
    logical_rank = F.coalesce(F.col("max_rank"), F.lit(ty.INTEGER))
    own = F.element_at(F.array("n_integer", "n_float", "n_datetime", "n_string"), logical_rank + 1)
    return long.select(
        "column_name",
        "position",
        ty.type_name(logical_rank).alias("logical_type"),
        logical_rank.alias("type_rank"),
        "non_null",
        "null_count",
        "n_integer",
        "n_float",
        "n_datetime",
        "n_string",
        (F.col("non_null") - own).alias("violations"),
        F.when(F.col("non_null") > 0, F.round(own / F.col("non_null"), 3)).otherwise(F.lit(0.0)).alias(
            "type_confidence"
        ),
    )


def violation_samples(df: DataFrame, columns: list[str], types: DataFrame, n: int = 5) -> DataFrame:
    """Up to n smallest distinct values (byte order) per column whose rank differs from its type.

    ``types`` is the per-column output of ``type_counts`` (one row per column, broadcast).
    """
    cells = cells_long(df, columns).where(F.col("value").isNotNull()).withColumn("rank", ty.type_rank(F.col("value")))
    t = F.broadcast(types.select("column_name", "type_rank"))
    bad = cells.join(t, "column_name").where(F.col("rank") != F.col("type_rank"))
    distinct_bad = bad.select("column_name", "value").distinct()
    first = top_k(distinct_bad, ["column_name"], [F.col("value").asc()], n, salt=F.xxhash64("value"))
    return first.groupBy("column_name").agg(F.array_sort(F.collect_list("value")).alias("violation_samples"))


def infer_types(df: DataFrame, columns: list[str]) -> DataFrame:
    """Logical type per column with per-rank counts, confidence and violating samples."""
    types = type_counts(df, columns)
    samples = violation_samples(df, columns, types)
    return (
        types.join(F.broadcast(samples), "column_name", "left")
        .withColumn("violation_samples", F.coalesce("violation_samples", F.array().cast("array<string>")))
        .orderBy("position")
    )


def value_frequencies(df: DataFrame, columns: list[str], ids: list[str] | None = None) -> DataFrame:
    """(ids..., column_name, position, value, count) over non-null cells: one shuffle.

    Hot values collapse in the map-side partial aggregation before the exchange.
    """
    cells = cells_long(df, columns, ids)
    return (
        cells.where(F.col("value").isNotNull())
        .groupBy(*(ids or []), "column_name", "position", "value")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def cleaned_frequencies(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, value, count) of text cells as they are, cleaned on the way; missing ones are counted as a null value."""
    cells = cells_long(df, columns).select("column_name", clean_text("value").alias("value"))
    return cells.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))


def profile_values(freq: DataFrame) -> DataFrame:
    """Type, counts, range and mean per column, from its ``cleaned_frequencies`` alone: each value is looked at once, however many cells hold it."""
    v, n = F.col("value"), F.col("count")
    typed = freq.withColumn("rank", ty.type_rank(v)).withColumn("num", _fin(v, F.col("rank")))
    typed = typed.withColumn("layout", F.when(F.col("rank") == ty.DATETIME, ty.date_layout(v)))
    typed = typed.withColumn("ts", F.when(F.col("layout").isNotNull(), ty.parse_by_layout(v, F.col("layout"))))
    p = typed.groupBy("column_name").agg(
        F.sum(n).alias("row_count"),
        F.sum(F.when(v.isNull(), n).otherwise(0)).alias("null_count"),
        F.count(v).alias("cardinality"),
        F.max("rank").alias("max_rank"),
        F.min("num").alias("min_value"),
        F.max("num").alias("max_value"),
        (F.sum(F.col("num") * n) / F.sum(F.when(F.col("num").isNotNull(), n))).alias("mean_value"),
        F.min("ts").alias("datetime_min"),
        F.max("ts").alias("datetime_max"),
    )
    logical = ty.type_name("max_rank")
    return p.select(
        "column_name", logical.alias("logical_type"), "row_count", "null_count",
        F.round(100.0 * F.col("null_count") / F.col("row_count"), 1).alias("null_pct"), "cardinality",
        *[F.when(logical.isin("integer", "float"), F.col(k)).alias(k) for k in ["min_value", "max_value", "mean_value"]], "datetime_min", "datetime_max",
    )


def cardinality(freq: DataFrame, ids: list[str] | None = None) -> DataFrame:
    """Exact distinct values, non-null count and largest count per column from frequencies."""
    return freq.groupBy(*(ids or []), "column_name", "position").agg(
        F.count(F.lit(1)).alias("cardinality"),
        F.sum("count").alias("non_null"),
        F.max("count").alias("max_count"),
    )


def numeric_stats() -> dict:
    """Moments of the finite numeric values (column ``num``) of a column."""
    return {
        "n_finite": F.count("num"),
        "min_value": F.min("num"),
        "max_value": F.max("num"),
        "mean_value": F.avg("num"),
        "variance": F.var_samp("num"),
        "std_dev": F.stddev_samp("num"),
    }


def numeric_moments(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per column over finite numeric values: n, min, max, mean, sample variance, std dev."""
    return long_stats(df, columns, {"num": _fin}, numeric_stats())


def profile_columns(df: DataFrame, columns: list[str], freq: DataFrame | None = None, counts: DataFrame | None = None) -> DataFrame:
    """Profile of cleaned text columns: type, counts, null %, exact cardinality,
    uniqueness, key candidacy, and moments for numeric columns.

    Two aggregations of the long layout (per-column statistics, and per-value counts
    for the exact cardinality) joined on the column name. If the ``column_counts`` are
    given, only the moments are left to compute, and those only where they are used.
    """
    if counts is None:
        scalar = long_stats(
            df,
            columns,
            {"rank": ty.type_rank, "num": lambda v: _fin(v, F.col("rank"))},
            {
                "row_count": F.count(F.lit(1)),
                "non_null": F.count("value"),
                "null_count": F.count_if(F.col("value").isNull()),
                "max_rank": F.max("rank"),
                **{k: v for k, v in numeric_stats().items() if k != "n_finite"},
            },
        )
        freq = freq if freq is not None else value_frequencies(df, columns)
        card = cardinality(freq).select("column_name", "cardinality", "max_count")
        p = scalar.join(card, "column_name", "left")
    else:
        p = counts.join(numeric_moments(df, columns), ["column_name", "position"], "left")
    logical = ty.type_name(F.coalesce(F.col("max_rank"), F.lit(0)))
    numeric = logical.isin("integer", "float")
    is_unique = (F.col("null_count") == 0) & (F.col("non_null") > 0) & (F.coalesce(F.col("max_count"), F.lit(0)) <= 1)
    return p.select(
        "column_name",
        "position",
        logical.alias("logical_type"),
        "row_count",
        "non_null",
        "null_count",
        F.when(F.col("row_count") > 0, F.round(100.0 * F.col("null_count") / F.col("row_count"), 1))
        .otherwise(F.lit(0.0))
        .alias("null_pct"),
        F.coalesce(F.col("cardinality"), F.lit(0)).cast("bigint").alias("cardinality"),
        is_unique.alias("is_unique"),
        (is_unique & logical.isin("integer", "string")).alias("pk_candidate"),
        *[F.when(numeric, F.col(k)).alias(k) for k in ["min_value", "max_value", "mean_value", "variance", "std_dev"]],
    )


def value_counts(freq: DataFrame, full_limit: int = 1000, top: int = 50) -> DataFrame:
    """Ranked values per column: all of them when a column has at most ``full_limit``
    distinct values, else the first ``top``; order count desc, value asc (byte order).
    """
    card = cardinality(freq).select("column_name", "cardinality", F.col("non_null").alias("__nn"))
    f = freq.join(F.broadcast(card), "column_name")
    f = f.withColumn("__k", F.when(F.col("cardinality") <= full_limit, F.lit(full_limit)).otherwise(F.lit(top)))
    ranked = top_k(f, ["column_name"], [F.col("count").desc(), F.col("value").asc()], "__k", salt=F.xxhash64("value"))
    return ranked.select(
        "column_name",
        "value",
        "count",
        F.col("rank").cast("int").alias("rank"),
        (100.0 * F.col("count") / F.col("__nn")).alias("pct"),
    )


def top_values(freq: DataFrame, n: int) -> DataFrame:
    """First n values per column by count desc, value asc, with rank."""
    return top_k(freq, ["column_name"], [F.col("count").desc(), F.col("value").asc()], n, salt=F.xxhash64("value"))


def sample_values(df: DataFrame, columns: list[str], n: int = 10) -> DataFrame:
    """Up to n distinct non-null values per column, chosen by smallest hash of the value:
    the same on every run and under any partitioning."""
    cells = cells_long(df, columns)
    distinct = cells.where(F.col("value").isNotNull()).groupBy("column_name", "position", "value").agg(
        F.xxhash64("value").alias("h")
    )
    picked = top_k(distinct, ["column_name"], [F.col("h").asc(), F.col("value").asc()], n, salt=F.col("h"))
    return (
        picked.groupBy("column_name", "position")
        .agg(F.transform(F.array_sort(F.collect_list(F.struct("h", "value"))), lambda s: s["value"]).alias("samples"))
    )


def quantiles(df: DataFrame, columns: list[str], probs: list[float], accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles of the finite numeric values of each column, one pass.

    ``percentile_approx`` with accuracy 10,000 keeps the rank error under 1/10,000 and
    always returns a value of the column.
    """
    return long_stats(
        df, columns, {"num": _fin}, {"n": F.count("num"), "q": F.percentile_approx("num", probs, accuracy)}
    )


def histogram(df: DataFrame, columns: list[str], bins: int = 10) -> DataFrame:
    """Equal-width histogram of each column's finite numeric values, empty bins included.

    Per-column min and max (one small aggregate, broadcast: one row per column) meet the
    cells; each value falls in bin min(floor((v - lo) / w), bins - 1); the grid of all
    bins is left-joined with the counts.
    """
    cells = cells_long(df, columns).withColumn("num", _fin(F.col("value"))).where(F.col("num").isNotNull())
    bounds = cells.groupBy("column_name", "position").agg(F.min("num").alias("lo"), F.max("num").alias("hi"))
    w = (F.col("hi") - F.col("lo")) / F.lit(bins)
    binned = cells.join(F.broadcast(bounds), ["column_name", "position"]).withColumn(
        "bin",
        F.when(F.col("hi") == F.col("lo"), F.lit(0))
        .otherwise(F.least(F.floor((F.col("num") - F.col("lo")) / w), F.lit(bins - 1)))
        .cast("int"),
    )
    counts = binned.groupBy("column_name", "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = bounds.withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))
    return grid.join(counts, ["column_name", "bin"], "left").select(
        "column_name",
        "position",
        F.col("bin").cast("int").alias("bin"),
        (F.col("lo") + F.col("bin") * w).alias("lower"),
        (F.col("lo") + (F.col("bin") + 1) * w).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
    )


def datetime_profile(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per column holding dates: date/parsed counts, time range of parsed values and the
    dominant layout (ties to the lower layout number). One pass over the long layout."""
    n_layouts = len(ty.DATE_LAYOUTS)
    lay = F.col("layout")
    long = long_stats(
        df,
        columns,
        {"layout": ty.date_layout, "ts": lambda v: ty.parse_by_layout(v, F.col("layout"))},
        {
            **{f"l{i}": F.count_if(lay == i) for i in range(1, n_layouts + 1)},
            "date_values": F.count(lay),
            "parsed_values": F.count("ts"),
            "datetime_min": F.min("ts"),
            "datetime_max": F.max("ts"),
        },
    )
    counts = F.array(*[F.struct(F.col(f"l{i}").alias("n"), F.lit(-i).alias("neg")) for i in range(1, n_layouts + 1)])
    best = F.array_max(counts)
    return long.where(F.col("date_values") > 0).select(
        "column_name",
        "position",
        "date_values",
        "parsed_values",
        "datetime_min",
        "datetime_max",
        ty.layout_name(-best["neg"]).alias("datetime_format"),
    )


def month_distribution(df: DataFrame, columns: list[str]) -> DataFrame:
    """Counts of parsed date values per calendar month (YYYY-MM) per column; none cut."""
    cells = cells_long(df, columns).withColumn("ts", ty.parse_by_layout(F.col("value"), ty.date_layout(F.col("value"))))
    return (
        cells.where(F.col("ts").isNotNull())
        .groupBy("column_name", "position", F.date_format("ts", "yyyy-MM").alias("bucket"))
        .agg(F.count(F.lit(1)).alias("count"))
    )


def top_with_other(freq: DataFrame, n: int, other: str = "<other>") -> DataFrame:
    """First n values per column plus one ``other`` row summing the rest (when any)."""
    totals = cardinality(freq).select("column_name", "position", "cardinality", F.col("non_null").alias("total"))
    top = top_values(freq, n)
    top_sum = top.groupBy("column_name").agg(F.sum("count").alias("shown"))
    rest = (
        totals.join(top_sum, "column_name")
        .where(F.col("cardinality") > n)
        .select("column_name", "position", F.lit(other).alias("value"), (F.col("total") - F.col("shown")).alias("count"), F.lit(n + 1).alias("rank"))
    )
    return top.select("column_name", "position", "value", "count", F.col("rank").cast("int")).unionByName(
        rest.withColumn("rank", F.col("rank").cast("int"))
    )


def full_profile(df: DataFrame, columns: list[str], freq: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Everything per column in two passes: (profile, value frequencies).

    The profile has types with per-rank counts and confidence, counts and null %,
    exact cardinality and uniqueness, numeric moments (integer / float columns) and the
    date range and layout of date-holding columns. The frequencies are returned too, so
    value-level results (semantic types, value lists) reuse the same exchange. ``freq`` gives them if they are
    written already.
    """
    n_layouts = len(ty.DATE_LAYOUTS)
    r, lay = F.col("rank"), F.col("layout")
    scalar = long_stats(
        df,
        columns,
        {
            "rank": ty.type_rank,
            "num": lambda v: _fin(v, F.col("rank")),
            "layout": lambda v: F.when(F.col("rank") == ty.DATETIME, ty.date_layout(v)),
            "ts": lambda v: F.when(F.col("layout").isNotNull(), ty.parse_by_layout(v, F.col("layout"))),
        },
        {
            "row_count": F.count(F.lit(1)),
            "non_null": F.count("value"),
            "null_count": F.count_if(F.col("value").isNull()),
            "n_integer": F.count_if(r == ty.INTEGER),
            "n_float": F.count_if(r == ty.FLOAT),
            "n_datetime": F.count_if(r == ty.DATETIME),
            "n_string": F.count_if(r == ty.STRING),
            "max_rank": F.max(r),
            **{k: v for k, v in numeric_stats().items() if k != "n_finite"},
            **{f"l{i}": F.count_if(lay == i) for i in range(1, n_layouts + 1)},
            "date_values": F.count(lay),
            "parsed_values": F.count("ts"),
            "datetime_min": F.min("ts"),
            "datetime_max": F.max("ts"),
        },
    )
    freq = freq if freq is not None else value_frequencies(df, columns)
    card = cardinality(freq).select("column_name", "cardinality", "max_count")
    p = scalar.join(card, "column_name", "left")
    rank_ = F.coalesce(F.col("max_rank"), F.lit(ty.INTEGER))
    logical = ty.type_name(rank_)
    own = F.element_at(F.array("n_integer", "n_float", "n_datetime", "n_string"), rank_ + 1)
    numeric = logical.isin("integer", "float")
    is_unique = (F.col("null_count") == 0) & (F.col("non_null") > 0) & (F.coalesce(F.col("max_count"), F.lit(0)) <= 1)
    counts = F.array(*[F.struct(F.col(f"l{i}").alias("n"), F.lit(-i).alias("neg")) for i in range(1, n_layouts + 1)])
    prof = p.select(
        "column_name",
        "position",
        logical.alias("logical_type"),
        "row_count",
        "non_null",
        "null_count",
        F.when(F.col("row_count") > 0, F.round(100.0 * F.col("null_count") / F.col("row_count"), 1)).otherwise(0.0).alias("null_pct"),
        F.coalesce(F.col("cardinality"), F.lit(0)).cast("bigint").alias("cardinality"),
        is_unique.alias("is_unique"),
        (is_unique & logical.isin("integer", "string")).alias("pk_candidate"),
        *[F.when(numeric, F.col(k)).alias(k) for k in ["min_value", "max_value", "mean_value", "variance", "std_dev"]],
        "n_integer", "n_float", "n_datetime", "n_string",
        (F.col("non_null") - own).alias("violations"),
        F.when(F.col("non_null") > 0, F.round(own / F.col("non_null"), 3)).otherwise(0.0).alias("type_confidence"),
        "date_values", "parsed_values", "datetime_min", "datetime_max",
        F.when(F.col("date_values") > 0, ty.layout_name(-F.array_max(counts)["neg"])).alias("datetime_format"),
    )
    return prof, freq


def store_profile(spark, profile: DataFrame, freq: DataFrame, store: str, dataset: str) -> DataFrame:
    """Write the profile (one row per column) and its value-count table (all values up to
    1,000 distinct per column, else the top 50) under ``store``, partitioned by dataset
    and replaced per dataset; returns the profile read back from the written table, so
    later work starts from the stored result instead of the lineage."""
    import os

    def put(df: DataFrame, name: str) -> str:
        path = os.path.join(store, name)
        (
            df.withColumn("dataset", F.lit(dataset))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("dataset")
            .parquet(path)
        )
        return path

    put(value_counts(freq), "value_counts")
    path = put(profile, "profiles")
    return spark.read.parquet(path).where(F.col("dataset") == dataset).drop("dataset")


SHALLOW_ROWS = 100_000


def profile(df: DataFrame, columns: list[str], depth: str = "standard", key: list[str] | None = None) -> dict:
    """Profile at a depth: ``shallow`` profiles a uniform sample of at most 100,000 rows
    (the table itself is never cut), ``standard`` all rows, ``deep`` all rows plus the
    Pearson correlations of numeric columns. Returns {"profile", "values"[, "correlations"]}."""
    from tablesight.operators import correlate as cr
    from tablesight.operators.samples import uniform_sample

    if depth not in ("shallow", "standard", "deep"):
        raise ValueError(f"unknown depth {depth}")
    base = uniform_sample(df, SHALLOW_ROWS, key) if depth == "shallow" else df
    prof, freq = full_profile(base, columns)
    out = {"profile": prof, "values": value_counts(freq)}
    if depth == "deep":
        numeric = [r["column_name"] for r in prof.where(F.col("logical_type").isin("integer", "float")).select("column_name").collect()]
        cols = [c for c in columns if c in numeric]
        nums = base.select(*[F.when(ty.is_finite(ty.numeric_value(F.col(c))), ty.numeric_value(F.col(c))).alias(c) for c in cols])
        out["correlations"] = cr.strongest(cr.pearson(nums, cols), "r")
    return out
