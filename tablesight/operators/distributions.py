"""Distributions of all columns of a typed table at once, each in the form that suits its type."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesight.functions.types import is_finite, logical_type_of_declared
from tablesight.operators.profile import top_with_other

KINDS = {"integer": "numeric", "float": "numeric", "datetime": "datetime", "string": "categorical", "boolean": "categorical"}
OTHER = "<other>"


def column_distributions(df: DataFrame, bins: int = 20, top: int = 20) -> DataFrame:
    """One row per column and bucket: column_name, kind, bucket (from 0), label, lower, upper and count.

    Numbers fall into ``bins`` ranges of equal width, empty ones included (one range if all are equal), dates into the
    months that occur (UTC), texts into their ``top`` most frequent values, ties in byte order, and one bucket for the
    rest. Nulls, and NaN and infinities among numbers, aren't counted. Columns of nested types are left out.

    After one pass for the smallest and largest numbers, a second one counts the buckets of all columns together.
    """
    kinds = {f.name: KINDS[t] for f in df.schema.fields if (t := logical_type_of_declared(f.dataType))}
    numbers = [c for c, kind in kinds.items() if kind == "numeric"]

    def number(name: str) -> Column:
        value = F.col(f"`{name}`").cast("double")
        return F.when(is_finite(value), value)

    ends = df.agg(*[f(number(c)).alias(f"{side}{i}") for i, c in enumerate(numbers) for side, f in (("low", F.min), ("high", F.max))]).first() if numbers else {}
    bounds = {c: (ends[f"low{i}"], ends[f"high{i}"]) for i, c in enumerate(numbers) if ends[f"low{i}"] is not None}

    def bucket(name: str) -> Column:
        if kinds[name] == "datetime":
            return F.date_format(F.col(f"`{name}`"), "yyyy-MM")
        if kinds[name] == "categorical":
            return F.col(f"`{name}`").cast("string")
        low, high = bounds.get(name, (None, None))
        if low == high:
            return F.when(number(name).isNotNull(), "0")
        place = F.least(F.floor((number(name) - low) / ((high - low) / bins)), F.lit(bins - 1))
        return F.when(number(name).isNotNull(), place.cast("string"))

    names = list(kinds)
    counts = df.select(*[bucket(c).alias(c) for c in names]).unpivot([], names, "column_name", "value").where("value is not null")
    kind_of = F.create_map(*[F.lit(x) for pair in kinds.items() for x in pair]) if kinds else F.lit(None)
    freq = counts.groupBy("column_name", "value").agg(F.count("*").alias("count")).withColumn("kind", kind_of[F.col("column_name")]).checkpoint()

    grid = [(c, b, low + b * (high - low) / bins, low + b * (high - low) / bins + (high - low) / bins) for c, (low, high) in bounds.items() for b in range(bins if high > low else 1)]
    ranges = df.sparkSession.createDataFrame(grid, "column_name string, bucket int, lower double, upper double")
    counted = freq.where("kind = 'numeric'").select("column_name", F.col("value").cast("int").alias("bucket"), "count")
    numeric = ranges.join(counted, ["column_name", "bucket"], "left").select("column_name", F.lit("numeric").alias("kind"), "bucket", F.lit(None).cast("string").alias("label"), "lower", "upper", F.coalesce("count", F.lit(0)).alias("count"))

    # a column has few months, so they are numbered as one sorted list
    months = freq.where("kind = 'datetime'").groupBy("column_name").agg(F.array_sort(F.collect_list(F.struct("value", "count"))).alias("m"))
    dated = months.select("column_name", F.posexplode("m").alias("bucket", "m")).select("column_name", F.lit("datetime").alias("kind"), "bucket", F.col("m.value").alias("label"), F.col("m.count").alias("count"))
    texts = top_with_other(freq.where("kind = 'categorical'").select("column_name", F.lit(0).alias("position"), "value", "count"), top, OTHER)
    texts = texts.select("column_name", F.lit("categorical").alias("kind"), (F.col("rank") - 1).alias("bucket"), F.col("value").alias("label"), "count")
    return numeric.unionByName(dated.unionByName(texts), allowMissingColumns=True)
