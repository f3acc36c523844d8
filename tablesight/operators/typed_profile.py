"""Profile of a typed table from its declared types (no inference, no cleaning)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesight.functions import types as ty
from tablesight.operators.columns import per_column_agg


def profile_typed(df: DataFrame) -> DataFrame:
    """Per column: logical type from the declared type, counts, null %, exact distinct
    values, numeric moments (NaN excluded) and time range. One aggregation pass for all but
    the distinct values, which are counted column by column: so a task only holds values of one column at a time."""
    fields = df.schema.fields
    kinds = {f.name: ty.logical_type_of_declared(f.dataType) for f in fields}

    def stats(name):
        c = F.col(f"`{name}`")
        kind = kinds[name]
        num = F.when(~F.isnan(c), c.cast("double")) if kind == "float" else c.cast("double")
        is_num = kind in ("integer", "float")
        is_dt = kind == "datetime"
        none_d = F.lit(None).cast("double")
        none_t = F.lit(None).cast("timestamp")
        return {
            "non_null": F.count(c),
            "null_count": F.count_if(c.isNull()),
            "min_value": F.min(num) if is_num else none_d,
            "max_value": F.max(num) if is_num else none_d,
            "mean_value": F.avg(num) if is_num else none_d,
            "std_dev": F.stddev_samp(num) if is_num else none_d,
            "datetime_min": F.min(c).cast("timestamp") if is_dt else none_t,
            "datetime_max": F.max(c).cast("timestamp") if is_dt else none_t,
        }

    long = per_column_agg(df, [f.name for f in fields], stats, extra={"rows": F.count(F.lit(1))})
    single = [df.select(F.col(f"`{f.name}`").alias("value")).where("value is not null").distinct().select(F.lit(f.name).alias("column_name")) for f in fields]
    distinct = reduce(DataFrame.unionAll, single).groupBy("column_name").agg(F.count("*").alias("cardinality"))
    long = long.join(F.broadcast(distinct), "column_name", "left").fillna({"cardinality": 0}).orderBy("position")
    kind_map = F.create_map(*[x for f in fields for x in (F.lit(f.name), F.lit(kinds[f.name] or "string"))])
    return long.select(
        "column_name",
        F.col("position").cast("int"),
        kind_map[F.col("column_name")].alias("logical_type"),
        "non_null",
        "null_count",
        F.when(F.col("rows") > 0, F.round(100.0 * F.col("null_count") / F.col("rows"), 1)).otherwise(0.0).alias("null_pct"),
        "cardinality",
        "min_value",
        "max_value",
        "mean_value",
        "std_dev",
        "datetime_min",
        "datetime_max",
    )
