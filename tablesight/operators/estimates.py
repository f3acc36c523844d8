"""Quick statistics of large groups, each with the method behind it and its error."""

from __future__ import annotations

from math import sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Sketches of 2^12 registers: a relative standard error of 1.6 %.
SKETCH_BITS = 12
#: Size of the quantile sketches, and their error as a share of the ranks (with 99 % confidence): 0.28 %.
QUANTILE_SIZE = 1_000
QUANTILE_ERROR = 2.296 / QUANTILE_SIZE**0.9723
EXACT = "exact"


def group_estimates(df: DataFrame, group: str, distinct: str, value: str) -> DataFrame:
    """(``group``, aggregate, estimate, method, error): count, count_distinct, median, avg, sum, min and max per group.

    Distinct values come from a HyperLogLog sketch (error: relative standard error) and medians from a quantile
    sketch (error: share of the ranks). Both are merged from partial ones, so a group takes the same
    memory whatever its size. The others are exact, as sums cost no more than the scan. A null group counts as one; without values an estimate is null.
    """
    number = F.col(value).cast("double")
    stats = df.groupBy(group).agg(
        F.count("*").alias("rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col(distinct), SKETCH_BITS)).alias("distinct"),
        F.call_function("kll_sketch_agg_double", number, F.lit(QUANTILE_SIZE)).alias("sketch"),
        F.count(value).alias("n"), F.avg(number).alias("avg"), F.sum(number).alias("sum"), F.min(number).alias("min"), F.max(number).alias("max"),
    )
    median = F.when(F.col("n") > 0, F.call_function("kll_sketch_get_quantile_double", "sketch", F.lit(0.5)))

    def line(name: str, estimate: Column, method: str = EXACT, error: float = 0.0) -> Column:
        return F.struct(F.lit(name).alias("aggregate"), estimate.cast("double").alias("estimate"), F.lit(method).alias("method"), F.lit(error).alias("error"))

    lines = [
        line("count", F.col("rows")), line("count_distinct", F.col("distinct"), "hyperloglog sketch", 1.04 / sqrt(1 << SKETCH_BITS)),
        line("median", median, "quantile sketch", QUANTILE_ERROR), *[line(name, F.col(name)) for name in ("avg", "sum", "min", "max")],
    ]
    return stats.select(group, F.inline(F.array(*lines)))
