"""Primary-key and foreign-key discovery across many tables.

Key candidates: integer or string columns with values, no nulls and no value twice. A
cheap first pass (counts and an HLL estimate per column, one aggregate per table, all
tables in one job) leaves only columns whose estimate is near the row count; their exact
uniqueness is settled by one (table, column, value) aggregation.

Foreign keys: distinct source values are joined to the key values of other tables on
(logical type, value text) in one shuffle join, and matches are counted per pair.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesight.functions import semantic as sem
from tablesight.operators.columns import cells_long, per_column_agg

# Columns whose estimated distinct count is below this share of the rows cannot be unique
# (HLL relative error at lg_k 12, about 1.6 %, stays far below this margin).
UNIQUE_PREFILTER = 0.9


def _union(dfs: list[DataFrame]) -> DataFrame:
    return functools.reduce(lambda a, b: a.unionByName(b), dfs)


def key_candidates(spark: SparkSession, inputs: list[tuple[str, DataFrame, dict[str, str]]]) -> DataFrame:
    """table_name, column_name, logical_type, confidence, cardinality per key candidate."""
    firsts = []
    for table, df, kinds in inputs:
        if not kinds:
            continue
        cols = list(kinds)

        def stats(c, kinds=kinds):
            col = F.col(f"`{c}`")
            return {
                "nn": F.count(col),
                # DataSketches HLL keeps a compact binary buffer (HLL++ at 1 % would
                # lay out thousands of buffer fields)
                "approx": F.hll_sketch_estimate(F.hll_sketch_agg(col.cast("string"), 12)),
                "uuid_hits": F.count_if(col.cast("string").rlike(sem.UUID)) if kinds[c] == "string" else F.lit(0).cast("bigint"),
            }

        long = per_column_agg(df, cols, stats, extra={"rows": F.count(F.lit(1))})
        kind_map = F.create_map(*[x for c in cols for x in (F.lit(c), F.lit(kinds[c]))])
        firsts.append(long.select(F.lit(table).alias("table_name"), "column_name", kind_map[F.col("column_name")].alias("logical_type"), "rows", "nn", "approx", "uuid_hits"))
    if not firsts:
        return spark.createDataFrame([], "table_name string, column_name string, logical_type string, confidence double, cardinality bigint")
    first = _union(firsts).where(
        (F.col("nn") > 0) & (F.col("nn") == F.col("rows")) & (F.col("approx") >= F.lit(UNIQUE_PREFILTER) * F.col("rows"))
    )
    # small metadata: a handful of rows per table
    maybe = {(r["table_name"], r["column_name"]) for r in first.select("table_name", "column_name").collect()}
    values = []
    for table, df, kinds in inputs:
        for c in kinds:
            if (table, c) in maybe:
                values.append(
                    df.select(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("string").alias("value"))
                )
    if not values:
        return spark.createDataFrame([], "table_name string, column_name string, logical_type string, confidence double, cardinality bigint")
    exact = (
        _union(values)
        .groupBy("table_name", "column_name", "value")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("table_name", "column_name")
        .agg(F.count(F.lit(1)).alias("cardinality"), F.max("n").alias("max_n"))
        .where(F.col("max_n") == 1)
    )
    j = exact.join(first, ["table_name", "column_name"])
    conf = (
        F.lit(0.6)
        + F.when(F.col("logical_type") == "integer", 0.15).otherwise(0.0)
        + F.when((F.col("logical_type") == "string") & (F.col("uuid_hits") == F.col("nn")), 0.2).otherwise(0.0)
        + F.lit(0.1)
        + F.lit(0.05)
    )
    return j.select(
        "table_name",
        "column_name",
        "logical_type",
        F.round(F.least(conf, F.lit(1.0)), 3).alias("confidence"),
        F.col("cardinality").cast("bigint"),
    )


def containment_links(
    spark: SparkSession,
    source: DataFrame,
    source_profile: DataFrame,
    keys: DataFrame,
    inputs: list[tuple[str, DataFrame, dict[str, str]]],
    source_table: str,
    min_containment: float = 0.95,
) -> DataFrame:
    """Source columns whose distinct values are >= 95 % contained in another table's key.

    Sources: not key candidates, integer or string, null_pct <= 50, cardinality >= 5.
    Integers compare by value (text of the parsed integer), strings exactly.
    """
    eligible = source_profile.where(
        ~F.col("pk_candidate")
        & F.col("logical_type").isin("integer", "string")
        & (F.col("null_pct") <= 50)
        & (F.col("cardinality") >= 5)
    ).select("column_name", "logical_type")
    src_cols = {r["column_name"]: r["logical_type"] for r in eligible.collect()}
    if not src_cols:
        return spark.createDataFrame([], "source_column string, target_table string, target_column string, matched bigint, distinct_source bigint, containment double")
    # one scan: the eligible cells in the long layout, integers written as their value
    kinds = F.create_map(*[x for c, t in src_cols.items() for x in (F.lit(c), F.lit(t))])
    cells = cells_long(source, list(src_cols)).withColumn("kind", kinds[F.col("column_name")])
    src_vals = (
        cells.select(
            F.col("column_name").alias("source_column"),
            "kind",
            F.when(F.col("kind") == "integer", F.col("value").try_cast("bigint").cast("string"))
            .otherwise(F.col("value"))
            .alias("value"),
        )
        .where(F.col("value").isNotNull())
        .distinct()
    )
    distinct_src = src_vals.groupBy("source_column").agg(F.count(F.lit(1)).alias("distinct_source"))
    targets = {(r["table_name"], r["column_name"]): r["logical_type"] for r in keys.where(F.col("table_name") != source_table).collect()}
    if not targets:
        return spark.createDataFrame([], "source_column string, target_table string, target_column string, matched bigint, distinct_source bigint, containment double")
    tgt_parts = []
    for table, df, kinds in inputs:
        for c in kinds:
            if (table, c) in targets:
                tgt_parts.append(
                    df.select(
                        F.lit(table).alias("target_table"),
                        F.lit(c).alias("target_column"),
                        F.lit(targets[(table, c)]).alias("kind"),
                        F.col(f"`{c}`").cast("string").alias("value"),
                    )
                )
    tgt_vals = _union(tgt_parts)
    matched = (
        src_vals.join(tgt_vals, ["kind", "value"])
        .groupBy("source_column", "target_table", "target_column")
        .agg(F.count(F.lit(1)).alias("matched"))
    )
    return (
        matched.join(distinct_src, "source_column")
        .withColumn("containment", F.round(F.col("matched") / F.col("distinct_source"), 3))
        .where(F.col("matched") / F.col("distinct_source") >= min_containment)
        .select("source_column", "target_table", "target_column", "matched", "distinct_source", "containment")
    )
