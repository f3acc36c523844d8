"""Predecessor in a global order without a single-partition window.

``Window.orderBy`` with no partition runs in one task. Here rows get their global
position from a range-partitioned sort plus per-partition counts (``zipWithIndex``), and
each row meets its predecessor through an equi-join on position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def with_global_position(df: DataFrame, order: list[str], name: str = "__pos") -> DataFrame:
    ordered = df.orderBy(*order)
    schema = T.StructType(ordered.schema.fields + [T.StructField(name, T.LongType(), False)])
    rdd = ordered.rdd.zipWithIndex().map(lambda p: tuple(p[0]) + (p[1],))
    return df.sparkSession.createDataFrame(rdd, schema)


def previous_row(df: DataFrame, order: list[str], carry: list[str], prefix: str = "prev_") -> DataFrame:
    """Each row with the ``carry`` columns of the row before it in ``order`` (null first)."""
    pos = with_global_position(df, order)
    prev = pos.select((F.col("__pos") + 1).alias("__pos"), *[F.col(c).alias(prefix + c) for c in carry])
    return pos.join(prev, "__pos", "left").drop("__pos")
