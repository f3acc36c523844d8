"""Helpers shared by the training-data jobs: written intermediate tables and size-checked broadcasts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesight.session import new_work_dir

#: Rows of a few numbers each that may be sent to every executor (about 16 MB).
BROADCAST_ROWS = 500_000


def written(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table below the shared checkpoint folder and read it back.

    It is computed once, whoever reads it later, and outlives the executors that made it.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a written table of narrow rows for broadcast if it is small enough; else leave it to a shuffle join."""
    return F.broadcast(df) if df.count() <= rows else df


def same(left: Column, right: Column) -> Column:
    """Equality that also pairs nulls, so that rows with a null id are not lost in joins."""
    return left.eqNullSafe(right)
