"""Versions of keyed rows: which landed lines changed a row, when, and what in it.

Lines apply in the order of ``landed_at``, ``src_file`` and ``line_no``. All lines of a key meet in one task, so they are shuffled
once. Only keys with very many lines are spread: each file's lines of such a key are compared by themselves, and only the first
and last of them meet those of the key's other files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

LINE_ORDER = ["landed_at", "src_file", "line_no"]
#: Lines of a key that one task may compare.
MANY_LINES = 100_000


def _in_file(key: str) -> WindowSpec:
    return Window.partitionBy(key, "landed_at", "src_file").orderBy("line_no")


def _file_ends(key: str, first: Column, last: Column) -> WindowSpec:
    """The first and last lines of all files of a key; every line between them stays alone."""
    apart = F.when(~first & ~last, F.xxhash64("src_file", "line_no"))
    return Window.partitionBy(key, apart).orderBy(*LINE_ORDER, ~first)


def row_versions(lines: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """The ``lines`` that made a new version of their key's row, with version, valid_from, valid_to and changed_columns.

    A line makes a version if any of ``columns`` differs from the version before it, null being equal to null. So repeated lines
    change nothing. A line with a ``version`` already (null for new ones) is a stored row to go on from; it
    must be the first of its key and keeps its ``changed_columns``.
    """
    large = F.broadcast(lines.groupBy(key).count().where(F.col("count") > MANY_LINES).select(key))
    together = lines.join(large, key, "left_anti").repartition(key)
    return _versions(together, key, columns).unionByName(_versions(lines.join(large, key, "left_semi"), key, columns))


def _versions(lines: DataFrame, key: str, columns: list[str]) -> DataFrame:
    in_file = _in_file(key)
    near = lines.withColumns({"_before": F.lag(F.struct(*columns)).over(in_file), "_next": F.lead("line_no").over(in_file)})
    first, last = F.col("_before").isNull(), F.col("_next").isNull()
    across = F.lag(F.struct(*columns)).over(_file_ends(key, first, last))
    compared = near.withColumn("_before", F.when(first, across).otherwise(F.col("_before")))
    differs = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_before.{c}")), F.lit(c)) for c in columns]))
    changed = F.when(F.col("version").isNotNull(), F.col("changed_columns")).when(F.col("_before").isNull(), F.array().cast("array<string>")).otherwise(differs)
    makes = F.col("version").isNotNull() | F.col("_before").isNull() | (F.size("changed_columns") > 0)
    made = compared.withColumn("changed_columns", changed).where(makes).drop("_before", "_next")

    made = made.withColumns({"_n": F.row_number().over(in_file), "_next": F.lead("line_no").over(in_file)})
    first, last = F.col("_n") == 1, F.col("_next").isNull()
    ends = _file_ends(key, first, last)
    so_far = ends.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = F.coalesce(F.sum(F.when(last, F.col("_n"))).over(ends.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    stored = F.coalesce(F.first("version").over(so_far) - 1, F.lit(0))
    numbered = made.withColumns({"_earlier": earlier + stored, "valid_to": F.when(last, F.lead("landed_at").over(ends)).otherwise(F.col("landed_at"))})
    version = F.first("_earlier").over(in_file) + F.col("_n")
    return numbered.withColumns({"version": version.cast("int"), "valid_from": F.col("landed_at")}).drop("_n", "_next", "_earlier")
