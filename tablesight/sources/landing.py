"""Landed CSV rows: one row per data line of a landed file, all cells still text.

A physical line is identified by (src_file, line_no); a file landed twice repeats its
lines unchanged, so deduplicating on that key recovers the distinct lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesight.functions.text import clean_text

# The 22 text cells of a service-request line, in file order.
TEXT_COLUMNS = [
    "rec_id", "opened_at", "closed_at", "status", "category", "area", "amount", "currency",
    "discount", "is_priority", "country", "zip", "lat", "lon", "contact_email",
    "contact_phone", "client_ip", "ref_url", "ticket_uuid", "reporter_age", "score", "notes",
]
LINE_KEY = ["src_file", "line_no"]


def distinct_lines(df: DataFrame, key: list[str] | None = None) -> DataFrame:
    """One row per physical line; copies of a line are identical, so any copy is kept.

    Without a ``key`` whole rows are compared, which Spark does by hashing instead of sorting.
    """
    return df.dropDuplicates(key) if key else df.distinct()


def cleaned(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The given text cells trimmed, with null tokens turned into real nulls."""
    cols = columns or [c for c in TEXT_COLUMNS if c in df.columns]
    return df.withColumns({c: clean_text(c) for c in cols})


def clean_lines(df: DataFrame, columns: list[str] | None = None, keep: list[str] | None = None) -> DataFrame:
    """Distinct lines with only the needed cells, cleaned (columns pruned before the shuffle)."""
    cols = columns or TEXT_COLUMNS
    extra = [c for c in (keep or []) if c not in LINE_KEY and c not in cols]
    lines = distinct_lines(df.select(*LINE_KEY, *extra, *cols))
    return cleaned(lines, cols)


def position_map(columns: list[str]) -> dict[str, int]:
    return {c: i for i, c in enumerate(columns, start=1)}


def with_position(df: DataFrame, columns: list[str], name_col: str = "column_name") -> DataFrame:
    """Add the 1-based table position of each column name (a literal map, no join)."""
    m = F.create_map(*[x for c in columns for x in (F.lit(c), F.lit(position_map(columns)[c]))])
    return df.withColumn("position", m[F.col(name_col)].cast("int"))
