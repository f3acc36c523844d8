"""Records of delimited and JSON-lines texts, for many files at once.

Each input row holds one file's whole text. Files may differ in delimiter, header line and columns, so a record is
an array of column names beside an array of cells. Texts are cut by patterns inside Spark: first into
records, which then spread over all tasks, and each record into cells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesight.functions.text import clean_text, trim_all
from tablesight.sources.jsonl import parse_object
from tablesight.sources.listing import extension

#: Delimiters to choose from if none is given; of equally frequent ones the first counts.
DELIMITERS = [",", "\t", "|", ";"]
DELIMITED, JSON_LINES = [".csv", ".tsv", ".txt"], [".jsonl", ".ndjson"]


def detect_delimiter(path: Column, header_line: Column) -> Column:
    """Tab for ``.tsv`` files, else the delimiter found most often outside double quotes in the header's line."""
    plain = F.regexp_replace(header_line, '"[^"]*(?:"|$)', "")
    seen = [F.struct((F.length(plain) - F.length(F.replace(plain, F.lit(d)))).alias("n"), F.lit(-i).alias("order"), F.lit(d).alias("d")) for i, d in enumerate(DELIMITERS)]
    return F.when(extension(path) == ".tsv", "\t").otherwise(F.greatest(*seen)["d"])


def _cell_pattern(delimiter: Column) -> tuple[Column, Column]:
    """Patterns of the delimiter and of one cell: quoted text and what follows it, or all up to the next delimiter."""
    d = F.concat(F.lit(r"\Q"), delimiter, F.lit(r"\E"))
    rest = F.concat(F.lit("[^"), d, F.lit("\n]*+"))
    return d, F.concat(F.lit('((?>"[^"]*+(?:""[^"]*+)*+"'), rest, F.lit("|"), rest, F.lit("))"))


def _unquoted(cell: Column) -> Column:
    whole = r'(?s)^"([^"]*+(?:""[^"]*+)*+)"(.*)$'
    inner = F.concat(F.replace(F.regexp_extract(cell, whole, 1), F.lit('""'), F.lit('"')), F.regexp_extract(cell, whole, 2))
    return F.when(cell.startswith('"') & cell.rlike(whole), inner).otherwise(cell)


def _cells(record: Column, delimiter: Column) -> Column:
    d, cell = _cell_pattern(delimiter)
    return F.transform(F.regexp_extract_all(record, F.concat(cell, F.lit("(?:"), d, F.lit("|\n)")), F.lit(1)), _unquoted)


def delimited_records(files: DataFrame) -> DataFrame:
    """One row per data record of the delimited ``files`` (file_id, path, header_row, delimiter, content).

    ``header_row`` lines are skipped, the next record names the columns, and ``record_no`` counts the others from 1.
    Names are trimmed; empty and repeated ones stay. Cells are trimmed, missing ones and null tokens are null, and
    cells beyond the last column are dropped. A cell in double quotes may hold delimiters, line breaks and doubled
    quotes. Files without text, or with nothing below the skipped lines, have no records.
    """
    text = F.when(F.col("content").endswith("\n"), F.col("content")).otherwise(F.concat("content", F.lit("\n")))
    above = F.call_function("substring_index", F.col("text"), F.lit("\n"), F.col("header_row"))
    below = F.when(F.col("header_row") > 0, F.substring("text", F.length(above) + 2, F.length("text"))).otherwise(F.col("text"))
    body = files.where(F.length("content") > 0).select("file_id", "path", "header_row", "delimiter", text.alias("text")).select("file_id", "path", "delimiter", below.alias("body"))
    given = F.when(F.length("delimiter") > 0, F.col("delimiter"))
    body = body.select("file_id", "body", F.coalesce(given, detect_delimiter(F.col("path"), F.substring_index("body", "\n", 1))).alias("delimiter"))

    d, cell = _cell_pattern(F.col("delimiter"))
    records = F.regexp_extract_all("body", F.concat(cell, F.lit("(?:"), d, cell, F.lit(")*+\n")), F.lit(0))
    cut = body.select("file_id", "delimiter", records.alias("records"))
    header = F.transform(_cells(F.get("records", F.lit(0)), F.col("delimiter")), trim_all)
    # an outer explode, as Spark would cut the texts a second time to filter out empty lists for a plain one
    rows = cut.select("file_id", "delimiter", header.alias("columns"), F.posexplode_outer("records").alias("record_no", "record")).where("record_no > 0")
    found = rows.select("file_id", F.col("record_no").cast("long"), "columns", _cells(F.col("record"), F.col("delimiter")).alias("found"))
    cells = F.transform("columns", lambda _, i: clean_text(F.get("found", i)))
    return found.select("file_id", "record_no", "columns", cells.alias("cells"))


def json_line_records(files: DataFrame) -> DataFrame:
    """One row per JSON object of the JSON-lines ``files``; ``record_no`` is its line. Other lines give no record."""
    lines = files.where(F.length("content") > 0).select("file_id", F.posexplode(F.split("content", "\n")).alias("at", "line"))
    objects = lines.select("file_id", (F.col("at") + 1).cast("long").alias("record_no"), parse_object(F.col("line")).alias("obj")).where("obj is not null")
    return objects.select("file_id", "record_no", F.map_keys("obj").alias("columns"), F.transform(F.map_values("obj"), clean_text).alias("cells"))


def file_records(files: DataFrame) -> DataFrame:
    """Records of all delimited and JSON-lines files, by the extension of their ``path`` in any case.

    ``by_place`` tells whether a cell's column is known by its place, from a header line, or by its name.
    """
    kind = extension(F.col("path"))
    delimited, objects = delimited_records(files.where(kind.isin(DELIMITED))), json_line_records(files.where(kind.isin(JSON_LINES)))
    return delimited.withColumn("by_place", F.lit(True)).unionByName(objects.withColumn("by_place", F.lit(False)))
