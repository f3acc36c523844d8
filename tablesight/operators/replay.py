"""Counting, for very many filter lists at once, how many rows each matches.

Neither jobs nor expressions grow with the number of requests. Rows are counted by the values of each set of columns that
requests filter on, equal filter lists are tested once, and lists that ask for one text in a column
only meet the rows that hold it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesight.functions.text import trim_all
from tablesight.functions.types import numeric_value
from tablesight.operators.filters import list_value
from tablesight.sources.jsonl import parse_object

NUMERIC = ("integer", "float")


def _filter(spec: Column, numeric: list[str]) -> Column:
    """(column, op, texts, numbers) of a valid JSON filter; ``numbers`` is null where texts are compared."""
    parts = parse_object(spec)
    name, op = F.try_element_at(parts, F.lit("column")), F.try_element_at(parts, F.lit("op"))
    texts = F.coalesce(list_value(spec), F.array(F.try_element_at(parts, F.lit("value"))))
    by_number = name.isin(numeric) & ~op.isin("contains", "is_null")
    numbers = F.when(by_number, F.transform(texts, lambda t: numeric_value(trim_all(t))))
    return F.struct(name.alias("column"), op.alias("op"), texts.alias("texts"), numbers.alias("numbers"))


def _compared(op: Column, value: Column, given: Column) -> Column:
    """Whether a value passes a comparison; null if either side is."""
    one = F.get(given, F.lit(0))
    cases = F.when(op == "eq", value == one).when(op == "neq", value != one).when(op == "gt", value > one).when(op == "gte", value >= one)
    cases = cases.when(op == "lt", value < one).when(op == "lte", value <= one).when(op == "in", F.exists(given, lambda g: g == value))
    return cases.when(op == "between", (value >= one) & (value <= F.get(given, F.lit(1))))


def _passes(f: Column, cell: Column) -> Column:
    texts = F.when(f["op"] == "is_null", cell.isNull() == (F.get(f["texts"], F.lit(0)) == "true"))
    texts = texts.when(f["op"] == "contains", F.contains(F.lower(cell), F.lower(F.get(f["texts"], F.lit(0))))).otherwise(_compared(f["op"], cell, f["texts"]))
    return F.coalesce(F.when(f["numbers"].isNotNull(), _compared(f["op"], numeric_value(cell), f["numbers"])).otherwise(texts), F.lit(False))


def count_matches(requests: DataFrame, rows: DataFrame, types: dict[str, str]) -> DataFrame:
    """(id, total_matching) for each request (id, filters), where ``filters`` is an array of valid JSON filters.

    ``rows`` holds cleaned text cells, of which those in integer and float columns (by ``types``) compare as numbers and
    all others as exact text. The total is null if a filter compares numbers with a text that spells none. A null cell
    passes only ``is_null`` true, and a null literal matches nothing. Requests without filters match all rows.
    """
    numeric = [c for c, t in types.items() if t in NUMERIC]
    parsed = requests.select("id", F.array_sort(F.array_distinct(F.transform("filters", lambda f: _filter(f, numeric)))).alias("filters"))
    parsed = parsed.withColumn("key", F.md5(F.to_json("filters", {"ignoreNullFields": "false"}))).checkpoint()
    names = F.array_sort(F.array_distinct(F.transform("filters", lambda f: f["column"])))
    asked = parsed.select("key", "filters", names.alias("names")).dropDuplicates(["key"])

    # one row per set of columns that some request filters on
    groups = [r.names for r in asked.select("names").distinct().collect()]
    cells = [F.struct(F.array(*map(F.lit, g)).cast("array<string>").alias("names"), F.array(*[F.col(f"`{c}`") for c in g]).cast("array<string>").alias("cells")) for g in groups]
    counted = rows.select(F.inline(F.array(*cells))).groupBy("names", "cells").agg(F.count("*").alias("n")) if groups else None
    if counted is None:
        return requests.select("id", F.lit(0).cast("long").alias("total_matching"))

    # a list that wants one text in a column is looked up by it, others meet all rows of their columns
    wanted = F.filter("filters", lambda f: (f["op"] == "eq") & f["numbers"].isNull() & F.get(f["texts"], F.lit(0)).isNotNull())
    first = F.get(wanted, F.lit(0))
    nothing = F.struct(F.lit("").alias("name"), F.lit("").alias("text"))
    lookup = F.when(F.size(wanted) > 0, F.struct(first["column"].alias("name"), F.get(first["texts"], F.lit(0)).alias("text"))).otherwise(nothing)
    own = F.transform(F.arrays_zip("names", "cells"), lambda c: F.struct(c["names"].alias("name"), c["cells"].alias("text")))
    held = counted.select("names", "cells", "n", F.explode(F.concat(F.array(nothing), own)).alias("lookup"))
    met = asked.withColumn("lookup", lookup).join(held, ["names", "lookup"])
    passed = F.forall("filters", lambda f: _passes(f, F.get("cells", (F.array_position("names", f["column"]) - 1).cast("int"))))
    totals = met.where(passed).groupBy("key").agg(F.sum("n").alias("total"))

    unspelled = F.exists("filters", lambda f: F.coalesce(F.exists(F.zip_with(f["texts"], f["numbers"], lambda t, n: t.isNotNull() & n.isNull()), lambda missed: missed), F.lit(False)))
    return parsed.join(totals, "key", "left").select("id", F.when(~unspelled, F.coalesce("total", F.lit(0))).alias("total_matching"))
