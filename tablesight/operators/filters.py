"""Structured row filters: ``{"column", "op", "value"}`` specs compiled to Column predicates.

Operators: eq, neq, gt, gte, lt, lte, contains, in, is_null, between; a list of filters
is ANDed. Comparisons follow SQL three-valued logic, so a null value fails eq, neq and
between alike. Literals are cast to the column's type (an impossible cast raises).
"""

from __future__ import annotations

import functools
import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

OPS = ["eq", "neq", "gt", "gte", "lt", "lte", "contains", "in", "is_null", "between"]
INVALID_COLUMN = "INVALID_COLUMN"
INVALID_FILTER = "INVALID_FILTER"


class FilterError(ValueError):
    """A filter spec that cannot run; ``code`` is INVALID_COLUMN or INVALID_FILTER."""

    def __init__(self, code: str, message: str):
        super().__init__(f"{code}: {message}")
        self.code = code


def quote(name: str) -> str:
    """Back-tick a column name (names may hold spaces and dots)."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str, qualifier: str | None = None) -> Column:
    return F.col(f"{qualifier}.{quote(name)}" if qualifier else quote(name))


def check_filter(spec, columns: list[str]) -> str | None:
    """Error code of one filter spec against a column list, or None when valid."""
    if not isinstance(spec, dict):
        return INVALID_COLUMN
    col = spec.get("column")
    if not isinstance(col, str) or col not in columns:
        return INVALID_COLUMN
    op = spec.get("op")
    if op not in OPS or "value" not in spec:
        return INVALID_FILTER
    v = spec["value"]
    if op == "is_null":
        return None if isinstance(v, bool) else INVALID_FILTER
    if op == "in":
        return None if isinstance(v, list) and len(v) > 0 else INVALID_FILTER
    if op == "between":
        return None if isinstance(v, list) and len(v) == 2 else INVALID_FILTER
    return None if isinstance(v, (str, int, float, bool)) else INVALID_FILTER


def _lit(v, dtype: T.DataType) -> Column:
    lit = F.lit(v)
    if isinstance(dtype, T.StringType):
        return lit.cast("string")
    return lit.cast(dtype)


def compile_filter(spec: dict, schema: T.StructType, qualifier: str | None = None) -> Column:
    names = schema.fieldNames()
    code = check_filter(spec, names)
    if code:
        raise FilterError(code, json.dumps(spec, default=str))
    name, op, v = spec["column"], spec["op"], spec["value"]
    dtype = schema[name].dataType
    c = column(name, qualifier)
    if op == "eq":
        return c == _lit(v, dtype)
    if op == "neq":
        return c != _lit(v, dtype)
    if op == "gt":
        return c > _lit(v, dtype)
    if op == "gte":
        return c >= _lit(v, dtype)
    if op == "lt":
        return c < _lit(v, dtype)
    if op == "lte":
        return c <= _lit(v, dtype)
    if op == "contains":
        return F.contains(F.lower(c.cast("string")), F.lower(F.lit(str(v))))
    if op == "in":
        return c.isin([_lit(x, dtype) for x in v])
    if op == "is_null":
        return c.isNull() if v else c.isNotNull()
    if op == "between":
        return c.between(_lit(v[0], dtype), _lit(v[1], dtype))
    raise FilterError(INVALID_FILTER, op)


def compile_filters(specs: list[dict] | None, schema: T.StructType, qualifier: str | None = None) -> Column:
    """AND of all filters (true when there are none)."""
    preds = [compile_filter(s, schema, qualifier) for s in specs or []]
    return functools.reduce(lambda a, b: a & b, preds, F.lit(True))


def apply_filters(df: DataFrame, specs: list[dict] | None) -> DataFrame:
    return df.where(compile_filters(specs, df.schema)) if specs else df


def list_value(spec: Column) -> Column:
    """The items of a JSON filter's value as texts if it is a list, else null; a text that looks like a list is none."""
    return F.from_json(spec, "struct<value:array<string>>")["value"]


def validate_filter_specs(df: DataFrame, filters_json: Column, columns: list[str]) -> DataFrame:
    """Validate JSON filter lists row by row with column expressions (no Python UDF).

    Adds filter_count, valid and error_code. The first invalid filter decides the code:
    INVALID_COLUMN when its column is not a known name, else INVALID_FILTER. Each
    element keeps its JSON text (array<string>), then is read as a map for column / op /
    value; a JSON boolean, list or object is told apart from a string that looks like it by a typed parse.
    """
    arr = F.coalesce(F.from_json(filters_json, "array<string>"), F.array().cast("array<string>"))
    cols = F.array(*[F.lit(c) for c in columns])
    ops = F.array(*[F.lit(o) for o in OPS])

    def element_code(e: Column) -> Column:
        obj = F.from_json(e, "map<string,string>")
        is_obj = F.ltrim(e).startswith("{") & obj.isNotNull()
        col = F.try_element_at(obj, F.lit("column"))
        op = F.try_element_at(obj, F.lit("op"))
        val = F.try_element_at(obj, F.lit("value"))
        items, is_list = list_value(e), list_value(e).isNotNull()
        is_object = F.from_json(e, "struct<value:map<string,string>>")["value"].isNotNull()
        is_bool = F.from_json(e, "struct<value:boolean>")["value"].isNotNull()
        value_ok = (
            F.when(op == "is_null", is_bool)
            .when(op == "in", is_list & (F.size(items) > 0))
            .when(op == "between", is_list & (F.size(items) == 2))
            .otherwise(val.isNotNull() & ~is_list & ~is_object)
        )
        valid = is_obj & F.coalesce(F.array_contains(cols, col), F.lit(False)) & F.coalesce(
            F.array_contains(ops, op), F.lit(False)
        ) & F.coalesce(value_ok, F.lit(False))
        known_col = is_obj & F.coalesce(F.array_contains(cols, col), F.lit(False))
        return (
            F.when(valid, F.lit(None).cast("string"))
            .when(~known_col, F.lit(INVALID_COLUMN))
            .otherwise(F.lit(INVALID_FILTER))
        )

    codes = F.filter(F.transform(arr, element_code), lambda x: x.isNotNull())
    return df.withColumns(
        {
            "filter_count": F.size(arr).cast("int"),
            "error_code": F.try_element_at(codes, F.lit(1)),
        }
    ).withColumn("valid", F.col("error_code").isNull())
