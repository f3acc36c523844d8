"""Logical types of text cells: integer < float < datetime < string.

A cleaned cell gets its own rank by shape; a column's logical type is the highest rank
over its non-null cells. All of it is regex + ``try_cast`` column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

TYPE_NAMES = ["integer", "float", "datetime", "string"]
INTEGER, FLOAT, DATETIME, STRING = 0, 1, 2, 3

INT_PATTERN = r"^[+-]?[0-9]+$"
FLOAT_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INF_PATTERN = r"(?i)^[+-]?(inf|infinity)$"

# Date layouts: (name, shape regex, Spark parse pattern, characters parsed, whole value?).
# Whole-value layouts must match the entire cell; prefix layouts only its start, and only
# the matched prefix is parsed (fractions and zones after the seconds are ignored).
DATE_LAYOUTS = [
    ("YYYY-MM-DD", r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "yyyy-MM-dd", 10, True),
    ("MM/DD/YYYY", r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$", "MM/dd/yyyy", 10, True),
    ("YYYY-MM-DDTHH:MM:SS", r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}",
     "yyyy-MM-dd'T'HH:mm:ss", 19, False),
    ("YYYY-MM-DD HH:MM:SS", r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}",
     "yyyy-MM-dd HH:mm:ss", 19, False),
    ("MM/DD/YYYY HH:MM:SS", r"^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}",
     "MM/dd/yyyy HH:mm:ss", 19, False),
    ("M/D/YYYY H:MM:SS AM|PM", r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}:[0-9]{2} [AP]M$",
     "M/d/yyyy h:mm:ss a", None, True),
]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


_DIGIT = (48, 57)
# first characters a number can start with: + - . 0-9 i I
_NUMERIC_START = [43, 45, 46, *range(48, 58), 73, 105]
NUMBER_PATTERN = (
    r"^[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:inf|infinity))$"
)
DATE_PATTERN = "|".join(f"(?:{shape})" for _, shape, _, _, _ in DATE_LAYOUTS)


def _starts_with_digit(v: Column) -> Column:
    return F.ascii(v).between(*_DIGIT)


def is_integer_text(v: Column) -> Column:
    """Optional sign and digits within signed 64 bits.

    The shape test runs first; the overflow test (a cast, which costs an exception per
    failure) only for the rare digit strings long enough to overflow.
    """
    return v.rlike(INT_PATTERN) & ((F.length(v) <= 18) | v.try_cast("bigint").isNotNull())


def is_float_text(v: Column) -> Column:
    """A decimal or exponent number, or inf / infinity in any case, optionally signed."""
    return F.ascii(v).isin(_NUMERIC_START) & v.rlike(NUMBER_PATTERN)


def is_datetime_text(v: Column) -> Column:
    """Matches one of the date layouts (whole value or prefix, per layout)."""
    return _starts_with_digit(v) & v.rlike(DATE_PATTERN)


def type_rank(c: Column | str) -> Column:
    """Rank 0..3 of a cleaned cell by its shape; null for a null cell.

    Guards that cost a character lookup decide most cells before any regex runs.
    """
    v = _col(c)
    return (
        F.when(v.isNull(), F.lit(None).cast("int"))
        .when(is_integer_text(v), F.lit(INTEGER))
        .when(is_float_text(v), F.lit(FLOAT))
        .when(is_datetime_text(v), F.lit(DATETIME))
        .otherwise(F.lit(STRING))
    )


def type_name(rank: Column | str) -> Column:
    """Logical type name of a rank; a column without values is integer."""
    # the rank itself is made non-null, as Spark takes an element of a list of literals for one that can't be null
    return F.element_at(F.array(*[F.lit(n) for n in TYPE_NAMES]), F.coalesce(_col(rank), F.lit(INTEGER)) + 1)


def rank_of_name(name: str) -> int:
    return TYPE_NAMES.index(name)


def numeric_value(c: Column | str, rank: Column | None = None) -> Column:
    """Double value of a cell whose own rank is integer or float, else null."""
    v = _col(c)
    numeric = (rank <= FLOAT) if rank is not None else is_float_text(v)
    return F.when(numeric, v.try_cast("double"))


def is_finite(d: Column) -> Column:
    return d.isNotNull() & ~F.isnan(d) & (F.abs(d) != F.lit(float("inf")))


def date_layout(c: Column | str) -> Column:
    """1-based number of the date layout a cell matches, null when none.

    First match in list order, except that a whole-value match of the 12-hour layout
    always names that layout.
    """
    v = _col(c)
    last = len(DATE_LAYOUTS)
    expr = F.when(~is_datetime_text(v), F.lit(None).cast("int")).when(v.rlike(DATE_LAYOUTS[-1][1]), F.lit(last))
    for i, (_, shape, _, _, _) in enumerate(DATE_LAYOUTS[:-1], start=1):
        expr = expr.when(v.rlike(shape), F.lit(i))
    return expr


def parse_by_layout(c: Column | str, layout: Column) -> Column:
    """Timestamp of a cell parsed by its layout number; impossible dates give null."""
    v = _col(c)
    expr = None
    for i, (_, _, pattern, width, _) in enumerate(DATE_LAYOUTS, start=1):
        text = F.substring(v, 1, width) if width else v
        parsed = F.try_to_timestamp(text, F.lit(pattern))
        expr = F.when(layout == i, parsed) if expr is None else expr.when(layout == i, parsed)
    return expr


def layout_name(layout: Column | str) -> Column:
    names = F.array(*[F.lit(n) for n, *_ in DATE_LAYOUTS])
    return F.element_at(names, _col(layout))


def cast_to_type(c: Column | str, type_name_: str) -> Column:
    """Cast a cleaned text cell to a logical type; null when it does not fit."""
    v = _col(c)
    if type_name_ == "integer":
        return F.when(is_integer_text(v), v.cast("bigint"))
    if type_name_ == "float":
        return numeric_value(v)
    if type_name_ == "datetime":
        return parse_by_layout(v, date_layout(v))
    return v


def spark_type_of(type_name_: str) -> T.DataType:
    return {
        "integer": T.LongType(),
        "float": T.DoubleType(),
        "datetime": T.TimestampType(),
        "string": T.StringType(),
    }[type_name_]


def logical_type_of_declared(dtype: T.DataType) -> str | None:
    """Logical type of a declared Spark type, for typed sources (no inference)."""
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return "integer"
    if isinstance(dtype, (T.FloatType, T.DoubleType, T.DecimalType)):
        return "float"
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        return "datetime"
    if isinstance(dtype, T.StringType):
        return "string"
    if isinstance(dtype, T.BooleanType):
        return "boolean"
    return None
