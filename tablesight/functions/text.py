"""Text-cell column expressions: trimming, null tokens, canonical text, word tokens.

Everything here returns a ``pyspark.sql.Column`` built from Spark built-ins, so it
runs inside whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The spellings that mean "missing" once a cell is trimmed (compared case-sensitively).
NULL_TOKENS = [
    "", "null", "NULL", "none", "None", "N/A", "n/a", "NA", "na", "NaN", "nan",
    "-", ".", "#N/A", "#NA", "#NULL!", "n.a.", "N.A.",
]

# Characters removed from both ends of a cell: ASCII white space and control separators,
# plus the Unicode space characters (the same set Python's str.strip() removes).
WHITESPACE = (
    " \t\n\r\x0b\x0c\x1c\x1d\x1e\x1f\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Lower-case word tokens for keyword search: maximal runs of ASCII letters, digits, underscore.
TOKEN_PATTERN = "[a-z0-9_]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_all(c: Column | str) -> Column:
    """Strip ASCII and Unicode white space from both ends (not a regex: a char-set trim)."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def clean_text(c: Column | str) -> Column:
    """Trimmed text, or null when the cell is null or a null token after trimming."""
    t = trim_all(c)
    return F.when(t.isin(NULL_TOKENS), F.lit(None).cast("string")).otherwise(t)


def clean_columns(df, columns: list[str]):
    """Replace each named text column by its cleaned form, keeping every other column."""
    cleaned = {c: clean_text(c) for c in columns}
    return df.withColumns(cleaned)


def tokenize(c: Column | str) -> Column:
    """array<string> of lower-case ASCII word tokens in order, repeats kept."""
    return F.regexp_extract_all(F.lower(_col(c)), F.lit(f"({TOKEN_PATTERN})"), 1)


def canonical_text(c: Column | str, dtype: T.DataType) -> Column:
    """Canonical text of a typed value, so typed and text sources profile alike.

    null -> ""; integers -> decimal literal; doubles -> integer literal when integral
    and below 1e16 in magnitude, else the shortest round-trip text (74.414, 1e-05, 1e+16),
    NaN -> ""; timestamps -> ISO date, with the time only when it is not midnight;
    strings -> trimmed, null tokens -> "".
    """
    col = _col(c)
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        out = col.cast("string")
    elif isinstance(dtype, (T.FloatType, T.DoubleType, T.DecimalType)):
        d = col.cast("double")
        out = (
            F.when(F.isnan(d), F.lit(""))
            .when((F.abs(d) < F.lit(1e16)) & (d == F.floor(d)), d.cast("bigint").cast("string"))
            .otherwise(_shortest_double_text(d))
        )
    elif isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        midnight = (F.hour(col) == 0) & (F.minute(col) == 0) & (F.second(col) == 0) & (
            F.unix_micros(col.cast("timestamp")) % 1_000_000 == 0
        )
        out = F.when(midnight, F.date_format(col, "yyyy-MM-dd")).otherwise(
            F.date_format(col, "yyyy-MM-dd'T'HH:mm:ss")
        )
    elif isinstance(dtype, T.DateType):
        out = F.date_format(col, "yyyy-MM-dd")
    elif isinstance(dtype, T.BooleanType):
        out = F.when(col, F.lit("True")).otherwise(F.lit("False"))
    elif isinstance(dtype, T.StringType):
        t = trim_all(col)
        out = F.when(t.isin(NULL_TOKENS), F.lit("")).otherwise(t)
    else:
        out = F.to_json(col) if isinstance(dtype, (T.ArrayType, T.MapType, T.StructType)) else col.cast("string")
    return F.coalesce(out, F.lit(""))


def _shortest_double_text(d: Column) -> Column:
    """Shortest round-trip decimal text of a double in the familiar repr layout.

    Spark's double-to-string gives round-trip digits as ``74.414``, ``1.0E-5`` or
    ``1.0E16``. Those digits are re-laid out: exponent form ``1e-05`` / ``1e+16`` when
    the decimal exponent is below -4 or at least 16, plain decimals otherwise.
    """
    s = d.cast("string")
    pat = r"^(-?)([0-9]+)\.([0-9]+)(E(-?[0-9]+))?$"
    sign = F.regexp_extract(s, pat, 1)
    int_txt = F.regexp_extract(s, pat, 2)
    frac_txt = F.regexp_extract(s, pat, 3)
    exp_txt = F.regexp_extract(s, pat, 5)
    e10 = F.when(exp_txt == "", F.lit(0)).otherwise(exp_txt.cast("int"))
    raw = F.concat(int_txt, frac_txt)
    lead = F.length(raw) - F.length(F.ltrim(raw, F.lit("0")))
    digits = F.rtrim(F.ltrim(raw, F.lit("0")), F.lit("0"))
    digits = F.when(digits == "", F.lit("0")).otherwise(digits)
    ndig = F.length(digits)
    # decimal exponent of the first significant digit
    sci = (F.length(int_txt) - 1 - lead + e10).cast("int")
    mant_sci = F.when(ndig == 1, digits).otherwise(
        F.concat(F.substring(digits, 1, 1), F.lit("."), F.substring(digits, 2, 400))
    )
    exp_part = F.concat(
        F.lit("e"),
        F.when(sci < 0, F.lit("-")).otherwise(F.lit("+")),
        F.lpad(F.abs(sci).cast("string"), 2, "0"),
    )
    sci_text = F.concat(sign, mant_sci, exp_part)
    plain_small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), F.greatest(-sci - 1, F.lit(0))), digits)
    plain_big = F.when(ndig <= sci + 1, F.concat(sign, F.rpad(digits, sci + 1, "0"))).otherwise(
        F.concat(sign, F.substring(digits, 1, sci + 1), F.lit("."), F.substring(digits, sci + 2, 400))
    )
    plain = F.when(sci < 0, plain_small).otherwise(plain_big)
    return F.when(F.isnull(d), F.lit(None).cast("string")).when(
        F.abs(d) == F.lit(float("inf")), F.when(d > 0, F.lit("inf")).otherwise(F.lit("-inf"))
    ).when((sci >= -4) & (sci < 16), plain).otherwise(sci_text)
