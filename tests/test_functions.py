"""Column expressions on small rows built here, odd rows included."""

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesight.functions import semantic as sem
from tablesight.functions import types as ty
from tablesight.functions.text import NULL_TOKENS, canonical_text, clean_text, tokenize


def test_clean_text_tokens_and_unicode_space(spark):
    rows = [(t,) for t in NULL_TOKENS] + [(" 　 x y\t\n",), ("Null",), ("TBD",), (None,), ("  N/A  ",)]
    out = spark.createDataFrame(rows, "v string").select(clean_text("v").alias("c")).collect()
    got = [r.c for r in out]
    assert got[: len(NULL_TOKENS)] == [None] * len(NULL_TOKENS)
    assert got[len(NULL_TOKENS):] == ["x y", "Null", "TBD", None, None]


def test_clean_twice_equals_once(spark):
    df = spark.createDataFrame([(" a ",), (" NA ",), ("b\n",)], "v string")
    once = df.select(clean_text("v").alias("v"))
    twice = once.select(clean_text("v").alias("v"))
    assert once.collect() == twice.collect()


def test_type_rank_shapes(spark):
    cases = {
        "42": 0, "+7": 0, "-0012": 0, "9223372036854775807": 0, "9223372036854775808": 1,
        "1.5": 1, ".5": 1, "1e5": 1, "-2.5E-3": 1, "inf": 1, "-Infinity": 1, "1d": 3, "1_000": 3,
        "2025-01-31": 2, "01/31/2025": 2, "2025-01-31T10:00:00Z": 2, "2025-01-31 10:00:00.123": 2,
        "1/5/2025 3:04:05 PM": 2, "2025-1-31": 3, "abc": 3, "$12": 3, "12%": 3,
    }
    df = spark.createDataFrame([(k,) for k in cases], "v string")
    got = {r.v: r.r for r in df.select("v", ty.type_rank("v").alias("r")).collect()}
    assert got == cases


def test_date_layouts_parse_strictly(spark):
    df = spark.createDataFrame([("2025-02-30",), ("02/29/2024",), ("12/31/2025 11:59:59 PM",), ("2025-03-01T04:05:06+02:00",)], "v string")
    out = df.select(ty.date_layout("v").alias("l"), ty.parse_by_layout("v", ty.date_layout("v")).cast("string").alias("t")).collect()
    assert [r.l for r in out] == [1, 2, 6, 3]
    assert [r.t for r in out] == [None, "2024-02-29 00:00:00", "2025-12-31 23:59:59", "2025-03-01 04:05:06"]


def test_canonical_text(spark):
    schema = "i bigint, d double, s string, ts timestamp"
    df = spark.createDataFrame(
        [(5, 3.0, "  x ", None), (None, 74.414, "n/a", None), (-1, float("nan"), None, None), (0, 1e-05, "NULL", None), (0, 1e16, "y", None)],
        schema,
    ).withColumn("ts", F.expr("CASE WHEN i = 5 THEN TIMESTAMP'2025-01-02 00:00:00' WHEN i = -1 THEN TIMESTAMP'2025-01-02 03:04:05.5' END"))
    types = {f.name: f.dataType for f in df.schema.fields}
    out = df.select(*[canonical_text(c, types[c]).alias(c) for c in df.columns]).collect()
    assert [tuple(r) for r in out] == [
        ("5", "3", "x", "2025-01-02"),
        ("", "74.414", "", ""),
        ("-1", "", "", "2025-01-02T03:04:05"),
        ("0", "1e-05", "", ""),
        ("0", "1e+16", "y", ""),
    ]


def test_tokenize_ascii_words(spark):
    df = spark.createDataFrame([("Crème brûlée, CUSTOMER_id 42!",), ("",), ("   ",)], "q string")
    got = [r.t for r in df.select(tokenize("q").alias("t")).collect()]
    assert got == [["cr", "me", "br", "l", "e", "customer_id", "42"], [], []]


def test_kinds_of_values(spark):
    # made-up values, with near misses among them
    expected = {
        "desk@city.example.org": "email", "desk@localhost": None, "ftp://files.example.org/a b": None, "ftp://files.example.org/a": "url",
        "0F3B9A52-77c1-4e0d-8a11-c0ffee00beef": "uuid", "192.0.2.255": "ip_address", "192.0.2.256": None, "2001:db8::7": "ip_address",
        "12:30:45": None, "+49 (30) 555-0199": "phone", "+49 1": None, "NZ": "country", "QQ": None, "NZD": "currency", "ABC": None,
        "-4.5 %": "percentage", "No": "boolean", "maybe": None, "90210-1234": "postal_code", "-41.3": "latitude", "174.8": "longitude", "181": None,
    }
    df = spark.createDataFrame([(v,) for v in expected], "v string")
    tests = sem.kinds_of(F.col("v"), sem.iso_codes(spark))
    rows = df.select("v", *[test.alias(kind) for kind, test in tests.items()]).collect()
    assert {r.v: next((kind for kind in tests if r[kind]), None) for r in rows} == expected


def test_names_that_numbers_need():
    assert sem.name_allows("latitude", "centroid_lat") and not sem.name_allows("latitude", "latency_ms")
    assert sem.name_allows("postal_code", "zip") and not sem.name_allows("longitude", "score")
    assert sem.name_allows("email", "anything")


def test_spark_types_of_declared():
    assert ty.logical_type_of_declared(T.LongType()) == "integer"
    assert ty.logical_type_of_declared(T.TimestampType()) == "datetime"
    assert ty.logical_type_of_declared(T.ArrayType(T.FloatType())) is None
