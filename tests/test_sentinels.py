"""Types after sentinels count as missing, over made-up values."""

from tablesight.operators.sentinels import types_without_sentinels


def _types(spark, rows):
    freq = spark.createDataFrame(rows, "column_name string, value string, count long")
    return {r.column_name: tuple(r)[1:] for r in types_without_sentinels(freq, ["a", "b", "c", "d", "e"]).collect()}


def test_types_fall_once_sentinels_are_missing(spark):
    rows = [("a", "1", 90), ("a", "TBD", 5), ("a", "2.5", 5), ("b", "2025-01-01", 10), ("b", "TBD", 1), ("c", "x", 1000), ("c", "TBD", 1), ("c", "999", 9), ("d", "999", 7)]
    assert _types(spark, rows) == {
        "a": ("string", "float", 5, 95, 90),
        "b": ("string", "datetime", 1, 10, 0),
        "c": ("string", "string", 10, 1000, 0),
        "d": ("integer", "integer", 7, 0, 0),
        "e": ("integer", "integer", 0, 0, 0),
    }


def test_nothing_changes_without_sentinels(spark):
    found = _types(spark, [("a", "1", 2), ("a", "x", 1), ("b", "TBD", 3)])
    assert found["a"] == ("string", "string", 0, 3, 2) and found["b"] == ("string", "string", 0, 3, 0)
