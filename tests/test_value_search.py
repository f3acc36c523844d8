"""Column search over all values against plain Python, and repeated embedding."""

import random

from pyspark.sql import functions as F

from tablesight.functions.semantic import kinds_of
from tablesight.functions.text import clean_columns
from tablesight.operators import profile as pf


def test_a_profile_of_values_equals_that_of_cells(spark):
    cells = [("1", " 2025-01-03"), ("2.5", "01/31/2025"), ("2.5", "n/a"), ("-", "2025-02-30"), ("1e3", None), ("inf", "2025-01-03")]
    lines = spark.createDataFrame([(a, b, None) for a, b in cells], "a string, b string, c string")
    names = ["column_name", "logical_type", "row_count", "null_count", "null_pct", "cardinality", "min_value", "max_value", "mean_value", "datetime_min", "datetime_max"]
    by_cell, _ = pf.full_profile(clean_columns(lines, lines.columns), lines.columns)
    by_value = pf.profile_values(pf.cleaned_frequencies(lines, lines.columns))
    assert sorted(by_value.select(names).collect()) == sorted(by_cell.select(names).collect())


def test_kinds_are_told_by_whole_values(spark):
    told = {"+1 (555) 010-9999": "phone", "+1234567": None, "+1234567890123456": None, "255.249.099.0": "ip_address", "256.1.1.1": None, "1.2.3": None, "::1": "ip_address", "5 %": "percentage"}
    kinds = kinds_of(F.col("value"), {"country": ["DE"], "currency": ["EUR"]})
    rows = spark.createDataFrame([(v,) for v in told], "value string").select("value", *[F.coalesce(kinds[k], F.lit(False)).alias(k) for k in ("phone", "ip_address", "percentage")]).collect()
    assert {r.value: next((k for k in ("phone", "ip_address", "percentage") if r[k]), None) for r in rows} == told
