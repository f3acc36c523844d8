"""Profile of typed tables: distinct values are counted column by column."""

from tablesight.operators.typed_profile import profile_typed


def test_distinct_values_without_a_copy_of_each_row_per_column(spark):
    table = spark.createDataFrame([(1, "a", None), (1, "b", None), (2, "b", None), (None, "b", None)], "n long, s string, none double")
    profile = profile_typed(table)
    assert "Expand" not in profile._jdf.queryExecution().optimizedPlan().toString()
    assert [(r.column_name, r.cardinality, r.non_null) for r in profile.collect()] == [("n", 2, 3), ("s", 2, 4), ("none", 0, 0)]
