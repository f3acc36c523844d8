"""Operators on small inputs built here, checked against hand values or brute force."""

import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tablesight.operators import aggregate as ag
from tablesight.operators import correlate as cr
from tablesight.operators import profile as pf
from tablesight.operators import samples as sm
from tablesight.operators.columns import top_k
from tablesight.operators.filters import FilterError, compile_filters, validate_filter_specs
from tablesight.operators.joins import join_tables
from tablesight.operators import search
from tablesight.operators.search import bm25, cosine_top_k


def test_aggregate_equals_pandas(spark):
    r = random.Random(11)
    rows = [(r.choice(["north", "south", None]), r.choice([None, 1.5, 2.0, 7.25, 9.0]), r.choice("xyz")) for _ in range(300)]
    wanted = [{"function": f, "column": c} for f, c in [("count", "*"), ("sum", "fee"), ("avg", "fee"), ("median", "fee"), ("count_distinct", "code")]]
    out = ag.aggregate(spark.createDataFrame(rows, "side string, fee double, code string"), wanted, group_by=["side"])
    groups = pd.DataFrame(rows, columns=["side", "fee", "code"]).groupby("side", dropna=False)
    expected = {(None if pd.isna(k) else k): (len(g), g.fee.sum(), g.fee.mean(), g.fee.median(), g.code.nunique()) for k, g in groups}
    assert {x.side: (x.count_all, x.sum_fee, pytest.approx(x.avg_fee), x.median_fee, x.count_distinct_code) for x in out.collect()} == expected


def test_having_on_alias_and_errors(spark):
    visits = spark.createDataFrame([("mon", 40), ("mon", 2), ("tue", 41), ("wed", 50), ("wed", None)], "day string, people int")
    total = [{"function": "sum", "column": "people", "alias": "total"}]
    out = ag.aggregate(visits, total, group_by=["day"], having=[{"column": "total", "op": "gt", "value": 41}], order_by="total")
    assert [(r.day, r.total) for r in out.collect()] == [("wed", 50), ("mon", 42)]
    with pytest.raises(FilterError):
        ag.aggregate(visits, total, group_by=["day"], having=[{"column": "day", "op": "eq", "value": "mon"}])
    with pytest.raises(FilterError):
        ag.aggregate(visits, total, group_by=["day"], order_by="people")


def test_exact_median_matches_brute_force(spark):
    rnd = random.Random(7)
    rows = [("hot", float(rnd.randint(0, 50))) for _ in range(3001)] + [("even", float(x)) for x in [1, 2, 3, 10]]
    rows += [("one", 5.0), ("nulls", None), ("hot", None), (None, 1.0), (None, 4.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r.m for r in ag.exact_median(df, ["g"], "v", "m").collect()}
    ref = pd.DataFrame(rows, columns=["g", "v"]).dropna(subset=["v"]).groupby("g", dropna=False)["v"].median().to_dict()
    ref = {(None if isinstance(k, float) else k): v for k, v in ref.items()}
    assert got == ref


def test_filters_three_valued_logic(spark):
    df = spark.createDataFrame([("a", 1.0), (None, 5.0), ("b", None), ("c", 50.0)], "s string, x double")
    cond = compile_filters([{"column": "s", "op": "neq", "value": "a"}, {"column": "x", "op": "between", "value": [1, 60]}], df.schema)
    assert [r.s for r in df.where(cond).collect()] == ["c"]
    with pytest.raises(FilterError) as e:
        compile_filters([{"column": "S", "op": "eq", "value": 1}], df.schema)
    assert e.value.code == "INVALID_COLUMN"


def test_validate_filter_specs(spark):
    specs = [
        ('[{"column": "area", "op": "eq", "value": "X"}]', True, None),
        ('[{"column": "Area", "op": "eq", "value": "X"}]', False, "INVALID_COLUMN"),
        ('[{"column": "amount", "op": "between", "value": [10]}]', False, "INVALID_FILTER"),
        ('[{"column": "closed_at", "op": "is_null", "value": "true"}]', False, "INVALID_FILTER"),
        ('[{"column": "closed_at", "op": "is_null", "value": true}]', True, None),
        ('[{"column": "status", "op": "like", "value": "O%"}, {"column": "Area", "op": "eq", "value": 1}]', False, "INVALID_FILTER"),
        ('[]', True, None),
        (None, True, None),
    ]
    df = spark.createDataFrame([(i, s) for i, (s, _, _) in enumerate(specs)], "i int, f string")
    out = validate_filter_specs(df, F.col("f"), ["area", "amount", "closed_at", "status"]).orderBy("i").collect()
    assert [(r.valid, r.error_code) for r in out] == [(v, c) for _, v, c in specs]


def test_joins_keep_order_and_suffix(spark):
    orders = spark.createDataFrame([(1, 1, 10.0), (2, 2, 20.0), (3, 5, 5.0)], "order_id int, customer_id int, amount double")
    cust = spark.createDataFrame([(1, "ann", "x"), (2, "bo", "y"), (4, "cy", "z")], "customer_id int, name string, city string")
    inner = join_tables(orders, cust, "customer_id", "customer_id", "inner")
    assert inner.columns == ["order_id", "customer_id", "amount", "customer_id__b", "name", "city"]
    assert inner.count() == 2
    right = join_tables(orders, cust, "customer_id", "customer_id", "right", columns_a=["order_id"], columns_b=["customer_id", "name"])
    assert sorted((r.order_id or 0, r.name) for r in right.collect()) == [(0, "cy"), (1, "ann"), (2, "bo")]
    after = join_tables(orders, cust, "customer_id", "customer_id", "left", filters_b=[{"column": "city", "op": "eq", "value": "x"}])
    assert [r.order_id for r in after.collect()] == [1]
    assert join_tables(orders, cust, None, None, "cross").count() == 9


def test_top_k_equals_full_sort(spark):
    rnd = random.Random(3)
    rows = [("g%d" % (i % 3), rnd.randint(0, 30), "v%05d" % i) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, c int, v string")
    got = top_k(df, ["g"], [F.col("c").desc(), F.col("v").asc()], 7, salt=F.xxhash64("v")).select("g", "v", "rank").collect()
    pdf = pd.DataFrame(rows, columns=["g", "c", "v"]).sort_values(["g", "c", "v"], ascending=[True, False, True])
    ref = {(g, v, i + 1) for g, grp in pdf.groupby("g") for i, v in enumerate(grp["v"].head(7))}
    assert {(r.g, r.v, r.rank) for r in got} == ref


def test_seeded_sample_layout_free(spark):
    df = spark.range(500).withColumnRenamed("id", "call_id")
    a = [r.call_id for r in sm.seeded_sample(df.repartition(1), "call_id", 20).collect()]
    b = [r.call_id for r in sm.seeded_sample(df.repartition(16), "call_id", 20).collect()]
    assert a == b and len(set(a)) == 20


def test_uniform_sample_size_and_membership(spark):
    df = spark.range(5000).withColumnRenamed("id", "k")
    s = sm.uniform_sample(df, 300, key=["k"], seed=1).collect()
    assert len(s) == 300 and len({r.k for r in s}) == 300
    assert sm.uniform_sample(df, 10000, key=["k"]).count() == 5000


def test_average_ranks_and_spearman_invariance(spark):
    rows = [(i, float(i % 7), float((i % 7) ** 3 + (i % 3))) for i in range(200)]
    df = spark.createDataFrame(rows, "k int, a double, b double")
    rho = cr.spearman(df, ["a", "b"], ["k"]).collect()[0].rho
    pdf = pd.DataFrame(rows, columns=["k", "a", "b"])
    ref = pdf["a"].rank().corr(pdf["b"].rank())
    assert math.isclose(rho, ref, rel_tol=1e-9)
    df2 = df.withColumn("a", F.exp("a"))
    assert math.isclose(cr.spearman(df2, ["a", "b"], ["k"]).collect()[0].rho, rho, rel_tol=1e-9)


def test_pearson_pairwise_deletion(spark):
    rows = [(i, float(i), 2.0 * i if i % 5 else None, float(-i)) for i in range(1, 101)]
    df = spark.createDataFrame(rows, "k int, a double, b double, d double")
    got = {(r.column_a, r.column_b): (r.n, round(r.r, 9)) for r in cr.pearson(df, ["a", "b", "d"]).collect()}
    assert got[("a", "b")] == (80, 1.0) and got[("a", "d")] == (100, -1.0)


def test_histogram_counts_sum(spark):
    vals = [str(x) for x in range(0, 101)] + ["inf", None, "abc"]
    df = spark.createDataFrame([(v,) for v in vals], "x string")
    h = pf.histogram(df, ["x"], 10).orderBy("bin").collect()
    assert len(h) == 10 and sum(r["count"] for r in h) == 101
    assert h[-1]["count"] == 11 and h[0]["lower"] == 0.0 and h[-1]["upper"] == 100.0


def test_value_counts_limits(spark):
    rows = [("v%04d" % (i % 1200), "a" if i % 3 else "b") for i in range(6000)]
    df = spark.createDataFrame(rows, "x string, y string")
    vc = pf.value_counts(pf.value_frequencies(df, ["x", "y"]))
    per = {r.column_name: r.n for r in vc.groupBy("column_name").agg(F.count("*").alias("n")).collect()}
    assert per == {"x": 50, "y": 2}


def test_bm25_ranks_matching_docs(spark):
    docs = spark.createDataFrame([(0, "customer email list"), (1, "product id"), (2, "customer phone customer")], "d int, t string")
    req = spark.createDataFrame([(1, "Customer", 5), (2, "nothing here", 5)], "rid int, q string, k int")
    out = bm25(docs, ["d"], F.col("t"), req, "rid", F.col("q"), "k").orderBy("rank").collect()
    assert [(r.rid, r.d) for r in out] == [(1, 2), (1, 0)]


def test_bm25_blocks_return_only_their_best(spark, monkeypatch):
    monkeypatch.setattr(search, "SMALL_BLOCK", 20)
    texts = [" ".join(w for j, w in enumerate(["red", "green", "blue", "red"]) if i % (j + 2) == 0) for i in range(90)]
    docs = spark.createDataFrame(list(enumerate(texts)), "d int, t string")
    asked = {1: ("blue red RED", 7), 2: ("green", 3), 3: ("red blue red", 2), 4: ("grey", 5), 5: ("!", 5), 6: ("green blue", 90)}
    words = [t.split() for t in texts]
    mean = sum(map(len, words)) / 90

    def score(query, doc):
        df = {t: sum(t in w for w in words) for t in query}
        return sum(math.log(1 + (90 - df[t] + 0.5) / (df[t] + 0.5)) * doc.count(t) * 2.5 / (doc.count(t) + 1.5 * (0.25 + 0.75 * len(doc) / mean)) for t in query)

    got = {(r.rid, r.rank): (r.d, round(r.score, 9)) for r in bm25(docs, ["d"], F.col("t"), spark.createDataFrame([(i, *a) for i, a in asked.items()], "rid int, q string, k int"), "rid", F.col("q"), "k").collect()}
    want = {}
    for i, (query, k) in asked.items():
        best = sorted((-round(score(query.lower().replace("!", "").split(), w), 9), d) for d, w in enumerate(words))
        want |= {(i, rank): (d, -s) for rank, (s, d) in enumerate([x for x in best if x[0] < 0][:k], 1)}
    assert got == want


def test_cosine_top_k_matches_numpy(spark):
    rng = np.random.default_rng(5)
    cands = [(i, "ds%d" % (i % 3), rng.normal(size=8).astype(np.float32).tolist()) for i in range(300)]
    cands.append((300, "ds0", [0.0] * 8))
    reqs = [(j, None if j % 2 else "ds1", rng.normal(size=8).astype(np.float32).tolist(), 5) for j in range(12)]
    cdf = spark.createDataFrame(cands, "vector_id long, dataset string, vector array<float>")
    rdf = spark.createDataFrame(reqs, "request_id long, dataset string, query_vector array<float>, max_results int")
    got = cosine_top_k(rdf, cdf, block_rows=64).collect()
    got = {(r.request_id, r.rank): r.vector_id for r in got}
    for rid, scope, q, k in reqs:
        qv = np.array(q, dtype=np.float64)
        scored = []
        for cid, ds, v in cands:
            if scope is not None and ds != scope:
                continue
            vv = np.array(v, dtype=np.float64)
            den = np.linalg.norm(qv) * np.linalg.norm(vv)
            scored.append((-(qv @ vv / den if den else 0.0), cid))
        for rank, (_, cid) in enumerate(sorted(scored)[:k], start=1):
            assert got[(rid, rank)] == cid


def test_semantic_types_weighted_by_rows(spark):
    from tablesight.operators.quality import semantic_types

    # made-up cells: 90 % of the rows are clean codes, a few odd spellings, one null row
    rows = [("US", "a@b.io", "7")] * 90 + [("us", "x", "8"), ("USA", "y", "9")] * 5 + [(None, None, None)]
    df = spark.createDataFrame(rows, "country string, contact string, age string")
    got = {r.column_name: r.semantic_type for r in semantic_types(pf.value_frequencies(df, df.columns), df.columns).collect()}
    # one of three distinct values matches, but 90 % of the values do
    assert got == {"country": "country", "contact": "email", "age": None}
    few = spark.createDataFrame([("US",), ("DE",)], "country string")
    got = semantic_types(pf.value_frequencies(few, ["country"]), ["country"]).collect()
    assert got[0].semantic_type is None


def test_daily_sketches_append_only_new_days(spark):
    import tempfile

    from tablesight.operators.sketches import append_daily_sketches, merge_daily_sketches

    path = tempfile.mkdtemp(prefix="sketch-test-") + "/daily"
    day1 = spark.createDataFrame([("ds", f"s{i % 7}", "2025-01-01 10:00:00") for i in range(50)], "dataset string, session_id string, ts string")
    day1 = day1.withColumn("ts", F.to_timestamp("ts"))
    day2 = day1.withColumn("ts", F.to_timestamp(F.lit("2025-01-02 10:00:00"))).withColumn("session_id", F.concat(F.lit("t"), "session_id"))
    append_daily_sketches(spark, day1, path)
    stored = append_daily_sketches(spark, day1.unionByName(day2), path)
    assert stored.count() == 2
    out = {(r.day is None): r for r in merge_daily_sketches(stored).where(F.col("day").isNull() | (F.col("day") == "2025-01-02")).collect()}
    assert out[True].approx_sessions == 14 and out[True].calls == 100 and out[False].approx_sessions == 7


def test_random_sample_is_a_sub_multiset(spark):
    from collections import Counter

    rows = [(i % 37, "x" if i % 2 else "y") for i in range(400)]  # many identical rows
    df = spark.createDataFrame(rows, "a int, b string")
    got = [tuple(r) for r in sm.random_sample(df, 100).collect()]
    assert len(got) == 100 and not (Counter(got) - Counter(rows))
    assert sm.random_sample(df, 1000).count() == 400


def test_limits_are_kept_as_asked(spark):
    from tablesight.operators.aggregate import aggregate

    df = spark.range(6000).withColumnRenamed("id", "g")
    assert aggregate(df, [{"function": "count"}], group_by=["g"], limit=5000).count() == 5000


def test_later_calls_of_a_stored_day_are_added(spark, tmp_path):
    from tablesight.operators.sketches import append_daily_sketches, merge_daily_sketches

    def calls(*rows):
        return spark.createDataFrame(list(rows), "session_id string, t string").selectExpr("'a' AS dataset", "session_id", "timestamp'2025-01-01 10:00:00' AS ts", "timestamp(t) AS received_at")

    first = [("s1", "2025-01-01 10:00:00"), ("s2", "2025-01-01 10:00:01"), ("s1", "2025-01-01 10:00:02")]
    late = ("s3", "2025-01-02 00:00:00")
    path = str(tmp_path / "sketches")
    append_daily_sketches(spark, calls(*first), path, arrival="received_at")
    for more in ([late], [*first, late]):  # alone, and once more within the whole log
        table = append_daily_sketches(spark, calls(*more), path, arrival="received_at")
        assert {(r.calls, r.approx_sessions) for r in merge_daily_sketches(table).collect()} == {(4, 3)}


def test_daily_sketches_count_late_calls(spark, tmp_path):
    from tablesight.operators.sketches import append_daily_sketches

    def calls(*rows):
        return spark.createDataFrame(list(rows), "dataset string, t string, session_id string").selectExpr("dataset", "timestamp(t) AS ts", "session_id")

    first = [("a", "2025-01-01 10:00:00", "s1"), ("a", "2025-01-02 10:00:00", "s2")]
    path = str(tmp_path / "sketches")
    append_daily_sketches(spark, calls(*first), path)
    table = append_daily_sketches(spark, calls(*first, ("a", "2025-01-01 23:59:00", "s3")), path)
    assert {(str(r.day), r.calls) for r in table.collect()} == {("2025-01-01", 2), ("2025-01-02", 1)}


def test_types_and_profile_from_shared_counts_equal_those_from_cells(spark):
    rows = [("1", "x", None), ("1", "2025-01-01", None), ("2.5", None, None), (None, "x", None), ("+7", "-inf", None)]
    df = spark.createDataFrame(rows, "a string, b string, c string")
    counts = pf.column_counts(df, df.columns)
    plain = lambda frame: sorted(map(str, frame.collect()))
    assert plain(pf.type_counts(df, df.columns, counts)) == plain(pf.type_counts(df, df.columns))
    assert plain(pf.profile_columns(df, df.columns, counts=counts)) == plain(pf.profile_columns(df, df.columns))
    # without its moments, a profile does not look at the cells again
    used = pf.profile_columns(df, df.columns, counts=counts).select("column_name", "logical_type", "null_pct", "cardinality")
    assert used._jdf.queryExecution().optimizedPlan().toString().count("Expand") == 1
