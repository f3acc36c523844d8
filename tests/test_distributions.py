"""Distributions and estimates against plain Python over made-up rows."""

import datetime
import random
from collections import Counter

from tablesight.operators.distributions import column_distributions
from tablesight.operators.estimates import group_estimates


def test_every_column_in_the_form_of_its_type(spark):
    r = random.Random(0)
    day = datetime.datetime(2025, 1, 30)
    rows = [(r.choice([None, float("nan"), float("inf"), r.random()]), r.choice([3, None]), day + datetime.timedelta(days=r.randrange(60)), r.choice("abcdefgh") if i % 5 else None, [1]) for i in range(300)]
    found = column_distributions(spark.createDataFrame(rows, "x double, same int, at timestamp, `a b` string, l array<int>"), bins=4, top=3).collect()
    by_column = {c: sorted((f for f in found if f.column_name == c), key=lambda f: f.bucket) for c in {f.column_name for f in found}}
    assert set(by_column) == {"x", "same", "at", "a b"}

    x = [v for v, *_ in rows if v is not None and 0 <= v < 1]
    width = (max(x) - min(x)) / 4
    assert [f["count"] for f in by_column["x"]] == [Counter(min(int((v - min(x)) // width), 3) for v in x)[b] for b in range(4)]
    assert abs(by_column["x"][-1].upper - max(x)) < 1e-12 and by_column["x"][0].lower == min(x)
    assert [(f.bucket, f.lower, f.upper, f["count"]) for f in by_column["same"]] == [(0, 3.0, 3.0, sum(v[1] is not None for v in rows))]
    assert [(f.label, f["count"]) for f in by_column["at"]] == sorted(Counter(v[2].strftime("%Y-%m") for v in rows).items())
    letters = sorted(Counter(v[3] for v in rows if v[3]).items(), key=lambda p: (-p[1], p[0]))
    assert [(f.label, f["count"]) for f in by_column["a b"]] == letters[:3] + [("<other>", sum(n for _, n in letters[3:]))]
    assert column_distributions(spark.createDataFrame([], "x double, t string")).count() == 0


def test_estimates_lie_within_their_errors(spark):
    r = random.Random(1)
    rows = [(g, f"s{r.randrange(m)}", r.expovariate(1) if r.random() < 0.9 else None) for g, n, m in [("big", 30_000, 9_000), (None, 60, 5), ("one", 1, 1)] for _ in range(n)] + [("none", "s", None)]
    found = {(x.name, x.aggregate): x for x in group_estimates(spark.createDataFrame(rows, "name string, session string, ms double"), "name", "session", "ms").collect()}
    assert len(found) == 4 * 7
    for name in {g for g, *_ in rows}:
        own = [x for x in rows if x[0] == name]
        values = sorted(v for *_, v in own if v is not None)
        get = {a: found[name, a] for a in ("count", "count_distinct", "median", "avg", "sum", "min", "max")}
        assert get["count"].estimate == len(own) and get["count"].error == 0 and get["count"].method == "exact"
        distinct = len({s for _, s, _ in own})
        assert abs(get["count_distinct"].estimate - distinct) <= max(1, 4 * get["count_distinct"].error * distinct)
        if not values:
            assert {get[a].estimate for a in ("median", "avg", "sum", "min", "max")} == {None}
            continue
        assert (get["min"].estimate, get["max"].estimate) == (values[0], values[-1]) and abs(get["sum"].estimate - sum(values)) < 1e-6
        below, above = (sum(v <= get["median"].estimate for v in values), sum(v >= get["median"].estimate for v in values))
        assert min(below, above) >= (0.5 - get["median"].error) * len(values) - 1
