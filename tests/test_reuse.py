"""Repeated calls against a search through all earlier calls; the calls are made up."""

import datetime as dt
import random

from tablesight.operators.reuse import repeated_calls


def test_repeats_equal_a_search_through_earlier_calls(spark):
    r, start = random.Random(2), dt.datetime(2025, 1, 1)

    def time():
        return start + dt.timedelta(hours=6 * r.randrange(40))

    calls = [(r.choice(["a", "a", "b", "new"]), r.choice("st"), r.choice("xyz"), time(), i, r.choice([1.0, 2.5, None, float("nan"), float("inf")])) for i in range(300)]
    reloads = [(r.choice(["a", "b", "other"]), time()) for _ in range(12)]
    want = {}
    for c in calls:
        row = want.setdefault(c[:2], [0, 0, 0.0])
        row[0] += 1
        if any(e[:3] == c[:3] and e[3:5] < c[3:5] and not any(d == c[0] and e[3] < t <= c[3] for d, t in reloads) for e in calls):
            row[1] += 1
            row[2] += c[5] if c[5] in (1.0, 2.5) else 0
    found = repeated_calls(
        spark.createDataFrame(calls, "dataset string, tool string, request string, ts timestamp, call_id long, latency_ms double"),
        spark.createDataFrame(reloads, "dataset string, ts timestamp"),
    )
    assert {(x.dataset, x.tool): [x.calls, x.repeats, round(x.saved_ms, 6)] for x in found.collect()} == want
