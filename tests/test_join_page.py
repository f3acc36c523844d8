"""Pages of a many-to-many join against the whole join; all rows are made up."""

import random

from tablesight.operators.joins import join_page


def test_pages_equal_those_of_the_whole_join(spark):
    r = random.Random(0)
    calls = [(i, r.choice("aaaabcd") if i % 9 else None) for i in range(60)]
    sizes = [(i, r.choice("aabce") if i % 7 else None, r.choice([None, 1, 2, 3, 4, 5])) for i in range(40)]
    a = spark.createDataFrame(calls, "call long, name string")
    b = spark.createDataFrame(sizes, "size long, name string, n long")
    pairs = [(c, x, s, x, n) for c, x in calls for s, y, n in sizes if x is not None and x == y]
    for down, offset, limit in [(True, 0, 5), (True, 37, 20), (False, 100, 300), (True, len(pairs) - 3, 10), (True, len(pairs), 5)]:
        ordered = sorted(pairs, key=lambda p: (p[4] is None, (-p[4] if down else p[4]) if p[4] is not None else 0, p[0], p[2]))
        page = join_page(a, b, "name", "n", "call", "size", offset, limit, descending=down)
        assert page.columns == ["call", "name", "size", "name__b", "n", "total_matching"]
        assert {tuple(x) for x in page.collect()} == {(*p, len(pairs)) for p in ordered[offset : offset + limit]}
