"""Functional dependencies against a test of every set of columns, over made-up rows."""

import itertools
import random

import pytest

from tablesight.operators import dependencies as fd


def _all_sets(rows, names):
    def fixes(on, c):
        return len({tuple(r[i] for i in on) for r in rows}) == len({(*(r[i] for i in on), r[c]) for r in rows})

    out, width = set(), range(len(names))
    for c in width:
        found = []
        for on in (s for n in width for s in itertools.combinations([i for i in width if i != c], n)):
            if fixes(on, c) and not any(set(f) <= set(on) for f in found):
                found.append(on)
                out.add((",".join(names[i] for i in on), names[c], all(fixes(on, o) for o in width if o not in on)))
    return out


@pytest.mark.parametrize("sampled", [2, 2_000])
def test_dependencies_equal_a_test_of_every_set(spark, monkeypatch, sampled):
    monkeypatch.setattr(fd, "FIRST_ROWS", sampled)
    r = random.Random(sampled)
    rows = [(r.randrange(9), r.choice(["x", "X", None, ""]), r.randrange(4), r.choice([0.5, None])) for _ in range(40)]
    rows = [(*x, x[0] // 2, "same") for x in rows + rows[:5]]
    names = ["a", "b", "c", "d.e", "half", "one"]
    table = spark.createDataFrame(rows, "a int, b string, c int, `d.e` double, half int, one string")
    assert set(fd.functional_dependencies(table)) == _all_sets(rows, names)


def test_tables_without_two_rows(spark):
    empty = spark.createDataFrame([], "a int, b int")
    assert fd.functional_dependencies(empty) == [("", "a", True), ("", "b", True)]


def test_columns_that_differ_only_between_the_outermost_rows(spark, monkeypatch):
    monkeypatch.setattr(fd, "FIRST_ROWS", 1)
    rows = [(1, 1, 5), (1, 2, 7), (1, 3, 5), (2, 1, 5), (2, 2, 6)]
    assert set(fd.functional_dependencies(spark.createDataFrame(rows, "k int, p int, q int"))) == _all_sets(rows, "kpq")


def test_only_determinants_that_a_slice_does_not_refute_meet_all_rows(spark, monkeypatch):
    monkeypatch.setattr(fd, "FIRST_ROWS", 1)
    monkeypatch.setattr(fd, "SLICE_ROWS", 150)
    on_all_rows, test_all = [], fd._failing_groups
    monkeypatch.setattr(fd, "_failing_groups", lambda rows, tests: on_all_rows.extend(on for on, _ in tests) or test_all(rows, tests))
    r = random.Random(5)
    rows = [(i, f"n{i // 2}", r.randrange(40), r.randrange(40), i // 6) for i in range(600)]
    rows[77] = (77, "n38", 3, 3, 0)  # the only pair by which the name does not fix the last column
    names = ["id", "name", "p", "q", "part"]
    found = set(fd.functional_dependencies(spark.createDataFrame(rows, "id int, name string, p int, q int, part int")))
    assert found == _all_sets(rows, names)
    refuted = [on for on in on_all_rows if ",".join(names[i] for i in sorted(on)) not in {on for on, _, _ in found}]
    assert len(refuted) < 10
