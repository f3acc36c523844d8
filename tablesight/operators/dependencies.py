"""Functional dependencies: which columns fix the value of another one.

Two rows that agree in some columns but not in another refute every determinant within what they agree in. The
minimal determinants that no known pair refutes are tested, and each failing one brings new pairs, until all hold.
Most fail already on a slice of the rows that holds all rows of the values in it, so only the others are tested on all rows.
Rows of a small sample give the first pairs; they save tests but decide nothing. The driver only holds sets of columns.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesight.llm.common import written

#: Rows compared pairwise before the first test.
FIRST_ROWS = 2_000
#: Rows that a determinant is tested on before all rows are.
SLICE_ROWS = 200_000
#: Determinants tested by one job on all rows, as it may shuffle three numbers of each row once per determinant, and on slices.
TESTS_AT_ONCE, SLICES_AT_ONCE = 12, 40

Columns = frozenset[int]
Test = tuple[Columns, set[int]]


def _codes(n: int, field: T.StructField) -> list[Column]:
    """Numbers that stand for a value of column ``n``: ``a`` alone where values have 64 bits at most, else ``a`` and ``b``."""
    value = F.col(f"`{field.name}`")
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        value = value + F.lit(0.0)  # -0.0 equals 0.0
    elif isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType)):
        value = F.when(value.isNotNull(), F.to_json(F.struct(value.alias("v"))))
    elif not isinstance(field.dataType, (T.IntegralType, T.BooleanType, T.DateType, T.TimestampType, T.TimestampNTZType)):
        value = value.cast("string").cast("binary")
    else:
        return [F.xxhash64(value).alias(f"a{n}")]
    return [F.xxhash64(value).alias(f"a{n}"), F.xxhash64(F.lit(n), value).alias(f"b{n}")]


def _group(rows: DataFrame, on: Columns) -> tuple[Column, Column]:
    """Two numbers that rows share if they agree in the columns ``on``."""
    second = [f"b{i}" if f"b{i}" in rows.columns else f"a{i}" for i in sorted(on)]
    return F.xxhash64(F.lit(0), *[f"a{i}" for i in sorted(on)]), F.xxhash64(F.lit(1), *second)


def _widest(agreements: Iterable[Columns]) -> list[Columns]:
    """Those that lie in no other: they refute all that the others do."""
    out: list[Columns] = []
    for a in sorted(agreements, key=lambda a: (-len(a), sorted(a))):
        if not any(a <= b for b in out):
            out.append(a)
    return out


def minimal_determinants(width: int, dependent: int, agreements: Iterable[Columns]) -> set[Columns]:
    """The smallest sets of the other columns that pairs of rows with these ``agreements`` don't refute for ``dependent``."""
    found: set[Columns] = {frozenset()}
    for agreed in _widest(a for a in agreements if dependent not in a):
        refuted = {s for s in found if s <= agreed}
        found -= refuted
        wider = {s | {c} for s in refuted for c in range(width) if c != dependent and c not in agreed}
        found |= {w for w in wider if not any(s < w for s in found | wider)}
    return found


def _sampled_agreements(rows: DataFrame, width: int) -> set[Columns]:
    sample = rows.select(*[f"a{i}" for i in range(width)]).limit(FIRST_ROWS).collect()
    codes = np.array([list(r) for r in sample], np.int64).reshape(len(sample), width)
    places = np.array([1 << i for i in range(width)], object if width > 62 else np.int64)
    masks = {m for i in range(1, len(sample)) for m in set(((codes[:i] == codes[i]) @ places).tolist())}
    return {frozenset(i for i in range(width) if m >> i & 1) for m in masks}


def _refuting_agreements(rows: DataFrame, width: int, tests: list[Test], chosen: Callable[[int, Column], Column]) -> set[Columns]:
    """Agreements of pairs of rows that refute ``tests`` (determinant, dependent columns): one at least for each that fails.

    Of the rows with equal determinants, the least and the greatest by their dependent columns differ if any do.
    Only those are read for which ``chosen`` holds, given the test's place and the number of the determinant's values.
    """
    orders = [sorted(dependents) + sorted(set(range(width)) - dependents - on) for on, dependents in tests]
    each = []
    for n, ((on, _), order) in enumerate(zip(tests, orders, strict=True)):
        first, second = _group(rows, on)
        row = F.struct(F.lit(n).alias("n"), first.alias("first"), second.alias("second"), F.array(*[F.col(f"a{i}") for i in order]).alias("row"))
        each.append(F.when(chosen(n, first), row))
    groups = rows.select(F.inline(F.array_compact(F.array(*each)))).groupBy("n", "first", "second").agg(F.min("row").alias("least"), F.max("row").alias("most"))
    compared = groups.where("least != most").select("n", F.zip_with("least", "most", lambda x, y: x == y).alias("same")).distinct()
    found = set()
    for n, same in compared.collect():
        on, dependents = tests[n]
        if not all(same[: len(dependents)]):
            found.add(on | {c for c, s in zip(orders[n], same, strict=True) if s})
    return found


def _failing_groups(rows: DataFrame, tests: list[Test]) -> dict[int, int]:
    """By place, the ``tests`` that fail on all rows, each with the number of a determinant's values that shows it."""
    each = []
    for n, (on, dependents) in enumerate(tests):
        first, second = _group(rows, on)
        fixed = F.xxhash64(*[f"a{i}" for i in sorted(dependents)])
        each.append(F.struct(F.lit(n).alias("n"), first.alias("first"), second.alias("second"), fixed.alias("fixed")))
    groups = rows.select(F.inline(F.array(*each))).groupBy("n", "first", "second").agg(F.min("fixed").alias("least"), F.max("fixed").alias("most"))
    return dict(groups.where("least < most").groupBy("n").agg(F.min("first")).collect())


def functional_dependencies(table: DataFrame) -> list[tuple[str, str, bool]]:
    """(determinant, dependent, is_key) for every minimal determinant of every column of ``table``.

    A determinant is its columns in table order, joined by commas; it is empty for a column of a single value. ``is_key`` tells
    whether it fixes all other columns too. Values compare exactly and null equals null. The result may grow
    exponentially with the number of columns, though not with the rows.
    """
    names, width = table.columns, len(table.columns)
    rows = written(table.select(*[code for n, f in enumerate(table.schema) for code in _codes(n, f)]), "column-codes")  # read by every test
    slices = rows.count() // SLICE_ROWS + 1
    agreements, hold, likely = _sampled_agreements(rows, width), set(), set()
    while True:
        minimal = {c: minimal_determinants(width, c, agreements) for c in range(width)}

        def still_open(known: set[tuple[Columns, int]]) -> list[Test]:
            tests: dict[Columns, set[int]] = {}
            for c, determinants in minimal.items():
                for on in determinants:
                    if (on, c) not in known:
                        tests.setdefault(on, set()).add(c)
            return sorted(tests.items(), key=lambda t: (len(t[0]), sorted(t[0])))

        if tests := still_open(hold | likely)[:SLICES_AT_ONCE]:
            refuting = _refuting_agreements(rows, width, tests, lambda n, first: F.pmod(first, F.lit(slices)) == 0)
            # a pair may agree in a column that other rows differ in: then that column is tested again without the refuted ones
            likely |= {(on, c) for on, dependents in tests for c in dependents if not any(on <= a and dependents - a for a in refuting)}
            agreements |= refuting
            if slices == 1:
                hold |= likely
        elif tests := still_open(hold)[:TESTS_AT_ONCE]:
            failing = _failing_groups(rows, tests)
            hold |= {(on, c) for n, (on, dependents) in enumerate(tests) if n not in failing for c in dependents}
            if failing:
                groups = list(failing.values())
                agreements |= _refuting_agreements(rows, width, [tests[n] for n in failing], lambda n, first: first == F.lit(groups[n]))
        else:
            break

    def fixes_all(on: Columns) -> bool:
        return all(c in on or any(s <= on for s in minimal[c]) for c in range(width))

    return [(",".join(names[i] for i in sorted(on)), names[c], fixes_all(on)) for c in range(width) for on in sorted(minimal[c], key=sorted)]
