"""Versions of keyed rows against a plain walk through the lines, loaded at once and in parts; all lines are made up."""

import datetime as dt
import random

from tablesight.operators import versions
from tablesight.sources import versioned_table as vt

SCHEMA = "landed_at timestamp, src_file string, line_no long, id string, a string, b string"


def _lines():
    r = random.Random(4)
    lines = [(dt.datetime(2025, 1, 1 + f // 2), f"f{f}", n, r.choice(["hot"] * 6 + ["k1", "k2", None]), r.choice("xy"), r.choice(["1", None])) for f in range(8) for n in range(12)]
    return lines + r.sample(lines, 30)


def _walk(lines):
    rows, out = {}, []
    for at, file, n, key, *cells in sorted(set(lines), key=lambda x: x[:3]):
        made = rows.setdefault(key, [])
        if key is not None and (not made or made[-1][5] != cells):
            changed = [c for c, new, old in zip("ab", cells, made[-1][5], strict=True) if new != old] if made else []
            made.append((len(made) + 1, file, n, at, changed, cells))
    for key, made in rows.items():
        out += [(key, *m[:4], made[i + 1][3] if i + 1 < len(made) else None, m[4]) for i, m in enumerate(made)]
    return sorted(out, key=lambda x: x[:2])


def _stored(spark, store):
    rows = vt.read_versions(spark, store).select("id", "version", "src_file", "line_no", "valid_from", "valid_to", "changed_columns").collect()
    return sorted((tuple(r) for r in rows), key=lambda x: x[:2])


def test_versions_equal_a_walk_through_the_lines(spark, tmp_path):
    lines = _lines()
    vt.merge_lines(spark.createDataFrame(lines, SCHEMA), f"{tmp_path}/once", "id", ["a", "b"])
    assert _stored(spark, f"{tmp_path}/once") == _walk(lines)
    assert vt.read_current(spark, f"{tmp_path}/once").count() == 3
    assert vt.read_unkeyed(spark, f"{tmp_path}/once").count() == len({x for x in lines if x[3] is None})


def test_loads_in_parts_and_repeated_loads_end_the_same(spark, tmp_path):
    lines, store = _lines(), f"{tmp_path}/parts"
    early, late = [x for x in lines if x[1] < "f3"], [x for x in lines if x[1] >= "f3"]
    for part in (early, early, late, lines):
        vt.merge_lines(spark.createDataFrame(part, SCHEMA), store, "id", ["a", "b"])
    assert _stored(spark, store) == _walk(lines)
    assert vt.read_unkeyed(spark, store).count() == len({x for x in lines if x[3] is None})


def test_lines_of_a_key_are_shuffled_once_unless_they_are_very_many(spark, monkeypatch):
    lines = [(i // 20, f"f{i // 5 % 4}", i, "k" if i % 3 else "few", str(i // 4), None, None) for i in range(60)]
    lines = spark.createDataFrame(lines, "landed_at int, src_file string, line_no long, id string, v string, version int, changed_columns array<string>")
    plan = versions._versions(lines.repartition("id"), "id", ["v"])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1
    together = sorted(map(str, versions.row_versions(lines, "id", ["v"]).collect()))
    monkeypatch.setattr(versions, "MANY_LINES", 30)
    assert together == sorted(map(str, versions.row_versions(lines, "id", ["v"]).collect()))
