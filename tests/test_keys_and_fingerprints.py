"""Fingerprints, hotspots and value samples against values worked out by hand; all rows are made up."""

from tablesight.operators import profile as pf
from tablesight.operators.quality import content_fingerprint, hotspots


def test_fingerprints_follow_content_only(spark):
    rows = [("1", None), ("2", "x"), ("2", "x")]
    files = {"a": rows, "reordered": rows[::-1], "once": rows[:2], "changed": [("1", ""), *rows[1:]], "swapped": [(None, "1"), *rows[1:]]}
    table = spark.createDataFrame([(f, *r) for f, own in files.items() for r in own], "f string, p string, q string")
    found = {r.f: r.fingerprint for r in content_fingerprint(table.repartition(5), "f", ["p", "q"]).collect()}
    assert found["a"] == found["reordered"] and len(set(found.values())) == 4


def test_hotspots_by_hand(spark):
    lines = spark.createDataFrame([(str(i), "k", None if i % 2 else "7") for i in range(10)], "id string, same string, half string")
    found = {r.column_name: (r.rank, r.hotspot_score, r.assessment) for r in hotspots(pf.profile_columns(lines, lines.columns)).collect()}
    # same: 0.3 * 0.8; half: 0.4 * 0.5 + 0.3 * 0.8, no spread; id: 0.3 * 0.2 + 0.3 * min(9 / 4.5 / 5, 1)
    assert found == {"half": (1, 0.44, "medium"), "same": (2, 0.24, "low"), "id": (3, 0.18, "low")}


def test_samples_are_distinct_values_of_the_column(spark):
    lines = spark.createDataFrame([(f"v{i % 30}", None, str(i % 3)) for i in range(90)], "many string, none string, few string")
    first, again = ({r.column_name: r.samples for r in pf.sample_values(t, lines.columns).collect()} for t in (lines, lines.repartition(7)))
    assert first == again and set(first) == {"many", "few"} and sorted(first["few"]) == ["0", "1", "2"]
    assert len(set(first["many"])) == 10 and set(first["many"]) <= {f"v{i}" for i in range(30)}
