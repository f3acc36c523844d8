"""Files on disk made here: reading by suffix, hashing, change detection, per-file profiles."""

import os
import tempfile
import time

from tablesight.operators.profile import profile
from tablesight.sources.files import changed_since, hash_files, profile_files, read_table_file


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_read_hash_and_detect_changes(spark):
    root = tempfile.mkdtemp(prefix="files-test-")
    # small made-up files for the test
    _write(os.path.join(root, "a", "one.csv"), "id;name\n1;x\n2;NA\n")
    _write(os.path.join(root, "b", "two.csv"), "id;name\n3;y\n")
    df = read_table_file(spark, os.path.join(root, "a", "one.csv"))
    assert df.columns == ["id", "name"] and df.count() == 2
    hashed = hash_files(spark, root, "*.csv")
    first = spark.createDataFrame(hashed.collect(), hashed.schema)  # the stored hashes of the first run
    assert first.where("sha256 IS NOT NULL").count() == 2
    time.sleep(1.1)
    _write(os.path.join(root, "b", "two.csv"), "id;name\n3;z\n")
    _write(os.path.join(root, "c", "three.csv"), "id;name\n4;w\n")
    changed = {os.path.basename(r.path) for r in changed_since(hash_files(spark, root, "*.csv"), first).collect()}
    assert changed == {"two.csv", "three.csv"}
    per_file = {os.path.basename(r.path): r for r in profile_files(spark, [root]).collect()}
    assert [(c.name, c.type, c.null_pct) for c in per_file["one.csv"].columns] == [("id", "integer", 0.0), ("name", "string", 50.0)]


def test_profile_depths(spark):
    df = spark.createDataFrame([(str(i), str(2 * i), "t") for i in range(300)], "a string, b string, c string")
    deep = profile(df, ["a", "b", "c"], "deep")
    assert deep["profile"].count() == 3 and deep["correlations"].count() == 1
    shallow = profile(df, ["a", "b", "c"], "shallow", key=["a"])
    assert {r.row_count for r in shallow["profile"].collect()} == {300}
