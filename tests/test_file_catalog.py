"""The file catalog against a plain replay of made-up listings."""

import datetime
import random

from pyspark.sql import functions as F

from tablesight.sources.file_catalog import read_catalog, sync_catalog

LISTING = "entry_id long, listed_at timestamp, root string, path string, size_bytes long, modified_at timestamp, sha256 string"


def _listings():
    r, rows = random.Random(0), []
    for root in ("/a", "/b"):
        for day in range(4 if root == "/a" else 3):
            for name in r.sample(["1.csv", "2.csv", "3.jsonl", "4.parquet", ".git/5.csv", "note.md"], 4):
                for _ in range(r.choice([1, 1, 2])):
                    at = datetime.datetime(2025, 1, 1 + day, 1 if root == "/a" else 2)
                    rows.append((len(rows), at, root, f"{root}/{name}", r.randint(1, 2), datetime.datetime(2024, 1, r.randint(1, 2)), r.choice([None, "x", "y"])))
    return rows


def _replayed(rows):
    catalog, seen = {}, {}
    for root, at in sorted({(r[2], r[1]) for r in rows}):
        now = {}
        for r in sorted(r for r in rows if (r[2], r[1]) == (root, at)):
            if ".git/" not in r[3] and not r[3].endswith(".md"):
                now[r[3]] = r[4:]
        for path in [p for p in catalog if p.startswith(root) and p not in now]:
            del catalog[path]
        for path, (size, modified, sha) in now.items():
            old = seen.get(root, {}).get(path)
            same = old and (old[2] == sha if old[2] and sha else old[:2] == (size, modified))
            first, last, loads, _ = catalog.get(path, (at, at, 0, 0))
            catalog[path] = (first, last if same else at, loads + (not same), size)
        seen[root] = now
    return catalog


def test_catalog_follows_the_listings(spark, tmp_path):
    rows, asked = _listings(), []

    def load(files):
        asked.append(sorted(r.path for r in files.collect()))
        return files.select("path", F.lit(1).cast("long").alias("row_count"), F.array().cast("array<struct<name:string,type:string,null_pct:double,cardinality:bigint>>").alias("columns"))

    def found():
        return {r.path: (r.first_loaded_at, r.last_loaded_at, r.loads, r.size_bytes) for r in read_catalog(spark, str(tmp_path)).collect()}

    assert read_catalog(spark, str(tmp_path)).count() == 0
    sync_catalog(spark.createDataFrame(rows, LISTING), str(tmp_path), load)
    assert found() == _replayed(rows)
    assert all(r.row_count == 1 for r in read_catalog(spark, str(tmp_path)).collect())

    # the last listing once more loads nothing and changes nothing
    last = {root: max(r[1] for r in rows if r[2] == root) for root in ("/a", "/b")}
    asked.clear()
    sync_catalog(spark.createDataFrame([r for r in rows if last[r[2]] == r[1]], LISTING), str(tmp_path), load)
    assert found() == _replayed(rows) and asked == [[]]
