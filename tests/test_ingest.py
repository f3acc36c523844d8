"""Loading landed rows built here twice: typed table with rejects, history, hashes, catalog."""

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from tablesight.sources import ingest
from tablesight.sources.ingest import ingest_landed, read_catalog, read_dataset, read_history


def _landed(spark, files):
    # made-up landed lines for the test; "x7" is a value that does not fit an integer column
    rows = []
    for f, vals in files.items():
        for i, (a, b) in enumerate(vals, start=2):
            rows.append((f, i, a, b))
    return spark.createDataFrame(rows, "src_file string, line_no bigint, qty string, label string").withColumn(
        "landed_at", F.to_timestamp(F.lit("2025-01-02 00:00:00"))
    )


def test_ingest_twice_skips_unchanged_and_upserts(spark):
    store = tempfile.mkdtemp(prefix="store-test-")
    try:
        raw = _landed(spark, {"a.csv": [("1", "x"), (" 2 ", "NULL"), ("3", "y")], "b.csv": [("4", "z"), ("x7", "w")]})
        rep = {r.column_name: r for r in ingest_landed(spark, raw, "svc", store, ["qty", "label"]).collect()}
        assert rep["qty"].logical_type == "string" and rep["label"].null_count == 1
        raw2 = _landed(spark, {"a.csv": [("1", "x"), (" 2 ", "NULL"), ("3", "y")], "b.csv": [("4", "z"), ("5", "w")]})
        rep2 = {r.column_name: r for r in ingest_landed(spark, raw2, "svc", store, ["qty", "label"]).collect()}
        # only b.csv changed: it alone is loaded again, against the dataset's fixed types
        assert rep2["qty"].logical_type == "string" and rep2["qty"].non_null == 2
        table = read_dataset(spark, store, "svc")
        assert table.count() == 5
        assert table.where(F.size("_rejects") > 0).count() == 0
        assert read_history(spark, store).count() == 2
        cat = read_catalog(spark, store).collect()
        assert len(cat) == 1 and cat[0].dataset == "svc" and cat[0].row_count == 5
        # the same rows once more: nothing is loaded, and nothing is recorded
        assert ingest_landed(spark, raw2, "svc", store, ["qty", "label"]).count() == 0
        assert read_history(spark, store).count() == 2 and read_dataset(spark, store, "svc").count() == 5
    finally:
        shutil.rmtree(store, ignore_errors=True)


def test_each_source_file_is_stored_in_one_file(spark):
    store = tempfile.mkdtemp(prefix="store-test-")
    try:
        raw = _landed(spark, {f"{f}.csv": [(str(i), "x") for i in range(40)] for f in "abc"})
        ingest_landed(spark, raw.repartition(5), "svc", store, ["qty", "label"])
        stored = read_dataset(spark, store, "svc")
        assert stored.count() == 120 and len(stored.inputFiles()) == 3
    finally:
        shutil.rmtree(store, ignore_errors=True)


def test_rejects_keep_text(spark):
    store = tempfile.mkdtemp(prefix="store-test-")
    try:
        raw = _landed(spark, {"a.csv": [("1", "x"), ("2", "y")]}).withColumn(
            "qty", F.when(F.col("line_no") == 3, F.lit("2025-01-01")).otherwise(F.col("qty"))
        )
        ingest_landed(spark, raw, "svc", store, ["qty", "label"])
        t = read_dataset(spark, store, "svc")
        assert t.schema["qty"].dataType.simpleString() == "timestamp"
        rejects = [r._rejects for r in t.where(F.size("_rejects") > 0).collect()]
        assert rejects == [{"qty": "1"}]
    finally:
        shutil.rmtree(store, ignore_errors=True)


def test_fixed_types_send_misfits_to_rejects(spark):
    store = tempfile.mkdtemp(prefix="store-test-")
    try:
        ingest_landed(spark, _landed(spark, {"a.csv": [("1", "x"), ("2", "y")]}), "svc", store, ["qty", "label"])
        ingest_landed(spark, _landed(spark, {"b.csv": [("oops", "z")]}), "svc", store, ["qty", "label"])
        t = read_dataset(spark, store, "svc")
        assert t.schema["qty"].dataType.simpleString() == "bigint"
        assert [r._rejects for r in t.where(F.col("src_file") == "b.csv").collect()] == [{"qty": "oops"}]
    finally:
        shutil.rmtree(store, ignore_errors=True)


def test_a_load_that_stopped_is_repeated_without_a_second_snapshot(spark, tmp_path, monkeypatch):
    store, steps = str(tmp_path), {"a.csv": [("1", "x"), ("2", "y")], "b.csv": [("3", "z")]}
    raw = _landed(spark, steps)

    def stop(*_):
        raise RuntimeError("stopped")

    for _ in range(2):
        with monkeypatch.context() as m, pytest.raises(RuntimeError, match="stopped"):
            m.setattr(ingest, "_record_files", stop)
            ingest_landed(spark, raw, "svc", store, ["qty", "label"])
    assert ingest_landed(spark, raw, "svc", store, ["qty", "label"]).count() == 2
    assert read_history(spark, store).count() == 1 and read_dataset(spark, store, "svc").count() == 3
    # going back to content that was loaded before is a load of its own
    for value in ("9", "3"):
        ingest_landed(spark, _landed(spark, steps | {"b.csv": [(value, "z")]}), "svc", store, ["qty", "label"])
    assert read_history(spark, store).count() == 3


def test_given_lines_are_loaded_like_those_made_from_the_rows(spark, tmp_path, monkeypatch):
    # made-up files for the test; rows without a file are not loaded
    cols, files = ["qty", "label"], {"a.csv": [("1", "x"), (" 2 ", "NULL")], "b.csv": [("x7", None)], None: [("5", "no file")]}

    def load(store, raw, given, all_new=False):
        lines = ingest.clean_lines(raw, cols, keep=["landed_at"]).persist() if given else None
        with monkeypatch.context() as m:
            if all_new:
                m.setattr(ingest, "clean_lines", lambda *_, **__: 1 / 0)  # the lines are not made again
            report = ingest_landed(spark, raw, "svc", store, cols, lines=lines)
        table = read_dataset(spark, store, "svc").select("src_file", "line_no", *cols, F.to_json("_rejects"))
        history = read_history(spark, store).select("row_count", "columns", "source_hash")
        return [sorted(map(str, x.collect())) for x in (report, table, history)]

    raw = _landed(spark, files)
    raw = raw.unionByName(raw.where("line_no = 2"))
    assert load(f"{tmp_path}/given", raw, True, all_new=True) == load(f"{tmp_path}/made", raw, False)
    # one file has changed, the other is left out
    changed = _landed(spark, files | {"b.csv": [("8", "y")]})
    changed = changed.unionByName(changed.where("line_no = 2 and src_file = 'a.csv'"))
    assert load(f"{tmp_path}/given", changed, True) == load(f"{tmp_path}/made", changed, False)
