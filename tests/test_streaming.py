"""Stream restarts on landed files built here: each file counted once, none skipped."""

import os
import shutil
import tempfile

from pyspark.sql import functions as F

from tablesight.sources.landing import TEXT_COLUMNS
from tablesight.streaming import file_ingest


def _rows(spark, files):
    # made-up landed lines for the test; one file repeats a line and has a null token
    data = []
    for f, n in files:
        for i in range(1, n + 1):
            cells = {c: f"{c}-{i}" for c in TEXT_COLUMNS}
            cells["rec_id"] = f"SR{i:04d}"
            cells["notes"] = "N/A" if i % 2 else f"note {i}"
            data.append((f, i + 1, "2025-01-0%d 00:00:00" % (len(data) % 9 + 1), *[cells[c] for c in TEXT_COLUMNS]))
    schema = "src_file string, line_no bigint, landed_at string, " + ", ".join(f"{c} string" for c in TEXT_COLUMNS)
    df = spark.createDataFrame(data, schema).withColumn("landed_at", F.to_timestamp("landed_at"))
    return df


def test_file_ingest_survives_restart(spark):
    work = tempfile.mkdtemp(prefix="ingest-test-")
    try:
        src, state = os.path.join(work, "landing"), os.path.join(work, "state")
        first = _rows(spark, [("a.csv", 5), ("b.csv", 3)])
        first = first.unionByName(first.where("src_file = 'a.csv' AND line_no = 2"))
        first.coalesce(1).write.parquet(os.path.join(src, "drop1"))
        schema = first.schema
        file_ingest.start_file_ingest(spark, os.path.join(src, "*"), schema, state).awaitTermination()
        # restart with nothing new: nothing is read again
        file_ingest.start_file_ingest(spark, os.path.join(src, "*"), schema, state).awaitTermination()
        _rows(spark, [("c.csv", 4)]).coalesce(1).write.parquet(os.path.join(src, "drop2"))
        file_ingest.start_file_ingest(spark, os.path.join(src, "*"), schema, state).awaitTermination()
        out = {r.src_file: r for r in file_ingest.ingested_files(spark, state).collect()}
        assert sorted(out) == ["a.csv", "b.csv", "c.csv"]
        assert (out["a.csv"].row_count, out["a.csv"].line_count, out["a.csv"].distinct_rec_ids) == (6, 5, 5)
        assert out["a.csv"].null_cells == 3 and out["c.csv"].line_count == 4
    finally:
        shutil.rmtree(work, ignore_errors=True)
