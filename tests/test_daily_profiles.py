"""Daily profiles of a stream that is stopped, replayed and restarted; all rows are made up."""

import datetime

import pytest

from tablesight.streaming import daily_profiles

SCHEMA = "src_file string, line_no long, landed_at timestamp, qty string, label string"


def _rows(day, hour, values):
    return [(f"{day}-{hour}.csv", i, datetime.datetime(2025, 1, day, hour), q, label) for i, (q, label) in enumerate(values)]


def test_history_of_days(spark, tmp_path, monkeypatch):
    source, state = f"{tmp_path}/landing", f"{tmp_path}/state"

    def run():
        daily_profiles.start_daily_profiles(spark, source, spark.createDataFrame([], SCHEMA).schema, state, columns=["qty", "label"]).awaitTermination()

    def land(*rows):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(source)

    def history():
        return [tuple(r)[1:] for r in daily_profiles.profile_history(spark, state).orderBy("column_name", "batch_date").collect()]

    first = _rows(1, 1, [("1", "x"), ("2", "NA")])
    land(*first, *first, *_rows(2, 1, [("1", "x"), (" 1.5", "y")]))
    # the first run stops after the rows are stored, before the profiles are
    with monkeypatch.context() as m:
        m.setattr(daily_profiles, "daily_column_profiles", lambda *_: 1 / 0)
        with pytest.raises(Exception, match="division"):
            run()
    run()
    land(*_rows(2, 5, [("-", "y")]), *_rows(3, 1, [("TBD", None)]))
    run()
    want = [
        ("label", 2, "string", 50.0, 1, "string", None, None, None),
        ("label", 3, "string", 0.0, 2, "string", "string", -50.0, "additive"),
        ("label", 1, "integer", 100.0, 0, "string", "string", 100.0, "breaking"),
        ("qty", 2, "integer", 0.0, 2, "integer", None, None, None),
        ("qty", 3, "float", 33.3, 2, "float", "integer", 33.3, "breaking"),
        ("qty", 1, "string", 0.0, 1, "string", "float", -33.3, "breaking"),
    ]
    assert history() == want
    run()  # nothing new
    assert history() == want


def test_a_batch_reads_back_only_lines_of_earlier_batches(spark, tmp_path, monkeypatch):
    plans, profiles = [], daily_profiles.daily_column_profiles

    def seen(lines, columns):
        plans.append(lines._jdf.queryExecution().optimizedPlan().toString())
        return profiles(lines, columns)

    monkeypatch.setattr(daily_profiles, "daily_column_profiles", seen)
    for batch_id, values in enumerate([[("1", "x"), ("2", None)], [("2.5", "x")]]):
        batch = spark.createDataFrame(_rows(1, batch_id, values) * 2, SCHEMA)
        daily_profiles.store_batch(batch, batch_id, str(tmp_path), "svc", ["qty", "label"])
    assert len(plans) == 2 and all("InMemoryRelation" in p and "batch_id" in p for p in plans)
    found = {r.column_name: (r.row_count, r.logical_type, r.null_pct, r.cardinality) for r in daily_profiles.profile_history(spark, str(tmp_path)).collect()}
    assert found == {"qty": (3, "float", 0.0, 3), "label": (3, "string", 33.3, 1)}
