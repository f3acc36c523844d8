"""Files of equal columns become one dataset; all files are made up."""

from tablesight.sources.merged_files import merge_files, open_merged

FILES = [
    (5, "/d/a.csv", 0, None, "Id,Name,name\n1,x,p\n2,,q\n"),
    (3, "/d/b.txt", 1, "|", "a title\nname | id|NAME\nx|1.5|y\n"),
    (7, "/d/c.jsonl", 0, None, '{"name":"u","id":7}\n{"id":"8","NAME":"v"}\nbroken\n'),
    (8, "/d/d.csv", 0, None, "id,name\n1,x\n"),
    (9, "/d/e.NDJSON", 0, None, '{"id":2}\n{"name":"2025-02-30"}\n'),
    (10, "/d/when.csv", 0, None, "at\n2025-02-30\n2025-02-28\n"),
    (11, "/d/none.csv", 0, None, None),
    (12, "/d/head.csv", 0, None, "id,name\n"),
]


def test_files_with_equal_columns_are_merged(spark, tmp_path):
    files = spark.createDataFrame(FILES, "file_id long, path string, header_row int, delimiter string, content string")
    found = {tuple(r)[:3]: tuple(r)[3:] for r in merge_files(files, str(tmp_path)).collect()}
    assert found == {
        (3, "id", 1): (3, 5, 5, "float", 2),
        (3, "name", 1): (3, 5, 3, "string", 0),
        (3, "name", 2): (3, 5, 4, "string", 0),
        (8, "id", 1): (2, 3, 2, "integer", 0),
        (8, "name", 1): (2, 3, 2, "string", 1),
        (10, "at", 1): (1, 2, 2, "datetime", 0),
    }
    rows = open_merged(spark, str(tmp_path), 3).orderBy("file_id", "record_no").collect()
    assert [tuple(r)[:5] for r in rows] == [(3, 1, 1.5, "x", "y"), (5, 1, 1.0, "x", "p"), (5, 2, 2.0, None, "q"), (7, 1, 7.0, "u", None), (7, 2, 8.0, None, "v")]
    dates = open_merged(spark, str(tmp_path), 10).orderBy("record_no").collect()
    assert dates[0].at is None and dates[0]._rejects == {"at": "2025-02-30"} and str(dates[1].at) == "2025-02-28 00:00:00" and dates[1]._rejects == {}
    assert [(r.file_id, r.warning) for r in spark.read.parquet(f"{tmp_path}/warnings").orderBy("file_id").collect()] == [(11, "the text could not be fetched"), (12, "no record could be read")]
