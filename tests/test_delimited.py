"""Many made-up files of different layouts: records, profiles, typed datasets and warnings."""

import csv
import datetime
import io
import random

import pytest

from tablesight.sources.delimited import delimited_records
from tablesight.sources.file_datasets import file_profiles, load_files, open_dataset
from tablesight.sources.files import index_files

FILES = "file_id long, path string, header_row int, delimiter string, content string"


def _records(spark, *files):
    rows = [(i, *f) for i, f in enumerate(files)]
    found = {}
    for r in delimited_records(spark.createDataFrame(rows, FILES)).orderBy("record_no").collect():
        found.setdefault(r.file_id, [r.columns]).append(r.cells)
    return found


def test_layouts(spark):
    found = _records(
        spark,
        ("a.csv", 0, None, 'id, "x, y" ,Z\n1,"a\nb, ""c""",  NA \n2,short\n\n3,5" wide,z,surplus'),
        ("b.TSV", 2, None, "Title, one; two\n;\nid\tid\t\r\n1\t2\t3\r\n"),
        ("c.txt", 0, None, "a;b,c;d\n1;2;3\n"),
        ("d.csv", 0, "|", "a,b|c\n1,2|3"),
        ("e.csv", 0, None, "only\n\n"),
        ("f.csv", 0, None, None),
        ("g.csv", 3, None, "a\nb"),
        ("h.csv", 0, None, '"p;q",r\n1,2\n'),
    )
    assert found == {
        0: [["id", '"x', 'y"', "Z"], ["1", 'a\nb, "c"', None, None], ["2", "short", None, None], [None] * 4, ["3", '5" wide', "z", "surplus"]],
        1: [["id", "id", ""], ["1", "2", "3"]],
        2: [["a", "b,c", "d"], ["1", "2", "3"]],
        3: [["a,b", "c"], ["1,2", "3"]],
        4: [["only"], [None]],
        7: [["p;q", "r"], ["1", "2"]],
    }


def test_written_tables_come_back(spark):
    r, files, tables = random.Random(0), [], {}
    for i in range(40):
        width, d = r.randint(1, 5), r.choice(",;|\t")
        cell = lambda: "".join(r.choice(["a", "1", ",", ";", "|", '"', "\n", "é", "x y"]) for _ in range(r.randrange(1, 6))).strip() or "v"
        tables[i] = [[f"c{k}" for k in range(width)]] + [[cell() for _ in range(width)] for _ in range(r.randrange(8))]
        out = io.StringIO()
        csv.writer(out, delimiter=d, lineterminator=r.choice(["\n", "\r\n"])).writerows(tables[i])
        files.append((f"{i}.csv", 0, d, out.getvalue()))
    assert _records(spark, *files) == {i: t for i, t in tables.items() if len(t) > 1}


def test_each_file_is_a_dataset_of_its_own(spark, tmp_path):
    files = spark.createDataFrame(
        [
            (1, "/r/a.csv", 0, None, "id,when,id\n7,2025-01-02,x\n8,NA,y\n"),
            (2, "/r/b.csv", 0, None, "when,id,none\n2025-01-03 04:05:06,0.5,NA\n"),
            (3, "/r/c.jsonl", 0, None, '{"b": 1, "a": "x"}\nbroken\n{"a": null, "c": [1]}'),
            (4, "/r/d.csv", 0, None, None),
            (5, "/r/e.csv", 1, None, "title"),
        ],
        FILES,
    )
    for _ in range(2):  # loading again changes nothing
        load_files(files, f"{tmp_path}/store")
        profiles = {r.file_id: r for r in file_profiles(spark, f"{tmp_path}/store").collect()}
        assert [(c.name, c.type, c.null_pct, c.cardinality) for c in profiles[1].columns] == [("id", "integer", 0.0, 2), ("when", "datetime", 50.0, 1), ("id", "string", 0.0, 2)]
        assert [(c.name, c.type) for c in profiles[2].columns] == [("when", "datetime"), ("id", "float"), ("none", "integer")]
        assert {(c.name, c.type, c.null_pct) for c in profiles[3].columns} == {("a", "string", 50.0), ("b", "integer", 50.0), ("c", "string", 50.0)}
        assert [bool(profiles[i].warning) for i in range(1, 6)] == [False, False, False, True, True]
    first = open_dataset(spark, f"{tmp_path}/store", 1)
    assert [tuple(r) for r in first.orderBy("record_no").collect()] == [(1, 7, datetime.datetime(2025, 1, 2), "x"), (2, 8, None, "y")]
    assert first.columns == ["record_no", "id_1", "when", "id_3"]
    assert {r.record_no: r.b for r in open_dataset(spark, f"{tmp_path}/store", 3).collect()} == {1: 1, 3: None}
    with pytest.raises(ValueError, match="fetched"):
        open_dataset(spark, f"{tmp_path}/store", 4)


def test_index_of_a_tree(spark):
    at = datetime.datetime(2025, 1, 1)
    paths = ["/r/a.csv", "/r/x/a.csv", "/r/big.parquet", "/r/.git/b.csv", "/r/gone.csv", "/r/note.md"]
    listing = spark.createDataFrame([(i, at, "/r", p, 1 << 33, at, "h") for i, p in enumerate(paths)], "entry_id long, listed_at timestamp, root string, path string, size_bytes long, modified_at timestamp, sha256 string")
    texts = spark.createDataFrame([(1, "/r/a.csv", 0, None, "n,t\n1,x"), (2, "/r/x/a.csv", 0, None, "t,n\nx,1"), (3, "/r/.git/b.csv", 0, None, "a\n1")], FILES)
    found = {r.path: r for r in index_files(listing, texts).collect()}
    assert set(found) == {"/r/a.csv", "/r/x/a.csv", "/r/big.parquet", "/r/gone.csv"}
    assert [(c.name, c.type) for c in found["/r/a.csv"].columns] == [("n", "integer"), ("t", "string")]
    assert [(c.name, c.type) for c in found["/r/x/a.csv"].columns] == [("t", "string"), ("n", "integer")]
    assert found["/r/a.csv"].warnings == ["dataset name shared with another file"] and found["/r/gone.csv"].warnings == ["no text to read"]
