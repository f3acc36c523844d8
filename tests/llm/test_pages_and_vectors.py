"""Vector search against brute force, archives by round trip, page texts by hand; all rows are made up."""

import io
import zipfile

import numpy as np
from pyspark.sql import functions as F

from tablesight.llm import page_text, vector_search, web_archive


def test_search_equals_brute_force(spark):
    r = np.random.default_rng(1)
    rows = {i: (r.normal(size=8) * r.choice([0.1, 1, 4])).tolist() for i in range(300)}
    rows |= {i: rows[7] for i in range(300, 340)} | {340: None, 350: [float("nan")] * 8, 360: [None] * 8, 370: [1.0, 2.0]}
    table = spark.createDataFrame(list(rows.items()), "vec_id long, embedding array<double>")
    found = vector_search.largest_products(table, "id % 10 = 0", block_rows=64).collect()
    whole = {i: np.floor(256 * np.array(v)) for i, v in rows.items() if i < 340}
    want = [(q, n + 1, i, int(-s)) for q in whole if q % 10 == 0 for n, (s, i) in enumerate(sorted((-(v @ whole[q]), i) for i, v in whole.items() if i != q)[:5])]
    assert sorted((x.query_id, x["rank"], x.vec_id, x.score) for x in found) == sorted(want)


def test_search_with_repeated_ids_and_large_values(spark):
    r = np.random.default_rng(3)
    rows = [(int(i), (r.integers(-9, 9, 4) * float(r.choice([1, 2**17, 2**18 + 1]))).tolist()) for i in r.integers(0, 60, 200)]
    rows += rows[:40]
    found = vector_search.largest_products(spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("block", F.lit("x")), "id % 10 = 0", block_rows=32).collect()
    best = {}
    for q, a in rows:
        for i, b in rows:
            if q % 10 == 0 and i != q:
                score = sum(int(256 * x) * int(256 * y) for x, y in zip(a, b, strict=True))
                best.setdefault(q, {})[i] = max(score, best.get(q, {}).get(i, score))
    want = [(q, n + 1, i, s) for q, scores in best.items() for n, (i, s) in enumerate(sorted(scores.items(), key=lambda x: (-x[1], x[0]))[:5])]
    assert max(w[3] for w in want) > 2**53 and sorted(tuple(x) for x in found) == sorted(want)


def test_archives_round_trip(spark, tmp_path):
    pages = spark.createDataFrame([(3, "http://a/1", "same é"), (1, "http://a/2", "same é"), (2, None, None), (4, "http://a/3", ""), (5, "u", "x" * 100_000), (None, "u", "no id")], "page_id long, url string, html string")
    found = {r.page_id: (r.payload_bytes, r.record_type, r.refers_to) for r in web_archive.read_archives(web_archive.write_archives(pages, f"{tmp_path}/archives")).collect()}
    assert found == {1: (7, "response", None), 3: (7, "revisit", 1), 2: (0, "response", None), 4: (0, "revisit", 2), 5: (100_000, "response", None), None: (5, "response", None)}


def test_stored_members_of_zip64_files():
    file = io.BytesIO()
    with zipfile.ZipFile(file, "w", zipfile.ZIP_STORED) as z:
        for i in range(66_000):  # more members than the short directory record can count
            z.writestr(str(i), b"")
        z.writestr("last", b"found")
        z.writestr("packed", b"a" * 99, zipfile.ZIP_DEFLATED)
    members = web_archive.stored_members(file, len(file.getvalue()))
    at, length = members["last"]
    assert file.getvalue()[at : at + length] == b"found" and len(members) == 66_001


def test_page_texts(spark):
    article = "<body><nav>Menu</nav><div class='ad'>Buy</div><article><h1>A &amp; B</h1><p>One\n two<br>three<div class='comments'>me too</div><script>x='</p>'</script><p>End</article><footer>Foot</footer>"
    plain = "<body><div>Site</div><p>{}</p><div>Imprint</div>"
    rows = [(1, "http://h/a/1", article), (2, "http://h/b/1", plain.format("First story")), (3, "http://h/b/2", plain.format("Second story")), (4, None, None), (5, "http://other/x", plain.format("Alone"))]
    found = {r.page_id: r.text for r in page_text.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)).collect()}
    assert found[1] == "A & B\nOne two three\nEnd"
    assert found[4] == "" and found[5] == "Site\nAlone\nImprint"
    assert (found[2], found[3]) == ("First story", "Second story")
    assert page_text.shared_lines(["a", "b", "c"], ["a", "x", "c"]) == {0, 2}


def test_site_lines_go_also_among_copies_and_across_tasks(spark):
    plain = "<body><div>Site</div><p>{}</p><div>Imprint</div>"
    stories = ["Copied"] * 30 + [f"Story {i}" for i in range(10)] + ["Copied again"] * 30
    rows = [(i, f"http://h/{i:03}", plain.format(s)) for i, s in enumerate(stories)]
    rows += [(100, "http://h/100", "<body><div>Site</div><article><p>Imprint</p></article><div>Imprint</div>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # else small ranges are joined into one task
    try:
        found = {r.page_id: r.text for r in page_text.main_texts(pages).collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert found == {**dict(enumerate(stories)), 100: "Imprint"}


def test_open_elements_end_where_others_begin():
    def kept(html):
        return [line for kind, line in page_text.text_blocks(html) if kind != page_text.SITE]

    assert kept("<p class='ad'>Buy <b>now<p>Real text") == ["Real text"]
    assert kept("<ul><li class='ad'>Buy<li>One<ul><li>Two</ul></ul>") == ["One", "Two"]
    assert kept("<table><tr><td class='ad'>Buy<td>One<tr><td>Two</table>") == ["One", "Two"]


def test_unmarked_adverts_go_if_a_neighbour_has_them_too(spark):
    page = "<body><div>Buy our shoes</div><article><p>{}</p></article><div>{}</div>"
    rows = [(1, "http://h/a", page.format("One", "x")), (2, "http://h/b", page.format("Two", "Only here")), (3, "http://alone/a", page.format("Three", "y"))]
    found = {r.page_id: r.text for r in page_text.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {1: "One\nx", 2: "Two\nOnly here", 3: "Buy our shoes\nThree\ny"}


def test_shared_lines_are_a_longest_common_subsequence():
    r = np.random.default_rng(2)
    for _ in range(200):
        a, b = (r.integers(0, 5, r.integers(0, 12)).tolist() for _ in range(2))
        table = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1, j + 1] = table[i, j] + 1 if x == y else max(table[i, j + 1], table[i + 1, j])
        found = sorted(page_text.shared_lines(a, b))
        left = iter(b)
        assert len(found) == table[-1, -1] and all(a[i] in left for i in found)
