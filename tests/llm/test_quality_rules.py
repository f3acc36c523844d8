"""Text counts against plain Python, and the verdict on made-up texts."""

import random
import re
import string

from tablesight.llm import quality_rules


def counted(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    again = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again)


def test_counts_equal_plain_python(spark, docs):
    r = random.Random(0)
    texts = {i: "".join(r.choice(["a", "b", "ä#", "$", "a a b", " ", " ", "\n", "\n", "\t", "\x1f", " "]) for _ in range(r.randrange(120))) for i in range(150)}
    texts |= {200: None, 201: "", 202: " \n ", 203: "a", 204: "\n\na\n\na\na "}
    table = docs(*texts.items(), (203, "a"))
    found = quality_rules.judge_texts(table).collect()
    assert len(found) == len(texts) + 1
    for x in found:
        n_words, *_, n_repeat = want = counted(texts[x.doc_id] or "")
        assert (x.n_words, x.word_chars, x.n_symbols, x.n_dup_lines, x.n_repeat_words) == want
        assert x.base_failed == (n_words < 50 or 100 * n_repeat > 50 * n_words)
        assert not (x.base_failed and x.kept)
    assert quality_rules.judge_texts(table.limit(0)).count() == 0


def test_texts_that_compress_unlike_others_go(spark, docs):
    r = random.Random(1)
    words = ["".join(r.choice("aeionrst") for _ in range(r.randrange(2, 9))) for _ in range(2000)]

    def prose(n):
        return " ".join(r.choice(words) for _ in range(n))

    # noise that no window of words repeats, and lists in which only numbers change
    noise = " ".join("".join(r.choice(string.printable[:62]) for _ in range(10)) for _ in range(400))
    listed = " ".join(f"item{i} of list{i}" for i in range(500))
    rows = [(i, prose(r.randrange(60, 1500))) for i in range(200)]
    rows += [(1000, noise), (1001, listed), (1002, prose(400) + " " + listed), (1003, prose(40_000))]
    rows += [(i, rows[0][1]) for i in range(2000, 2300)]
    found = {x.doc_id: x for x in quality_rules.judge_texts(docs(*rows)).collect()}
    assert not any(x.base_failed for x in found.values())
    assert {i for i, x in found.items() if not x.kept} == {1000, 1001, 1002}
