"""Document jobs against plain-Python versions, over small made-up texts with odd rows among them."""

import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablesight.llm import decontamination, kneser_ney, language_id, language_model, licenses, packing, personal_data
from tablesight.llm.sorted_arrays import SortedArrays

LONG = " ".join(f"word{i % 977}" for i in range(60_000))


def _prose(seed, n=120):
    r = random.Random(seed)
    return " ".join("".join(r.choice(["ba", "ko", "ri", "tu", "men", "sol"]) for _ in range(r.randint(1, 4))) for _ in range(n))


def test_benchmark_items_inside_long_documents(spark, docs):
    item, short = _prose(11, 40), "two words"
    nearly = item.split()
    nearly[0] = "changed"
    half = " ".join(item.split()[:20])
    table = docs((1, f"{LONG} {item.upper()}! {LONG}"), (2, " ".join(nearly)), (3, half), (4, None), (5, ""), (6, short), (None, item), (7, item), (7, "more"))
    items = spark.createDataFrame([(1, item), (2, short), (3, None), (4, "")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): round(r.containment, 3) for r in decontamination.find_contained_items(table, items).collect()}
    assert found == {(1, 1): 1.0, (2, 1): round(35 / 36, 3), (None, 1): 1.0, (7, 1): 1.0, (6, 2): 1.0}
    assert sorted(r.doc_id for r in decontamination.drop_contaminated(table, items).collect()) == [3, 4, 5]
    assert decontamination.find_contained_items(table, items.limit(0)).count() == 0


def test_licenses(spark, docs):
    table = docs((1, "Released under the MIT License. Under the mit license"), (2, "Permission is hereby granted, free of any charge, to any person obtaining a copy of this software"), (3, None), (4, "cc by"), (5, "CC BY-NC 4.0"), (5, "CC BY-NC 4.0"))
    found = sorted((r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for r in licenses.license_notices(table).collect())
    assert found == [(1, 9, 2, 1, 5, "mit", "mit"), (2, 17, 0, None, None, "", "mit"), (3, 0, 0, None, None, "", ""), (4, 2, 0, None, None, "", "")] + [(5, 5, 1, 0, 0, "cc-by-nc", "cc-by-nc")] * 2


def test_license_spans_are_aligned_with_their_wording(spark, docs):
    texts = {
        1: "Creative Commons Attribution " * 3,
        2: "Creative Commons Attribution-ShareAlike 4.0 International License",
        3: "You can redistribute it under the terms of the GNU General Public License as published by the FSF, either version 3 of it",
        4: "GNU Lesser General Public License version 3",
        5: "in reverse: license public general gnu " * 9,
        6: LONG + " Creative Commons Attribution 4.0 International License. " + LONG + " GNU general public license, version 2 " + LONG,
    }
    found = {r.doc_id: (r.labels, r.score) for r in licenses.license_notices(docs(*texts.items())).collect()}
    assert {i: labels for i, (labels, _) in found.items()} == {1: "", 2: "cc-by-sa", 3: "gpl-3", 4: "lgpl-3", 5: "", 6: "cc-by,gpl-2"}
    assert found[2][1] == 1 and 0 < found[1][1] < licenses.MIN_COVERAGE
    assert licenses.license_notices(docs((1, "x")).limit(0)).count() == 0


def test_exact_license_phrases_equal_brute_force(spark, docs):
    r = random.Random(5)
    parts = [p for _, p in licenses.PHRASES] + ["mit", "license", "under the", "Apache-License", "version 2", "cc", "by-nc", "\x7f", "é"]
    texts = {i: r.choice([" ", ", ", "\n"]).join(r.choice(parts) for _ in range(r.randrange(12))) for i in range(150)}
    found = {x.doc_id: x for x in licenses.license_notices(docs(*texts.items())).collect()}
    for i, text in texts.items():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in text))
        places = [(at, label) for label, phrase in licenses.PHRASES for at in range(len(words)) if words[at : at + len(phrase.split())] == phrase.split()]
        want = (len(words), len(places), min(places, default=[None])[0], max(places, default=[None])[0], ",".join(sorted({x for _, x in places})))
        assert (found[i].n_words, found[i].n_base, found[i].first_word, found[i].last_word, found[i].base_labels) == want


def test_personal_data_spans_and_masks(spark, docs):
    # invented addresses and numbers
    text = "é😀 write to a.b@mail.example.com or +1 (555) 010-9999, host 10.0.0.256 or 10.0.0.1, card 4111 1111 1111 1111."
    found = {r.doc_id: r for r in personal_data.personal_data_report(docs((1, text), (2, None), (3, "nothing here"), (4, "x@y " * 3))).collect()}
    want = [f"{k}:{text.index(s)}:{text.index(s) + len(s)}" for k, s in [("email", "a.b@mail.example.com"), ("ip", "10.0.0.1,"[:-1]), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")]]
    at = text.index("10.0.0.1,")
    want[1] = f"ip:{at}:{at + 8}"
    assert (found[1].n_email, found[1].n_ip, found[1].n_card, found[1].n_phone) == (1, 1, 1, 1)
    assert set(want) <= set(found[1].spans.split(","))
    assert [found[i].spans for i in (2, 3, 4)] == ["", "", ""]
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(docs((1, text), (2, None))).collect()}
    assert masked[2] is None and "<EMAIL>" in masked[1] and "4111" not in masked[1] and masked[1].startswith("é😀 write to ")


def test_secrets_are_found_whole_and_without_digits(spark, docs):
    # invented keys
    key, words = "api_key=" + "aB3" * 100, "password: correcthorsebatterystaple"
    found = {r.doc_id: r for r in personal_data.personal_data_report(docs((1, f"set {key} here"), (2, words), (3, f"{words} and 7"), *((i, f"login {key}") for i in range(4, 30)))).collect()}
    assert found[1].spans == f"secret:4:{4 + len(key)}"
    assert found[2].spans == found[3].spans == f"secret:0:{len(words)}"
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(docs((1, f"set {key} here"))).collect()}
    assert masked[1] == "set <SECRET> here"


def test_languages_of_held_out_texts(spark, docs):
    parts = {"aa": ["ba", "ko", "ri"], "bb": ["stru", "eng", "oul"]}
    r = random.Random(5)
    rows = [(lang, " ".join("".join(r.choice(p) for _ in range(3)) for _ in range(40))) for _ in range(60) for lang, p in parts.items()]
    models = language_id.learn_languages(spark.createDataFrame([*rows[:80], (None, "x"), ("aa", None)], "lang string, text string"))
    new = spark.createDataFrame([*rows[80:], ("und", None), ("und", "12 !")], "lang string, text string")
    found = new.select("lang", models.column(new["text"]).alias("p")).collect()
    assert all(r.lang == r.p.lang and r.p.rejected == (r.lang == "und") for r in found)
    foreign = spark.createDataFrame([("жук " * 80,)], "text string")
    assert foreign.select(models.column(foreign["text"]).alias("p")).first().p.rejected


def test_new_languages_in_the_same_letters_are_rejected(spark):
    r = random.Random(7)
    syllables = {lang: [r.choice("bdfgklmnprst") + r.choice("aeiou") + r.choice(["", "n", "r", "s"]) for _ in range(50)] for lang in ("aa", "bb", "new")}
    rows = [(lang, " ".join("".join(r.choices(syllables[lang], k=r.randint(1, 3))) for _ in range(80))) for _ in range(300) for lang in syllables]
    models = language_id.learn_languages(spark.createDataFrame([x for x in rows[:600] if x[0] != "new"], "lang string, text string"))
    texts = spark.createDataFrame(rows[600:], "lang string, text string")
    rejected = Counter(r.lang for r in texts.select("lang", models.column(texts["text"])["rejected"].alias("out")).where("out").collect())
    assert rejected["new"] >= 95 and max(rejected["aa"], rejected["bb"]) <= 5


def test_scores_add_up(spark, docs):
    texts = {0: "The cat the dog", 1: None, 2: "the cat \t cat", 3: "", 4: "unseen words the", 5: LONG}
    found = {r.doc_id: r for r in language_model.score_texts(docs(*texts.items()), "doc_id = 4").collect()}
    tokens = {i: [*(w.lower() for w in (t or "").split(" ") if w.strip("\t")), None] for i, t in texts.items()}
    counts = Counter(t for i, ts in tokens.items() if i != 4 for t in ts)
    total = sum(counts.values())
    for i, ts in tokens.items():
        assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (len(ts), sum(t in counts for t in ts), total)
        assert math.isclose(found[i].base_score, sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in ts), rel_tol=1e-9)
        assert math.isfinite(found[i].score) and found[i].score < 0


def test_words_are_scored_by_the_word_before(spark, docs):
    lines = ["the cat sat on the mat", "a dog sat on a log", "the dog ran", "a cat ran to the log"] * 3
    words = sorted({w for line in lines for w in line.split()})
    asked = {100: "the cat sat on a log", 101: "log a on sat cat the", 102: "the", **{200 + i: f"the {w}" for i, w in enumerate(words)}}
    found = {r.doc_id: r.score for r in language_model.score_texts(docs(*enumerate(lines), *asked.items()), "doc_id >= 100").collect()}
    assert found[100] > found[101] + 2

    # the same by hand, over the spelling model
    texts = [["", *line.split(), ""] for line in lines]
    pairs = Counter(p for t in texts for p in zip(t, t[1:]))
    before, often = Counter(w for _, w in pairs), Counter(v for v, _ in pairs.elements())
    off, off_words = ([0, *language_model.modified_discounts(*[sum(n == k for n in c.values()) for k in (1, 2, 3, 4)])] for c in (pairs, before))

    known = ["", *words]
    table = kneser_ney.fit(spark.createDataFrame([("", w, 1) for w in known], "model string, word string, n long"), language_model.ORDER).toPandas()
    spelling = SortedArrays.of(kneser_ney.gram_keys(list(table["gram"]), table["kind"].to_numpy()), table["value"].to_numpy())
    spelled = dict(zip(known, 10 ** kneser_ney.word_log10(known, spelling, language_model.ORDER)))

    def probability(v, w):
        freed = sum(off[min(n, 3)] for (a, _), n in pairs.items() if a == v)
        alone = before[w] - off_words[min(before[w], 3)] + sum(off_words[min(n, 3)] for n in before.values()) * spelled[w]
        return (pairs[v, w] - off[min(pairs[v, w], 3)] + freed * alone / len(pairs)) / often[v]

    for i, w in enumerate(words):
        assert math.isclose(found[200 + i], math.log10(probability("", "the") * probability("the", w) * probability(w, "")), rel_tol=1e-9)


def test_long_new_words_cost_by_their_length(spark, docs):
    found = {r.doc_id: r.score for r in language_model.score_texts(docs((0, "the cat"), (1, "ж" * 400), (2, "ж" * 800)), "doc_id > 0").collect()}
    assert found[1] < -1000 and math.isclose(found[2] - found[1], found[1], rel_tol=0.05)


def test_secrets_that_hold_a_card_number_go_whole(spark, docs):
    # an invented password around a test card number
    text = "password=abcdefgh4111111111111111zyxwvuts"
    table = docs((1, text), *((i, f"login password=qwertz{i}uiopasdfgh") for i in range(4, 30)))
    assert {r.doc_id: r.text for r in personal_data.mask_personal_data(table).collect()}[1] == "<SECRET>"


def test_fractions_and_roman_numerals_are_no_letters(spark, docs):
    rows = [(f"{w} und der die das", "de") for w in "abcdefghij"] + [(f"{w} and the of to", "en") for w in "abcdefghij"]
    models = language_id.learn_languages(spark.createDataFrame(rows, "text string, lang string"))
    found = docs((1, "½ ² Ⅷ"), (2, "½ and the"), (3, None), (4, "")).select("doc_id", models.column(F.col("text")).alias("p"))
    assert {r.doc_id: r.p.lang for r in found.collect()} == {1: "und", 2: "en", 3: "und", 4: "und"}


def test_token_ids_equal_the_plain_tokenizer():
    tokenizers = pytest.importorskip("tokenizers")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        source = f.read()
    plain, own, r = tokenizers.Tokenizer.from_str(source), packing.ByteTokenizer(source), random.Random(6)
    parts = ["  ", "\n", "\t", " ", "The", "é", "1½", "中文", "<|endoftext|>", "'s", "#", "\x85", "\u200b", "😀"]
    texts = ["".join(r.choice([*parts, chr(r.randrange(32, 0xD7FF))]) for _ in range(r.randrange(12))) for _ in range(2000)]
    for text in [*texts, " " * 1_000_000, "a" * 300_000, "\n " * 300_000 + "end"]:
        assert own.encode(text).tolist() == plain.encode(text, add_special_tokens=False).ids


def test_packing_round_trip(spark, docs):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = {0: "Two  spaces,\n new line", 1: None, 2: " ", 3: LONG, **{i: _prose(i, i * 7) for i in range(4, 60)}}
    rows = packing.pack_sequences(docs(*texts.items()), path, 256, pieces_per_task=40).toPandas()
    plain = tokenizers.Tokenizer.from_file(path)
    for i, pieces in rows.sort_values("piece").groupby("doc_id"):
        ids = np.array([*plain.encode(texts[i] or "", add_special_tokens=False).ids, 2], "<u4")
        assert pieces["length"].sum() == len(ids) and (pieces["length"].iloc[1:] == 256).all()
        assert [zlib.crc32(ids[a : a + n].tobytes()) for a, n in zip(pieces["start"], pieces["length"])] == list(pieces["ids_crc32"])
    placed = rows.sort_values(["sequence_id", "offset"]).groupby("sequence_id")
    assert (placed["length"].cumsum() <= 256).all() and placed.ngroups <= 1.05 * rows["length"].sum() / 256 + 1
    assert all(list(g["offset"]) == [0, *g["length"].cumsum()[:-1]] for _, g in placed)
