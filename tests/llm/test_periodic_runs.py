"""Runs of repeated words against brute force over all periods; all texts are made up."""

import hashlib

import numpy as np

from tablesight.llm import periodic_runs


def runs_by_trying_all_periods(words):
    found = []
    for q in range(1, len(words) // 3 + 1):
        start = 0
        while start + q < len(words):
            end = start
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            length = end - start + q
            if end > start and length >= max(24, 3 * q):
                run = words[start : start + length]
                if not any(run[d:] == run[:-d] for d in range(1, q)):
                    found.append((start, length, q))
            start = max(end, start + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def made_up_words(r):
    words = []
    for _ in range(r.integers(0, 5)):
        if r.random() < 0.6:
            words += np.resize(r.integers(0, r.integers(1, 5), r.integers(1, 12)), r.integers(1, 70)).tolist()
        else:
            words += r.integers(0, 30, r.integers(0, 20)).tolist()
    return words


def test_runs_equal_brute_force():
    r = np.random.default_rng(0)
    for _ in range(300):
        texts = [made_up_words(r) for _ in range(r.integers(1, 5))]
        ends = np.cumsum([len(t) for t in texts])
        want = [(s + e - len(t), n, q) for t, e in zip(texts, ends, strict=True) for s, n, q in runs_by_trying_all_periods(t)]
        found = periodic_runs.word_runs(np.array(sum(texts, []), np.int64), ends)
        assert list(zip(*map(np.ndarray.tolist, found), strict=True)) == want


def test_documents_with_runs(spark, docs):
    r = np.random.default_rng(1)
    rows = [(i, ["w%d" % w for w in made_up_words(r)]) for i in range(60)]
    texts = {i: "\n ".join(w) + " " * (i % 3) for i, w in rows} | {100: None, 101: "", 102: " \t\n", 103: "Ä b c " * 40_000, 104: "x", 105: "A a " * 12}
    table = docs(*texts.items(), (104, "x"))
    found = periodic_runs.repetition_digest(table).collect()
    assert len(found) == len(texts) + 1
    for row in found:
        words = [w for w in (texts[row.doc_id] or "").replace("\n", " ").replace("\t", " ").split(" ") if w]
        runs = runs_by_trying_all_periods(words) if len(words) < 1000 else [(0, 80_000, 2)]
        dropped = {i for s, n, q in runs for i in range(s + q, s + n)}
        best = min(runs, key=lambda x: (-x[1] / x[2], x[0], x[2]), default=(None, None, None))
        assert (row.n_runs, row.start, row.length, row.period) == (len(runs), *best)
        assert row.exponent_milli == (1000 * best[1] // best[2] if runs else None)
        assert row.runs_sha256 == hashlib.sha256("".join("%d,%d,%d\n" % x for x in runs).encode()).hexdigest()
        assert row.collapsed_sha256 == hashlib.sha256(" ".join(w for i, w in enumerate(words) if i not in dropped).encode()).hexdigest()
    assert periodic_runs.repetition_digest(table.limit(0)).count() == 0
