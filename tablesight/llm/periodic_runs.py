"""Periodic stretches of words, such as a phrase or list that a broken export repeats over and over.

A run is a stretch whose words recur at a fixed distance, at least three times round. Each of its words
therefore occurs at least three times in it, so words that are rarer than that within a segment split the
segment, and the parts are counted anew until nothing changes. Ordinary prose vanishes that way.
The segments left are scanned for the lag at which windows of 1, 2, 4, ... words occur next: a run whose
period is at most the window, but more than half of it, shows as neighbouring windows of one lag.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesight.llm.words import ascii_words, numbered, slices, text_of_words

MIN_WORDS = 24
MIN_ROUNDS = 3


def frequent_segments(codes: np.ndarray, text: np.ndarray, min_words: int = MIN_WORDS, rounds: int = MIN_ROUNDS) -> tuple[np.ndarray, np.ndarray]:
    """Places of the words that may lie in a run, ascending, and the number of each one's segment."""

    def parts(at: np.ndarray) -> np.ndarray:
        return np.cumsum((np.diff(at, prepend=-2) != 1) | (np.diff(text[at], prepend=-1) != 0)) - 1

    settled, at = [np.zeros(0, np.int64)], np.arange(len(codes))
    while len(at):
        part = parts(at)
        long = np.bincount(part)[part] >= min_words
        at, part = at[long], part[long]
        if not len(at):
            break
        ids = numbered(part * (int(codes.max()) + 1) + codes[at])
        rare = np.bincount(ids)[ids] < rounds
        splits = np.bincount(part, weights=rare)[part] > 0
        settled.append(at[~splits])
        at = at[splits & ~rare]
    found = np.sort(np.concatenate(settled))
    return found, parts(found)


def word_runs(codes: np.ndarray, ends: np.ndarray, min_words: int = MIN_WORDS, rounds: int = MIN_ROUNDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of all runs of the texts whose words end at ``ends``.

    Runs have at least ``min_words`` words and ``rounds`` periods, and no neighbouring word of the text continues them.
    """
    at, segment = frequent_segments(codes, text_of_words(ends), min_words, rounds)
    found = [np.zeros((3, 0), np.int64)]
    if len(at):
        window = numbered(segment * (int(codes.max()) + 1) + codes[at])  # no window occurs in two segments
        live, width = np.arange(len(at)), 1
        while len(live):
            order = live[np.argsort(window[live], kind="stable")]
            same = window[order[1:]] == window[order[:-1]]
            lag = np.zeros(len(at), np.int64)
            lag[order[:-1][same]] = np.diff(order)[same]
            near = np.flatnonzero((lag > width // 2) & (lag <= width))
            first = np.flatnonzero((np.diff(near, prepend=-2) != 1) | (np.diff(lag[near], prepend=0) != 0))
            period = lag[near[first]]
            length = np.diff(first, append=len(near)) - 1 + period + width
            whole = length >= np.maximum(min_words, rounds * period)
            found.append(np.stack([at[near[first]], length, period])[:, whole])
            # a window twice as wide can only recur if both of its halves do
            again = np.zeros(len(at) + width, bool)
            again[order[:-1][same]] = again[order[1:][same]] = True
            live = live[again[live] & again[live + width]]
            if len(live):
                window[live] = numbered(window[live] * len(at) + window[live + width])
            width *= 2
    start, length, period = np.concatenate(found, axis=1)
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def collapsed_runs(text: Column, min_words: int = MIN_WORDS, rounds: int = MIN_ROUNDS) -> Column:
    """Struct of ``runs``, an array of (start, length, period) by start and period, and ``text`` with each run cut to its first period.

    Words end at ASCII white space and are numbered from 0; the text's words are joined by single spaces.
    """
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    @F.arrow_udf("runs array<struct<start: long, length: long, period: long>>, text string")
    def collapsed(texts: pa.Array) -> pa.Array:
        out = [pa.array([], pa.struct([("runs", pa.list_(run)), ("text", pa.string())]))]
        for part in slices(texts):
            distinct, codes, ends = ascii_words(part, lower=False)
            start, length, period = word_runs(codes, ends, min_words, rounds)
            begins = np.concatenate([[0], ends[:-1]])
            text = np.searchsorted(ends, start, "right")
            edges = np.bincount(start + period, minlength=len(codes) + 1) - np.bincount(start + length, minlength=len(codes) + 1)
            kept = np.cumsum(edges)[: len(codes)] == 0
            words = pa.array(distinct, pa.string()).take(pa.array(codes[kept]))
            kept_before = np.concatenate([[0], np.cumsum(kept)])
            runs = pa.StructArray.from_arrays([pa.array(start - begins[text]), pa.array(length), pa.array(period)], fields=list(run))
            bounds = np.concatenate([[0], np.searchsorted(text, np.arange(len(part)), "right")])
            lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), runs)
            lines = pc.binary_join(pa.ListArray.from_arrays(pa.array(kept_before[np.concatenate([[0], ends])], pa.int32()), words), " ")
            out.append(pa.StructArray.from_arrays([lists, lines], fields=list(out[0].type)))
        return pa.concat_arrays(out)

    return collapsed(text)


def collapse_repetition(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS, rounds: int = MIN_ROUNDS) -> DataFrame:
    """One row per document: ``runs`` and the collapsed ``text``.

    Null texts count as empty ones; repeated rows get a row each.
    """
    return docs.select(F.col(id_col), collapsed_runs(F.col(text_col), min_words, rounds).alias("c")).select(id_col, "c.*")


def repetition_digest(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the run with the most rounds, and digests of all runs and of the collapsed text.

    Of runs with equally many rounds the first counts, then the one with the smallest period.
    """
    best = F.array_max(F.transform("runs", lambda r: F.struct((r["length"] / r["period"]).alias("rounds"), (-r["start"]).alias("s"), (-r["period"]).alias("p"), r["length"].alias("length"))))
    lines = F.concat_ws("", F.transform("runs", lambda r: F.concat(F.concat_ws(",", *[r[c].cast("string") for c in ("start", "length", "period")]), F.lit("\n"))))
    return collapse_repetition(docs).withColumn("best", best).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("best.s")).alias("start"),
        F.col("best.length").alias("length"),
        (-F.col("best.p")).alias("period"),
        F.floor(1000 * F.col("best.length") / -F.col("best.p")).alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )
