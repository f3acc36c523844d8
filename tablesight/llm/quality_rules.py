"""Quality rules for raw texts: word counts, repetition, and how well a text compresses.

Natural texts of one length compress to much the same share of their size. Texts that repeat
themselves shrink much further, and encoded or random ones hardly at all. Both whole texts and their
chunks of a fixed size are compressed, and a text goes if it lies outside the band that the corpus
itself shows for texts of that length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesight.llm.common import written
from tablesight.llm.words import ascii_words, numbered, slices, sums_per_text, text_of_words
from tablesight.sources.tables import read_table

MIN_WORDS = 50
#: Per cent of a text's words that may lie in repeated three-word windows.
MAX_REPEATED = 50
WINDOW_WORDS = 3
CHUNK_BYTES = 1024
#: Share of a text's chunks that may lie outside their band.
MAX_ODD_CHUNKS = 0.25
#: Width of a band beyond the quartiles, in distances between them, and its least width as a share of the median.
SPREAD, LEAST_BELOW, LEAST_ABOVE = 3, 0.1, 0.2
_SYMBOLS = "[#*$%&|<>]"
_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def repeated_words(codes: np.ndarray, ends: np.ndarray, width: int = WINDOW_WORDS) -> np.ndarray:
    """Which words lie in a window of ``width`` words that occurs more than once in its text."""
    windows = len(codes) - width + 1
    found = np.zeros(len(codes), bool)
    if windows > 0:
        # words of different texts get different numbers, so no window across two texts occurs twice
        ids = numbered(text_of_words(ends) * (int(codes.max()) + 1) + codes)
        keys = ids[:windows]
        for i in range(1, width):
            keys = numbered(keys * len(codes) + ids[i : windows + i])
        again = np.bincount(keys)[keys] > 1
        for i in range(width):
            found[i : windows + i] |= again
    return found


def repeated_lines(texts: pa.Array) -> np.ndarray:
    """Per text, how many lines that hold a word equal an earlier line."""
    lines = pc.split_pattern(texts, "\n")
    flat = lines.flatten()
    held = pc.match_substring_regex(flat, r"[^\x20\x09-\x0D]").to_numpy(zero_copy_only=False).astype(bool)
    text = text_of_words(np.cumsum(pc.list_value_length(lines).to_numpy(zero_copy_only=False).astype(np.int64)))[held]
    codes = flat.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)[held]
    ids = numbered(text * len(flat) + codes)
    owner = np.zeros(ids.max(initial=-1) + 1, np.int64)
    owner[ids] = text
    return np.bincount(text, minlength=len(texts)) - np.bincount(owner, minlength=len(texts))


def text_measures(text: Column) -> Column:
    """Struct of the word and line counts, the text's bytes and compressed bytes, and those of its whole chunks."""
    kind = pa.struct([*((name, pa.int64()) for name in _COUNTS), ("n_bytes", pa.int64()), ("packed", pa.int64()), ("chunks", pa.list_(pa.int32()))])

    @F.arrow_udf(", ".join(f"{name} long" for name in _COUNTS) + ", n_bytes long, packed long, chunks array<int>")
    def measured(texts: pa.Array) -> pa.Array:
        packer, out = zstandard.ZstdCompressor(), [pa.array([], kind)]
        for part in slices(texts):
            distinct, codes, ends = ascii_words(part, lower=False)
            words = pa.array(distinct, pa.string())
            chars = pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
            symbols = pc.count_substring_regex(words, _SYMBOLS).to_numpy(zero_copy_only=False).astype(np.int64)
            counts = [np.diff(ends, prepend=0), sums_per_text(chars[codes], ends), sums_per_text(symbols[codes], ends), repeated_lines(part), sums_per_text(repeated_words(codes, ends), ends)]
            raw = [t.as_buffer() for t in part.cast(pa.binary())]
            packed = [len(packer.compress(t)) for t in raw]
            chunks = [[len(packer.compress(t[at : at + CHUNK_BYTES])) for at in range(0, len(t) - CHUNK_BYTES + 1, CHUNK_BYTES)] for t in map(memoryview, raw)]
            columns = [*map(pa.array, counts), pa.array([t.size for t in raw], pa.int64()), pa.array(packed, pa.int64()), pa.array(chunks, pa.list_(pa.int32()))]
            out.append(pa.StructArray.from_arrays(columns, fields=list(kind)))
        return pa.concat_arrays(out)

    return measured(text)


def _octave(n_bytes: Column) -> Column:
    return F.floor(F.log2(n_bytes)).cast("int")


def compression_bands(measures: DataFrame) -> DataFrame:
    """(octave, low, high): limits of the compressed share of texts of 2^octave bytes or more.

    The limits lie well outside the quartiles of all texts. Texts that agree in both sizes count once,
    so that a text copied very often can't narrow its band.
    """
    sizes = measures.where("n_bytes > 0").select("n_bytes", "packed").distinct()
    q = F.percentile_approx(F.col("packed") / F.col("n_bytes"), [0.25, 0.5, 0.75], 10_000)
    spread = SPREAD * (F.col("q")[2] - F.col("q")[0])
    return sizes.groupBy(_octave(F.col("n_bytes")).alias("octave")).agg(q.alias("q")).select(
        "octave",
        (F.col("q")[0] - F.greatest(spread, LEAST_BELOW * F.col("q")[1])).alias("low"),
        (F.col("q")[2] + F.greatest(spread, LEAST_ABOVE * F.col("q")[1])).alias("high"),
    )


def judge_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its counts, ``compressed`` (share of its bytes), ``odd_chunks`` (share), ``base_failed`` and ``kept``.

    ``base_failed`` are texts of under 50 words and those with more than half of their words in repeated
    windows. ``kept`` are the others, if they compress like texts of their length, and at least three in
    four of their whole 1,024-byte chunks do. Null texts count as empty ones; repeated rows get a row each.
    """
    measures = written(docs.select(F.col(id_col).alias("id"), text_measures(F.col(text_col)).alias("m")).select("id", "m.*"), "text-measures")
    bands = {r.octave: (r.low, r.high) for r in compression_bands(measures).collect()}  # one row per power of two
    limits = F.create_map(*[x for octave, (low, high) in bands.items() for x in (F.lit(octave), F.struct(F.lit(low).alias("low"), F.lit(high).alias("high")))]) if bands else None

    def outside(share: Column, n_bytes: Column) -> Column:
        if limits is None:
            return F.lit(False)
        band = F.try_element_at(limits, _octave(n_bytes))
        return F.coalesce(~share.between(band["low"], band["high"]), F.lit(False))

    share = F.when(F.col("n_bytes") > 0, F.col("packed") / F.col("n_bytes"))
    odd = F.size(F.filter("chunks", lambda c: outside(c / CHUNK_BYTES, F.lit(CHUNK_BYTES)))) / F.greatest(F.size("chunks"), F.lit(1))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    judged = measures.select(F.col("id").alias(id_col), *_COUNTS, "n_bytes", share.alias("compressed"), odd.alias("odd_chunks"), failed.alias("base_failed"))
    kept = ~F.col("base_failed") & ~outside(F.col("compressed"), F.col("n_bytes")) & (F.col("odd_chunks") <= MAX_ODD_CHUNKS)
    return judged.withColumn("kept", kept).drop("n_bytes")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every stored document by the quality rules."""
    return judge_texts(read_table(spark, tables_dir, "documents"))
