"""Language-model scores of texts under a Kneser-Ney model learned from the corpus itself.

Each word is scored by the word before it. Pairs of words are discounted by how often they occur, and the
mass this frees goes to single words, counted by how many different words they follow. What those free in
turn goes to the n-gram model of spellings, learned from each distinct word once, so that new words get the
probability of their spelling.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesight.llm import kneser_ney
from tablesight.llm.common import written
from tablesight.llm.sorted_arrays import SortedArrays, map_arrays, write_arrays
from tablesight.llm.words import ascii_words, slices, sums_per_text
from tablesight.sources.tables import read_table

ORDER = 5
FOLDS, HELD_OUT_FOLD = 7, 2
WORD_SEED = 0
#: No word is empty, so the empty one stands for the end of a text, and for what precedes the next one's first word.
END = ""
#: Distinct word pairs a task holds before it hands them on.
HELD_PAIRS = 4_000_000


def word_counts(texts: DataFrame) -> DataFrame:
    """(word, n) over a column of texts named ``text``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(0)):
                distinct, codes, _ = ascii_words(part)
                n = np.bincount(codes, minlength=len(distinct))
                yield pa.RecordBatch.from_pydict({"word": pa.array(distinct, pa.string()).filter(pa.array(n > 0)), "n": n[n > 0]})

    return texts.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def word_pairs(codes: np.ndarray, ends: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each word's predecessor, the words, and where each text's end, with ``end`` put in after every text."""
    words = np.insert(codes, ends, end)
    return np.roll(words, 1), words, ends + np.arange(1, len(ends) + 1)


def pair_keys(before: np.ndarray, words: np.ndarray) -> np.ndarray:
    """One number for the places of two words among the known ones; -1 if either is new."""
    return np.where((before >= 0) & (words >= 0), before << 32 | words, -1)


def pair_counts(texts: DataFrame, word_files: list[str]) -> DataFrame:
    """(key, value): how often each pair of words occurs, in parts that are yet to be added up."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, keys, n = map_arrays(word_files), np.zeros(0, np.int64), np.zeros(0)
        end = known.places(word_keys([END]))[0]
        for batch in batches:
            for part in slices(batch.column(0)):
                distinct, codes, ends = ascii_words(part)
                before, words, _ = word_pairs(known.places(word_keys(distinct))[codes], ends, end)
                more, times = np.unique(pair_keys(before, words), return_counts=True)
                keys, at = np.unique(np.concatenate([keys, more]), return_inverse=True)
                n = np.bincount(at, np.concatenate([n, times]), len(keys))
                if len(keys) > HELD_PAIRS:
                    yield from pa.table({"key": keys, "value": n}).to_batches(100_000)
                    keys, n = keys[:0], n[:0]
        yield from pa.table({"key": keys, "value": n}).to_batches(100_000)

    return texts.select("text").mapInArrow(count, "key long, value double")


def word_company(spark: SparkSession, pair_files: list[str]) -> DataFrame:
    """(word, n1 ... n5, before): how many words follow each word once, twice ... five times or more, and how many precede it."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.column(0).to_pylist():
                for keys, n in map_arrays([file]).shards:
                    first, at = np.unique(keys >> 32, return_inverse=True)
                    last, times = np.unique(keys & 0xFFFFFFFF, return_counts=True)
                    kinds = np.bincount(at * 5 + np.minimum(n, 5).astype(np.int64) - 1, minlength=5 * len(first)).reshape(-1, 5)
                    none = np.zeros(len(last), np.int64)
                    yield from pa.table({"word": first, **{f"n{k + 1}": kinds[:, k] for k in range(5)}, "before": np.zeros(len(first), np.int64)}).to_batches(100_000)
                    yield from pa.table({"word": last, **{f"n{k + 1}": none for k in range(5)}, "before": times}).to_batches(100_000)

    names = [*(f"n{k}" for k in range(1, 6)), "before"]
    files = spark.createDataFrame([(f,) for f in pair_files], "file string")
    return files.mapInArrow(tally, ", ".join(f"{c} long" for c in ["word", *names])).groupBy("word").agg(*[F.sum(c).alias(c) for c in names])


def modified_discounts(n1: int, n2: int, n3: int, n4: int) -> tuple[float, float, float]:
    """What to take off counts of one, two and more, from how many words occur one to four times."""
    y = n1 / (n1 + 2 * n2) if n1 else 0.5
    steps = zip((1, 2, 3), (n1, n2, n3), (n2, n3, n4), strict=True)
    return tuple(min(max(k - (k + 1) * y * more / n, 0.1), k - 0.1) if n else k / 2 for k, n, more in steps)


def word_keys(words: list[str]) -> np.ndarray:
    return np.fromiter((xxhash.xxh64_intdigest(w, WORD_SEED) for w in words), np.uint64, len(words)).view(np.int64)


def log10_sum(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """log10 of the sum of two probabilities given as log10, also where they are too small for a float."""
    return np.logaddexp(a * np.log(10), b * np.log(10)) / np.log(10)


def _keyed(model: DataFrame) -> DataFrame:
    @F.arrow_udf("long")
    def key(grams: pa.Array, kinds: pa.Array) -> pa.Array:
        return pa.array(kneser_ney.gram_keys(grams.to_pylist(), kinds.to_numpy(zero_copy_only=False)))

    return model.select(key("gram", "kind").alias("key"), "value")


def score_texts(docs: DataFrame, held_out: str, id_col: str = "doc_id", text_col: str = "text", order: int = ORDER) -> DataFrame:
    """Score every text under a model learned from the rows for which the SQL condition ``held_out`` is not true.

    A text is its words, split at ASCII white space with A-Z in lower case, and one end. Columns:
    ``id_col``, ``held_out``, ``n_tokens`` (words and the end), ``n_known`` (those seen in
    training), ``train_tokens``, ``base_score`` (log10 probability under add-one word frequencies),
    ``score`` (log10 probability under the model) and ``perplexity`` (of the model, per token).
    Null texts count as empty ones. Without training rows every word is unseen, and only the even
    spread over all characters is left.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.expr(held_out), F.lit(False)).alias("held_out"), F.col(text_col).alias("text"))
    learned = rows.where(~F.col("held_out"))
    counts = written(word_counts(learned), "word-counts")
    ends = learned.count()
    if ends:
        counts = counts.union(docs.sparkSession.createDataFrame([(END, ends)], counts.schema))
    tokens, types = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()

    @F.arrow_udf("long")
    def word_key(column: pa.Array) -> pa.Array:
        return pa.array(word_keys(column.to_pylist()))

    word_files = write_arrays(counts.select(word_key("word").alias("key"), F.col("n").alias("value")), "word-arrays")
    spelling = counts.select(F.lit("").alias("model"), "word", F.lit(1).cast("long").alias("n"))
    model_files = write_arrays(_keyed(kneser_ney.fit(spelling, order)), "spelling-arrays")

    pair_files = write_arrays(pair_counts(learned, word_files), "pair-arrays", add_up=True)
    company = written(word_company(docs.sparkSession, pair_files), "word-company")
    rare = company.agg(*[F.coalesce(F.sum(f"n{k}"), F.lit(0)) for k in (1, 2, 3, 4)]).first()
    kinds, *rare_words = company.agg(F.coalesce(F.sum("before"), F.lit(0)), *[F.count_if(F.col("before") == k) for k in (1, 2, 3, 4)]).first()
    pair_off, word_off = np.array([0.0, *modified_discounts(*rare)]), np.array([0.0, *modified_discounts(*rare_words)])
    freed = F.col("n1") * float(pair_off[1]) + F.col("n2") * float(pair_off[2]) + (F.col("n3") + F.col("n4") + F.col("n5")) * float(pair_off[3])
    freed_files = write_arrays(company.select(F.col("word").alias("key"), freed.alias("value")), "freed-arrays")
    before_files = write_arrays(company.select(F.col("word").alias("key"), F.col("before").alias("value")), "before-arrays")
    spare = (word_off[3] * (types - sum(rare_words[:2])) + word_off[1] * rare_words[0] + word_off[2] * rare_words[1]) / kinds if kinds else 1.0

    def kept(n: np.ndarray, off: np.ndarray) -> np.ndarray:
        return n - off[np.minimum(n, 3).astype(int)]

    @F.arrow_udf("n_tokens long, n_known long, base_score double, score double")
    def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known, model, pairs, free, preceding = map(map_arrays, (word_files, model_files, pair_files, freed_files, before_files))
        for texts in batches:
            out = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0), np.zeros(0))]
            for part in slices(texts):
                distinct, codes, ends = ascii_words(part)
                before, words, ends = word_pairs(codes, ends, len(distinct))
                keys = word_keys([*distinct, END])
                n, place = known.find(keys, 0.0), known.places(keys)
                asked, at = np.unique(pair_keys(place[before], place[words]), return_inverse=True)
                together = pairs.find(asked, 0.0)[at]
                with np.errstate(divide="ignore"):
                    alone = log10_sum(np.log10(kept(preceding.find(place, 0.0), word_off) / max(kinds, 1)), kneser_ney.word_log10([*distinct, END], model, order) + np.log10(spare))
                    often = np.maximum(n, 1)[before]
                    paired = log10_sum(np.log10(kept(together, pair_off) / often), np.log10(free.find(place, 0.0)[before] / often) + alone[words])
                base = np.log10((n + 1) / (tokens + types + 1))
                score = np.where(n[before] > 0, paired, alone[words])
                out.append((np.diff(ends, prepend=0), sums_per_text((n > 0).astype(np.int64)[words], ends), sums_per_text(base[words], ends), sums_per_text(score, ends)))
            columns = [np.concatenate(c) for c in zip(*out, strict=True)]
            yield pa.StructArray.from_arrays([pa.array(c) for c in columns], ["n_tokens", "n_known", "base_score", "score"])

    scored = rows.select("id", "held_out", scores("text").alias("s"))
    perplexity = F.pow(F.lit(10.0), -F.col("s.score") / F.col("s.n_tokens"))
    return scored.select(F.col("id").alias(id_col), "held_out", "s.n_tokens", "s.n_known", F.lit(tokens).cast("long").alias("train_tokens"), "s.base_score", "s.score", perplexity.alias("perplexity"))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Perplexity of all documents; one in seven, chosen by id, is kept out of training."""
    held_out = f"crc32(cast(doc_id as string)) % {FOLDS} = {HELD_OUT_FOLD}"
    return score_texts(read_table(spark, tables_dir, "documents"), held_out)
