"""Language of texts by character n-gram models, one per language."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesight.llm import kneser_ney
from tablesight.llm.common import written
from tablesight.llm.sorted_arrays import SortedArrays
from tablesight.llm.words import slices, sums_per_text
from tablesight.sources.tables import read_table

ORDER = 4
#: About so many texts of each language are read for its model; more change the spelling statistics little.
TEXTS_PER_LANGUAGE = 1_500
UNKNOWN = "und"
FOLDS, HELD_OUT_FOLD = 5, 0
#: A text is rejected if its letters cost more than in this share of known texts of its length.
KNOWN_SHARE = 0.995
#: Fewer texts than this say nothing about a length; what somewhat more say is widened.
FEW_TEXTS = 5
_WORD = re.compile(r"[^\W\d_]+")


def _words(text: str) -> list[str]:
    """Runs of letters in lower case."""
    found = _WORD.findall(text.lower())
    if all(map(str.isalpha, found)):
        return found
    # fractions, Roman numerals and the like count as word characters, but not as letters
    return "".join(c if c.isalpha() else " " for c in " ".join(found)).split()


def _letter_words(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Distinct runs of letters in lower case, the code of each in reading order, and where each text's end."""
    split = [_words(t) for t in texts.to_pylist()]
    coded = pa.array([w for words in split for w in words], pa.string()).dictionary_encode()
    return coded.dictionary.to_pylist(), coded.indices.to_numpy(), np.cumsum([len(w) for w in split])


def _word_counts(texts: DataFrame) -> DataFrame:
    """(model, word, n) of (lang, text) rows."""

    @F.arrow_udf("array<string>")
    def words(column: pa.Array) -> pa.Array:
        return pa.array([_words(t) for t in column.fill_null("").to_pylist()], pa.list_(pa.string()))

    return texts.select(F.col("lang").alias("model"), F.explode(words("text")).alias("word")).groupBy("model", "word").agg(F.count("*").alias("n"))


class LanguageModels:
    """Sorted hash arrays per language, and the most a letter may cost in texts of 1, 2, 4, 8 ... letters."""

    def __init__(self, arrays: dict[str, tuple[np.ndarray, np.ndarray]], limits: dict[str, list[float]]) -> None:
        self.arrays, self.limits = arrays, limits

    def column(self, text: Column) -> Column:
        """Struct of ``lang``, ``score`` and ``rejected`` for each text.

        ``lang`` has the lowest cross-entropy per character; ``score`` is its share of the probability if every
        language is as likely, per word. Null texts and texts without letters are ``und`` with score 0 and
        rejected, as is all text if there are no models. Ties go to the language that sorts first.
        """
        held, names = self.arrays, sorted(self.arrays)
        limits = [self.limits[n] for n in names]

        @F.arrow_udf("lang string, score double, rejected boolean")
        def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            models = [SortedArrays([held[n]]) for n in names]
            for column in batches:
                langs, scores, rejected = [], [], []
                for part in slices(column):
                    distinct, codes, ends = _letter_words(part)
                    letters = sums_per_text(np.fromiter(map(len, distinct), np.int64, len(distinct))[codes] + 1, ends)
                    words = np.diff(ends, prepend=0)
                    if not names:
                        words = words * 0
                    each = np.array([sums_per_text(kneser_ney.word_log10(distinct, m, ORDER)[codes], ends) for m in models]).reshape(len(models), len(part))
                    for i in range(len(part)):
                        if not words[i]:
                            langs.append(UNKNOWN), scores.append(0.0), rejected.append(True)
                            continue
                        best = int(np.argmax(each[:, i]))
                        langs.append(names[best])
                        scores.append(float(1 / np.sum(10.0 ** ((each[:, i] - each[best, i]) / words[i]))))
                        rejected.append(bool(-each[best, i] / letters[i] > limits[best][min(int(letters[i]).bit_length(), len(limits[best])) - 1]))
                yield pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(rejected, pa.bool_())], ["lang", "score", "rejected"])

        return predict(text)


def learn_languages(labelled: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModels:
    """Fit a model per language from (lang, text) rows; rows without a language or text are left out.

    Each language is sampled by the hash of its texts down to about ``texts_per_language``, which
    bounds the models' size whatever the table's. A fifth of the sample is kept from the counts
    to measure what letters of new texts cost, in their first 1, 2, 4, 8 ... letters.
    """
    labelled = labelled.select("lang", "text").where("lang is not null and text is not null")
    sizes = labelled.groupBy("lang").count()
    share = F.least(F.lit(1.0), texts_per_language / F.col("count"))
    place = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000
    sample = written(labelled.join(F.broadcast(sizes.select(F.col("lang").alias("of"), share.alias("share"))), F.col("lang") == F.col("of")).where(place < F.col("share")).select("lang", "text", (place / F.col("share")).alias("place")), "language-sample")
    table = kneser_ney.fit(_word_counts(sample.where("place >= 0.2")), ORDER).toArrow()
    arrays = {}
    for name in table["model"].unique().to_pylist():
        own = table.filter(pa.compute.equal(table["model"], name))
        keys = kneser_ney.gram_keys(own["gram"].to_pylist(), own["kind"].to_numpy())
        order = np.argsort(keys)
        arrays[name] = keys[order], own["value"].to_numpy()[order]

    @F.arrow_udf("array<double>")
    def costs(texts: pa.Array, langs: pa.Array) -> pa.Array:
        out = []
        for text, lang in zip(texts.to_pylist(), langs.to_pylist(), strict=True):
            words = _words(text) if lang in arrays else []
            letters = np.cumsum([len(w) + 1 for w in words])
            ends = np.searchsorted(letters, 2 ** np.arange(int(letters[-1]).bit_length())) if words else []
            out.append((-np.cumsum(kneser_ney.word_log10(words, SortedArrays([arrays[lang]]), ORDER))[ends] / letters[ends]).tolist() if words else [])
        return pa.array(out, pa.list_(pa.float64()))

    known = sample.where("place < 0.2").select("lang", F.posexplode(costs("text", "lang")).alias("length", "cost"))
    spread = known.groupBy("lang", "length").agg(F.count("*").alias("n"), F.percentile_approx("cost", F.array(F.lit(0.5), F.lit(KNOWN_SHARE))).alias("at"))
    limits: dict[str, list[float]] = {name: [] for name in arrays}
    for r in spread.where(F.col("n") >= FEW_TEXTS).orderBy("lang", "length").collect():
        middle, high = r["at"]
        limits[r.lang].append(high + (high - middle) * 2 * FEW_TEXTS / r.n)
    # without enough texts to measure, only those go that are mostly in unseen characters
    return LanguageModels(arrays, {name: own or [np.log10(kneser_ney.CHARACTERS) / 2] for name, own in limits.items()})


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the language of all documents; one in five, chosen by id, is kept out of training."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % FOLDS == HELD_OUT_FOLD, F.lit(False))
    models = learn_languages(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), models.column(F.col("text")).alias("p"))
    return found.select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score", "p.rejected")
