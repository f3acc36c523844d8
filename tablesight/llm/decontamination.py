"""Documents that contain items of a benchmark, found by MinHash containment search.

An item is a set of word shingles, as is a document. A short item inside a long document has almost no
resemblance to the whole, so the search goes by containment: of each item only the shingles
with the smallest hashes are looked up in the documents. Items are partitioned by size, and each
class keeps so many of them that a document holding the item can't avoid them all. Documents that hold one are
then compared with the item shingle by shingle. Everything runs as column expressions and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesight.llm.common import same, small_side, written
from tablesight.sources.tables import read_table

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
#: Hashes kept of large items; with 16, a document with 80 % of an item is missed once in 10^11 times.
MOST_HASHES = 16
_NOT_WORD = r"[^\p{L}\p{M}\p{N}]+"


def with_shingles(rows: DataFrame, text: Column, shingle_words: int) -> DataFrame:
    """Add ``shingles``: hashes of all runs of ``shingle_words`` words, in lower case without punctuation.

    A shorter text is one shingle; one without words, or null, has none.
    """
    words = rows.withColumn("words", F.array_remove(F.split(F.lower(text), _NOT_WORD, -1), ""))
    last = F.greatest(F.size("words") - (shingle_words - 1), F.lit(1))
    shifted = [F.slice("words", F.lit(1 + i), F.greatest(F.size("words"), F.lit(1))) for i in range(shingle_words)]
    runs = F.transform(F.slice(F.arrays_zip(*shifted), F.lit(1), last), lambda run: F.xxhash64(run))
    return words.withColumn("shingles", F.when(F.size("words") > 0, runs)).drop("words")


def _sketches(items: DataFrame, min_containment: float) -> DataFrame:
    """(item, probe): the smallest hashes of each item, as many as its size class needs.

    More than the share of shingles that may be missing is enough to be sure to meet one.
    """
    size = F.size("shingles")
    largest = F.pow(F.lit(2), F.ceil(F.log2(size)))  # of the class of sizes up to a power of two
    needed = F.least(F.floor(largest * (1 - min_containment)) + 1, F.lit(MOST_HASHES)).cast("int")
    return items.select("item", F.explode(F.slice(F.array_sort(F.transform("shingles", lambda h: h)), F.lit(1), needed)).alias("probe"))


def find_contained_items(docs: DataFrame, items: DataFrame, shingle_words: int = SHINGLE_WORDS, min_containment: float = MIN_CONTAINMENT, id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """(``id_col``, ``item_id_col``, ``containment``) for each item of which a document has at least ``min_containment``.

    Containment is the share of the item's distinct shingles that the document has. Items without
    words are contained in nothing. Rows that share an id count as one, with their best containment; null ids are kept.
    """
    known = with_shingles(items.select(F.col(item_id_col).alias("item"), F.col(item_text_col).alias("text")), F.col("text"), shingle_words)
    known = written(known.where("shingles is not null").select("item", F.array_distinct("shingles").alias("shingles")), "item-shingles")
    probes = small_side(written(_sketches(known, min_containment), "item-sketches"))

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    # the outer form keeps Spark from working out all shingles once more to filter out texts without any
    looked_up = with_shingles(rows, F.col("text"), shingle_words).select("id", F.explode_outer("shingles").alias("probe"))
    found = written(looked_up.join(probes, "probe").select("id", "item").distinct(), "candidates")

    suspects = small_side(written(found.select(F.col("id").alias("suspect")).distinct(), "suspects"))
    texts = with_shingles(rows.join(suspects, same(F.col("id"), F.col("suspect")), "left_semi"), F.col("text"), shingle_words).select("id", F.array_distinct("shingles").alias("held"))
    pairs = found.select(F.col("id").alias("of"), F.col("item").alias("wanted"))
    compared = texts.join(pairs, same(F.col("id"), F.col("of"))).join(known, same(F.col("wanted"), F.col("item")))
    share = F.size(F.array_intersect("shingles", "held")) / F.size("shingles")
    return compared.select("id", "item", share.alias("containment")).where(F.col("containment") >= min_containment).groupBy(F.col("id").alias(id_col), F.col("item").alias(item_id_col)).agg(F.max("containment").alias("containment"))


def drop_contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without those that contain an item."""
    leaks = small_side(written(find_contained_items(docs, items, id_col=id_col, text_col=text_col).select(F.col(id_col).alias("leak")).distinct(), "leaks"))
    return docs.join(leaks, same(docs[id_col], F.col("leak")), "left_anti")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents that contain benchmark items."""
    return find_contained_items(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
