"""From raw documents to packed training sequences.

Documents in no known language go, one document of each group of near copies stays, documents that
contain benchmark items go, personal data is masked, and the rest is packed into sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesight.llm.common import written
from tablesight.llm.decontamination import drop_contaminated
from tablesight.llm.language_id import learn_languages
from tablesight.llm.packing import pack_sequences
from tablesight.llm.personal_data import mask_personal_data
from tablesight.llm.simhash import keep_one_of_each_group
from tablesight.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents written in one of the languages that the labelled documents have."""
    models = learn_languages(read_table(spark, tables_dir, "documents"))
    return docs.where(~models.column(F.col("text"))["rejected"])


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group whose fingerprints differ in a few bits."""
    return keep_one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without benchmark items."""
    return drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def mask_people(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with the kind of personal data in place of the data; ``n_chars`` follows the new text."""
    masked = mask_personal_data(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of the documents and their places in sequences of 1,024 tokens."""
    return pack_sequences(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", mask_people),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents; each one's result is written before the next reads it."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name)
    return docs
