"""Column embeddings: which columns lack a vector for a model, and embedding them.

Embedding runs in an Arrow-batched ``mapInPandas`` with a user-supplied batch function
(text list -> vectors); the library ships no model. Stored vectors are appended, never
rewritten, so older models' vectors stay.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def missing_embeddings(columns: DataFrame, vectors: DataFrame, model: str) -> DataFrame:
    """(dataset, column_name) rows with no non-null vector of ``model``: a left-anti join."""
    have = vectors.where((F.col("model") == model) & F.col("vector").isNotNull()).select("dataset", "column_name")
    return columns.join(have, ["dataset", "column_name"], "left_anti").select("dataset", "column_name")


def embed_texts(df: DataFrame, text_col: str, embed_batch: Callable[[list[str]], list[list[float]]], out_col: str = "vector") -> DataFrame:
    """Append a vector column computed by ``embed_batch`` on Arrow batches of texts."""
    schema = T.StructType(df.schema.fields + [T.StructField(out_col, T.ArrayType(T.FloatType()))])

    def run(batches):
        for pdf in batches:
            vecs = embed_batch(pdf[text_col].fillna("").tolist()) if len(pdf) else []
            yield pdf.assign(**{out_col: pd.Series(list(vecs), dtype=object)})

    return df.mapInPandas(run, schema)
