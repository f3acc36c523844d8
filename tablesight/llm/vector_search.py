"""Exact search for the largest inner products, by length buckets of vectors.

Vectors are grouped by length into blocks. The longest ones are searched first, which gives each query a
score to beat. For another block that score is a cosine no vector there may fall below, so
blocks are skipped where it exceeds one, searched by single coordinates where it is high, and by length
where it is low. What remains is multiplied out in integers.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablesight.llm.common import small_side, written
from tablesight.sources.tables import read_table

SCALE = 256
BLOCK_ROWS = 4_096
#: Length buckets per doubling of the length.
BUCKETS = 16
#: Sums of products below this are exact in floating point, as all terms are whole numbers.
EXACT = 2.0**53
#: Cosine above which single coordinates tell more than lengths.
NARROW = 0.9
FOCUS = 3


def _whole_numbers(table: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """(id, size, length, vector) with components rounded down after scaling; unusable vectors are left out."""

    @F.arrow_udf("size int, length double, vector binary")
    def scaled(vectors: pa.Array) -> pa.Array:
        out = []
        for v in vectors.to_pylist():
            x = np.array([np.nan if c is None else c for c in v], np.float64) if v is not None else np.array([np.nan])
            whole = np.floor(scale * x)
            out.append({"size": len(x), "length": float(np.sqrt(whole @ whole)), "vector": whole.tobytes()} if np.isfinite(x).all() else None)
        return pa.array(out, pa.struct([("size", pa.int32()), ("length", pa.float64()), ("vector", pa.binary())]))

    return table.select(F.col(id_col).alias("id"), scaled(vector_col).alias("v")).where("v is not null and id is not null").select("id", "v.*")


def _products(vectors: np.ndarray, q: np.ndarray, bound: float) -> np.ndarray:
    """Inner products of whole numbers as 64-bit integers; ``bound`` limits the product of the lengths. Larger ones count as the greatest."""
    if bound < EXACT / 2:
        return (vectors @ q).astype(np.int64)
    whole = [int(c) for c in q]
    scores = [sum(int(a) * b for a, b in zip(v, whole, strict=True)) for v in vectors]
    return np.array([max(min(s, 2**63 - 1), 1 - 2**63) for s in scores], np.int64)


def _first_ids(ids: np.ndarray, scores: np.ndarray, top: int, repeated: bool) -> np.ndarray:
    """Places of the ``top`` ids with the highest scores, ties to the smaller id; each id once."""
    if not repeated:
        if len(ids) > top:
            near = np.flatnonzero(scores >= np.partition(scores, len(scores) - top)[-top])
            return near[np.lexsort((ids[near], -scores[near]))[:top]]
        return np.lexsort((ids, -scores))
    order = np.lexsort((ids, -scores))
    return order[np.sort(np.unique(ids[order], return_index=True)[1])[:top]]


def _best(top: int, narrow: float) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    def search(held: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(held) and len(asked):
            held = held.sort_values(["length", "id"], ascending=[False, True])
            ids, lengths = held["id"].to_numpy(), held["length"].to_numpy()
            vectors = np.frombuffer(b"".join(held["vector"]), np.float64).reshape(len(held), -1)
            units = vectors / np.maximum(lengths, 1e-9)[:, None]
            repeated = len(np.unique(ids)) < len(ids)
            for query, size, least, raw in zip(asked["id"], asked["length"], asked["least"], asked["vector"], strict=True):
                q = np.frombuffer(raw, np.float64)
                keep = slice(None)
                if least > 0 and size > 0:
                    cosine = least / (size * max(lengths[0], 1e-9))
                    if cosine > 1 + 1e-9:
                        continue
                    if cosine >= narrow:
                        unit, spread = q / size, np.sqrt(max(1 - cosine * cosine, 0))
                        keep = np.arange(len(ids))
                        for f in np.argsort(-np.abs(unit))[:FOCUS]:
                            # a unit vector at this cosine or above has its coordinate in this range
                            low = unit[f] * cosine - spread * np.sqrt(max(1 - unit[f] ** 2, 0)) if unit[f] > 0 else -1
                            high = unit[f] * cosine + spread * np.sqrt(max(1 - unit[f] ** 2, 0)) if unit[f] < 0 else 1
                            keep = keep[(units[keep, f] >= low - 1e-9) & (units[keep, f] <= high + 1e-9)]
                    else:
                        keep = slice(np.searchsorted(-lengths, -(least / size) * (1 - 1e-9), "right"))
                scores, near = _products(vectors[keep], q, size * lengths[0]), ids[keep]
                others = near != query
                scores, near = scores[others], near[others]
                found = _first_ids(near, scores, top, repeated)
                out.append(pd.DataFrame({"query_id": query, "vec_id": near[found], "score": scores[found]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype("int64")

    return search


def _ranked(found: DataFrame, top: int) -> DataFrame:
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= top)


def largest_products(table: DataFrame, is_query: str, top: int = 5, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = SCALE, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``top`` vectors with the largest inner product with each query.

    Queries are the rows for which the SQL condition ``is_query`` on ``id`` holds; a query never finds rows with its own id. Products are
    those of the components times ``scale``, rounded down; ties go to the smaller id. Vectors that are null
    or hold nulls, NaN or infinities take no part, and vectors of different sizes never meet. Where an id has several rows, its
    best product counts, so each id is found once per query id. Products beyond 64 bits count as the largest number of 64 bits.
    """
    vectors = written(_whole_numbers(table, id_col, vector_col, scale), "whole-vectors")
    placed = vectors.withColumn("bucket", F.floor(BUCKETS * F.log2(F.greatest("length", F.lit(1.0)))))
    sizes = placed.groupBy("size", "bucket").count().select(F.col("size").alias("of"), F.col("bucket").alias("in"), F.ceil(F.col("count") / block_rows).alias("parts"))
    placed = placed.join(F.broadcast(sizes), (F.col("size") == F.col("of")) & (F.col("bucket") == F.col("in")))
    placed = written(placed.withColumn("block", F.concat_ws("-", "size", "bucket", F.pmod(F.xxhash64("id"), F.col("parts")))).drop("of", "in", "parts"), "vector-blocks")

    blocks = written(placed.groupBy("size", "block").agg(F.max("length").alias("longest")), "block-lengths")
    queries = placed.where(F.expr(is_query)).select("id", "size", "length", "vector")
    parts = max(1, -(-queries.count() // block_rows))
    queries = written(queries.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts))), "vector-queries")

    def met(asked: DataFrame) -> DataFrame:
        """Matches within the blocks that ``asked`` names; only the parts of the queries that need a block meet it."""
        needed = written(asked.select("block", "part").distinct(), "needed-blocks")
        held = placed.join(small_side(needed), "block")
        return held.groupBy("block", "part").cogroup(asked.groupBy("block", "part")).applyInPandas(_best(top, NARROW), "query_id long, vec_id long, score long")

    firsts = blocks.groupBy("size").agg(F.max_by("block", "longest").alias("block"))
    firsts = F.broadcast(firsts)  # a row per vector size
    opening = queries.join(firsts, "size").withColumn("least", F.lit(0.0))
    first_found = written(met(opening), "first-products")
    to_beat = _ranked(first_found, top).where(F.col("rank") == top).select(F.col("query_id").alias("of"), F.col("score").cast("double").alias("least"))

    rest = written(blocks.join(firsts.select("block"), "block", "left_anti"), "other-blocks")
    asked = queries.join(small_side(written(to_beat, "scores-to-beat")), F.col("id") == F.col("of"), "left").fillna({"least": 0.0})
    asked = asked.join(small_side(rest), "size").where(F.col("least") <= F.col("length") * F.col("longest") * (1 + 1e-9))
    found = first_found.union(met(asked))
    return _ranked(found, top).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    return largest_products(read_table(spark, tables_dir, "embeddings"), "id % 50 = 0")
