"""Keyword (BM25) and vector search.

* ``bm25`` ranks documents per query exactly: documents are dealt into blocks, each task adds
  up the scores of its block from the documents of each term, and only each block's best
  leave the task. So what is shuffled grows with texts and results, not with matching pairs.
* ``cosine_top_k`` finds the nearest vectors per query exactly: queries and candidates
  are cut into blocks, each (query block, candidate block) pair is scored as one dense
  matrix product inside a task (Arrow batches, numpy), only each block's top-k leave
  the task, and a final top-k merges the blocks.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesight.functions.text import tokenize
from tablesight.operators.columns import top_k

K1 = 1.5
B = 0.75
#: Documents that one task scores at once: fewer aren't worth a task, more would take too much of its memory.
SMALL_BLOCK, LARGE_BLOCK = 5_000, 500_000
#: Query vectors that a task compares at once with its candidates; their cosines take 30 MB.
QUERIES_AT_ONCE = 256
#: Candidates per block, in blocks of queries: each block returns matches for every query, so few large ones return less.
CANDIDATE_BLOCKS = 4


def _best_of_block(texts: pa.Table, docs: pa.Table, doc_key: list[str], average: float) -> pa.Table:
    """The first ``most`` documents of a block for every query text, by score and then by key."""
    docs = docs.sort_by([(c, "ascending") for c in doc_key])
    words, asked = docs["words"].combine_chunks(), texts["weights"].combine_chunks()
    sizes = pc.list_value_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
    terms = asked.flatten().field("term").dictionary_encode()
    codes, weights = terms.indices.to_numpy(), asked.flatten().field("weight").to_numpy()

    known = pc.index_in(words.flatten(), value_set=terms.dictionary)
    holder = np.repeat(np.arange(len(docs)), sizes)[known.is_valid().to_numpy(zero_copy_only=False)]
    cells, f = np.unique(known.drop_null().to_numpy().astype(np.int64) * max(1, len(docs)) + holder, return_counts=True)
    term_of, doc_of = np.divmod(cells, max(1, len(docs)))
    part = f * (K1 + 1) / (f + K1 * (1 - B + B * sizes[doc_of] / average))
    starts = np.searchsorted(term_of, np.arange(len(terms.dictionary) + 1))

    score, rows, scores, at = np.zeros(len(docs)), [np.zeros(0, np.int64)], [np.zeros(0)], 0
    for most, n_terms in zip(texts["most"].to_pylist(), pc.list_value_length(asked).to_pylist(), strict=True):
        spans = [slice(starts[c], starts[c + 1]) for c in codes[at : at + n_terms]]
        for span, weight in zip(spans, weights[at : at + n_terms], strict=True):
            score[doc_of[span]] += weight * part[span]
        at += n_terms
        touched = np.concatenate([doc_of[span] for span in spans])
        found, enough = score[touched], most * n_terms  # a document stands here once per term at most
        best = touched if enough >= len(found) else touched[found >= np.partition(found, -max(1, enough))[-max(1, enough)]]
        best = np.unique(best)
        best = best[np.lexsort((best, -score[best]))[:most]]
        rows.append(best)
        scores.append(score[best])
        score[touched] = 0
    text_of = np.repeat(np.arange(len(texts)), [len(r) for r in rows[1:]]).astype(np.int64)
    out = docs.select(doc_key).take(pa.array(np.concatenate(rows)))
    return out.append_column("terms", texts["terms"].take(pa.array(text_of))).append_column("score", pa.array(np.concatenate(scores)))


def bm25(
    docs: DataFrame,
    doc_key: list[str],
    text: Column,
    requests: DataFrame,
    request_id: str,
    query: Column,
    limit_col: str,
) -> DataFrame:
    """(request_id, rank, doc_key..., score) for documents with score > 0, best first
    (ties by the document key), the first ``limit_col`` per request.

    idf = ln(1 + (N - df + 0.5) / (df + 0.5)); a term contributes
    qtf * idf * f * (k1 + 1) / (f + k1 * (1 - b + b * dl / avgdl)).
    Requests with the same words are scored once.
    """
    d = docs.select(*doc_key, tokenize(text).alias("words"))
    n, average = d.agg(F.count("*"), F.avg(F.size("words"))).first()
    blocks = min(n // SMALL_BLOCK + 1, max(docs.sparkSession.sparkContext.defaultParallelism, n // LARGE_BLOCK + 1))

    asked = requests.select(request_id, F.col(limit_col).cast("int").alias("limit"), F.array_sort(tokenize(query)).alias("terms")).where(F.size("terms") > 0)
    texts = asked.groupBy("terms").agg(F.max("limit").alias("most"))
    counted = texts.select("terms", "most", F.explode("terms").alias("term")).groupBy("terms", "most", "term").agg(F.count("*").alias("qtf"))
    holders = d.select(F.explode(F.array_distinct("words")).alias("term")).join(counted.select("term").distinct(), "term", "left_semi").groupBy("term").agg(F.count("*").alias("df"))
    weight = F.col("qtf") * F.log(1 + (F.lit(n) - F.col("df") + 0.5) / (F.col("df") + 0.5))
    weighted = counted.join(holders, "term").groupBy("terms", "most").agg(F.array_sort(F.collect_list(F.struct("term", weight.alias("weight")))).alias("weights"))

    def best(texts: pa.Table, docs: pa.Table) -> pa.Table:
        return _best_of_block(texts, docs, doc_key, average or 1.0)

    everywhere = weighted.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    dealt = d.withColumn("block", F.pmod(F.xxhash64(*doc_key), F.lit(blocks)).cast("int"))
    schema = T.StructType([*[d.schema[c] for c in doc_key], T.StructField("terms", T.ArrayType(T.StringType())), T.StructField("score", T.DoubleType())])
    scored = everywhere.groupBy("block").cogroup(dealt.groupBy("block")).applyInArrow(best, schema)
    ranked = top_k(scored.join(texts, "terms"), ["terms"], [F.col("score").desc(), *[F.col(k).asc() for k in doc_key]], "most", salt=F.xxhash64(*doc_key))
    return asked.join(ranked, "terms").where(F.col("rank") <= F.col("limit")).select(request_id, F.col("rank").cast("int"), *doc_key, "score")


def cosine_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    query_id: str = "request_id",
    query_vec: str = "query_vector",
    query_scope: str = "dataset",
    limit_col: str = "max_results",
    cand_id: str = "vector_id",
    cand_vec: str = "vector",
    cand_scope: str = "dataset",
    cand_cols: list[str] | None = None,
    block_rows: int = 4096,
) -> DataFrame:
    """Exact top-k candidates per query by cosine similarity (0 when a norm is 0).

    A query with a non-null scope only sees candidates of that scope. Ties go to the
    smaller candidate id. Output: query_id, rank, cand_id, cand_cols..., cosine.
    """
    cand_cols = cand_cols or []
    n_q = max(1, queries.count())
    n_c = max(1, candidates.count())
    qb = max(1, math.ceil(n_q / block_rows))
    cb = max(1, math.ceil(n_c / (CANDIDATE_BLOCKS * block_rows)))
    q = queries.select(
        F.col(query_id).alias("qid"), F.col(query_vec).alias("qv"), F.col(query_scope).alias("qscope"),
        F.col(limit_col).cast("int").alias("k"),
    ).withColumn("qb", F.pmod(F.xxhash64("qid"), F.lit(qb)).cast("int"))
    c = candidates.select(
        F.col(cand_id).alias("cid"), F.col(cand_vec).alias("cv"), F.col(cand_scope).alias("cscope"),
    ).withColumn("cb", F.pmod(F.xxhash64("cid"), F.lit(cb)).cast("int"))
    # each query block meets each candidate block once; both number them by one type, as equal keys of two types may part
    qx = q.withColumn("cb", F.explode(F.sequence(F.lit(0), F.lit(cb - 1))))
    cx = c.withColumn("qb", F.explode(F.sequence(F.lit(0), F.lit(qb - 1))))
    out_schema = "qid long, k int, cid long, cosine double"

    def score(qpdf: pd.DataFrame, cpdf: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"qid": [], "k": [], "cid": [], "cosine": []})]
        if len(qpdf) and len(cpdf):
            C, cids = np.stack(cpdf["cv"].to_numpy()).astype(np.float64), cpdf["cid"].to_numpy()
            cn = np.linalg.norm(C, axis=1)
            scopes = pd.factorize(pd.concat([cpdf["cscope"], qpdf["qscope"]]))[0]  # -1 for null
            cscope, qscope = scopes[: len(cpdf)], scopes[len(cpdf) :]
            for at in range(0, len(qpdf), QUERIES_AT_ONCE):
                Q = np.stack(qpdf["qv"].iloc[at : at + QUERIES_AT_ONCE].to_numpy()).astype(np.float64)
                dots, denom = Q @ C.T, np.outer(np.linalg.norm(Q, axis=1), cn)
                cosines = np.divide(dots, denom, out=np.zeros_like(dots), where=denom > 0)
                for i, cos in enumerate(cosines, start=at):
                    k = int(qpdf["k"].iat[i])
                    idx = np.arange(len(cids)) if qscope[i] < 0 else np.flatnonzero(cscope == qscope[i])
                    if 0 < k < len(idx):
                        idx = idx[cos[idx] >= np.partition(cos[idx], len(idx) - k)[len(idx) - k]]
                    # order by cosine desc, then candidate id asc; keep k
                    sel = idx[np.lexsort((cids[idx], -cos[idx]))[:max(k, 0)]]
                    found.append(pd.DataFrame({"qid": qpdf["qid"].iat[i], "k": k, "cid": cids[sel], "cosine": cos[sel]}))
        return pd.concat([f for f in found if len(f)] or found, ignore_index=True)

    partial = qx.groupBy("qb", "cb").cogroup(cx.groupBy("qb", "cb")).applyInPandas(score, out_schema)
    ranked = top_k(partial, ["qid"], [F.col("cosine").desc(), F.col("cid").asc()], "k", salt=F.col("cid"))
    out = ranked.select(F.col("qid").alias(query_id), F.col("rank").cast("int").alias("rank"), F.col("cid").alias(cand_id), "cosine")
    if cand_cols:
        out = out.join(candidates.select(F.col(cand_id), *cand_cols), cand_id)
    return out.select(query_id, "rank", cand_id, *cand_cols, "cosine")


def hashing_embedder(dim: int = 32):
    """A deterministic feature-hashing text embedder (signed token hashes, unit length).

    Stands in for a real model in pipelines and tests; any batch function with the same
    signature (list of texts -> list of vectors) can replace it.
    """
    import re
    import zlib

    def embed(texts: list[str]) -> list[list[float]]:
        out = []
        for t in texts:
            v = np.zeros(dim, dtype=np.float64)
            for tok in re.findall(r"[a-z0-9_]+", (t or "").lower()):
                h = zlib.crc32(tok.encode())
                v[h % dim] += 1.0 if (h >> 16) & 1 else -1.0
            n = np.linalg.norm(v)
            out.append((v / n if n > 0 else v).astype(np.float32).tolist())
        return out

    return embed
