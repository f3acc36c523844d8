"""Packing tokenized documents into training sequences of one length.

Documents are cut into pieces of at most a sequence's length, and pieces are placed by the
sum-of-squares rule, the longest first: each goes into the open sequence for which the sum of the
squared counts of open sequences per remaining gap becomes smallest, which keeps gaps of all sizes
at hand. Tasks pack some thousand pieces each; what lies in sequences with much room left is packed
again by fewer tasks, for as long as that helps.
"""

from __future__ import annotations

import json
import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesight.llm.common import written
from tablesight.sources.tables import read_table

SEQUENCE_TOKENS = 1024
END_ID = 2
#: Pieces that one task packs; enough for all gaps to occur, few enough for the task to be short.
PIECES_PER_TASK = 8_000
#: A sequence with less than one part in so many left open is not packed again.
FULL_ENOUGH = 64
_TOKENIZER_FILE = "byte_bpe_50k.json"
#: How byte-level vocabularies cut texts before bytes are merged.
_CUTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteTokenizer:
    """Token ids by a byte-level vocabulary, given as the JSON text of a ``tokenizers`` file.

    ``tiktoken`` finds the same ids in a fifth of the time. Only texts with so much white space in a row that it
    gives up go to ``tokenizers`` itself.
    """

    def __init__(self, tokenizer_json: str) -> None:
        import tiktoken

        self.source = tokenizer_json
        stored = json.loads(tokenizer_json)
        vocabulary, special = stored["model"]["vocab"], {t["content"]: t["id"] for t in stored["added_tokens"]}
        merged = ["".join(m if isinstance(m, list) else m.split(" ")) for m in stored["model"]["merges"]]
        if [vocabulary[m] for m in merged] != list(range(256, 256 + len(merged))):
            raise ValueError("the ids of the vocabulary do not follow the order of its merges")
        # printable bytes stand for themselves, the others for the characters from 256 on
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        letters = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*plain}))}
        ranks = {bytes(map(letters.__getitem__, token)): i for token, i in vocabulary.items() if token not in special}
        self.fast = tiktoken.Encoding("bytes", pat_str=_CUTS, mergeable_ranks=ranks, special_tokens=special)
        self.slow = None

    def encode(self, text: str) -> np.ndarray:
        try:
            return self.fast.encode_to_numpy(text, allowed_special="all", disallowed_special=())
        except ValueError:
            from tokenizers import Tokenizer

            self.slow = self.slow or Tokenizer.from_str(self.source)
            return np.array(self.slow.encode(text, add_special_tokens=False).ids, np.uint32)


def token_pieces(text: Column, tokenizer_file: str, sequence_tokens: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> Column:
    """Array of (start, length, ids_crc32) per text: its tokens and one end id, cut to the sequence length.

    Only the first piece may be shorter than a sequence. Null texts count as empty ones.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        vocabulary = f.read()
    shared = SparkSession.active().sparkContext.broadcast(vocabulary)

    @F.arrow_udf("array<struct<start: long, length: long, ids_crc32: long>>")
    def cut(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = ByteTokenizer(shared.value)
        kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())]))
        for texts in batches:
            out = []
            for text in texts:
                ids = np.append(tokenizer.encode(text.as_py() or ""), end_id).astype("<u4")
                n = len(ids)
                cuts = [0, *range(n % sequence_tokens or sequence_tokens, n + 1, sequence_tokens)]
                out.append([{"start": a, "length": b - a, "ids_crc32": zlib.crc32(ids[a:b])} for a, b in zip(cuts, cuts[1:], strict=False)])
            yield pa.array(out, kind)

    return cut(text)


def sum_of_squares(lengths: np.ndarray, capacity: int = SEQUENCE_TOKENS) -> tuple[np.ndarray, np.ndarray]:
    """Place lengths one after another; returns each one's sequence (from 0) and its offset there.

    A new sequence is begun if no open one has room. Of equally good gaps the smallest is taken.
    """
    open_at = np.zeros(capacity + 1, np.int64)  # open sequences by remaining gap
    waiting: list[list[int]] = [[] for _ in range(capacity + 1)]
    gaps: list[int] = []
    sequence, offset, made = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), 0
    for i, size in enumerate(map(int, lengths)):
        fits = np.array(gaps[bisect_left(gaps, size) :], np.int64)
        if len(fits):
            after = np.where(fits > size, 2 * open_at[fits - size] + 1, 0)
            gap = int(fits[np.argmin(after - 2 * open_at[fits] + 1)])
        else:
            gap = capacity
        if gap == capacity:
            into, made = made, made + 1
        else:
            into = waiting[gap].pop()
            open_at[gap] -= 1
            if not waiting[gap]:
                gaps.remove(gap)
        sequence[i], offset[i] = into, capacity - gap
        if rest := gap - size:
            if not waiting[rest]:
                insort(gaps, rest)
            waiting[rest].append(into)
            open_at[rest] += 1
    return sequence, offset


def _pack_group(capacity: int, last: bool, level: int):
    def pack(pieces: pd.DataFrame) -> pd.DataFrame:
        pieces = pieces.sort_values(["length", "doc", "piece", "ids_crc32"], ascending=[False, True, True, True], na_position="last").reset_index(drop=True)
        sequence, offset = sum_of_squares(pieces["length"].to_numpy(), capacity)
        filled = np.bincount(sequence, weights=pieces["length"])[sequence]
        group = int(pieces["task"].iloc[0])
        return pieces.assign(sequence_id=(level << 56) + (group << 24) + sequence, offset=offset, done=last | (filled >= capacity - capacity // FULL_ENOUGH))

    return pack


def pack_sequences(docs: DataFrame, tokenizer_file: str, sequence_tokens: int = SEQUENCE_TOKENS, end_id: int = END_ID, id_col: str = "doc_id", text_col: str = "text", pieces_per_task: int = PIECES_PER_TASK) -> DataFrame:
    """Pack all documents into as few sequences as the rule allows.

    One row per piece: ``id_col``, ``piece`` (from 0), ``start`` (its document's tokens before it),
    ``length``, ``ids_crc32`` (of its 32-bit ids), ``sequence_id`` and ``offset`` (its place there).
    Null texts count as empty ones, which are one end id long. Repeated rows are packed each.
    """
    cut = docs.select(F.col(id_col).alias("doc"), F.posexplode(token_pieces(F.col(text_col), tokenizer_file, sequence_tokens, end_id)).alias("piece", "p"))
    pieces = written(cut.select("doc", "piece", "p.*"), "pieces")
    whole = F.col("length") == sequence_tokens
    full = pieces.where(whole).select("*", (F.monotonically_increasing_id() + F.lit(1 << 62)).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    out, left, level = [full], pieces.where(~whole), 0
    schema = left.withColumn("task", F.lit(0)).withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long"), "done": F.lit(True)}).schema
    count, before = left.count(), None
    while count:
        tasks = -(-count // pieces_per_task)
        last = tasks == 1 or (before is not None and count > before / 2)
        dealt = left.withColumn("task", F.pmod(F.xxhash64("doc", "piece", "ids_crc32", F.monotonically_increasing_id()), F.lit(tasks)).cast("int"))
        packed = written(dealt.groupBy("task").applyInPandas(_pack_group(sequence_tokens, last, level), schema), "packed")
        out.append(packed.where("done").drop("task", "done"))
        left, before, level = packed.where("not done").select(pieces.columns), count, level + 1
        count = left.count()
    found = out[0]
    for more in out[1:]:
        found = found.unionByName(more)
    return found.select(F.col("doc").alias(id_col), "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1,024 tokens, with the vocabulary in TOKENIZER_DIR."""
    return pack_sequences(read_table(spark, tables_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], _TOKENIZER_FILE))
