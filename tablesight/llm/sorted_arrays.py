"""Lookup tables of 64-bit hashes kept as sorted arrays, in memory or in memory-mapped files."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesight.session import new_work_dir


class SortedArrays:
    """Values by key; the keys are ascending over all shards."""

    def __init__(self, shards: list[tuple[np.ndarray, np.ndarray]]) -> None:
        self.shards = [(k, v) for k, v in shards if len(k)]
        self.firsts = np.array([k[0] for k, _ in self.shards], np.int64)

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray) -> SortedArrays:
        order = np.argsort(keys, kind="stable")
        return cls([(keys[order], values[order])])

    def _hits(self, keys: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each shard its number, which of ``keys`` it holds, and where."""
        order = np.argsort(keys)
        asked = keys[order]
        cuts = [0, *np.searchsorted(asked, self.firsts[1:]), len(asked)]
        for i, ((held, _), lo, hi) in enumerate(zip(self.shards, cuts, cuts[1:], strict=False)):
            if hi > lo:
                at = np.minimum(np.searchsorted(held, asked[lo:hi]), len(held) - 1)
                hit = held[at] == asked[lo:hi]
                yield i, order[lo:hi][hit], at[hit]

    def find(self, keys: np.ndarray, missing: float = np.nan) -> np.ndarray:
        """The value of each key, or ``missing``."""
        out = np.full(len(keys), missing)
        for i, which, at in self._hits(keys):
            out[which] = self.shards[i][1][at]
        return out

    def places(self, keys: np.ndarray) -> np.ndarray:
        """How many keys are held before each key, or -1 where it is not held."""
        out = np.full(len(keys), -1)
        before = np.cumsum([0, *(len(k) for k, _ in self.shards)])
        for i, which, at in self._hits(keys):
            out[which] = before[i] + at
        return out


def write_arrays(table: DataFrame, name: str, add_up: bool = False) -> list[str]:
    """Write (key long, value double) rows as sorted arrays below the shared folder; their files in key order.

    Keys must differ, unless ``add_up`` asks for the sum of each key's values.
    Tasks write under names of their own and hand the names back, so a repeated task does no harm.
    """
    folder = new_work_dir(table.sparkSession, name)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = pa.Table.from_batches(list(batches), schema=pa.schema([("key", pa.int64()), ("value", pa.float64())]))
        if held.num_rows:
            store, path = fs.FileSystem.from_uri(f"{folder}/{uuid.uuid4().hex}.bin")
            store.create_dir(path.rpartition("/")[0], recursive=True)
            keys = held["key"].to_numpy()
            with store.open_output_stream(path, compression=None) as out:
                out.write(keys.tobytes())
                out.write(held["value"].to_numpy().tobytes())
            yield pa.RecordBatch.from_pydict({"first": [int(keys[0])], "file": [f"{folder}/{path.rpartition('/')[2]}"]})

    dealt = table.select("key", F.col("value").cast("double")).repartitionByRange("key")
    if add_up:  # equal keys lie in one range already
        dealt = dealt.groupBy("key").agg(F.sum("value").alias("value"))
    return [r.file for r in sorted(dealt.sortWithinPartitions("key").mapInArrow(write, "first long, file string").collect())]


def map_arrays(files: list[str]) -> SortedArrays:
    """Memory-map arrays that :func:`write_arrays` wrote; files of a remote store are first copied to a nameless local file."""
    shards = []
    for name in files:
        store, path = fs.FileSystem.from_uri(name)
        if isinstance(store, fs.LocalFileSystem):
            held = np.memmap(path, np.int64, "r")
        else:
            with store.open_input_stream(path, compression=None) as far, tempfile.TemporaryFile() as near:
                while part := far.read(8 << 20):
                    near.write(part)
                near.flush()
                held = np.memmap(near, np.int64, "r")
        half = len(held) // 2
        shards.append((held[:half], held[half:].view(np.float64)))
    return SortedArrays(shards)
