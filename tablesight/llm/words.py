"""Words of Arrow text columns, as codes into the distinct words of a slice."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once, so that memory does not follow the batch size.
SLICE_BYTES = 8 << 20


def slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """The column in runs of whole texts of about ``most`` bytes; nulls become empty texts."""
    texts = texts.fill_null("")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < len(texts):
        done = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, done + most)))
        yield texts.slice(at, to - at)
        at = to


def ascii_words(texts: pa.Array, lower: bool = True) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Distinct words, the code of each word in reading order, and where each text's words end.

    Words end at ASCII white space; A-Z count as lower case if ``lower``.
    """
    split = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    coded = split.flatten().dictionary_encode()
    codes = coded.indices.to_numpy(zero_copy_only=False)
    ends = np.cumsum(pc.list_value_length(split).to_numpy(zero_copy_only=False).astype(np.int64))
    distinct = coded.dictionary.to_pylist()
    if "" in distinct:  # before leading and after trailing white space
        real = codes != distinct.index("")
        ends = np.concatenate([[0], np.cumsum(real)])[ends]
        codes = codes[real]
    return distinct, codes, ends


def sums_per_text(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sum of the words' values in each text."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[np.concatenate([[0], ends])])


def numbered(keys: np.ndarray) -> np.ndarray:
    """Number equal keys alike, from 0 in order of first appearance."""
    return pa.array(keys).dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)


def text_of_words(ends: np.ndarray) -> np.ndarray:
    """The number of the text that each word lies in."""
    return np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
