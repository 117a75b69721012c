"""Splitting Arrow text columns into words without a Python loop over them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def slices(texts: pa.Array, limit: int = 4_000_000) -> Iterator[tuple[int, pa.Array]]:
    """Consecutive parts of about ``limit`` bytes with the row each starts at.

    Null texts become empty ones.  A longer text makes a part of its own, so
    memory follows the longest text and not the size of an Arrow batch.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    size = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        before = size[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(size, before + limit, "right")))
        yield start, texts.slice(start, stop - start)
        start = stop


def split_words(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Words between ASCII white space, as codes into a list of distinct words.

    Returns (codes of all words in text order, where each text starts in them
    plus the end, distinct words).
    """
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    words, offsets = lists.flatten(), lists.offsets.to_numpy()
    offsets = offsets - offsets[0]
    full = pc.greater(pc.binary_length(words), 0)
    kept = np.concatenate([[0], np.cumsum(full.to_numpy(zero_copy_only=False), dtype=np.int64)])
    coded = words.filter(full).dictionary_encode()
    return coded.indices.to_numpy(), kept[offsets], coded.dictionary


def gather(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray, which: np.ndarray) -> np.ndarray:
    """Concatenate the runs values[starts[w] : starts[w] + sizes[w]] for each w."""
    n = sizes[which]
    shift = starts[which] - (np.cumsum(n) - n)
    return values[np.repeat(shift, n) + np.arange(n.sum())]
