"""Vectorised words and shingles of Arrow text batches, for use inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 16 << 20
_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xFF51AFD7ED558CCD], np.uint64)


def text_slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows of about ``limit`` bytes of text, so that a task's memory stays bounded."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        part = np.cumsum(sizes) // limit
        cuts = np.flatnonzero(np.diff(part)) + 1
        for start, end in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
            if end > start:
                yield batch.slice(start, end - start)


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Words between ASCII white space: row bounds, each word's index in the vocabulary, and the vocabulary.

    A null text has no words.
    """
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    bounds = lists.offsets.to_numpy().astype(np.int64)
    words = lists.values.slice(bounds[0], bounds[-1] - bounds[0]).dictionary_encode()
    bounds = bounds - bounds[0]
    codes, vocabulary = words.indices.to_numpy(zero_copy_only=False), words.dictionary
    blank = pc.index(vocabulary, "").as_py()
    if blank >= 0:  # white space at either end of a text leaves an empty string
        full = codes != blank
        bounds = np.concatenate([[0], np.cumsum(full)])[bounds]
        codes = codes[full]
    return bounds, codes, vocabulary


def hash_words(vocabulary: pa.Array) -> np.ndarray:
    """A 64-bit hash of every word, the same in every process."""
    return pd.util.hash_array(vocabulary.to_numpy(zero_copy_only=False).astype(object), categorize=False)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` words from each position on; the last ``size`` - 1 positions have none."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = hashes[:n] * _ODD[0]
    for i in range(1, size):
        total += hashes[i : i + n] * _ODD[i]
    return mix(total)


def whole(hashes: np.ndarray) -> np.ndarray:
    """One shingle for a text of fewer words than a shingle has."""
    return mix((hashes * _ODD[: len(hashes)]).sum(keepdims=True) ^ np.uint64(len(hashes)))
