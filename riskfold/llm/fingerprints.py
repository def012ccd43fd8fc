"""Document fingerprints that can be merged and compared between texts of very different length.

Every run of SHINGLE characters is hashed, and a fingerprint keeps all hashes
below a fixed fraction of the range.  Its size follows the text, so a short text
inside a long one keeps the same hashes in both, which sketches of a fixed size
lose.  Merging two fingerprints gives that of both texts' shingles together.

A fingerprint is a string: the kept hashes in order, 32 bits each, in base64.
Where a text has no hash below the fraction, its smallest one is kept instead,
marked with ``~``; only an empty text has an empty fingerprint.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from riskfold.llm.words import mix, text_slices

SHINGLE = 8
# One hash in 2 ** FRACTION_BITS is kept.
FRACTION_BITS = 4
SLICE_BYTES = 2 << 20
SMALLEST = "~"
_BASE = np.array([0x9E3779B97F4A7C15], np.uint64)


def _shingle_hashes(codes: np.ndarray) -> np.ndarray:
    """A hash of the SHINGLE characters from each position on."""
    hashes, base, width = codes.astype(np.uint64) + np.uint64(1), _BASE, 1
    while width < SHINGLE:
        hashes = hashes[:-width] + base * hashes[width:]
        base, width = base * base, 2 * width
    return mix(hashes)


def _written(hashes: np.ndarray) -> str:
    return base64.b64encode(hashes.astype("<u4").tobytes()).decode()


def text_fingerprints(texts: Sequence[str | None]) -> list[str]:
    """The fingerprint of each text; a null text counts as empty, one shorter than a shingle is filled up with NUL."""
    padded = [t.ljust(SHINGLE, "\0") if t else "" for t in texts]
    bounds = np.cumsum([0, *map(len, padded)])
    out = [""] * len(padded)
    if not bounds[-1]:
        return out
    hashes = _shingle_hashes(np.frombuffer("".join(padded).encode("utf-32-le", "surrogatepass"), np.uint32))
    at = np.flatnonzero(hashes < np.uint64(1 << (64 - FRACTION_BITS)))
    doc = np.searchsorted(bounds, at, "right") - 1
    inside = at + SHINGLE <= bounds[doc + 1]
    kept = np.unique((doc[inside].astype(np.uint64) << np.uint64(32)) | (hashes[at[inside]] >> np.uint64(32 - FRACTION_BITS)))
    ends = np.searchsorted(kept, np.arange(len(padded) + 1, dtype=np.uint64) << np.uint64(32))
    for i, (a, b) in enumerate(zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)):
        if b > a:
            out[i] = _written(kept[a:b] & np.uint64(0xFFFFFFFF))
        elif padded[i]:
            out[i] = SMALLEST + _written(hashes[bounds[i] : bounds[i + 1] - SHINGLE + 1].min(keepdims=True) >> np.uint64(32))
    return out


def _read(fingerprint: str | None) -> np.ndarray:
    """The hashes of a fingerprint, in order; a smallest one lies above all kept below the fraction."""
    fingerprint = fingerprint or ""
    hashes = np.frombuffer(base64.b64decode(fingerprint.removeprefix(SMALLEST)), "<u4").astype(np.int64)
    return hashes + (1 << 32) if fingerprint.startswith(SMALLEST) else hashes


def merge(a: str | None, b: str | None) -> str:
    """The fingerprint of two texts' shingles together."""
    both = np.union1d(_read(a), _read(b))
    low = both[both < 1 << 32]
    return _written(low) if len(low) else SMALLEST + _written(both[:1] - (1 << 32)) if len(both) else ""


def jaccard(a: str | None, b: str | None) -> float:
    """Estimated share of both texts' shingles that they have in common; 1 for two empty texts."""
    x, y = _read(a), _read(b)
    shared = len(np.intersect1d(x, y, assume_unique=True))
    return shared / (len(x) + len(y) - shared) if len(x) or len(y) else 1.0


def containment(a: str | None, b: str | None) -> float:
    """Estimated share of the shorter text's shingles that the longer one has; 1 if either is empty."""
    x, y = _read(a), _read(b)
    return len(np.intersect1d(x, y, assume_unique=True)) / min(len(x), len(y)) if len(x) and len(y) else 1.0


def _replacer(columns: Sequence[str]) -> Callable:
    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in text_slices([whole], columns[0], SLICE_BYTES):
                for column in columns:
                    texts = batch.column(column)
                    parts = text_slices([pa.RecordBatch.from_arrays([texts], ["text"])], "text", SLICE_BYTES)
                    found = [f for part in parts for f in text_fingerprints(part.column("text").to_pylist())]
                    batch = batch.set_column(batch.schema.get_field_index(column), column, pa.array(found, pa.string()))
                yield batch

    return replace


def fingerprint_columns(docs: DataFrame, *columns: str) -> DataFrame:
    """Replace the texts in ``columns`` by their fingerprints; rows and other columns stay as they are.

    Null and empty texts get the empty fingerprint; equal texts get equal ones.
    """
    typed = docs.withColumns({c: F.col(f"`{c}`").cast("string") for c in columns})
    return typed.mapInArrow(_replacer(columns), typed.schema)


def _pairwise(measure: Callable[[str | None, str | None], float]) -> Callable:
    def compare(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array(map(measure, a.to_pylist(), b.to_pylist()), pa.float64())

    return F.arrow_udf(compare, DoubleType())


#: Column functions over two columns of fingerprints.
jaccard_of = _pairwise(jaccard)
containment_of = _pairwise(containment)
