"""Packing of documents into training sequences with little padding.

Overlong documents are cut into full windows first, so only each document's
last piece has to be fitted.  Pieces are packed by best-fit decreasing: the
longest first, each into the open window that it leaves the least room in.  A
segment tree over the remaining capacities finds that window.  Only the pieces'
lengths are shuffled, in groups of bounded size that are packed independently;
a group wastes about one window.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskfold.llm.tokens import WordEncoder
from riskfold.llm.words import text_slices

GROUP_ROWS = 8192
SLICE_BYTES = 16 << 20
CACHED_PIECES = 400_000
PIECES = "id long, start long, length long, ids_crc32 long, doc_tokens long"
PACKED = f"{PIECES}, sequence_id long, offset long"


class OpenWindows:
    """Open windows by remaining capacity; the tree's leaves say which capacities occur."""

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.used = bytearray(2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(size + 1)]

    def _mark(self, capacity: int, used: int) -> None:
        node = capacity + self.leaves
        self.used[node] = used
        while node > 1:
            node >>= 1
            now = self.used[2 * node] | self.used[2 * node + 1]
            if self.used[node] == now:
                break
            self.used[node] = now

    def add(self, window: int, capacity: int) -> None:
        if capacity:
            self.windows[capacity].append(window)
            if len(self.windows[capacity]) == 1:
                self._mark(capacity, 1)

    def tightest(self, length: int) -> tuple[int, int] | None:
        """Take out the window with the least capacity of at least ``length``."""
        node = length + self.leaves
        while not self.used[node]:
            while node & 1:  # a right child: nothing further right below its parent
                node >>= 1
            if node == 0:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not self.used[2 * node])
        capacity = node - self.leaves
        window = self.windows[capacity].pop()
        if not self.windows[capacity]:
            self._mark(capacity, 0)
        return window, capacity


def best_fit(lengths: list[int], size: int) -> tuple[list[int], list[int]]:
    """Window and offset of each piece; ``lengths`` must not rise."""
    opened, windows, offsets, n = OpenWindows(size), [], [], 0
    for length in lengths:
        window, room = opened.tightest(length) or (n, size)
        n += window == n
        windows.append(window)
        offsets.append(size - room)
        opened.add(window, room - length)
    return windows, offsets


def _cutter(definition: str, size: int, end_id: int, memory: float) -> Callable:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(definition, int(CACHED_PIECES * memory))
        for batch in text_slices(batches, "text", int(SLICE_BYTES * memory)):
            ids, bounds = encoder.encode(batch.column("text"), end_id)
            tokens = np.diff(bounds)
            pieces = -(-tokens // size)
            doc = np.repeat(np.arange(len(tokens)), pieces)
            start = (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * size
            length = np.minimum(size, tokens[doc] - start)
            first = bounds[doc] + start
            data = ids.astype("<u4")
            sums = [zlib.crc32(data[a:b]) for a, b in zip(first.tolist(), (first + length).tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(doc)), *map(pa.array, (start, length, np.array(sums, np.int64), tokens[doc]))],
                ["id", "start", "length", "ids_crc32", "doc_tokens"],
            )

    return cut


def _packer(size: int) -> Callable:
    def pack(key: tuple[pa.Scalar], pieces: pa.Table) -> pa.Table:
        pieces = pieces.sort_by([("length", "descending"), ("id", "ascending"), ("start", "ascending")]).drop_columns("packing_group")
        windows, offsets = best_fit(pieces.column("length").to_pylist(), size)
        sequences = np.array(windows, np.int64) + (key[0].as_py() << 32)
        return pieces.append_column("sequence_id", pa.array(sequences)).append_column("offset", pa.array(offsets, pa.int64()))

    return pack


def pack_documents(docs: DataFrame, definition: str, id_column: str, text_column: str, size: int = 4096, end_id: int = 2, memory: float = 1.0) -> DataFrame:
    """Tokenize all texts and pack them; returns a row per piece: PACKED.

    ``definition`` is the tokenizer's JSON text; ``end_id`` follows each document,
    so that an empty or null text is one piece of one id.  ``start`` is where the
    piece starts in its document, ``offset`` where it starts in its sequence.
    ``memory`` scales what a task holds at once; less costs time, not results.
    Rows that share an id are documents of their own.  Other columns are ignored,
    and an empty table gives no pieces.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    # A piece holds a document's end or at least ``size`` bytes, which bounds their number.
    most = rows.agg(F.count("*") + F.coalesce(F.sum(F.octet_length("text")), F.lit(0)) / size).first()[0]
    groups = int(most) // GROUP_ROWS + 1
    pieces = rows.mapInArrow(_cutter(definition, size, end_id, memory), PIECES)
    return (
        pieces.withColumn("packing_group", F.expr(f"pmod(xxhash64(id, start, ids_crc32), {groups})"))
        .groupBy("packing_group")
        .applyInArrow(_packer(size), PACKED)
    )
