"""Token ids in Arrow files of equal-length sequences.

Each file is in Arrow's IPC file format.  Its record batches hold two
fixed-size-list columns, ``ids`` and ``mask``; the ids of all documents run on
from one sequence to the next, and only the last sequence of a file is padded
(mask 0).  A reader that maps the file into memory reaches any sequence without
copying or decoding: see ``TokenFile``.  A second file beside each one, with the
ending ``.docs``, says where each document starts.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskfold.llm.tables import stored
from riskfold.llm.tokens import WordEncoder
from riskfold.llm.words import text_slices

SEQUENCES_PER_BATCH = 64
DOCS_SCHEMA = pa.schema([("id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64())])


def _open(folder: str):
    from pyarrow import fs

    return fs.FileSystem.from_uri(folder if "://" in folder else folder.replace("file:", "file://", 1))


def _schema(length: int, ids: pa.DataType) -> pa.Schema:
    return pa.schema([("ids", pa.list_(ids, length)), ("mask", pa.list_(pa.bool_(), length))])


def _sequences(ids: np.ndarray, schema: pa.Schema) -> pa.RecordBatch:
    """Whole sequences of ``ids``; the last one is padded with zeros."""
    kind = schema.field("ids").type
    pad = -len(ids) % kind.list_size
    mask = np.arange(len(ids) + pad) < len(ids)
    ids = pa.array(np.concatenate([ids, np.zeros(pad, ids.dtype)]), kind.value_type)
    return pa.RecordBatch.from_arrays([pa.FixedSizeListArray.from_arrays(x, kind.list_size) for x in (ids, pa.array(mask))], schema=schema)


def _writer(folder: str, definition: str, length: int, end_id: int) -> Callable:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        system, root = _open(folder)
        system.create_dir(root, recursive=True)
        # Each attempt writes a file of its own; only those that a finished task reports are ever read.
        name = f"{part:06d}-{uuid.uuid4().hex}.arrow"
        encoder, step, total, rest = WordEncoder(definition), SEQUENCES_PER_BATCH * length, 0, np.empty(0, np.uint32)
        # Two bytes hold the ids of a vocabulary of up to 65,536.
        largest = max(end_id, encoder.tokenizer.get_vocab_size() - 1)
        schema = _schema(length, pa.uint16() if largest < 1 << 16 else pa.uint32())
        with (
            system.open_output_stream(f"{root}/{name}") as out,
            pa.ipc.new_file(out, schema) as sequences,
            system.open_output_stream(f"{root}/{name}.docs") as index,
            pa.ipc.new_file(index, DOCS_SCHEMA) as docs,
        ):
            for batch in text_slices(batches, "text"):
                ids, starts = encoder.encode(batch.column("text"), end_id)
                docs.write_batch(
                    pa.RecordBatch.from_arrays(
                        [batch.column("id"), pa.array(total + starts[:-1]), pa.array(np.diff(starts))], schema=DOCS_SCHEMA
                    )
                )
                total += len(ids)
                rest = np.concatenate([rest, ids])
                full = len(rest) // step * step
                for i in range(0, full, step):
                    sequences.write_batch(_sequences(rest[i : i + step], schema))
                rest = rest[full:].copy()
            if len(rest):
                sequences.write_batch(_sequences(rest, schema))
        yield pa.RecordBatch.from_pydict({"part": [part], "file": [name], "tokens": [total]})

    return write


def write_token_files(
    docs: DataFrame, folder: str, definition: str, id_column: str, text_column: str, length: int = 2048, end_id: int = 1
) -> DataFrame:
    """Write the ids of all texts in ascending order of id and return (part, file, tokens, first), a row per file.

    ``definition`` is the tokenizer's JSON text; ``end_id`` follows each document.
    ``first`` counts the ids in all files before this one.  A null text is empty,
    rows that share an id are all written, in the order of their texts, rows
    without an id come first, and other columns are ignored.  An empty table
    gives files without sequences, or none.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    written = stored(
        rows.repartitionByRange("id")
        .sortWithinPartitions("id", "text")
        .mapInArrow(_writer(folder, definition, length, end_id), "part long, file string, tokens long")
    )
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    return written.withColumn("first", F.coalesce(F.sum("tokens").over(before), F.lit(0).cast("long")))


class TokenFile:
    """Random access to the sequences of one file, without copies where the file system maps files into memory."""

    def __init__(self, path: str):
        self.reader = pa.ipc.open_file(pa.memory_map(path))
        self.batch_rows = self.reader.get_batch(0).num_rows if self.reader.num_record_batches else 0

    def __len__(self) -> int:
        n = self.reader.num_record_batches
        return (n - 1) * self.batch_rows + self.reader.get_batch(n - 1).num_rows if n else 0

    def __getitem__(self, i: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """The ids of sequence ``i`` and its mask, which Arrow keeps as bits."""
        if not 0 <= i < len(self):
            raise IndexError(i)
        batch, row = self.reader.get_batch(i // self.batch_rows), i % self.batch_rows
        ids, mask = (batch.column(c) for c in (0, 1))
        size = ids.type.list_size
        return ids.values.to_numpy()[row * size : (row + 1) * size], mask.values.slice(row * size, size)


def _document_sums(folder: str) -> Callable:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _open(folder)
        for batch in batches:
            for row in batch.to_pylist():
                path = f"{root}/{row['file']}"
                with system.open_input_file(f"{path}.docs") as f, system.open_input_file(path) as g:
                    docs, sequences = pa.ipc.open_file(f).read_all(), pa.ipc.open_file(g)
                    ends = np.cumsum(docs.column("n_tokens").to_numpy())
                    sums, at, crc, done = np.zeros(len(ends), np.int64), 0, 0, 0
                    for i in range(sequences.num_record_batches):
                        part = sequences.get_batch(i)
                        ids = part.column(0).values.to_numpy()[part.column(1).values.to_numpy(zero_copy_only=False)].astype("<u4")
                        start, stop = done, done + len(ids)
                        while at < len(ends) and ends[at] <= stop:
                            sums[at] = zlib.crc32(ids[start - done : ends[at] - done], crc)
                            start, crc, at = ends[at], 0, at + 1
                        crc, done = zlib.crc32(ids[start - done :], crc), stop
                if docs.num_rows:
                    yield pa.RecordBatch.from_arrays(
                        [
                            docs.column("id").combine_chunks(),
                            pa.array(docs.column("start").to_numpy() + row["first"]),
                            docs.column("n_tokens").combine_chunks(),
                            pa.array(sums),
                        ],
                        ["id", "start", "n_tokens", "ids_crc32"],
                    )

    return read


def read_documents(files: DataFrame, folder: str) -> DataFrame:
    """(id, start, n_tokens, ids_crc32) of every document, read back from the files that ``files`` lists.

    ``start`` counts the ids of all documents before it, and ``ids_crc32`` is the
    checksum of the document's ids as little-endian unsigned 32-bit integers.
    """
    return files.repartition(max(1, files.count())).mapInArrow(
        _document_sums(folder), "id long, start long, n_tokens long, ids_crc32 long"
    )
