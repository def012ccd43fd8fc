"""Benchmark items inside training documents.

Items are short and documents long, so similarity of whole texts says nothing;
what counts is how much of an item a document contains.  Each item is sketched
by MinHash: the n-grams that come first under several hash functions.  A document
that contains the item has nearly all of them among its own n-grams, however long
it is.  Items are partitioned by size; a partition has its own number of hash
functions, and documents too short to contain any of its items skip it.  Every
hit is verified by exact containment of the n-grams.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskfold.llm.words import hash_words, mix, shingles, split_words, text_slices

# Chance that a contained item has no hit.
MISS = 1e-9
# Items are searched in blocks of this many n-grams at most; each block is one scan of the documents.
BLOCK_NGRAMS = 2_000_000


def ngram_lists(texts: pa.Array, size: int) -> list[np.ndarray]:
    """The n-grams of each text in order; case and punctuation do not matter."""
    bounds, codes, vocabulary = split_words(texts)
    plain = pc.replace_substring_regex(pc.utf8_lower(vocabulary), pattern=r"[^\pL\pM\pN]+", replacement="")
    full = (pc.binary_length(plain).to_numpy(zero_copy_only=False) > 0)[codes]
    bounds = np.concatenate([[0], np.cumsum(full)])[bounds]
    grams = shingles(hash_words(plain)[codes[full]], size)
    return [grams[a : max(a, b - size + 1)] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]


@dataclass
class Partition:
    """Sketches of items of similar size: n-grams, sorted, and the item each stands for."""

    least: int
    ngrams: np.ndarray
    items: np.ndarray


@dataclass
class Index:
    ids: np.ndarray
    sets: list[np.ndarray]
    partitions: list[Partition]


def build_index(ids: list[int], sets: list[np.ndarray], containment: float) -> Index:
    functions = math.ceil(math.log(MISS) / math.log(max(1 - containment, 1e-12)))
    seeds = mix(np.arange(1, functions + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    by_size: dict[int, list[int]] = {}
    for i, s in enumerate(sets):
        by_size.setdefault(len(s).bit_length(), []).append(i)
    partitions = []
    for members in by_size.values():
        # A partition of sets no larger than a sketch would be keeps them whole.
        small = max(len(sets[i]) for i in members) <= functions
        sketches = [sets[i] if small else np.unique([sets[i][np.argmin(mix(sets[i] ^ s))] for s in seeds]) for i in members]
        ngrams, items = np.concatenate(sketches), np.repeat(members, [len(s) for s in sketches])
        order = np.argsort(ngrams, kind="stable")
        least = min(math.ceil(containment * len(sets[i])) for i in members)
        partitions.append(Partition(least, ngrams[order], items[order]))
    return Index(np.array(ids, np.int64), sets, partitions)


def contained(document: np.ndarray, index: Index, containment: float) -> list[tuple[int, float]]:
    """(position, share) of each item of which the document has the given share of n-grams or more."""
    found: set[int] = set()
    for part in index.partitions:
        if len(document) >= part.least:
            start = np.searchsorted(part.ngrams, document)
            hit = part.ngrams[np.minimum(start, len(part.ngrams) - 1)] == document
            for at in np.unique(start[hit]).tolist():
                end = np.searchsorted(part.ngrams, part.ngrams[at], "right")
                found.update(part.items[at:end].tolist())
    shares = ((i, float(np.isin(index.sets[i], document).mean())) for i in sorted(found))
    return [(i, share) for i, share in shares if share >= containment]


def _searcher(index, size: int, containment: float) -> Callable:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            rows, items, shares = [], [], []
            for row, document in enumerate(ngram_lists(batch.column("text"), size)):
                for item, share in contained(document, index.value, containment) if len(document) else ():
                    rows.append(row)
                    items.append(index.value.ids[item])
                    shares.append(share)
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(pa.array(rows)), pa.array(items, pa.int64()), pa.array(shares)], ["id", "item_id", "containment"]
                )

    return search


def find_items(
    docs: DataFrame, id_column: str, text_column: str, items: DataFrame, item_id_column: str, item_text_column: str, size: int = 5, containment: float = 0.8
) -> DataFrame:
    """(id, item_id, containment) of every document row and item it contains.

    An item counts as contained when the document has at least ``containment`` of
    the item's distinct n-grams of ``size`` words.  Texts and items that are null,
    empty or shorter than ``size`` words match nothing.  Repeated rows match each
    for themselves; an item listed twice is reported twice.  Other columns are
    ignored.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    wanted = items.select(F.col(item_id_column).cast("long").alias("id"), F.col(item_text_column).cast("string").alias("text"))
    context = docs.sparkSession.sparkContext
    found = docs.sparkSession.createDataFrame([], "id long, item_id long, containment double")
    ids, sets, held = [], [], 0

    def scan() -> DataFrame:
        index = context.broadcast(build_index(ids, sets, containment))
        return rows.mapInArrow(_searcher(index, size, containment), "id long, item_id long, containment double")

    # The items are the query set: they are read one after another and searched for in blocks.
    for item in wanted.toLocalIterator():
        ngrams = np.unique(ngram_lists(pa.array([item["text"]], pa.string()), size)[0])
        if len(ngrams):
            ids.append(item["id"] if item["id"] is not None else -1)
            sets.append(ngrams)
            held += len(ngrams)
        if held >= BLOCK_NGRAMS:
            found, ids, sets, held = found.union(scan()), [], [], 0
    return found.union(scan()) if ids else found
