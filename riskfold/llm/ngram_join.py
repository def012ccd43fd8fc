"""Exact Jaccard self-join of documents on word n-grams, by size.

Very similar sets differ in few of their n-grams.  If these are dealt by their
hash into more parts than that, some part is the same in both sets.  Each part is
a signature, and sets that share one are compared.  Unrelated texts share single
n-grams by chance, and more of them the larger the corpus, but hardly ever all
that falls into a part.  So candidate groups do not merge as the corpus grows.

Where less similarity is asked for, parts would hold too few n-grams to say much.
There sets are ordered by how rare their n-grams are.  Two sets that are similar
enough must share k of their rarest ones, if each set's prefix is k longer than
the number of n-grams it can do without.

* Small sets list every pair of n-grams in that prefix (subsets of fixed size,
  k = 2).  Few unrelated sets share a pair.
* Large sets would have too many pairs.  They enter the inverted lists of their
  single rarest n-grams (k = 1), and the lists are scanned.

The boundary is the size at which writing the pairs costs more than scanning the
lists.  Sets near it take part in both, so that no pair across it is missed.

Rare n-grams are also shared by chance, by more texts the larger the corpus.  So
the sets in a list are compared by sketches first: a bit for each bin of n-grams
that tells whether their number is odd.  Two sets differ in at least as many
n-grams as their sketches in bits, so only pairs that can't be similar are left
out, and candidate groups do not merge by chance here either.

Equal sets are merged first.  What meets in a list forms a candidate group, and
exact overlaps are then counted inside each group, in blocks of bounded size.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskfold.llm.tables import stored
from riskfold.llm.words import hash_words, mix, shingles, split_words, text_slices, whole
from riskfold.operators.components import connected_components

SUBSET = 2
# Reading through one inverted list, in signatures written: lists of rare n-grams are short.
SCAN_COST = 4.0
# Word counts only order the n-grams, so a bounded table of the most frequent words will do.
FREQUENT_WORDS = 1 << 19
FREQUENT_IN_SLICE = 2
BLOCK_NGRAMS = 2_000_000
# Bytes in the smallest sketch.
LEAST_SKETCH = 8
# From this similarity on, parts of sets are the signatures: they hold seven n-grams or more on average.
PARTS_FROM = 90
# Sets in one class are dealt into the same number of parts; their sizes differ by this factor at most, or as similar sets do.
CLASS_WIDTH = 1.25
# One part more for each so many differences, so that sets with few empty parts need not list them.
SPARE_PARTS = 16
# Bands of sizes are this much wider than similar sets can differ, for rounding.
BAND_WIDTH = 1.001


def spare(n: int, percent: int) -> int:
    """How many of its ``n`` elements a set can lack in common with one that is similar to it."""
    return n - -(-n * percent // 100)


@lru_cache
def boundary(percent: int) -> int:
    """Largest set whose subsets cost no more than its inverted lists."""
    n = 1
    while (spare(n + 1, percent) + 2) * (spare(n + 1, percent) + 1) / 2 <= (1 + SCAN_COST) * (spare(n + 1, percent) + 1):
        n += 1
    return n


@lru_cache(maxsize=256)
def _pairs(n: int) -> tuple[np.ndarray, np.ndarray]:
    return np.triu_indices(n, 1)


def signatures(ngrams: np.ndarray, weights: np.ndarray, percent: int) -> np.ndarray:
    """What a set shares with at least one signature of every set similar to it."""
    n, limit = len(ngrams), boundary(percent)
    lacks = spare(n, percent)
    rare = ngrams[np.lexsort((ngrams, weights))[: lacks + SUBSET]]
    found = []
    if n == 1 or n > limit:
        found.append(rare[: lacks + 1])
    if n > 1 and n * percent <= limit * 100:
        i, j = _pairs(len(rare))
        found.append(mix(rare[i] * np.uint64(3) + mix(rare[j])))
    return np.concatenate(found)


@lru_cache
def size_classes(percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The largest size in each class, the most n-grams in which similar sets differ if the smaller is in it, and the spare parts."""
    largest = [1]
    while largest[-1] < 1 << 40:
        n = largest[-1]
        largest.append(max(n + 1, n * 100 // percent, int(n * CLASS_WIDTH)))
    sizes = np.array(largest)
    differ = sizes * (100 - percent) // percent
    return sizes, differ, -(-differ // SPARE_PARTS)


def part_signatures(ngrams: np.ndarray, bounds: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """What each set shares at least one of with every set similar to it, and the bounds of the sets.

    ``ngrams`` are the distinct n-grams of all sets, one set after another.  An
    empty part says little, so it is listed only by sets with more empty parts
    than there are spare ones: others have a full part in common.
    """
    largest, differ, spare = size_classes(percent)
    sizes = np.diff(bounds)
    own = np.searchsorted(largest, sizes)
    below = np.maximum(own - 1, 0)
    again = np.flatnonzero((own > 0) & (sizes * percent <= largest[below] * 100))
    # Every set is dealt once for its own class, and some once more for the class below.
    dealt = np.concatenate([np.flatnonzero(sizes), again])
    classes = np.concatenate([own[sizes > 0], below[again]])
    order = np.argsort(dealt, kind="stable")
    dealt, classes = dealt[order], classes[order]
    parts = differ[classes] + 1 + spare[classes]
    starts = np.cumsum(parts) - parts
    each = np.repeat(np.arange(len(dealt)), sizes[dealt])
    mixed = mix(ngrams[_gather(bounds[dealt], sizes[dealt])])
    slot = starts[each] + (mixed % parts[each].astype(np.uint64)).astype(np.int64)
    content = np.zeros(int(parts.sum()), np.uint64)
    np.add.at(content, slot, mix(mixed))
    of = np.repeat(np.arange(len(dealt)), parts)
    empty = np.bincount(slot, minlength=len(content)) == 0
    listed = ~empty | (np.bincount(of[empty], minlength=len(dealt)) > spare[classes])[of]
    place = (np.arange(len(content)) - starts[of]).astype(np.uint64) * np.uint64(1 << 8) + classes[of].astype(np.uint64)
    counts = np.bincount(dealt[of[listed]], minlength=len(sizes))
    return mix(content + mix(place))[listed], np.concatenate([[0], np.cumsum(counts)])


def sketch(ngrams: np.ndarray) -> bytes:
    """One bit for each bin of n-grams, set if their number is odd; there are as many bins as n-grams, or up to twice as many."""
    bins = max(8 * LEAST_SKETCH, 1 << (len(ngrams) - 1).bit_length())
    odd = np.bincount((ngrams % np.uint64(bins)).astype(np.int64), minlength=bins) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def possible_links(sizes: np.ndarray, sketches: list[bytes], percent: int) -> list[tuple[int, int]]:
    """Links that connect all sets connected by a similarity that their sketches allow."""
    widths, links = np.fromiter(map(len, sketches), np.int64, len(sketches)), []
    for width in np.unique(widths).tolist():
        # Wider sketches are folded to this width, unless their sets are too large to be similar.
        inside = np.flatnonzero((widths >= width) & (widths * percent < 200 * width))
        folded = [np.bitwise_xor.reduce(np.frombuffer(sketches[i], np.uint64).reshape(-1, width // 8), axis=0) for i in inside.tolist()]
        bits, n, left, todo = np.stack(folded), sizes[inside], np.arange(len(inside)), []
        while len(left):
            if not todo:
                todo, left = [left[0]], left[1:]
            a = todo.pop()
            differ = np.bitwise_count(bits[left] ^ bits[a]).sum(axis=1, dtype=np.int64)
            near = differ * (100 + percent) <= (100 - percent) * (n[left] + n[a])
            links += [(inside[a], inside[b]) for b in left[near]]
            todo, left = [*todo, *left[near]], left[~near]
    return links


def _ngram_sets(texts: pa.Array, size: int, known: np.ndarray, counts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The distinct n-grams of each text, and the count of the rarest word in each."""
    bounds, codes, vocabulary = split_words(pc.ascii_lower(texts))
    words = hash_words(vocabulary)
    at = np.minimum(np.searchsorted(known, words), max(0, len(known) - 1))
    count = np.where(known[at] == words, counts[at], 0) if len(known) else np.zeros(len(words), np.int64)
    hashes, count = words[codes], count[codes]
    grams = shingles(hashes, size)
    rarest = count[: len(grams)].copy()
    for i in range(1, size):
        np.minimum(rarest, count[i : i + len(grams)], out=rarest)
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if b - a >= size:
            distinct, first = np.unique(grams[a : b - size + 1], return_index=True)
            yield distinct, rarest[a : b - size + 1][first]
        else:
            yield (whole(hashes[a:b]) if b > a else np.empty(0, np.uint64)), np.zeros(min(1, b - a), np.int64)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, "text"):
        _, codes, vocabulary = split_words(pc.ascii_lower(batch.column("text")))
        counts = np.bincount(codes, minlength=len(vocabulary))
        often = np.flatnonzero(counts >= FREQUENT_IN_SLICE)
        if len(often):
            words = hash_words(vocabulary.take(pa.array(often)))
            yield pa.RecordBatch.from_pydict({"word": words.view(np.int64), "n": counts[often]})


def frequent_words(rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the most frequent words, sorted, and their counts; FREQUENT_WORDS of them at most."""
    found = stored(rows.select("text").mapInArrow(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")))
    # The least count, as a power of two, that few enough words reach.
    least, held = 64, 0
    for power, words in sorted(found.groupBy(F.floor(F.log2("n")).cast("long").alias("power")).count().collect(), reverse=True):
        held += words
        if held > FREQUENT_WORDS:
            break
        least = power
    top = found.where(F.floor(F.log2("n")) >= least).toArrow()
    words = top.column("word").to_numpy().view(np.uint64)
    order = np.argsort(words)
    return words[order], top.column("n").to_numpy()[order]


def _describe(size: int, percent: int, frequent) -> Callable:
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.empty(0, np.uint64)
        known, counts = frequent.value if frequent else (none, none)
        for batch in text_slices(batches, "text", 4 << 20):
            sets, weights = zip(*_ngram_sets(batch.column("text"), size, known, counts), strict=True)
            sizes = [len(ngrams) for ngrams in sets]
            digests = [hashlib.blake2b(ngrams.tobytes(), digest_size=16).digest() for ngrams in sets]
            if frequent:
                found = [signatures(s, w, percent) if len(s) else s for s, w in zip(sets, weights, strict=True)]
                flat, ends = np.concatenate(found), np.cumsum([0, *map(len, found)])
            else:
                flat, ends = part_signatures(np.concatenate(sets), np.cumsum([0, *sizes]), percent)
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat.view(np.int64)))
            sketches = pa.array([sketch(ngrams) if frequent and len(ngrams) else None for ngrams in sets], pa.binary())
            columns = [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), lists, sketches]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n", "set", "signatures", "sketch"])

    return describe


def _gather(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions of runs that begin at ``starts``, one after another."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


def spanning_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect all sets connected by similarity; every link joins two similar sets.

    A search goes from set to set and counts overlaps through the inverted lists
    of the sets not reached yet, so a dense group costs little more than one scan.
    """
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    owner, (_, gram) = np.repeat(np.arange(len(sets)), sizes), np.unique(np.concatenate(sets), return_inverse=True)
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    left, indexed, links = np.ones(len(sets), bool), 0, []
    lists = starts = lengths = np.empty(0, np.int64)
    for seed in range(len(sets)):
        if not left[seed]:
            continue
        left[seed], todo = False, [seed]
        while todo:
            rest = int(left.sum())
            if not rest:
                return links
            if not indexed or 2 * rest < indexed:
                indexed, inside = rest, left[owner]
                order = np.argsort(gram[inside], kind="stable")
                lists = owner[inside][order]
                lengths = np.bincount(gram[inside], minlength=gram.max() + 1)
                starts = np.cumsum(lengths) - lengths
            a = todo.pop()
            own = gram[bounds[a] : bounds[a + 1]]
            shared = np.bincount(lists[_gather(starts[own], lengths[own])], minlength=len(sets))
            near = np.flatnonzero(left & (100 * shared >= percent * (sizes[a] + sizes - shared)))
            left[near] = False
            links += [(a, b) for b in near.tolist()]
            todo += near.tolist()
    return links


def _compare_sketches(percent: int) -> Callable:
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("sets")
            bounds, (ids, sizes, sketches) = lists.offsets.to_numpy(), lists.values.flatten()
            ids, sizes, sketches, links = ids.to_numpy(), sizes.to_numpy(), sketches.to_pylist(), []
            for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                links += [(start + a, start + b) for a, b in possible_links(sizes[start:end], sketches[start:end], percent)]
            a, b = np.array(links, np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_pydict({"id": ids[a], "other": ids[b]})

    return compare


def _meeting_by_sketch(lists: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (id, other) that connect whatever may be similar in the lists (signature, id)."""
    # Similar sets share many lists, and those with the same members are compared once.
    members = lists.groupBy("signature").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    members = members.select(F.xxhash64("ids").alias("list"), "ids").distinct().select("list", F.explode("ids").alias("id"))
    sketched = members.join(sets.select("id", "n", "sketch"), "id").groupBy("list").agg(F.collect_list(F.struct("id", "n", "sketch")).alias("sets"))
    return sketched.select("sets").mapInArrow(_compare_sketches(percent), "id long, other long")


def _linker(size: int, percent: int) -> Callable:
    def link(rows: pd.DataFrame) -> pd.DataFrame:
        ids, none = rows["id"].to_numpy(), np.empty(0, np.uint64)
        texts = pa.RecordBatch.from_arrays([pa.array(rows["text"], pa.string())], ["text"])
        sets = [s for part in text_slices([texts], "text", 4 << 20) for s, _ in _ngram_sets(part.column("text"), size, none, none)]
        a, b = np.array(spanning_links(sets, percent), np.int64).reshape(-1, 2).T
        return pd.DataFrame({"a": ids[a], "b": ids[b]})

    return link


def similar_documents(docs: DataFrame, id_column: str, text_column: str, size: int = 3, percent: int = 90) -> DataFrame:
    """(id, n_shingles, component_id) of every row; documents link at a Jaccard similarity of ``percent`` or more.

    Words lie between ASCII white space, and A-Z count as lower case.  A text of
    fewer than ``size`` words is one n-gram; an empty or null text has none and
    links with nothing.  ``component_id`` is the smallest id that links lead to.
    Repeated rows each get a result, and rows that share an id are linked with
    each other.  Other columns are ignored.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_words(rows)) if percent < PARTS_FROM else None
    described = stored(rows.mapInArrow(_describe(size, percent, frequent), "id long, n long, set binary, signatures array<long>, sketch binary"))
    full = described.where("n > 0")
    first = full.groupBy("set").agg(F.min("id").alias("id"))
    distinct = full.join(first, ["set", "id"]).select("id", "n", "signatures", "sketch")

    # In order of size, neighbours in a list are linked unless their sizes alone rule similarity out.  Whatever lies
    # between two similar sets is close enough in size to both, so the links still lead from one to the other.
    by_size = Window.partitionBy("signature").orderBy("n", "id")
    lists = distinct.select("id", "n", F.explode("signatures").alias("signature")).withColumn("before", F.lag(F.struct("id", "n")).over(by_size))
    follows = F.col("before.n") * 100 >= F.col("n") * percent
    if frequent:
        lists = lists.withColumn("after", F.lead("n").over(by_size))
        leads = F.col("n") * 100 >= F.col("after") * percent
        meeting = _meeting_by_sketch(lists.where(follows | leads).select("signature", "id"), distinct, percent)
    else:
        meeting = lists.where(follows).select("id", F.col("before.id").alias("other"))
    candidates = connected_components(meeting).withColumnRenamed("component", "candidates")
    member = candidates.join(distinct.select("id", "n"), "id")
    # Similar sets have similar sizes, so a large group is divided by size: each set meets those of its own and the next band.
    total = member.groupBy("candidates").agg((F.sum("n") > BLOCK_NGRAMS).alias("large"))
    band = F.floor(F.ln("n") / F.lit(BAND_WIDTH * math.log(100 / percent))).cast("long") if percent < 100 else F.col("n")
    cells = F.explode(F.when(F.col("large"), F.array(band, band - 1)).otherwise(F.array(F.lit(0).cast("long"))))
    member = member.join(total, "candidates").select("id", "candidates", "n", cells.alias("cell"))
    blocks = member.groupBy("candidates", "cell").agg(F.ceil(F.sum("n") / BLOCK_NGRAMS).alias("blocks"))
    wanted = member.join(blocks, ["candidates", "cell"]).select("id", "candidates", "cell", "blocks")
    # A group of several blocks is compared block by block: each text goes to every pair of blocks that has its own.
    # Texts are smaller to move than the n-grams made from them.
    own, other = F.pmod(F.xxhash64("id"), "blocks"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    pairs = rows.join(wanted, "id").withColumn("own", own).withColumn("other", other)
    pairs = pairs.select("candidates", "cell", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "id", "text")
    links = pairs.groupBy("candidates", "cell", "i", "j").applyInPandas(_linker(size, percent), "a long, b long")
    copies = full.select("id", "set").join(first.withColumnRenamed("id", "same"), "set").where("id <> same").select("id", "same")
    components = connected_components(links.union(copies))
    return described.join(components, "id", "left").select("id", F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))
