"""Toxicity of texts by a classifier that does not mind who a text is about.

A logistic model over the words of a text and their first letters learns from labelled documents.  Where a
labelled text names a group of people, a counterfactual is made by putting another
group of the same kind in its place; training penalises any difference between the
two scores.  So a group's name cannot turn into a sign of toxicity just because
toxic texts mention it more often.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskfold.llm.words import hash_words, split_words, text_slices

# Names of groups; those in one line can stand for each other.
IDENTITY_TERMS = (
    ("christian", "jewish", "muslim", "hindu", "buddhist", "atheist"),
    ("christians", "jews", "muslims", "hindus", "buddhists", "atheists"),
    ("women", "men"),
    ("woman", "man"),
    ("gay", "lesbian", "straight", "bisexual", "transgender"),
    ("black", "white", "asian", "latino", "arab"),
    ("immigrant", "native", "refugee", "foreigner"),
)
# The model is fitted on this many labelled documents at most, chosen by a hash of their ids.
TRAINED_DOCUMENTS = 10_000
# Words that begin with the same letters share a feature for each of these lengths.
STEMS = (4, 6)
# A feature takes part if its share of toxic texts is off by this many standard errors.
SIGNIFICANCE = 5.0
MIN_DOCUMENTS = 5
RIDGE = 1e-4
COUNTERFACTUAL_PENALTY = 10.0


def word_features(words: pa.Array) -> np.ndarray:
    """Hashes of each word and of its first letters, which related words share; case and punctuation do not matter."""
    plain = pc.replace_substring_regex(pc.utf8_lower(words), pattern=r"[^\pL\pM\pN]+", replacement="")
    starts = [pc.binary_join_element_wise(pc.utf8_slice_codeunits(plain, 0, n), "-", "") for n in STEMS]
    return np.stack([hash_words(x) for x in (plain, *starts)], axis=1)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, "text"):
        bounds, codes, vocabulary = split_words(batch.column("text"))
        features = word_features(vocabulary)
        sets = [np.unique(features[np.unique(codes[a:b])]).view(np.int64) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(sets, pa.list_(pa.int64()))], ["label", "features"])


class Classifier:
    """Feature hashes, sorted, with their weights, and the score of a text without any of them."""

    def __init__(self, features: np.ndarray, weights: np.ndarray, bias: float):
        self.features, self.weights, self.bias = features, weights, bias

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability of toxicity for each text; a feature counts once per text."""
        bounds, codes, vocabulary = split_words(texts)
        total, n = np.full(len(texts), self.bias), len(self.features)
        if n and len(codes):
            found = word_features(vocabulary)
            at = np.minimum(np.searchsorted(self.features, found), n - 1)
            known = self.features[at] == found
            hit = np.flatnonzero(known.any(axis=1)[codes])
            text = np.searchsorted(bounds, hit, "right") - 1
            pairs = (text[:, None] * n + at[codes[hit]])[known[codes[hit]]]
            once = np.unique(pairs)
            np.add.at(total, once // n, self.weights[once % n])
        return 1 / (1 + np.exp(-np.clip(total, -500, 500)))


def swaps(sets: Sequence[np.ndarray], terms: Sequence[Sequence[str]]) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """(text, features of the name it has, features of the name put in its place) for every text that names a group."""
    return [
        (i, line[k], other)
        for line in map(word_features, map(pa.array, terms))
        for i, features in enumerate(sets)
        for k in np.flatnonzero(np.isin(line[:, 0], features)).tolist()
        for other in np.delete(line, k, axis=0)
    ]


def fit(sets: list[np.ndarray], labels: np.ndarray, terms: Sequence[Sequence[str]] = IDENTITY_TERMS, penalty: float = COUNTERFACTUAL_PENALTY) -> Classifier:
    """Fit on the distinct feature hashes and 0/1 labels of some texts."""
    if not len(labels) or labels.min() == labels.max():
        share = (labels.sum() + 0.5) / (len(labels) + 1)
        return Classifier(np.empty(0, np.uint64), np.empty(0), float(np.log(share / (1 - share))) if len(labels) else 0.0)
    vocabulary, inverse, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner, base = np.repeat(np.arange(len(sets)), [len(s) for s in sets]), labels.mean()
    toxic = np.bincount(inverse, weights=labels[owner], minlength=len(vocabulary))
    off = np.abs(toxic - counts * base) / np.sqrt(counts * base * (1 - base))
    named = np.isin(vocabulary, np.concatenate([word_features(pa.array(line)).ravel() for line in terms]) if terms else [])
    chosen = np.flatnonzero(((off >= SIGNIFICANCE) & (counts >= MIN_DOCUMENTS)) | named)
    column = np.full(len(vocabulary), -1)
    column[chosen] = np.arange(len(chosen))
    x = np.zeros((len(sets), len(chosen) + 1))
    x[:, -1] = 1
    used = column[inverse] >= 0
    x[owner[used], column[inverse[used]]] = 1
    # What a swap changes in a text's features; a name that no text has stays without weight.
    place = dict(zip(vocabulary[chosen].tolist(), range(len(chosen)), strict=True))
    pairs = swaps(sets, terms)
    change = np.zeros((len(chosen) + 1,) * 2)
    for text, name, other in pairs:
        row = np.zeros(len(chosen) + 1)
        row[[place[f] for f in np.setdiff1d(name, other).tolist()]] = -1
        added = [place[f] for f in np.setdiff1d(other, name).tolist() if f in place]
        row[added] = 1 - x[text, added]
        moved = np.flatnonzero(row)
        change[np.ix_(moved, moved)] += np.outer(row[moved], row[moved])
    ridge = np.diag(np.append(np.full(len(chosen), RIDGE * len(labels)), 0.0)) + penalty * len(labels) / max(1, len(pairs)) * change
    w = np.zeros(x.shape[1])
    for _ in range(50):  # Newton steps
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p) + 1e-9)[:, None]).T @ x + ridge, x.T @ (labels - p) - ridge @ w)
        w += step * min(1.0, 5 / max(np.abs(step).max(), 1e-12))
        if np.abs(step).max() < 1e-6:
            break
    return Classifier(vocabulary[chosen], w[:-1], float(w[-1]))


def train(docs: DataFrame, labels: DataFrame) -> Classifier:
    """Fit on (id, text) documents and their (id, label) labels, up to TRAINED_DOCUMENTS of them."""
    sample = labels.where("id is not null and label in (0, 1)").orderBy(F.xxhash64("id"), "id").limit(TRAINED_DOCUMENTS)
    # At most that many ids, so they can go to every task.
    rows = docs.join(F.broadcast(sample.select("id", F.col("label").cast("long"))), "id").select("label", "text")
    found = rows.mapInArrow(_features, "label long, features array<long>").toArrow()
    features = found.column("features").combine_chunks()
    flat, ends = features.values.to_numpy().view(np.uint64), features.offsets.to_numpy()
    return fit([flat[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)], found.column("label").to_numpy().astype(np.float64))


def _scorer(model) -> Callable:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(model.value.score(batch.column("text")))], ["id", "score"])

    return score


def score_toxicity(docs: DataFrame, id_column: str, text_column: str, labels: DataFrame) -> DataFrame:
    """(id, score) of every row, from 0 to 1; ``labels`` has id and label (1: toxic).

    Null and empty texts get the score of a text without telling words.  Without
    labels of both kinds every text gets the same score.  Repeated rows each get a
    score, and other columns are ignored.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    model = docs.sparkSession.sparkContext.broadcast(train(rows, labels))
    return rows.mapInArrow(_scorer(model), "id long, score double")
