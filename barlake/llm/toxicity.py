"""Toxicity of texts: logistic regression over hashed word features, trained by FTRL-proximal.

A text's features are its words and their beginnings, pairs of neighbouring words and
pairs of words with one between them, each hashed to a coordinate. Their values are
frequencies, so long texts score as short ones do. FTRL-proximal gives every coordinate a
learning rate of its own, and its L1 term keeps all but the telling ones at zero. So the
model is a short list of weights, which every executor gets.

Training reads a sample of labelled rows whose size is a parameter; scoring reads every
text whole. A null or empty text has no features, and its score is the model's base rate.
Repeated texts get equal scores. Without labelled rows every score is 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.llm.words import LETTERS, chunks, combine, mix, release_memory, word_bounds, word_hashes

#: Coordinates that features are hashed to, as a power of 2.
BITS = 20
#: Labelled rows that training reads at most.
SAMPLE_ROWS = 16_384
#: Lengths in bytes of the word beginnings that are features too: inflected and compounded words share them.
STEMS = (4, 5, 6, 7)
#: Features count per so many words of their text; a text of fewer than SHORT words counts as one of SHORT.
PER_WORDS, SHORT = 50.0, 25
#: Bytes of text whose features are made at once; they take some hundred times as much memory.
_AT_ONCE = 256 << 10


@dataclass(frozen=True)
class Settings:
    """FTRL-proximal's learning rate (alpha, beta), its penalties, and passes over the sample."""

    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 1.0
    l2: float = 1.0
    passes: int = 4


@dataclass(frozen=True)
class Model:
    """Coordinates with weights other than zero, and the base rate's log odds."""

    coordinates: np.ndarray
    weights: np.ndarray
    bias: float


def _features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text index and coordinate of every feature, repeats included, and the words of each text."""
    starts, ends, first = word_bounds(data, offsets, LETTERS)
    counts = np.diff(first)
    owner = np.repeat(np.arange(len(counts)), counts)
    words = word_hashes(data, starts, ends)
    skips = mix(words[:-2] * np.uint64(0x9FB21C651E98DF25) + words[2:])
    near, far = owner[:-1] == owner[1:], owner[:-2] == owner[2:]
    hashes, owners = [words, combine(words, 2)[near], skips[far]], [owner, owner[:-1][near], owner[:-2][far]]
    for length in STEMS:
        longer = ends - starts > length
        hashes.append(word_hashes(data, starts[longer], starts[longer] + length) + np.uint64(length))
        owners.append(owner[longer])
    return np.concatenate(owners), (mix(np.concatenate(hashes)) >> np.uint64(64 - BITS)).astype(np.int64), counts


def _values(owners: np.ndarray, coordinates: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text index, coordinate and value of each text's distinct features: how often it has one per ``PER_WORDS`` words."""
    both, repeats = np.unique((owners << BITS) | coordinates, return_counts=True)
    owners = both >> BITS
    return owners, both & ((1 << BITS) - 1), repeats * (PER_WORDS / np.maximum(counts[owners], SHORT))


def fit(texts: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, settings: Settings = Settings()) -> Model:
    """Train on texts, each given as its distinct coordinates and their values, in their order."""
    z, n, bias = np.zeros(1 << BITS), np.zeros(1 << BITS), np.zeros(2)

    def weights(z: np.ndarray, n: np.ndarray, l1: float) -> np.ndarray:
        shrunk = np.sign(z) * np.maximum(np.abs(z) - l1, 0.0)
        return -shrunk / ((settings.beta + np.sqrt(n)) / settings.alpha + settings.l2)

    for _ in range(settings.passes):
        for (at, values), label in zip(texts, labels):
            seen = n[at]
            w, b = weights(z[at], seen, settings.l1), weights(bias[0], bias[1], 0.0)
            error = 1.0 / (1.0 + np.exp(-np.clip(w @ values + b, -35.0, 35.0))) - label
            slope = error * values
            z[at] += slope - (np.sqrt(seen + slope**2) - np.sqrt(seen)) / settings.alpha * w
            n[at] += slope**2
            bias += error - (np.sqrt(bias[1] + error**2) - np.sqrt(bias[1])) / settings.alpha * b, error**2
    w = weights(z, n, settings.l1)
    kept = np.flatnonzero(w)
    return Model(kept, w[kept], float(weights(bias[0], bias[1], 0.0)))


def _fit_batches(batches: Iterator[pa.RecordBatch], settings: Settings) -> Iterator[pa.RecordBatch]:
    """Train on the rows of one partition; the model is its result, the bias at coordinate -1."""
    texts: list[tuple[np.ndarray, np.ndarray]] = []
    labels: list[float] = []
    for batch in batches:
        labels += batch.column("label").to_pylist()
        for first, last, data, offsets in chunks(batch.column("text"), _AT_ONCE):
            owners, coordinates, values = _values(*_features(data, offsets))
            edges = np.searchsorted(owners, np.arange(1, last - first))
            texts += zip(np.split(coordinates.astype(np.int32), edges), np.split(values.astype(np.float32), edges))
    if texts:
        model = fit(texts, np.array(labels), settings)
        texts.clear()
        release_memory()
        coordinates = np.append(model.coordinates, -1)
        yield pa.RecordBatch.from_pydict({"coordinate": coordinates, "weight": np.append(model.weights, model.bias)})


def train(labelled: DataFrame, settings: Settings = Settings(), text: str = "text", label: str = "label") -> Model:
    """Fit the model to a sample of labelled texts (label 1 is toxic, 0 is not).

    The caller bounds the sample, as :func:`sample_labels` does: one task holds its features.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(label).cast("double").alias("label")).where("label is not null")
    ordered = rows.repartition(1).sortWithinPartitions(F.xxhash64("text"), "label")
    found = ordered.mapInArrow(lambda batches: _fit_batches(batches, settings), "coordinate bigint, weight double").toPandas()
    bias = found.loc[found.coordinate < 0, "weight"]
    kept = found[found.coordinate >= 0]
    return Model(kept.coordinate.to_numpy(), kept.weight.to_numpy(), float(bias.iloc[0]) if len(bias) else -np.inf)


def sample_labels(labels: DataFrame, doc_id: str = "doc_id", label: str = "toxic", rows: int = SAMPLE_ROWS) -> DataFrame:
    """At most ``rows`` labelled ids, chosen by a hash of the id."""
    known = labels.select(F.col(doc_id).alias("doc_id"), F.col(label).alias("label")).where("doc_id is not null and label is not null")
    return known.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(rows)


def train_on_labels(documents: DataFrame, labels: DataFrame, settings: Settings = Settings(), rows: int = SAMPLE_ROWS) -> Model:
    """Fit the model to documents (doc_id, text) by a table of labels (doc_id, toxic)."""
    sample = sample_labels(labels, rows=rows)
    return train(documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id"), settings)


def _score(texts: pa.Array, model: Model) -> pa.Array:
    table = np.zeros(1 << BITS)
    table[model.coordinates] = model.weights
    telling = table != 0
    odds = np.full(len(texts), model.bias)
    for first, last, data, offsets in chunks(texts, _AT_ONCE):
        owners, coordinates, counts = _features(data, offsets)
        kept = telling[coordinates]
        owners, coordinates, values = _values(owners[kept], coordinates[kept], counts)
        odds[first:last] += np.bincount(owners, table[coordinates] * values, last - first)
    with np.errstate(over="ignore"):
        return pa.array(1.0 / (1.0 + np.exp(-odds)))


def toxicity(model: Model, text: Column) -> Column:
    """The probability, by the model, that each text is toxic. The model's few weights travel with the function."""
    return F.arrow_udf(lambda texts: _score(texts, model), "double")(text)
