"""Document quality: random-indexing word vectors, pooled and scored by a small network.

1. **Word vectors.** Every word has a fixed sparse random index vector derived
   from its hash. A word's vector is the sum of the index vectors of its left and
   right neighbours over all documents, so words used alike have like vectors.
   Words share a fixed number of vectors by hash, which bounds the model whatever
   the vocabulary.
2. **Pooling.** A document is the mean vector of its words, the mean of their
   index vectors, and the shares of words that repeat the word one to four before.
3. **Network.** Two numpy layers, trained on a bounded sample of labelled
   documents; a temperature fitted on a part of the sample that the training did
   not see makes the scores probabilities.

A NULL text counts as empty. An empty text pools to the zero vector and gets the
score the network gives that. Repeated rows get equal scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layerwise.llm.words import slabs, word_hashes

WORD_VECTORS = 4096
DIMENSIONS = 64
# Labelled documents the network learns from; fewer are all used.
MAX_TRAINING_ROWS = 40_000

_SLICE = 64  # word vectors per shuffled row
_LAGS = (1, 2, 3, 4)
_WIDTH = 2 * DIMENSIONS + len(_LAGS)


def _index_entries(hashes: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """The two non-zero dimensions of each word's index vector, with their signs."""
    entries = []
    for shift in (20, 40):
        h = hashes >> np.uint64(shift)
        entries.append(((h % np.uint64(DIMENSIONS)).astype(np.int64), np.where(h & np.uint64(1 << 12), 1.0, -1.0)))
    return entries


def _vector_of(hashes: np.ndarray) -> np.ndarray:
    return (hashes % np.uint64(WORD_VECTORS)).astype(np.int64)


def context_sums(texts: Iterator[list[bytes | None]]) -> np.ndarray:
    """Sum the index vectors of both neighbours of every word, by the word's vector number."""
    total = np.zeros(WORD_VECTORS * DIMENSIONS)
    for batch in texts:
        for _, starts, slab in slabs(batch):
            hashes, at = word_hashes(slab)
            text = np.searchsorted(starts, at, side="right")
            near = np.flatnonzero(text[1:] == text[:-1])
            row = _vector_of(hashes) * DIMENSIONS
            for dims, signs in _index_entries(hashes):
                for word, neighbour in ((near, near + 1), (near + 1, near)):
                    total += np.bincount(row[word] + dims[neighbour], signs[neighbour], len(total))
    return total.reshape(WORD_VECTORS, DIMENSIONS)


def pool(texts: list[bytes | None], vectors: np.ndarray) -> np.ndarray:
    """One feature row per text: mean word vector, mean index vector, shares of close repeats."""
    sums = np.zeros((len(texts), _WIDTH))
    counts = np.zeros(len(texts))
    for rows, starts, slab in slabs(texts):
        hashes, at = word_hashes(slab)
        part = np.searchsorted(starts, at, side="right") - 1
        n = np.bincount(part, minlength=len(rows))
        full = n > 0
        if not full.any():
            continue
        first = np.concatenate(([0], np.cumsum(n)[:-1]))[full]
        pooled = np.zeros((len(rows), _WIDTH))
        pooled[full, :DIMENSIONS] = np.add.reduceat(vectors[_vector_of(hashes)], first, axis=0)
        for dims, signs in _index_entries(hashes):
            flat = np.bincount(part * DIMENSIONS + dims, signs, len(rows) * DIMENSIONS)
            pooled[:, DIMENSIONS : 2 * DIMENSIONS] += flat.reshape(len(rows), DIMENSIONS)
        for i, lag in enumerate(_LAGS):
            again = (hashes[lag:] == hashes[:-lag]) & (part[lag:] == part[:-lag])
            pooled[:, 2 * DIMENSIONS + i] = np.bincount(part[lag:], again, len(rows))
        np.add.at(sums, rows, pooled)
        np.add.at(counts, rows, n)
    return (sums / np.maximum(counts, 1)[:, None]).astype(np.float32)


@dataclass
class Network:
    """Standardised inputs, one hidden layer, and a temperature on the output."""

    mean: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    output: np.ndarray
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        h = np.maximum(_with_one((x - self.mean) / self.scale) @ self.hidden, 0)
        return _with_one(h) @ self.output

    def scores(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -40, 40)))


def _with_one(x: np.ndarray) -> np.ndarray:
    return np.hstack((x, np.ones((len(x), 1), x.dtype)))


def train(x: np.ndarray, y: np.ndarray, hidden: int = 32, steps: int = 4000, seed: int = 7) -> Network:
    """Fit by Adam on four fifths of the rows and set the temperature on the rest.

    Scores estimate the probability of label 1. Without rows every score is one half.
    """
    rng = np.random.default_rng(seed)
    x, y = x.astype(np.float64), y.astype(np.float64)
    net = Network(np.zeros(_WIDTH), np.ones(_WIDTH), rng.normal(0, _WIDTH**-0.5, (_WIDTH + 1, hidden)), np.zeros(hidden + 1))
    if not len(x):
        return net
    order = rng.permutation(len(x))
    held, fit = order[: len(x) // 5], order[len(x) // 5 :]
    net.mean, net.scale = x[fit].mean(0), x[fit].std(0) + 1e-3
    net.output = rng.normal(0, hidden**-0.5, hidden + 1)
    weights = [net.hidden, net.output]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    step = 0
    for _ in range(-(-steps * 256 // len(fit))):
        for rows in np.array_split(rng.permutation(fit), max(1, len(fit) // 256)):
            step += 1
            inputs = _with_one((x[rows] - net.mean) / net.scale)
            raw = inputs @ net.hidden
            h = _with_one(np.maximum(raw, 0))
            error = (1 / (1 + np.exp(-np.clip(h @ net.output, -40, 40))) - y[rows]) / len(rows)
            back = np.outer(error, net.output[:-1]) * (raw > 0)
            for i, gradient in enumerate((inputs.T @ back, h.T @ error)):
                gradient = gradient + 1e-4 * weights[i]
                first[i] += 0.1 * (gradient - first[i])
                second[i] += 0.001 * (gradient**2 - second[i])
                weights[i] -= 0.003 * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
    if len(held):
        margins = np.where(y[held] == 1, 1, -1) * net.logits(x[held])
        net.temperature = float(min(np.geomspace(0.25, 16, 49), key=lambda t: np.logaddexp(0, -margins / t).mean()))
    return net


def word_vectors(docs: DataFrame) -> np.ndarray:
    """Random-indexing vectors from the ``text`` of all documents, of unit length or zero.

    Tasks add up their own texts first, so the shuffle carries one fixed-size
    model per task and the driver receives one in all.
    """

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = context_sums(b.column(0).to_pylist() for b in batches).astype(np.int32)
        yield _slices({at: sums[at : at + _SLICE].tobytes() for at in range(0, WORD_VECTORS, _SLICE)})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for at, sums in zip(*(c.to_pylist() for c in batch.columns)):
                total[at] = total.get(at, 0) + np.frombuffer(sums, np.int32 if len(sums) == _SLICE * DIMENSIONS * 4 else np.int64)
        yield _slices({at: sums.astype(np.int64).tobytes() for at, sums in total.items()})

    parts = docs.select(F.col("text").cast("binary")).mapInArrow(gather, "at int, sums binary")
    rows = parts.repartition(F.col("at")).mapInArrow(add, "at int, sums binary").collect()
    vectors = np.zeros((WORD_VECTORS, DIMENSIONS))
    for row in rows:
        vectors[row.at : row.at + _SLICE] = np.frombuffer(row.sums, np.int64).reshape(_SLICE, DIMENSIONS)
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)).astype(np.float32)


def _slices(sums: dict[int, bytes]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(sums.keys(), pa.int32()), pa.array(sums.values(), pa.binary())], ["at", "sums"])


def fit_quality(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, Network]:
    """Learn word vectors from all ``docs`` and the network from ``labels`` (``doc_id``, ``quality`` 0 or 1).

    The network sees at most ``MAX_TRAINING_ROWS`` labelled documents, chosen by
    a hash of their id. Labels other than 0 and 1 are left out.
    """
    vectors = word_vectors(docs)
    sample = (
        labels.filter(F.col("quality").isin(0, 1))
        .select("doc_id", F.col("quality").cast("double").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label")
        .limit(MAX_TRAINING_ROWS)
    )

    @F.pandas_udf("binary")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series([x.tobytes() for x in pool(texts.tolist(), vectors)])

    # The sample's size is bounded above, so sending it to every task is safe.
    rows = (
        docs.select("doc_id", F.col("text").cast("binary").alias("text"))
        .join(F.broadcast(sample), "doc_id")
        .select("doc_id", "label", features("text").alias("x"))
        .collect()
    )
    rows.sort(key=lambda r: (r.doc_id, r.label, r.x))
    x = np.frombuffer(b"".join(r.x for r in rows), np.float32).reshape(-1, _WIDTH)
    return vectors, train(x, np.array([r.label for r in rows]))


def quality_score(text: Column, model: tuple[np.ndarray, Network]) -> Column:
    """The probability, 0 to 1, that a text is of good quality."""
    vectors, network = model

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(network.scores(pool(texts.tolist(), vectors)), dtype="float64")

    return score(text.cast("binary"))
