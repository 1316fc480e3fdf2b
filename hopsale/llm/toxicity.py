"""Toxicity scores: logistic regression over hashed word n-grams and skip-grams.

The model is learnt example by example with FTRL-proximal: each coordinate has its own learning
rate, and the L1 term keeps most weights at exactly zero. What remains is a short
list of weights that is small enough to send to every executor.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopsale.llm.sampling import labelled_sample

WORD = re.compile(r"\w+")
HASH_BITS = 20
MOST_HASHES = 100_000
ROWS_AT_ONCE = 1000
NEXT, SKIP = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
SPREAD = np.uint64(0xFF51AFD7ED558CCD)


class WordHashes(dict):
    def __missing__(self, word: str) -> int:
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


_hashes = WordHashes()


def features(text: str) -> np.ndarray:
    """Distinct hashed words, word pairs, and pairs that skip one word."""
    words = WORD.findall(text.lower())
    h = np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))
    if len(_hashes) > MOST_HASHES:
        _hashes.clear()
    parts = (h, h[:-1] * NEXT + h[1:], h[:-2] * SKIP + h[2:])
    return np.unique((np.concatenate(parts) * SPREAD >> np.uint64(64 - HASH_BITS)).astype(np.int32))


class ToxicityModel(NamedTuple):
    """Non-zero weights by feature, and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float


def sigmoid(x: float) -> float:
    return 1 / (1 + np.exp(-min(max(x, -35.0), 35.0)))


def ftrl(examples: list[tuple[np.ndarray, int]], alpha: float = 1.0, beta: float = 1.0,
         l1: float = 12.0, l2: float = 1.0, passes: int = 10) -> ToxicityModel:
    """FTRL-proximal over (features, label), in the given order."""
    z, n = np.zeros(1 << HASH_BITS), np.zeros(1 << HASH_BITS)
    zb = nb = 0.0  # of the intercept, which is not regularised

    def weight(z, n):
        return np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((beta + np.sqrt(n)) / alpha + l2))

    for at, label in chain.from_iterable(repeat(examples, passes)):
        own, seen, wb = weight(z[at], n[at]), n[at], -zb * alpha / (beta + nb ** 0.5)
        g = sigmoid(own.sum() + wb) - label
        z[at] += g - (np.sqrt(seen + g * g) - np.sqrt(seen)) / alpha * own
        n[at] += g * g
        zb += g - ((nb + g * g) ** 0.5 - nb ** 0.5) / alpha * wb
        nb += g * g
    w = weight(z, n)
    kept = np.flatnonzero(w)
    return ToxicityModel(kept.astype(np.int32), w[kept], -zb * alpha / (beta + nb ** 0.5))


def fit_toxicity(documents: DataFrame, labels: DataFrame, label: str = "toxic", per_class: int = 6_000,
                 key: str = "doc_id", text: str = "text") -> ToxicityModel:
    """Learn from up to ``per_class`` labelled documents of either class.

    The sample's bound also bounds the one task that learns and the model that comes
    back. If it changes the classes' shares, the intercept is set back to the shares of
    all labels, so scores mean the same whatever the number of labels. Without labelled documents every text scores 0.5.
    A document that repeats counts once.
    """

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = []
        for batch in (b.slice(at, ROWS_AT_ONCE) for b in batches for at in range(0, len(b), ROWS_AT_ONCE)):
            own = [features(x) for x in batch.column(0).to_pylist()]
            ends = np.cumsum([len(x) for x in own])  # one array for all leaves no gaps between small ones in memory
            examples += zip(np.split(np.concatenate(own), ends[:-1]), batch.column(1).to_pylist())
        model = ftrl(examples)
        yield pa.record_batch([pa.array(np.r_[model.features, -1].astype(np.int32)),
                               pa.array(np.r_[model.weights, model.intercept])], names=["feature", "weight"])

    rows = labelled_sample(documents, labels, label, per_class, key, text).mapInArrow(
        fit, "feature int, weight double").toArrow()
    at, weights = rows.column("feature").to_numpy(), rows.column("weight").to_numpy()
    counts = {row[0]: row[1] for row in labels.where(F.col(label).isin(0, 1)).groupBy(label).count().collect()}
    dropped = {value: math.log(n / min(n, per_class)) for value, n in counts.items()}
    return ToxicityModel(at[at >= 0], weights[at >= 0],
                         float(weights[at < 0].sum()) + dropped.get(1, 0.0) - dropped.get(0, 0.0))


@lru_cache(maxsize=1)
def _dense(at: bytes, weights: bytes) -> np.ndarray:
    table = np.zeros(1 << HASH_BITS, np.float32)
    table[np.frombuffer(at, np.int32)] = np.frombuffer(weights, np.float64)
    return table


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Score of each whole text from 0 to 1; higher means toxic is likelier.

    Null and empty texts have no features and get the score of the intercept.
    """
    at, weights = model.features.tobytes(), model.weights.tobytes()

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        table = _dense(at, weights)
        return pa.array([float(sigmoid(table[features(x or "")].sum() + model.intercept))
                         for x in texts.to_pylist()], pa.float64())

    return score(text)
