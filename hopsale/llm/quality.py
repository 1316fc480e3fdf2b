"""Quality scores from how well good and bad examples help to compress a text.

One Zstandard dictionary is built from good texts and one from bad. A text that
resembles the good ones becomes smaller with their dictionary. The difference of
the two sizes, over the text's own size, is calibrated to a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopsale.llm.sampling import labelled_sample

DICTIONARY_BYTES = 1 << 17
BLOCK_BYTES = 1 << 9
LEVEL = 3


class QualityModel(NamedTuple):
    good: bytes
    bad: bytes
    slope: float
    intercept: float


UNDECIDED = QualityModel(b"", b"", 0.0, 0.0)


def blocks(text: bytes) -> list[bytes]:
    """A long text would outgrow the dictionaries' influence, so it is measured in blocks."""
    return [text[at:at + BLOCK_BYTES] for at in range(0, len(text), BLOCK_BYTES)]


@lru_cache(maxsize=1)
def compressors(good: bytes, bad: bytes) -> tuple:
    def compressor(data: bytes) -> zstandard.ZstdCompressor:
        trained = zstandard.ZstdCompressionDict(data)
        trained.precompute_compress(level=LEVEL)
        return zstandard.ZstdCompressor(level=LEVEL, dict_data=trained, write_checksum=False,
                                        write_content_size=False, write_dict_id=False)

    return compressor(good).compress, compressor(bad).compress


def size_difference(text: bytes, good, bad) -> float:
    """Bytes saved per byte of text; positive if the good examples' dictionary helps more."""
    return sum(len(bad(block)) - len(good(block)) for block in blocks(text)) / max(1, len(text))


def calibrated(x: np.ndarray, y: np.ndarray, rounds: int = 50) -> tuple[float, float]:
    """Slope and intercept of a logistic curve through (x, y), by Newton's method.

    Both classes weigh the same, so the scores don't depend on how many of each were labelled.
    """
    a = np.c_[x, np.ones(len(x))]
    weight = np.where(y > 0, 0.5 / max(1, y.sum()), 0.5 / max(1, (1 - y).sum())) * len(y)
    w, ridge = np.zeros(2), np.diag([1e-4, 1e-4])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(a @ w, -35, 35)))
        step = np.linalg.solve((a * (weight * p * (1 - p))[:, None]).T @ a + ridge, a.T @ (weight * (y - p)) - ridge @ w)
        w += np.clip(step, -20, 20)
        if np.abs(step).max(initial=0) < 1e-9:
            break
    return float(w[0]), float(w[1])


def fit_model(texts: list[bytes], labels: list[int]) -> QualityModel:
    """Dictionaries from every other text of either class, calibration on the rest.

    A class with too little text for a dictionary leaves the model undecided.
    """
    seen, built, held = {0: 0, 1: 0}, {0: [], 1: []}, []
    for text, label in zip(texts, labels):
        seen[label] += 1
        if seen[label] % 2:
            built[label] += blocks(text)
        else:
            held.append((text, label))
    try:
        bad, good = (zstandard.train_dictionary(DICTIONARY_BYTES, built[label]).as_bytes() for label in (0, 1))
    except zstandard.ZstdError:  # too few examples to find common strings in
        return UNDECIDED
    measure = compressors(good, bad)
    x = np.array([size_difference(text, *measure) for text, _ in held])
    slope, intercept = calibrated(x, np.array([label for _, label in held], float))
    return QualityModel(good, bad, slope, intercept)


def fit_quality(documents: DataFrame, labels: DataFrame, label: str = "quality", per_class: int = 4_000,
                key: str = "doc_id", text: str = "text") -> QualityModel:
    """Learn from up to ``per_class`` labelled documents of either class.

    The sample's bound also bounds the one task that learns. If a class has
    no labelled documents, or too few to build a dictionary from, every text scores 0.5.
    A document that repeats counts once.
    """

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [(x.encode(), y) for batch in batches
                for x, y in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())]
        model = fit_model([x for x, _ in rows], [y for _, y in rows])
        yield pa.record_batch([pa.array([v]) for v in model], names=list(QualityModel._fields))

    rows = labelled_sample(documents, labels, label, per_class, key, text).mapInArrow(
        fit, "good binary, bad binary, slope double, intercept double").collect()
    return QualityModel(*(bytes(v) if isinstance(v, (bytes, bytearray)) else v for v in rows[0])) if rows else UNDECIDED


def quality(text: Column, model: QualityModel) -> Column:
    """Score of each whole text from 0 to 1; higher means good quality is likelier.

    Null and empty texts have no size difference and get the score of the intercept.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        measure = compressors(model.good, model.bad)
        x = np.array([size_difference((t or "").encode(), *measure) for t in texts.to_pylist()])
        return pa.array(1 / (1 + np.exp(-np.clip(model.slope * x + model.intercept, -35, 35))))

    return score(text)
