"""Small documents made up for the tests, odd ones included."""

from __future__ import annotations

import os
import random

import pytest

COLUMNS = "doc_id bigint, text string, key string, hash bigint, label int, score double"


def words(seed: int, n: int, vocabulary: int = 400) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


def documents(spark, texts, ids=None):
    """Documents whose other columns clash with names that operators use."""
    ids = range(len(texts)) if ids is None else ids
    return spark.createDataFrame([(i, t, "k", 1, 2, None) for i, t in zip(ids, texts)], COLUMNS)


ODD_TEXTS = [
    None, "", " \n\t ", "one", "two words", "two words", "It's  12\n\n o'clock\t\t! x \x1c y", "漢字 🎉🎉 é é ΑΣ ΑΣ.",
    "before  <|endoftext|> after <|startoftext|>\n", "a" * 3000, words(1, 3000), words(1, 3000), words(2, 700) + "\n", "  lead and trail  ",
]


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Null, empty, long and repeated texts, with a null and a repeated id."""
    ids = [None, 3, 2, 5, 5, 5, 9, 12, 11, 20, 14, 15, 16, 40]
    return documents(spark, ODD_TEXTS, ids).repartition(3).checkpoint()


@pytest.fixture(scope="session")
def no_documents(spark):
    return documents(spark, [])
