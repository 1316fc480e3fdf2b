"""Token counts of texts, for budgets and length filters."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from hopsale.llm.pieces import length_encoder


def token_count(text: Column, tokenizer_file: str) -> Column:
    """Number of tokens of each whole text, without begin, end or padding tokens.

    The Arrow function encodes in batches of about equal bytes, cuts long texts
    only where no token can reach over the cut, and returns nothing but the
    lengths. Null and empty texts have no tokens. ``tokenizer_file`` is the path
    of a ``tokenizers`` JSON file that every executor can open.
    """

    @F.arrow_udf("bigint")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lengths = length_encoder(tokenizer_file)
        for texts in batches:
            yield lengths(texts)

    return count(text)
