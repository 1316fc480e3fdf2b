"""Bounded, repeatable samples of labelled documents to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, per_class: int,
                    key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(text, label)`` of up to ``per_class`` documents with label 0 and as many with 1.

    The choice follows a hash of the key, so it is the same in every run. It is made
    on the labels alone, whose bounded result is then broadcast to the documents.
    Labels other than 0 and 1 and null texts are left out. Of rows that repeat a key, the
    smallest text counts, so the result holds no more rows than labels were chosen. It
    is one sorted partition.
    """
    known = labels.select(F.col(key), F.col(label).cast("int").alias("label"), F.xxhash64(key).alias("order"))
    zero, one = (known.where(F.col("label") == value).orderBy("order", key).limit(per_class) for value in (0, 1))
    return (documents.select(F.col(key), F.col(text).alias("text")).where(F.col(text).isNotNull())
            .join(F.broadcast(zero.unionByName(one)), key)
            .groupBy("order", key, "label").agg(F.min("text").alias("text"))
            .repartition(1).sortWithinPartitions("order", key, "text").select("text", "label"))
