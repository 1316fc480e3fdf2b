"""From raw documents to packed training sequences.

``run`` sends the ``documents`` table of a data folder through ``STAGES``. Each stage
is written as a table in the session's shared checkpoint folder and read again by the
next, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopsale.llm.jobs import GOOD_FROM, TOXIC_FROM, table, tokenizer
from hopsale.llm.packing import pack_documents
from hopsale.llm.quality import fit_quality, quality
from hopsale.llm.simhash import near_duplicate_groups
from hopsale.llm.toxicity import fit_toxicity, toxicity
from hopsale.session import run_folder


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that resemble labelled bad ones."""
    model = fit_quality(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))
    return docs.where(quality(F.col("text"), model) >= GOOD_FROM)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the toxicity model rejects."""
    model = fit_toxicity(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))
    return docs.where(toxicity(F.col("text"), model) < TOXIC_FROM)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Documents without an id are kept, but for exact copies.
    """
    groups = near_duplicate_groups(docs, radius=2, shingle_words=3)
    others = groups.where(F.col("doc_id") != F.col("component_id")).select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns).dropDuplicates(["doc_id", "text"])


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack what is left into sequences of 1024 tokens, with their ids."""
    return pack_documents(docs, tokenizer("byte_bpe_50k.json"), end_id=0, length=1024)


STAGES = [
    ("quality", keep_good_quality),
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_each),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the folder's documents; returns the packed pieces."""
    docs, folder = table(spark, data_dir, "documents"), run_folder(spark, "corpus-pipeline")
    for at, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{at}")
        docs = spark.read.parquet(f"{folder}/{at}")
    return docs
