"""Corpus jobs over the document, label and embedding tables of a data folder.

Each takes ``(spark, data_dir)`` and covers the whole table. Tokenizer files come
from ``tokenizer_dir``, by default the folder named by ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hopsale.llm import (byte_bpe, divergence, neighbours, packing, prefix_bpe, quality, sharding, simhash, token_counts,
                         token_files, toxicity)
from hopsale.session import run_folder, table_path

SHARD_BYTES = 64 << 20
TOXIC_FROM = GOOD_FROM = 0.3


def tokenizer(name: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def id_remainder(divisor: int) -> Column:
    """Splits documents into ``divisor`` equal parts that don't depend on their content."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def corpus_token_files(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the corpus as token files and list what they hold of each document."""
    manifest = token_files.write_token_files(
        table(spark, data_dir, "documents"), run_folder(spark, "token-files"),
        tokenizer("word_bpe_49k.json", tokenizer_dir), end_id=2)
    return token_files.read_token_files(manifest).select(
        F.col("key").alias("doc_id"), "start", (F.length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a quarter of the labels is held out to test the scores."""
    documents, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    model = toxicity.fit_toxicity(documents, labels.where(id_remainder(4) != 2))
    return documents.select("doc_id", (id_remainder(4) == 2).alias("held_out"),
                            toxicity.toxicity(F.col("text"), model).alias("score")).withColumn(
        "predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def corpus_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document, for shards of at most 64 MiB of text."""
    return sharding.assign_shards(table(spark, data_dir, "documents"), SHARD_BYTES)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding, by inner product."""
    vectors = table(spark, data_dir, "embeddings")
    found = neighbours.nearest_neighbours(vectors.where(F.col("vec_id") % 20 == 0), vectors, k=20)
    return found.select("query_id", "rank", "vec_id", "score")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; a fifth of the labels is held out to test the scores."""
    documents, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    model = quality.fit_quality(documents, labels.where(id_remainder(5) != 0))
    return documents.select("doc_id", (id_remainder(5) == 0).alias("held_out"),
                            quality.quality(F.col("text"), model).alias("score")).withColumn(
        "predicted", (F.col("score") >= GOOD_FROM).cast("int"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints are linked by at most two differing bits."""
    found = simhash.near_duplicate_groups(table(spark, data_dir, "documents"), radius=2, shingle_words=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def byte_bpe_round_trip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document and decode it again; digests of the ids and of the decoded bytes."""
    ranks = tokenizer("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    coded = table(spark, data_dir, "documents").select("doc_id", byte_bpe.round_trip(F.col("text"), ranks).alias("coded"))
    return coded.select("doc_id", "coded.*").select(
        "doc_id", (F.length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's pieces in training sequences of 1024 tokens."""
    packed = packing.pack_documents(table(spark, data_dir, "documents"), tokenizer("byte_bpe_50k.json", tokenizer_dir),
                                    end_id=0, length=1024)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None,
                          limit: int = 2048) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``limit`` tokens."""
    counted = table(spark, data_dir, "documents").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        token_counts.token_count(F.col("text"), tokenizer("word_bpe_49k.json", tokenizer_dir)).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language are apart, and the terms that set each of them apart."""
    return divergence.source_divergence(table(spark, data_dir, "documents"))


def piece_bpe_round_trip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document with a SentencePiece model and decode it again; digests of both."""
    model = tokenizer("piece_bpe_32k.model", tokenizer_dir)
    coded = table(spark, data_dir, "documents").select("doc_id", prefix_bpe.round_trip(F.col("text"), model).alias("coded"))
    return coded.select("doc_id", "coded.*").select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
