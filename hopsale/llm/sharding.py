"""Sharding by extendible hashing: split only the buckets that are too large.

A row's shard follows from the first bits of its key's hash. A bucket that exceeds
the byte limit is split on one more bit, and only that bucket, until every shard
fits. The directory maps each hash prefix to its shard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HASH_BITS = 64
BITS_PER_ROUND = 10


def _prefix(bits: int):
    """The first ``bits`` bits of the column ``hash``, as a number."""
    return F.shiftrightunsigned("hash", HASH_BITS - bits) if bits else F.lit(0).cast("bigint")


def shard_directory(sizes: DataFrame, limit_bytes: int) -> DataFrame:
    """The shards for rows of (``hash``, ``bytes``): ``depth``, ``prefix``, ``shard_bytes``, ``rows``.

    A shard holds the hashes whose first ``depth`` bits are ``prefix``. Each round
    adds up all levels of the next few bits at once and goes on only with the buckets
    that are still too large there. Only a single hash can exceed the limit.
    """
    open_rows, found, depth = sizes, None, 0
    while True:
        deeper = min(depth + BITS_PER_ROUND, HASH_BITS)
        finest = open_rows.groupBy(_prefix(deeper).alias("leaf")).agg(
            F.sum("bytes").alias("bytes"), F.count("*").alias("rows"))
        # Below the root, a bucket exists if its parent, the sum over its siblings, is too large.
        parent = Window.partitionBy("depth", F.shiftright("prefix", 1))
        levels = (finest.select(F.explode(F.sequence(F.lit(depth), F.lit(deeper))).alias("depth"), "leaf", "bytes", "rows")
                  .groupBy("depth", F.expr(f"shiftrightunsigned(leaf, {deeper} - depth)").alias("prefix"))
                  .agg(F.sum("bytes").alias("shard_bytes"), F.sum("rows").alias("rows"))
                  .withColumn("split", (F.col("depth") == depth) | (F.sum("shard_bytes").over(parent) > limit_bytes)))
        exist = levels.where("split").drop("split").checkpoint()
        fits = (F.col("shard_bytes") <= limit_bytes) | (F.col("depth") == HASH_BITS)
        new = exist.where(fits & ((F.col("depth") > depth) | F.lit(depth == 0)))
        found = new if found is None else found.unionByName(new)
        too_large = exist.where(~fits & (F.col("depth") == deeper)).select(F.col("prefix").alias("leaf"))
        if too_large.isEmpty():
            return found
        open_rows = open_rows.withColumn("leaf", _prefix(deeper)).join(too_large, "leaf", "left_semi").drop("leaf")
        depth = deeper


def assign_shards(rows: DataFrame, limit_bytes: int, key: str = "doc_id", data: str = "text") -> DataFrame:
    """Each row's key, ``n_bytes``, ``shard``, ``depth`` and ``shard_bytes``.

    ``shard`` is the binary hash prefix that the shard's rows share, empty if one
    shard holds everything. The hash covers the key and the data, so rows that repeat
    a key spread over shards like any others. Null data has no bytes. A shard exceeds
    the limit only if one row does, or copies that equal each other in key and data.
    """
    sized = rows.select(F.col(key), F.xxhash64(key, data).alias("hash"),
                        F.coalesce(F.octet_length(data), F.lit(0)).cast("bigint").alias("n_bytes")).checkpoint()
    shards = shard_directory(sized.select("hash", F.col("n_bytes").alias("bytes")), limit_bytes)
    depths = sorted(row.depth for row in shards.select("depth").distinct().collect())  # 65 values at most
    # No prefix of one shard continues another's, so a row meets one shard among its prefixes.
    entries = F.array(*[F.struct(F.lit(d).alias("depth"), _prefix(d).alias("prefix")) for d in depths or [0]])
    return (sized.select(key, "n_bytes", F.inline(entries))
            .join(shards, ["depth", "prefix"])
            .select(key, "n_bytes", F.when(F.col("depth") > 0, F.expr("lpad(bin(prefix), depth, '0')")).otherwise("").alias("shard"),
                    "depth", "shard_bytes"))
