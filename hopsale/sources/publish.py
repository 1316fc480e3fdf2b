"""Publishing typed rows as keyed JSON records of a log table.

A record gets the entity name as key, the JSON payload as value, a partition
chosen by the Java string hash of the key (as the producers' partitioner does)
and an offset: its 0-based position inside the partition when records are
ordered by a caller-given order (for files: file name, then line number).

Offsets are numbered without funnelling a partition through one task: rows
are counted per (partition, block of the order), the block counts are turned
into starting offsets by a running sum over that small count table, and each
block numbers its own rows from its starting offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hopsale import schemas
from hopsale.functions.json_codec import encode_fields
from hopsale.functions.keys import java_string_hash, partition_for

BLOCK_ROWS = 1 << 20


def encode(rows: DataFrame, fields, id_cols: list[str]) -> DataFrame:
    """``id_cols`` plus ``value``: the JSON object of ``fields`` in field order."""
    return rows.select(*id_cols, encode_fields(fields).alias("value"))


def positions(rows: DataFrame, group_col: str, order_cols: list[str],
              block_rows: int = BLOCK_ROWS, ties: tuple[str, ...] = ()) -> DataFrame:
    """Add ``offset``: 0-based position of each row inside its ``group_col``
    when ordered by ``order_cols`` (the last one numeric, e.g. a line number), then ``ties``.

    Blocks are ranges of the last order column of ``block_rows`` values, so a
    group is numbered by many tasks; only the per-block counts meet in one
    window, and there are ``rows / block_rows`` of them at most per group.
    """
    *outer, inner = order_cols
    blk = (F.col(inner) - F.pmod(F.col(inner), F.lit(block_rows))).alias("_blk")
    r = rows.withColumn("_blk", blk)
    keys = [group_col, *outer, "_blk"]
    counts = r.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    wg = Window.partitionBy(group_col).orderBy(*outer, "_blk").rowsBetween(
        Window.unboundedPreceding, -1)
    starts = counts.select(*keys, F.coalesce(F.sum("_n").over(wg), F.lit(0)).alias("_base"))
    wb = Window.partitionBy(*keys).orderBy(inner, *ties)
    numbered = r.join(starts, keys).withColumn(
        "offset", (F.col("_base") + F.row_number().over(wb) - 1).cast("long"))
    return numbered.drop("_blk", "_base")


def publish(rows: DataFrame, key_col: str, fields, topic: str, num_partitions: int,
            order_cols: list[str], timestamp: Column) -> DataFrame:
    """Keyed log records (envelope schema) for typed ``rows``."""
    h = java_string_hash(F.col(key_col))
    r = rows.select(*order_cols, F.col(key_col).alias("_key"),
                    encode_fields(fields).alias("_value"),
                    partition_for(h, num_partitions).alias("partition"),
                    timestamp.alias("timestamp"))
    r = positions(r, "partition", order_cols)
    return r.select(
        F.encode(F.col("_key"), "UTF-8").alias("key"),
        F.encode(F.col("_value"), "UTF-8").alias("value"),
        F.lit(topic).alias("topic"),
        F.col("partition").cast("int").alias("partition"),
        F.col("offset"),
        F.col("timestamp"),
    )


def publish_orders(orders: DataFrame, num_partitions: int = 2) -> DataFrame:
    """Order records keyed by buyer; the record time is the order's event time."""
    return publish(orders, "user_name", schemas.ORDER_FIELDS, "orders", num_partitions,
                   ["file_name", "line_no"], F.timestamp_millis(F.col("transaction_ts")))


def publish_users(users: DataFrame, num_partitions: int = 2) -> DataFrame:
    """User records keyed by user name; the record time is the publish time."""
    return publish(users, "user_name", schemas.USER_FIELDS, "users", num_partitions,
                   ["file_name", "line_no"], F.current_timestamp())


def publish_items(items: DataFrame, num_partitions: int = 2) -> DataFrame:
    """Item records keyed by item name; the record time is the publish time."""
    return publish(items, "item_name", schemas.ITEM_FIELDS, "items", num_partitions,
                   ["file_name", "line_no"], F.current_timestamp())


def write_log(records: DataFrame, path: str, mode: str = "error") -> DataFrame:
    """Write records as a log table, one folder per log partition, and return them read back."""
    records.write.mode(mode).partitionBy("partition").parquet(path)
    return records.sparkSession.read.schema(records.schema).parquet(path).select(records.columns)


def repartitioned(logs: DataFrame, num_partitions: int = 2) -> DataFrame:
    """The records of any topics dealt anew over ``num_partitions`` each, by the hash of their keys.

    Equal keys then share a partition, where records keep the order of their old offsets.
    Adds the old position as ``old_partition`` and ``old_offset``.
    """
    rows = logs.withColumnsRenamed({"partition": "old_partition", "offset": "old_offset"}).withColumn(
        "partition", partition_for(java_string_hash(F.col("key").cast("string")), num_partitions))
    rows = positions(rows.withColumn("_log", F.struct("topic", "partition")), "_log", ["old_offset"], ties=("old_partition",))
    return rows.select("topic", "partition", "offset", "key", "value", "timestamp", "old_partition", "old_offset")


def weighted_starts(rows: DataFrame, group_col: str, order_cols: list[str], weight_col: str,
                    buckets: int = 4096) -> DataFrame:
    """Add ``start``: a position in ``group_col`` with room for ``weight_col`` records.

    A row standing for ``weight`` records (a run of windows, say) then numbers
    its records ``start, start + 1, ...``, gap-free across the group. Rows fall
    into hash buckets of ``order_cols`` (a key of the rows) that are numbered in
    parallel; only the buckets' sums meet in one window, a fixed number per group.
    """
    r = rows.withColumn("_bucket", F.pmod(F.xxhash64(*order_cols), F.lit(buckets)))
    keys = [group_col, "_bucket"]
    before = Window.partitionBy(group_col).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    bases = r.groupBy(*keys).agg(F.sum(weight_col).alias("_w")).select(
        *keys, F.coalesce(F.sum("_w").over(before), F.lit(0)).alias("_base"))
    inside = Window.partitionBy(*keys).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    numbered = r.join(bases, keys).withColumn(
        "start", (F.col("_base") + F.coalesce(F.sum(weight_col).over(inside), F.lit(0))).cast("long"))
    return numbered.drop("_bucket", "_base")
