"""Keyed logs: reading, de-duplicating and decoding order, user and item records.

A log table has the record envelope ``key, value, topic, partition, offset,
timestamp``. A record can land twice (same topic, partition and offset); such
copies are one record. Decoding is strict (see ``functions.json_codec``):
payloads that are not one JSON object are left out of the typed tables and
listed by :func:`quarantine` instead, so every record is either decoded or
quarantined, never both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hopsale import schemas
from hopsale.functions.json_codec import decode_fields, json_field, parse_object, payload_text

# Spark's timestamps count microseconds in 64 bits.
LAST_INSTANT_MS = (1 << 63) // 1000 - 1

def representable(ms: Column) -> Column:
    """Epoch milliseconds that a timestamp can hold, else null."""
    return F.when(ms.between(-LAST_INSTANT_MS, LAST_INSTANT_MS), ms)


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """Batch read of a log table (parquet, envelope schema)."""
    return spark.read.parquet(path)


def distinct_records(log: DataFrame) -> DataFrame:
    """One row per record.

    A record that landed twice has equal topic, partition and offset and is
    an identical row, so whole-row ``distinct`` removes the copies. Unlike a
    keyed de-duplication it needs no per-group buffer of the other columns
    and runs as a hash aggregation with map-side partial de-duplication.
    """
    return log.distinct()


def _parsed(log: DataFrame) -> DataFrame:
    """Envelope columns plus the payload parsed once: ``_v`` (variant),
    ``_obj`` (the payload is one JSON object) and ``_null`` (null payload).

    Later steps only reference these columns, so the optimizer never copies
    the parse into a filter and each payload is parsed exactly once.
    """
    text = payload_text(F.col("value"))
    v, is_object = parse_object(text)
    return log.select(
        "topic", "partition", "offset",
        F.col("key").cast("string").alias("key"),
        F.col("value").isNull().alias("_null"),
        v.alias("_v"), is_object.alias("_obj"),
        F.col("timestamp").alias("record_ts"))


def _keep(condition: Column, *cols: Column, strict: bool = False) -> Column:
    """Zero or one struct of ``cols`` per row, for ``explode``.

    Dropping rows through a generator instead of a filter keeps the decode
    from being re-evaluated inside a pushed-down predicate. ``strict`` fails
    where the condition doesn't hold.
    """
    kept = F.when(condition, F.array(F.struct(*cols)))
    if strict:
        kept = kept.otherwise(F.raise_error(F.concat(
            F.lit("undecodable record in "), "topic", F.lit(", partition "), "partition", F.lit(", offset "), "offset")))
    return F.explode(kept).alias("_r")


def decode_orders(log: DataFrame, strict: bool = False, distinct: bool = True) -> DataFrame:
    """Typed orders with their log position; bad payloads are left out.

    Columns: partition, offset, key, user_name, item_name, transaction_ts,
    quantity, record_ts. Two records with equal key and value stay two orders.
    ``strict`` fails on a bad payload, null included. Without ``distinct``,
    copies of a record are kept, for streams that drop them otherwise.
    """
    p = _parsed(log)
    d = p.select("topic", "partition", "offset", "key", "record_ts",
                 _keep(F.col("_obj"), *decode_fields(F.col("_v"), schemas.ORDER_FIELDS), strict=strict))
    d = d.select("*", "_r.*").drop("_r")
    return (distinct_records(d) if distinct else d).select(
        "partition", "offset", "key", "user_name", "item_name",
        "transaction_ts", "quantity", "record_ts")


def _decode_changelog(log: DataFrame, fields, strict: bool, distinct: bool) -> DataFrame:
    p = _parsed(log)
    d = p.select("topic", "partition", "offset", "key", "record_ts",
                 _keep(F.col("_obj") | F.col("_null"), F.col("_null").alias("is_delete"),
                       *decode_fields(F.col("_v"), fields), strict=strict))
    d = d.select("*", "_r.*").drop("_r")
    cols = [c for c, _, _ in fields]
    return (distinct_records(d) if distinct else d).select(
        "partition", "offset", "key", "is_delete", *cols, "record_ts")


def decode_users(log: DataFrame, strict: bool = False, distinct: bool = True) -> DataFrame:
    """User versions and deletes (null value) with their log position; options as for orders."""
    return _decode_changelog(log, schemas.USER_FIELDS, strict, distinct)


def decode_items(log: DataFrame, strict: bool = False, distinct: bool = True) -> DataFrame:
    """Item versions and deletes (null value) with their log position.

    Category text is kept exactly as written (case and blanks included).
    """
    return _decode_changelog(log, schemas.ITEM_FIELDS, strict, distinct)


def quarantine(log: DataFrame, deletes_allowed: bool) -> DataFrame:
    """Records of one log whose payload cannot be decoded, with the reason.

    ``reason`` is ``null_value`` for a null order payload and ``malformed``
    for any non-null payload that is not one JSON object. In changelogs
    (``deletes_allowed``) a null value is a valid delete and is not listed.
    """
    text = payload_text(F.col("value"))
    p = log.select("topic", "partition", "offset",
                   F.col("key").cast("string").alias("key"),
                   text.alias("_text"), F.col("value").isNull().alias("_null"))
    p = p.withColumn("_obj", parse_object(F.col("_text"))[1])
    reason = (F.when(F.col("_null"), F.lit(None if deletes_allowed else "null_value"))
              .when(~F.col("_obj"), F.lit("malformed")))
    bad = p.select("topic", "partition", "offset", "key",
                   _keep(reason.isNotNull(), F.make_valid_utf8("_text").alias("value"),
                         reason.cast("string").alias("reason")))
    return distinct_records(bad.select("topic", "partition", "offset", "key", "_r.*"))


def log_quarantine(order_log: DataFrame, user_log: DataFrame,
                   item_log: DataFrame) -> DataFrame:
    """Undecodable records across the three logs."""
    return (quarantine(order_log, deletes_allowed=False)
            .unionByName(quarantine(user_log, deletes_allowed=True))
            .unionByName(quarantine(item_log, deletes_allowed=True)))


def event_time(order_log: DataFrame, user_log: DataFrame,
               item_log: DataFrame) -> DataFrame:
    """The event time the topology windows each record by.

    Decoded orders with a transaction time use it; decoded users and items
    (not deletes) get the fixed dimension times; every other record (null or
    malformed payload, order without a time or with one that no timestamp can
    hold) falls back to the record time.
    """
    def stamped(log, fixed_ms):
        p = _parsed(log)
        if fixed_ms is None:
            ms = representable(F.when(F.col("_obj"), json_field(F.col("_v"), "transactionTs", "bigint")))
        else:
            ms = F.when(F.col("_obj"), F.lit(fixed_ms))
        et = F.coalesce(F.timestamp_millis(ms), F.col("record_ts"))
        return distinct_records(p.select("topic", "partition", "offset", et.alias("event_time")))

    return (stamped(order_log, None)
            .unionByName(stamped(user_log, schemas.USER_EVENT_TIME_MS))
            .unionByName(stamped(item_log, schemas.ITEM_EVENT_TIME_MS)))


def scan_partition(log: DataFrame, partitions: list[int] | None = None, distinct: bool = True) -> DataFrame:
    """Records of chosen log partitions (all when None) with their metadata.

    Without ``distinct``, copies of a record are kept, for logs that hold none.

    The partition predicate is a plain column filter, so a log stored
    partitioned by ``partition`` is pruned at the scan.
    """
    if partitions is not None:
        log = log.where(F.col("partition").isin(list(partitions)))
    return (distinct_records(log) if distinct else log).select(
        "topic", "partition", "offset",
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        "timestamp")


def export_lines(records: DataFrame, client_id: str = "consumer11") -> DataFrame:
    """Format records as audit lines (one per record, newline not included).

    ``records`` has the columns of :func:`scan_partition`; null key or value
    prints as ``null`` and the timestamp as epoch milliseconds.
    """
    line = F.format_string(
        "client : %s , topic: %s , partition: %d , offset = %d, key = %s, "
        "value = %s, timestamp = %d ",
        F.lit(client_id), F.col("topic"), F.col("partition"), F.col("offset"),
        F.coalesce(F.col("key"), F.lit("null")),
        F.coalesce(F.col("value"), F.lit("null")),
        F.unix_millis(F.col("timestamp")))
    return records.select("offset", line.alias("line"))


def append_text(lines: DataFrame, path: str) -> None:
    """Append the ``line`` column to a text output folder."""
    lines.select("line").write.mode("append").text(path)
