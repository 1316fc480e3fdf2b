"""Changelog tables: the latest snapshot and the version history per key.

A changelog record is a version (upsert) or a delete (null payload). The key of
the record, not the name inside the payload, identifies the entity. Both
operators are aggregations or windows keyed by the entity key; dimension logs
are small per key, and the snapshot uses ``max_by`` so the winner is picked by
partial aggregation without sorting a key's history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest(changes: DataFrame, name_col: str, attrs: list[str]) -> DataFrame:
    """Current table: per key the record with the highest offset (then partition).

    ``changes`` has ``key, partition, offset, is_delete`` and ``attrs``. A
    winning delete removes the key; records with a null key are ignored. The
    output names the key column ``name_col``.
    """
    rec = F.struct(F.col("is_delete"), *[F.col(a) for a in attrs])
    order = F.struct(F.col("offset"), F.col("partition"))
    snap = (changes.where(F.col("key").isNotNull())
            .groupBy("key")
            .agg(F.max_by(rec, order).alias("r")))
    return (snap.where(~F.col("r.is_delete"))
            .select(F.col("key").alias(name_col), *[F.col("r." + a).alias(a) for a in attrs]))


def versions(changes: DataFrame, name_col: str, attrs: list[str]) -> DataFrame:
    """Version history: one row per non-delete record with its validity interval.

    Records of one key are ordered by offset; a version is valid from its
    record time until the record time of the key's next record (version or
    delete), open-ended (null) for the last one. Intervals are half-open.
    """
    w = Window.partitionBy("key").orderBy("offset", "partition")
    hist = (changes.where(F.col("key").isNotNull())
            .withColumn("valid_to", F.lead("record_ts").over(w)))
    return hist.where(~F.col("is_delete")).select(
        F.col("key").alias(name_col), *attrs, "offset",
        F.col("record_ts").alias("valid_from"), "valid_to")


def validity_intervals(changes: DataFrame) -> DataFrame:
    """Records as the beginnings of intervals, for point-in-time lookups.

    Adds ``from_ms``, the record time. A record (version or delete) is in force from
    then until the key's next one by (record time, offset); of equal times, the highest
    offset counts.
    """
    return changes.where(F.col("key").isNotNull()).withColumn("from_ms", F.unix_millis("record_ts"))


def _with_versions(rows: DataFrame, key: Column, bucket: Column, begun: DataFrame, bucket_ms: int) -> DataFrame:
    """Add ``_v``: the versions that a row may see, in order.

    ``begun`` has ``key``, ``_from`` on the rows' time axis and the record ``_r``, which
    sorts by time. The versions that begin in the row's bucket follow the one in force
    before it. Every version is shuffled once, however long it lasts; a row meets the
    versions of its own bucket and one for each earlier bucket in which its key changed.
    """
    own = (begun.groupBy(F.col("key").alias("_k"), (F.col("_from") - F.pmod("_from", F.lit(bucket_ms))).alias("_b"))
           .agg(F.array_sort(F.collect_list("_r")).alias("_own")))
    lasts = own.groupBy(F.col("_k").alias("_lk")).agg(
        F.array_sort(F.collect_list(F.struct("_b", F.element_at("_own", -1).alias("r")))).alias("_lasts"))
    rows = rows.withColumn("_rb", bucket)
    rows = rows.join(own, (key == F.col("_k")) & (F.col("_rb") == F.col("_b")), "left").join(lasts, key == F.col("_lk"), "left")
    before = F.transform(F.slice(F.filter("_lasts", lambda x: x["_b"] < F.col("_rb")), -1, 1), lambda x: x["r"])
    none = F.array().cast(own.schema["_own"].dataType)
    return rows.withColumn("_v", F.concat(F.coalesce(before, none), F.coalesce("_own", none))).drop(
        "_k", "_b", "_own", "_lk", "_lasts", "_rb")


def _record(start: Column, attrs: list[str]) -> Column:
    return F.struct(start.alias("start"), "from_ms", "offset", "is_delete", *attrs)


def asof_join(facts: DataFrame, fact_key: Column, fact_ms: Column,
              intervals: DataFrame, attrs: list[str], prefix: str = "",
              bucket_ms: int = 86_400_000) -> DataFrame:
    """Attach to every fact the attributes of the record in force at ``fact_ms``.

    ``intervals`` come from :func:`validity_intervals`. A delete in force, or no record
    yet, gives nulls. This is a left join: facts are never dropped or repeated. It takes
    two equi-joins, on key and time bucket and on the key, which adaptive execution
    splits where a key is hot, and works on streams of facts too.
    """
    begun = intervals.select("key", F.col("from_ms").alias("_from"), _record(F.col("from_ms"), attrs).alias("_r"))
    rows = facts.withColumn("_key", fact_key).withColumn("_t", fact_ms)
    rows = _with_versions(rows, F.col("_key"), F.col("_t") - F.pmod("_t", F.lit(bucket_ms)), begun, bucket_ms)
    rows = rows.withColumn("_r", F.try_element_at(F.filter("_v", lambda v: v["start"] <= F.col("_t")), F.lit(-1)))
    for a in attrs:
        rows = rows.withColumn(prefix + a, F.when(~F.col("_r.is_delete"), F.col("_r." + a)))
    return rows.drop("_key", "_t", "_v", "_r")


def asof_split_runs(runs: DataFrame, key: str, intervals: DataFrame, attrs: list[str],
                    lead_ms: int, slide_ms: int, bucket_ms: int = 86_400_000) -> DataFrame:
    """Attach point-in-time attributes to runs of window starts, splitting runs.

    ``runs`` holds ``key, chunk, seg_start, seg_end`` and any other columns:
    each row stands for the window starts ``seg_start, seg_start + slide, ...``
    below ``seg_end``. Window start ``s`` takes the record in force at instant
    ``s + lead_ms`` (for a window that sees the record current just before
    its end, ``lead_ms = size - 1``). A run is cut wherever that record
    changes, so every output row is a sub-run with one set of attributes; the
    rows of a run cover its window starts exactly once. Starts before the key's
    first record, a delete in force, or a key without records give nulls.

    The lookup works on runs, never on single windows, with the two joins of
    :func:`asof_join`. ``bucket_ms`` must be a multiple of the runs' chunk length.
    """
    # The first window start whose lookup instant is at or after the record's time.
    start = F.col("from_ms") - lead_ms
    start = start + F.pmod(-start, F.lit(slide_ms))
    begun = intervals.select("key", start.alias("_from"), _record(start, attrs).alias("_r"))
    rows = _with_versions(runs, F.col(key), F.col("chunk") - F.pmod("chunk", F.lit(bucket_ms)), begun, bucket_ms)

    def piece(lo: Column, hi: Column, version: Column | None) -> Column:
        given = [F.when(~version["is_delete"], version[a]) if version is not None else
                 F.lit(None).cast(intervals.schema[a].dataType) for a in attrs]
        return F.struct(F.greatest(lo, "seg_start").alias("seg_start"), F.least(hi, "seg_end").alias("seg_end"),
                        *[value.alias(a) for value, a in zip(given, attrs)])

    def next_start(i: Column | int) -> Column:
        return F.coalesce(F.get("_v", F.lit(i) if isinstance(i, int) else i)["start"], "seg_end")

    pieces = F.concat(F.array(piece(F.col("seg_start"), next_start(0), None)),
                      F.transform("_v", lambda v, i: piece(v["start"], next_start(i + 1), v)))
    others = [c for c in runs.columns if c not in ("seg_start", "seg_end")]
    return rows.select(*others, F.inline(pieces)).where("seg_start < seg_end")
