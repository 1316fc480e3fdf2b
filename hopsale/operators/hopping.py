"""Hopping (sliding) event-time window sums without per-window expansion.

A window of ``size`` ms starts at every multiple of ``slide`` ms since the
epoch and is half-open: an event at ``t`` belongs to every window with
``start <= t < start + size`` (``size / slide`` windows; 720 for one hour
every five seconds).

Expanding each event into all of its windows and aggregating would shuffle
``size / slide`` rows per event. Instead each event contributes *change
points*: ``+q`` at its first window start and ``-q`` at the start after its
last one. The window sums of a key are the running sum of its change points in
time order, constant between consecutive change points, so rows are generated
only for windows that hold data, after all shuffles.

Scale properties:

* window starts are grouped in fixed time chunks (default one hour). An
  event's span of window starts is cut at chunk boundaries, so each
  (key, chunk) group is self-contained: no carry-in from earlier chunks and no
  task ever holds more than one chunk of one key's change points;
* events are summed per (key, slide) before they become change points. A hot
  key's slides are dealt out over all tasks, and its chunks hold no more than
  its distinct window boundaries;
* the final expansion is a narrow ``explode`` of each run of equal sums into
  output rows; runs can be repartitioned (e.g. by category and chunk) before
  that expansion so that window-level rows never cross the network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR_MS = 3_600_000
# A task sorts or hashes all rows of its partition, so few partitions take much memory each.
LEAST_PARTITIONS = 96


def _floor_to(x: Column, step: int) -> Column:
    return x - F.pmod(x, F.lit(step))


def window_span(t: Column, size_ms: int, slide_ms: int) -> tuple[Column, Column]:
    """(first, last) window start containing the instant ``t`` (epoch ms)."""
    last = _floor_to(t, slide_ms)
    first = _floor_to(t - size_ms, slide_ms) + slide_ms
    return first, last


def change_points(facts: DataFrame, key: str, t: Column, q: Column,
                  size_ms: int, slide_ms: int, chunk_ms: int = HOUR_MS,
                  open_from: Column | None = None) -> DataFrame:
    """Change points ``(key, chunk, at, dq, dn)``, one row for each instant.

    Events of one key and slide are summed first, in one task for each slide, however
    busy the key is. The span ``[first, last + slide)`` of their window starts is cut at
    multiples of ``chunk_ms``; every piece adds its sum (and its live events) at
    its start and removes them at its end, inside its own chunk. With
    ``open_from`` (a window start per event, e.g. the first window still open
    when a late event arrived) the event only counts in windows starting at or
    after it.
    """
    first, last = window_span(t, size_ms, slide_ms)
    if open_from is not None:
        first = F.greatest(first, open_from)
    end = last + slide_ms
    base = facts.select(F.col(key), first.alias("_first"), end.alias("_end"),
                        q.cast("long").alias("_q"))
    if open_from is not None:
        base = base.where(F.col("_first") < F.col("_end"))
    base = (dealt_out(base, key, "_end").groupBy(key, "_first", "_end")
            .agg(F.sum("_q").alias("_q"), F.count(F.lit(1)).alias("_n")))
    chunk = F.explode(F.sequence(_floor_to(F.col("_first"), chunk_ms),
                                 _floor_to(F.col("_end") - slide_ms, chunk_ms),
                                 F.lit(chunk_ms).cast("long")))
    pieces = base.select(key, "_first", "_end", "_q", "_n", chunk.alias("chunk"))
    lo = F.greatest(F.col("_first"), F.col("chunk"))
    hi = F.least(F.col("_end"), F.col("chunk") + chunk_ms)
    points = F.array(
        F.struct(lo.alias("at"), F.col("_q").alias("dq"), F.col("_n").alias("dn")),
        F.struct(hi.alias("at"), (-F.col("_q")).alias("dq"), (-F.col("_n")).alias("dn")),
    )
    return (dealt_out(pieces.select(key, "chunk", F.inline(points)), key, "chunk")
            .groupBy(key, "chunk", "at")
            .agg(F.sum("dq").alias("dq"), F.sum("dn").alias("dn")))


def segments(points: DataFrame, key: str) -> DataFrame:
    """Runs of window starts with equal sums, per key and chunk.

    ``points``: ``key, chunk, at, dq, dn`` from :func:`change_points`.
    Output: ``key, chunk, seg_start, seg_end, quantity, live``, one row per run
    ``[seg_start, seg_end)`` of window starts whose windows hold ``live > 0``
    events summing to ``quantity``.
    """
    w = Window.partitionBy(key, "chunk").orderBy("at")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    runs = dealt_out(points, key, "chunk").select(
        F.col(key), "chunk",
        F.col("at").alias("seg_start"),
        F.lead("at").over(w).alias("seg_end"),
        F.sum("dq").over(upto).alias("quantity"),
        F.sum("dn").over(upto).alias("live"),
    )
    return runs.where(F.col("live") > 0)


def dealt_out(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition rows over all shuffle partitions, ``LEAST_PARTITIONS`` at least.

    Adaptive execution merges partitions with few bytes. Runs are small before they are
    expanded, so that would leave hundreds of times as many rows to a few tasks. It keeps
    to a number of partitions that is given.
    """
    given = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(max(given, LEAST_PARTITIONS), *keys)


def explode_segments(runs: DataFrame, slide_ms: int) -> DataFrame:
    """One row per window start of every run (narrow, no shuffle)."""
    starts = F.sequence(F.col("seg_start"), F.col("seg_end") - slide_ms,
                        F.lit(slide_ms).cast("long"))
    return runs.withColumn("window_start", F.explode(starts)).drop("seg_start", "seg_end")


def window_runs(facts: DataFrame, key: str, t: Column, q: Column, size_ms: int,
                slide_ms: int, chunk_ms: int = HOUR_MS,
                open_from: Column | None = None) -> DataFrame:
    """Runs of equal window sums per key (see :func:`segments`)."""
    if chunk_ms % slide_ms:
        raise ValueError("chunk_ms must be a multiple of slide_ms")
    return segments(change_points(facts, key, t, q, size_ms, slide_ms, chunk_ms, open_from),
                    key)


def hopping_sums(facts: DataFrame, key: str, t: Column, q: Column,
                 size_ms: int, slide_ms: int, positive_only: bool = False,
                 chunk_ms: int = HOUR_MS) -> DataFrame:
    """Per key and window holding at least one event: the summed quantity.

    Output: ``key, window_start, window_end, quantity`` (bigint, any sign
    unless ``positive_only``). Tumbling windows (``size == slide``) take the
    direct route of one aggregation.
    """
    if size_ms == slide_ms:
        ws = _floor_to(t, size_ms)
        out = (facts.groupBy(F.col(key), ws.alias("window_start"))
               .agg(F.sum(q.cast("long")).alias("quantity")))
    else:
        runs = window_runs(facts, key, t, q, size_ms, slide_ms, chunk_ms)
        if positive_only:
            runs = runs.where(F.col("quantity") > 0)
        runs = runs.select(key, "chunk", "seg_start", "seg_end", "quantity")
        runs = dealt_out(runs, key, "chunk")
        out = explode_segments(runs, slide_ms).select(key, "window_start", "quantity")
    if positive_only:
        out = out.where(F.col("quantity") > 0)
    return out.select(key, "window_start",
                      (F.col("window_start") + size_ms).alias("window_end"), "quantity")


def expanded_window_sums(facts: DataFrame, key: str, t: Column, q: Column,
                         size_ms: int, slide_ms: int) -> DataFrame:
    """Reference form: every event expanded to all its windows, then summed.

    Exact but shuffles ``size / slide`` rows per event; kept for checking
    :func:`hopping_sums` on small inputs.
    """
    first, last = window_span(t, size_ms, slide_ms)
    ws = F.explode(F.sequence(first, last, F.lit(slide_ms).cast("long")))
    return (facts.select(F.col(key), ws.alias("window_start"), q.cast("long").alias("q"))
            .groupBy(key, "window_start").agg(F.sum("q").alias("quantity"))
            .select(key, "window_start", (F.col("window_start") + size_ms).alias("window_end"),
                    "quantity"))
