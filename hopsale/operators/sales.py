"""The sales topology as DataFrame operators.

Orders are enriched with the buyer's age, filtered to the target age band,
summed per item over hopping event-time windows, priced with the item table
and ranked per category. Every function takes and returns DataFrames, so the
same plan serves batch tables and streaming micro-batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopsale import schemas
from hopsale.operators import changelog, hopping
from hopsale.operators.ranking import rank_by_revenue, rank_runs
from hopsale.sources.logs import representable

ITEM_ATTRS = ["category", "price"]

# Fixed point for exact sums of doubles: fractions are counted in units of
# 2^-62, finer than any bit of a double of magnitude 2^-10 or more.
_FRACTION_BITS = 62
# Larger magnitudes are summed apart, each range of 63 bits in its own scale.
_RANGE_BITS = 63


def _range_sum(y: Column) -> Column:
    """Sum of values below 2^63 in magnitude, exact and rounded to a double once."""
    unit = F.lit(2 ** _FRACTION_BITS).cast("decimal(20,0)")
    whole = y.cast("long")
    fractions = F.sum(((y - whole) * float(2 ** _FRACTION_BITS)).cast("long").cast("decimal(20,0)"))
    rest = fractions % unit
    total = F.sum(whole.cast("decimal(20,0)")) + ((fractions - rest) / unit).cast("decimal(20,0)")
    # From 10^19 on, a double has no bits left for fractions.
    fine = (total.try_cast("decimal(19,0)") * unit + rest).cast("string").cast("double") * 2.0 ** -_FRACTION_BITS
    return F.coalesce(fine, total.cast("string").cast("double"))


def exact_double_sum(x: Column) -> Column:
    """Sum of a double column that does not depend on the order of its terms.

    A value is split into its integer part and its fraction in units of 2^-62;
    both convert to integers exactly (smaller values lose less than 2^-62), and
    so do their sums as decimals. Values of 2^63 and more are first scaled down by
    a power of two, one sum per range, and the ranges are added in a fixed order.
    Partial sums therefore combine map-side in any order. NaN gives NaN, as do
    infinities of both signs; one infinity gives itself.
    """
    infinity, size = float("inf"), F.abs(x)
    total = F.when(F.count(x) > 0, F.lit(0.0))
    for low in range(1024 - 1024 % _RANGE_BITS, -1, -_RANGE_BITS):
        high = 2.0 ** (low + _RANGE_BITS) if low + _RANGE_BITS < 1024 else infinity
        y = F.when((size < high) & (size >= (2.0 ** low if low else 0.0)), x * 2.0 ** -low)
        total = total + F.coalesce(_range_sum(y) * 2.0 ** low, F.lit(0.0))
    special = F.sum(F.when(F.isnan(x) | (size == infinity), x))
    return F.coalesce(special, total)


def order_time_ms() -> Column:
    """Event time of an order in epoch ms: its transaction time, else the record
    time, also where the former is too far off for a timestamp."""
    return F.coalesce(representable(F.col("transaction_ts")), F.unix_millis(F.col("record_ts")))


def orders_with_users(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Every decoded order with its buyer's age (left join on the record key).

    The buyer is the record key. Adaptive execution broadcasts the user table
    when its measured size is small and otherwise splits a hot buyer key.
    """
    u = users.select(F.col("user_name").alias("_buyer"), "age")
    return (orders.join(u, orders["key"] == u["_buyer"], "left")
            .select("partition", "offset", F.col("key").alias("user_name"), "item_name",
                    "transaction_ts", "quantity", "age"))


def in_age_band(age: Column, lo: int = schemas.MIN_AGE, hi: int = schemas.MAX_AGE) -> Column:
    """Both bounds inclusive; a null age fails."""
    return F.coalesce(age.between(lo, hi), F.lit(False))


def young_buyer_orders(orders: DataFrame, users: DataFrame,
                       lo: int = schemas.MIN_AGE, hi: int = schemas.MAX_AGE) -> DataFrame:
    """Orders whose buyer is in the age band, with the age.

    The band filter is applied to the user table before the join, which makes
    the join an inner join over the (smaller) set of qualifying buyers.
    """
    u = users.where(in_age_band(F.col("age"), lo, hi))
    return orders_with_users(orders, u).where(F.col("age").isNotNull())


def countable_orders(orders: DataFrame, users: DataFrame,
                     lo: int = schemas.MIN_AGE, hi: int = schemas.MAX_AGE) -> DataFrame:
    """Orders that take part in window sums: in-band buyer, item and quantity set.

    Output: ``item_name, t, quantity`` with ``t`` the event time in ms.
    """
    o = orders.where(F.col("item_name").isNotNull() & F.col("quantity").isNotNull())
    u = users.where(in_age_band(F.col("age"), lo, hi)).select(F.col("user_name").alias("_buyer"))
    return (o.join(u, o["key"] == u["_buyer"], "inner")
            .select("item_name", order_time_ms().alias("t"), "quantity"))


def item_window_quantities(facts: DataFrame, size_ms: int = schemas.WINDOW_SIZE_MS,
                           slide_ms: int = schemas.WINDOW_SLIDE_MS) -> DataFrame:
    """Per item and window holding an order: summed quantity (any sign, zero kept)."""
    return hopping.hopping_sums(facts, "item_name", F.col("t"), F.col("quantity"),
                                size_ms, slide_ms)


def _priced(rows: DataFrame) -> DataFrame:
    return rows.withColumn("total", F.col("quantity") * F.col("price"))


def _sales_runs(facts: DataFrame, items: DataFrame | None, size_ms: int, slide_ms: int,
                priced_only: bool, chunk_ms: int,
                item_history: DataFrame | None = None) -> DataFrame:
    """Runs of equal positive window sums per item, with the item's attributes."""
    runs = hopping.window_runs(facts, "item_name", F.col("t"), F.col("quantity"),
                               size_ms, slide_ms, chunk_ms)
    return price_runs(runs, items, size_ms, slide_ms, priced_only, item_history)


def price_runs(runs: DataFrame, items: DataFrame | None, size_ms: int, slide_ms: int,
               priced_only: bool, item_history: DataFrame | None = None) -> DataFrame:
    """Positive runs of window sums with the item's attributes.

    The item table is joined to runs, before they are expanded into windows,
    so the join moves a small fraction of the output rows. With
    ``item_history`` (validity intervals of the item changelog) each window
    takes the item version current just before its end instead, and runs are
    cut where that version changes.
    """
    runs = runs.where(F.col("quantity") > 0)
    if item_history is not None:
        out = changelog.asof_split_runs(runs, "item_name", item_history, ITEM_ATTRS,
                                        size_ms - 1, slide_ms)
        return out.where(F.col("price").isNotNull()) if priced_only else out
    it = items.select("item_name", *ITEM_ATTRS)
    if priced_only:
        it = it.where(F.col("price").isNotNull())
    return runs.join(it, "item_name", "inner" if priced_only else "left")


def _run_columns(runs: DataFrame, extra: list[str]) -> DataFrame:
    """Only what window rows carry, with the revenue computed once per run
    (it is constant along a run) instead of once per window."""
    keep = ["item_name", "category", "quantity", "price", "seg_start", "seg_end", "chunk"]
    keep += [c for c in extra if c not in keep]
    return _priced(runs.select(*keep))


def sales_from_priced_runs(runs: DataFrame, size_ms: int, slide_ms: int,
                           extra: list[str] | None = None) -> DataFrame:
    """Window rows of priced runs: expanded where they are."""
    runs = _run_columns(runs, extra or [])
    runs = hopping.dealt_out(runs, "item_name", "chunk")
    out = hopping.explode_segments(runs, slide_ms).withColumn(
        "window_end", F.col("window_start") + size_ms)
    return out.select(*schemas.WINDOWED_SALES_COLUMNS, *(extra or []))


def windowed_sales(facts: DataFrame, items: DataFrame | None,
                   size_ms: int = schemas.WINDOW_SIZE_MS,
                   slide_ms: int = schemas.WINDOW_SLIDE_MS,
                   priced_only: bool = False,
                   chunk_ms: int = hopping.HOUR_MS,
                   item_history: DataFrame | None = None) -> DataFrame:
    """Per item and window: quantity (> 0 only), category, price and revenue.

    ``facts``: ``item_name, t, quantity``. ``items``: ``item_name, category,
    price`` (the current item table). ``total = quantity * price`` is one double
    multiplication of the whole window sum. With ``priced_only`` items without
    a price are dropped early (they can never be ranked). With ``item_history``
    (validity intervals) the item attributes are those current just before
    each window's end and ``items`` is not used.
    """
    if size_ms == slide_ms and item_history is None:
        it = items.select("item_name", *ITEM_ATTRS)
        if priced_only:
            it = it.where(F.col("price").isNotNull())
        sums = hopping.hopping_sums(facts, "item_name", F.col("t"), F.col("quantity"),
                                    size_ms, slide_ms, positive_only=True)
        out = sums.join(it, "item_name", "inner" if priced_only else "left")
        return _priced(out).select(*schemas.WINDOWED_SALES_COLUMNS)
    runs = _sales_runs(facts, items, size_ms, slide_ms, priced_only, chunk_ms, item_history)
    return sales_from_priced_runs(runs, size_ms, slide_ms)


def leaderboard(sales: DataFrame, top_n: int | None = schemas.TOP_N) -> DataFrame:
    """Rank priced rows per (window, category) by revenue; keep the top ``top_n``."""
    return rank_by_revenue(sales, ["window_start", "category"], top_n).select(
        *schemas.LEADERBOARD_COLUMNS)


def ranked_window_sales(facts: DataFrame, items: DataFrame | None,
                        top_n: int | None = schemas.TOP_N,
                        size_ms: int = schemas.WINDOW_SIZE_MS,
                        slide_ms: int = schemas.WINDOW_SLIDE_MS,
                        chunk_ms: int = hopping.HOUR_MS,
                        item_history: DataFrame | None = None) -> DataFrame:
    """Leaderboard of every window: revenue rank per (window, category)."""
    runs = _sales_runs(facts, items, size_ms, slide_ms, True, chunk_ms, item_history)
    return rank_priced_runs(runs, top_n, size_ms, slide_ms)


# Window starts ranked together in one task: five minutes (60 windows of a
# five-second slide), so even a category that holds most sales spreads one
# hour of its windows over twelve tasks.
RANK_SPAN_MS = 300_000


def rank_priced_runs(runs: DataFrame, top_n: int | None, size_ms: int, slide_ms: int,
                     extra: list[str] | None = None,
                     span_ms: int = RANK_SPAN_MS) -> DataFrame:
    """Rank the windows of priced runs per (window, category).

    Runs of equal sums are cut at ``span_ms`` boundaries of window starts,
    repartitioned by (category, span) and ranked there. Both the shuffle and the
    sort handle run pieces, not windows; only ranked windows become rows. A
    (category, span) group holds at most the category's items times ``span / slide``
    pieces, whatever the order volume. The span is rounded down to whole slides (one
    at least).
    """
    span_ms = max(slide_ms, span_ms - span_ms % slide_ms)
    floor = F.col("seg_start") - F.pmod(F.col("seg_start"), F.lit(span_ms))
    last = F.col("seg_end") - slide_ms
    spans = F.sequence(floor, last - F.pmod(last, F.lit(span_ms)), F.lit(span_ms).cast("long"))
    pieces = (_run_columns(runs, extra or []).withColumn("_span", F.explode(spans))
              .withColumn("seg_start", F.greatest(F.col("seg_start"), F.col("_span")))
              .withColumn("seg_end", F.least(F.col("seg_end"), F.col("_span") + span_ms)))
    pieces = hopping.dealt_out(pieces, "category", "_span")
    ranked = rank_runs(pieces, ["category", "_span"], slide_ms, top_n).withColumn(
        "window_end", F.col("window_start") + size_ms)
    return ranked.select(*schemas.LEADERBOARD_COLUMNS, *(extra or []))


def trailing_sales(facts: DataFrame, items: DataFrame, tick_ms: int,
                   size_ms: int = schemas.WINDOW_SIZE_MS) -> DataFrame:
    """Item sales over the window ``[tick - size, tick)``: one filter and one
    aggregation, no window expansion. Equals that window of :func:`windowed_sales`.
    """
    start = tick_ms - size_ms
    sums = (facts.where((F.col("t") >= start) & (F.col("t") < tick_ms))
            .groupBy("item_name").agg(F.sum(F.col("quantity").cast("long")).alias("quantity"))
            .where(F.col("quantity") > 0))
    out = (sums.join(items.select("item_name", *ITEM_ATTRS), "item_name", "left")
           .withColumn("window_start", F.lit(start).cast("long"))
           .withColumn("window_end", F.lit(tick_ms).cast("long")))
    return _priced(out).select(*schemas.WINDOWED_SALES_COLUMNS)


def unmatched_orders(orders: DataFrame, users: DataFrame, items: DataFrame) -> DataFrame:
    """Orders whose buyer key or item has no current record, and which is missing."""
    u = users.select(F.col("user_name").alias("_u"), F.lit(True).alias("_has_user"))
    i = items.select(F.col("item_name").alias("_i"), F.lit(True).alias("_has_item"))
    j = (orders.join(u, orders["key"] == u["_u"], "left")
         .join(i, F.col("item_name") == i["_i"], "left"))
    no_user = F.col("_has_user").isNull()
    no_item = F.col("_has_item").isNull()
    missing = (F.when(no_user & no_item, "both").when(no_user, "user").when(no_item, "item"))
    return (j.where(no_user | no_item)
            .select("partition", "offset", F.col("key").alias("user_name"), "item_name",
                    missing.alias("missing")))


def merge_partials(partials: DataFrame, order_col: str) -> DataFrame:
    """Merge partial results per (category, item_name).

    Quantities and totals add up; the price is the one of the partial that
    sorts first by ``order_col``. Totals are summed exactly (see
    :func:`exact_double_sum`), so, like the other two, the merge is
    associative and commutative: partials can be merged in any order and
    pre-aggregated map-side before the shuffle, with the same result.
    """
    return (partials.groupBy("category", "item_name")
            .agg(F.sum(F.col("quantity").cast("long")).alias("quantity"),
                 F.min_by("price", order_col).alias("price"),
                 exact_double_sum(F.col("total")).alias("total"))
            .select("category", "item_name", "quantity", "price", "total"))
