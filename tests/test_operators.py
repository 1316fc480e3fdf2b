"""Operator tests on small rows built here, checked against brute force."""

from __future__ import annotations

import random
import time

import pytest
from pyspark.sql import functions as F

from hopsale.functions.keys import java_string_hash, partition_for
from hopsale.operators import changelog, hopping, sales
from hopsale.sources import publish


def java_hash(s: str) -> int:
    h = 0
    units = s.encode("utf-16-be")
    for i in range(0, len(units), 2):
        h = (31 * h + int.from_bytes(units[i:i + 2], "big")) % (1 << 32)
    return h - (1 << 32) if h >= (1 << 31) else h


def test_java_string_hash(spark):
    names = ["Jack", "Lily", "Mike", "Lucy", "iphone", "ipad", "iwatch", "ipod", "",
             "\U0001F600", "名字-x", "a" * 300, None]
    df = spark.createDataFrame([(n,) for n in names], "k string")
    h = java_string_hash(F.col("k"))
    got = {r.k: (r.h, r.p2, r.p3) for r in df.select(
        "k", h.alias("h"), partition_for(h, 2).alias("p2"), partition_for(h, 3).alias("p3")).collect()}
    assert got["Jack"][0] == 2300927
    assert got["\U0001F600"][0] == 1772899
    for n in names[:-1]:
        assert got[n][0] == java_hash(n)
        assert got[n][1] == (java_hash(n) & 0x7FFFFFFF) % 2
        assert got[n][2] == (java_hash(n) & 0x7FFFFFFF) % 3
    assert got[None] == (None, 0, 0)
    assert [n for n in ("Lily", "Mike", "ipad", "iwatch", "ipod", "") if got[n][1] != 0] == []
    assert [n for n in ("Jack", "Lucy", "iphone") if got[n][1] != 1] == []


def test_java_string_hash_takes_time_in_proportion_to_the_length(spark):
    text = "ab" * 60_000
    df = spark.createDataFrame([(text,)], "k string").select(java_string_hash(F.col("k")).alias("h"))
    began = time.monotonic()
    assert df.first().h == java_hash(text)
    assert time.monotonic() - began < 10


@pytest.mark.parametrize("size,slide,chunk", [(3600, 5, 3600), (20, 5, 10), (17, 5, 40),
                                              (10, 10, 10), (30, 4, 8)])
def test_hopping_sums_equal_expansion(spark, size, slide, chunk):
    rnd = random.Random(size * 7 + slide)
    rows = [(rnd.choice(["a", "b", "hot", "é"]), rnd.randint(-200, 4000), rnd.randint(-5, 9))
            for _ in range(400)]
    rows += [("hot", 100, 3)] * 30 + [("z", 0, 0), ("z", 1, 0)]
    df = spark.createDataFrame(rows, "k string, t long, q int")
    fast = hopping.hopping_sums(df, "k", F.col("t"), F.col("q"), size, slide, chunk_ms=chunk)
    slow = hopping.expanded_window_sums(df, "k", F.col("t"), F.col("q"), size, slide)
    assert sorted(fast.collect()) == sorted(slow.collect())
    pos = hopping.hopping_sums(df, "k", F.col("t"), F.col("q"), size, slide, True, chunk)
    assert sorted(pos.collect()) == sorted(r for r in slow.collect() if r.quantity > 0)
    total = sum(q for _, _, q in rows)
    if size % slide == 0:
        assert fast.agg(F.sum("quantity")).first()[0] == total * (size // slide)


T0 = 1478822400000
SAMPLE = {  # the four buyers of the sample scenario: item -> (quantity, seconds after T0)
    "Jack": {"iphone": (3, 1), "ipad": (4, 2), "iwatch": (5, 3), "ipod": (4, 4)},
    "Lily": {"iphone": (2, 8), "ipad": (3, 6), "iwatch": (4, 7), "ipod": (3, 9)},
    "Mike": {"iphone": (4, 13), "ipad": (2, 11), "iwatch": (3, 12), "ipod": (3, 14)},
    "Lucy": {"iphone": (5, 19), "ipad": (4, 17), "iwatch": (3, 18), "ipod": (3, 16)},
}
AGES = {"Jack": 23, "Lily": 21, "Mike": 22, "Lucy": 20}
ITEMS = [("iphone", "phone", 5388.88), ("ipad", "pad", 4888.88),
         ("iwatch", "watch", 2668.88), ("ipod", "pod", 1888.88)]


def _orders(spark, rows):
    return spark.createDataFrame(
        [(u, u, i, T0 + s * 1000, q) for u, i, s, q in rows],
        "key string, user_name string, item_name string, transaction_ts long, quantity int"
    ).withColumn("record_ts", F.lit(None).cast("timestamp"))


def _users(spark, ages):
    return spark.createDataFrame(list(ages.items()), "user_name string, age int")


def _items(spark, items):
    return spark.createDataFrame(items, "item_name string, category string, price double")


def test_sample_scenario(spark):
    rows = [(u, i, s, q) for u, d in SAMPLE.items() for i, (q, s) in d.items()]
    facts = sales.countable_orders(_orders(spark, rows), _users(spark, AGES))
    out = sales.windowed_sales(facts, _items(spark, ITEMS))
    assert out.count() == 2892
    assert out.select("window_start").distinct().count() == 723
    at0 = {r.item_name: (r.quantity, r.total) for r in out.where(F.col("window_start") == T0).collect()}
    assert at0 == {"iphone": (14, 75444.32), "ipad": (13, 63555.44),
                   "iwatch": (15, 40033.200000000004), "ipod": (13, 24555.440000000002)}
    assert out.agg(F.sum("quantity")).first()[0] == 55 * 720
    board = sales.ranked_window_sales(facts, _items(spark, ITEMS))
    assert board.count() == 2892 and board.where(F.col("rank") != 1).count() == 0


def test_edges_returns_and_ties(spark):
    ages = {"a": 18, "b": 35, "c": 17, "d": 36, "e": None}
    rows = [("a", "x", 0, 1), ("b", "x", 0, 1), ("c", "x", 0, 100), ("d", "x", 0, 100),
            ("e", "x", 0, 100), ("unknown", "x", 0, 100),
            ("a", "edge", 0, 1), ("a", "edge", 3599.999, 1), ("a", "edge", 3600, 1),
            ("a", "ret0", 10, 3), ("a", "ret0", 10, -3), ("a", "ret1", 10, 5),
            ("a", "ret1", 10, -2), ("a", "ret2", 10, 1), ("a", "ret2", 10, -4),
            ("a", "big", 20, 2147483647), ("a", "big", 20, 2147483647),
            ("a", "ghost", 20, 1)]
    orders = spark.createDataFrame(
        [(u, u, i, int(T0 + s * 1000), q) for u, i, s, q in rows],
        "key string, user_name string, item_name string, transaction_ts long, quantity int"
    ).withColumn("record_ts", F.lit(None).cast("timestamp"))
    items = [("x", "c", 1.0), ("edge", "c", 1.0), ("ret0", "c", 1.0), ("ret1", "c", 1.0),
             ("ret2", "c", 1.0), ("big", "c", 1.0)]
    facts = sales.countable_orders(orders, _users(spark, ages))
    out = sales.windowed_sales(facts, _items(spark, items))
    w0 = {r.item_name: r.quantity for r in out.where(F.col("window_start") == T0).collect()}
    assert w0["x"] == 2
    assert w0["edge"] == 2
    assert "ret0" not in w0 and w0["ret1"] == 3 and "ret2" not in w0
    assert w0["big"] == 4294967294
    ghost = out.where(F.col("item_name") == "ghost").collect()
    assert ghost and all(r.category is None and r.total is None for r in ghost)
    board = sales.ranked_window_sales(facts, _items(spark, items))
    assert board.where(F.col("item_name") == "ghost").count() == 0

    # Twelve items tied on revenue: ten rows, smaller names first.
    tie_items = [(f"t{n:02d}", "tie", 2.0) for n in range(12)]
    tie_rows = [("a", f"t{n:02d}", 30, 1) for n in range(12)]
    facts = sales.countable_orders(_orders(spark, tie_rows), _users(spark, {"a": 20}))
    board = sales.ranked_window_sales(facts, _items(spark, tie_items))
    at = board.where(F.col("window_start") == T0 + 30000 - 3595000).orderBy("rank").collect()
    assert [r.item_name for r in at] == [f"t{n:02d}" for n in range(10)]
    assert [r.rank for r in at] == list(range(1, 11))


def test_price_applies_to_whole_window_sum(spark):
    facts = sales.countable_orders(_orders(spark, [("a", "p", 1, 2), ("a", "p", 2, 3)]),
                                   _users(spark, {"a": 20}))
    out = sales.windowed_sales(facts, _items(spark, [("p", "c", 20.0)]))
    assert out.where(F.col("window_start") == T0).first().total == 100.0


def test_positions_match_row_number(spark):
    rnd = random.Random(3)
    rows = [(f"f{rnd.randint(0, 3)}", n, rnd.randint(0, 2)) for n in range(1, 3000)]
    df = spark.createDataFrame(rows, "file_name string, line_no long, p int")
    got = publish.positions(df, "p", ["file_name", "line_no"], block_rows=64)
    expect = {}
    for p in (0, 1, 2):
        for i, (f, n, _) in enumerate(sorted(r for r in rows if r[2] == p)):
            expect[(f, n)] = i
    assert {(r.file_name, r.line_no): r.offset for r in got.collect()} == expect


def test_changelog_latest_and_asof(spark):
    changes = spark.createDataFrame(
        [("u", 0, 1, False, 35, 0), ("u", 0, 2, False, 36, 10), ("v", 0, 3, False, 20, 0),
         ("v", 0, 4, True, None, 5), ("w", 0, 5, False, 30, 0), ("w", 0, 6, True, None, 1),
         ("w", 0, 7, False, 31, 2), ("x", 0, 8, False, 40, 3), ("x", 0, 9, False, 41, 3)],
        "key string, partition int, offset long, is_delete boolean, age int, s long"
    ).withColumn("record_ts", F.timestamp_millis(F.lit(T0) + F.col("s") * 1000))
    latest = {r.user_name: r.age for r in changelog.latest(changes, "user_name", ["age"]).collect()}
    assert latest == {"u": 36, "w": 31, "x": 41}
    facts = spark.createDataFrame(
        [("u", 5), ("u", 10), ("u", -1), ("v", 4), ("v", 5), ("w", 1), ("w", 2),
         ("x", 3), ("nobody", 3), (None, 3)], "key string, s long"
    ).withColumn("t", F.lit(T0) + F.col("s") * 1000)
    iv = changelog.validity_intervals(changes)
    got = changelog.asof_join(facts, F.col("key"), F.col("t"), iv, ["age"], bucket_ms=4000)
    ages = {(r.key, r.s): r.age for r in got.collect()}
    assert ages == {("u", 5): 35, ("u", 10): 36, ("u", -1): None, ("v", 4): 20,
                    ("v", 5): None, ("w", 1): None, ("w", 2): 31, ("x", 3): 41,
                    ("nobody", 3): None, (None, 3): None}
    assert got.count() == facts.count()


@pytest.mark.parametrize("size,slide,chunk,bucket", [(20, 5, 10, 20), (3600, 5, 3600, 7200),
                                                     (30, 4, 8, 16)])
def test_asof_split_runs_equal_per_window_lookup(spark, size, slide, chunk, bucket):
    rnd = random.Random(size + slide + chunk)
    keys = ["a", "b", "never", "hot"]
    facts = [(rnd.choice(keys), rnd.randint(-100, 3 * size), rnd.randint(-2, 6))
             for _ in range(300)]
    # Versions and deletes at random times, with equal times and offsets out of
    # time order, so records change in the middle of runs.
    recs, off = [], 0
    for k in ("a", "b", "hot"):
        for _ in range(rnd.randint(1, 6)):
            off += 1
            ts = rnd.randint(-150, 3 * size + 50)
            recs.append((k, off, rnd.random() < 0.2, f"c{off % 3}", float(off), ts))
    recs.append(("hot", 99, False, "same-ms", 5.0, recs[-1][5]))
    ch = spark.createDataFrame(recs, "key string, offset long, is_delete boolean, "
                                     "category string, price double, ms long")
    ch = ch.withColumn("record_ts", F.timestamp_millis("ms")).withColumn("partition", F.lit(0))
    iv = changelog.validity_intervals(ch)
    f = spark.createDataFrame(facts, "item_name string, t long, quantity int")
    runs = hopping.window_runs(f, "item_name", F.col("t"), F.col("quantity"), size, slide, chunk)
    split = changelog.asof_split_runs(runs, "item_name", iv, ["category", "price"],
                                      size - 1, slide, bucket)
    got = sorted(hopping.explode_segments(split, slide)
                 .select("item_name", "window_start", "quantity", "category", "price").collect())

    def at(k, instant):
        live = [r for r in recs if r[0] == k and r[5] <= instant]
        if not live:
            return None, None
        r = max(live, key=lambda r: (r[5], r[1]))
        return (None, None) if r[2] else (r[3], r[4])

    slow = hopping.expanded_window_sums(f, "item_name", F.col("t"), F.col("quantity"), size, slide)
    want = sorted((r.item_name, r.window_start, r.quantity,
                   *at(r.item_name, r.window_start + size - 1)) for r in slow.collect())
    assert [tuple(r) for r in got] == want


def test_exact_double_sum_is_correctly_rounded_in_any_order(spark):
    import math
    rnd = random.Random(5)
    groups = {}
    for g in range(40):
        vals = [rnd.choice([1, -1]) * rnd.randint(0, 500) * rnd.choice([0.1, 212.1, 323.94, 1e-3])
                for _ in range(rnd.randint(1, 12))]
        vals += [1e15 + 0.5, -1e15, 3e-14] if g % 7 == 0 else []
        groups[g] = vals
    rows = [(g, v) for g, vs in groups.items() for v in vs]
    shuffled = rows[:]
    rnd.shuffle(shuffled)
    for data in (rows, shuffled):
        df = spark.createDataFrame(data, "g int, v double").repartition(7)
        got = {r.g: r.s for r in df.groupBy("g").agg(sales.exact_double_sum(F.col("v")).alias("s"))
               .collect()}
        assert got == {g: math.fsum(vs) for g, vs in groups.items()}


@pytest.mark.parametrize("size,slide", [(21_000, 7_000), (7_200_000, 3_600_000)])
def test_ranking_with_slides_that_do_not_divide_the_span(spark, size, slide):
    rnd = random.Random(slide)
    facts = spark.createDataFrame(
        [(f"i{rnd.randrange(6)}", rnd.randint(0, 5 * size), rnd.randint(1, 4)) for _ in range(200)],
        "item_name string, t long, quantity int")
    items = spark.createDataFrame([(f"i{i}", f"c{i % 2}", float(i + 1)) for i in range(6)],
                                  "item_name string, category string, price double")
    got = sales.ranked_window_sales(facts, items, 2, size, slide, chunk_ms=slide * 4)
    sums = hopping.expanded_window_sums(facts, "item_name", F.col("t"), F.col("quantity"),
                                        size, slide).where(F.col("quantity") > 0)
    rows = {}
    for r in sums.join(items, "item_name").collect():
        rows.setdefault((r.window_start, r.category), []).append(
            (-(r.quantity * r.price), r.item_name.encode(), r))
    want = set()
    for key, vals in rows.items():
        for rank, (_, _, r) in enumerate(sorted(vals, key=lambda v: v[:2])[:2], start=1):
            want.add((r.window_start, r.category, r.item_name, r.quantity, rank))
    assert {(r.window_start, r.category, r.item_name, r.quantity, r.rank)
            for r in got.collect()} == want


def test_ranking_does_not_sort_windows(spark):
    """Sorting a row for each window takes most of the time, as an order falls in 720 of them."""
    facts = spark.createDataFrame([("i", 0, 1)], "item_name string, t long, quantity int")
    items = spark.createDataFrame([("i", "c", 1.0)], "item_name string, category string, price double")
    plan = sales.ranked_window_sales(facts, items, None)._jdf.queryExecution().executedPlan().toString()
    assert "row_number" not in plan
