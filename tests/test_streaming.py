"""Streaming topology: micro-batch splits, retries and lateness on small logs built here.

The logs below are made up for the tests: a few buyers and items and
random orders over a few hours, encoded as the JSON payloads of the logs.
"""

from __future__ import annotations

import datetime as dt
import json
import random
import time
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from hopsale import schemas
from hopsale.operators import hopping, sales
from hopsale.plans import log_jobs, stream_jobs
from hopsale.sources import logs
from hopsale.streaming.runner import ROCKSDB, STATE_STORE
from hopsale.streaming.state import BatchTable

T0 = 1_700_000_000_000
HOUR = 3_600_000


def _env(rows, topic):
    """Envelope rows: (key, payload dict or None, partition, offset, ms)."""
    out = []
    for key, payload, part, off, ms in rows:
        value = None if payload is None else json.dumps(payload).encode()
        ts = dt.datetime.fromtimestamp(ms / 1000, dt.timezone.utc).replace(tzinfo=None)
        out.append((key.encode(), value, topic, part, off, ts))
    return out


def _logs(spark, seed=7):
    rnd = random.Random(seed)
    users = [(f"u{i}", {"userName": f"u{i}", "userAddress": "x", "gender": "f",
                        "age": rnd.choice([17, 18, 25, 35, 36])}, 0, i, T0) for i in range(12)]
    users.append(("u3", None, 0, 50, T0))
    items, off = [], 0
    for rnd_round in range(3):
        for i in range(6):
            off += 1
            payload = {"itemName": f"i{i}", "itemAddress": "y",
                       "category": f"c{(i + rnd_round) % 2}", "price": float(rnd.randint(1, 9))}
            items.append((f"i{i}", None if (i == 5 and rnd_round == 2) else payload, 0, off, T0))
    orders = []
    for n in range(300):
        u, i = f"u{rnd.randrange(12)}", f"i{rnd.randrange(7)}"
        t = T0 + rnd.randint(0, 4 * HOUR)
        q = rnd.choice([1, 2, 3, -1, 5])
        orders.append((u, {"userName": u, "itemName": i, "transactionTs": t, "quantity": q},
                       n % 2, n, t))
    return (_frame(spark, orders, "orders"), _frame(spark, users, "users"),
            _frame(spark, items, "items"))


def _frame(spark, rows, topic):
    return spark.createDataFrame(_env(rows, topic), schemas.ENVELOPE)


def _tag(df, name):
    return df.withColumn("log", F.lit(name))


def _batch_results(order_log, user_log, item_log):
    users = log_jobs.users_latest_table(logs.decode_users(user_log))
    items = log_jobs.items_latest_table(logs.decode_items(item_log))
    facts = sales.countable_orders(logs.decode_orders(order_log), users)
    return {
        "quantities": sales.item_window_quantities(facts).select(
            "item_name", "window_start", "window_end", "quantity"),
        "sales": sales.windowed_sales(facts, items),
        "leaderboard": sales.ranked_window_sales(facts, items, schemas.TOP_N),
    }


def _same(got, want):
    assert got.count() == want.count()
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_stream_jobs_equal_batch_jobs(spark, odd):
    pairs = [("stream_users_latest", "users_latest"),
             ("stream_items_latest", "items_latest"),
             ("stream_decode_orders", "decode_order_log"),
             ("stream_young_buyer_orders", "young_buyer_orders"),
             ("stream_export_log", "export_log_text")]
    for stream_job, batch_job in pairs:
        _same(getattr(stream_jobs, stream_job)(spark, odd), getattr(log_jobs, batch_job)(spark, odd))


def test_hopping_open_from_clips_spans(spark):
    rows = [("k", 100, 3, 90), ("k", 100, 5, None), ("k", 50, 7, 60)]
    df = spark.createDataFrame(rows, "k string, t long, q int, o long")
    runs = hopping.window_runs(df, "k", F.col("t"), F.col("q"), 20, 5, 40,
                               open_from=F.col("o"))
    got = {r.window_start: r.quantity for r in hopping.explode_segments(runs, 5).collect()}
    want = {}
    for _, t, q, o in rows:
        for s in range(t - t % 5 - 15, t - t % 5 + 1, 5):
            if o is None or s >= o:
                want[s] = want.get(s, 0) + q
    assert got == want


def test_continuous_leaderboard_on_five_second_trigger(spark, sf0001, scratch_dir):
    topo, query = stream_jobs.start_sales(spark, sf0001, f"{scratch_dir}/continuous")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert query.lastProgress is not None
    _same(topo.current("leaderboard"), log_jobs.sales_leaderboard(spark, sf0001))


def test_decode_stream_quarantines_like_batch(spark, odd, scratch_dir):
    orders, quarantine = stream_jobs.decode_orders_to(f"{scratch_dir}/decode-q", spark, odd)
    batch_log = logs.read_log(spark, f"{odd}/order_log.parquet")
    _same(quarantine.read().drop("batch"), logs.quarantine(batch_log, deletes_allowed=False))
    _same(orders.read().drop("batch"), logs.decode_orders(batch_log))


def ranked_by_hand(batches, size, slide, lateness, top_n):
    """Leaderboard after all batches: each window as of the last batch that added an order to it."""
    users, items, board, newest = {}, {}, {}, None
    counted = defaultdict(lambda: defaultdict(int))
    for user_rows, item_rows, order_rows in batches:
        users.update({key: payload["age"] if payload else None for key, payload, *_ in user_rows})
        items.update({key: payload for key, payload, *_ in item_rows})
        touched = set()
        for key, p, _, _, t in order_rows:
            for start in range(t - t % slide - size + slide, t + 1, slide):
                late = newest is not None and start + size < newest - lateness
                if 18 <= (users.get(key) or 0) <= 35 and not late:
                    counted[start][p["itemName"]] += p["quantity"]
                    touched.add(start)
        for start in touched:
            by_category = defaultdict(list)
            for item, quantity in counted[start].items():
                if quantity > 0 and items.get(item) and items[item]["price"] is not None:
                    by_category[items[item]["category"]].append((-quantity * items[item]["price"], item, quantity))
            board[start] = {(start, category, item, quantity, -total, rank) for category, rows in by_category.items()
                            for rank, (total, item, quantity) in enumerate(sorted(rows), 1) if rank <= top_n}
        newest = max([t for *_, t in order_rows] + ([] if newest is None else [newest]))
    return set().union(*board.values())


def test_report_comes_on_every_tick_without_new_records(spark, scratch_dir):
    """Made-up purchases of the last minutes; after them, nothing arrives."""
    now, folder = int(time.time() * 1000), f"{scratch_dir}/idle-logs"
    rows = {"user": [("u", {"userName": "u", "age": 20}, 0, 0, now)],
            "item": [("i", {"itemName": "i", "category": "c", "price": 2.0}, 0, 0, now)],
            "order": [("u", {"userName": "u", "itemName": "i", "transactionTs": now - 60_000, "quantity": 3}, 0, 0, now)]}
    for name, own in rows.items():
        _frame(spark, own, f"{name}s").write.parquet(f"{folder}/{name}_log.parquet")
    topo, query = stream_jobs.start_sales(spark, folder, f"{scratch_dir}/idle", (), report="processing")
    try:
        until = time.time() + 60
        while time.time() < until and topo.report_table.read().select("window_end").distinct().count() < 3:
            time.sleep(1)
        assert query.exception() is None
    finally:
        query.stop()
    reports = topo.report_table.read().collect()
    assert len({r.window_end for r in reports}) >= 3
    assert {(r.item_name, r.total, r.rank) for r in reports} == {("i", 6.0, 1)}


@pytest.fixture
def heap_state_store(spark):
    """A session that keeps Spark's own default for the state of streams."""
    spark.conf.set(STATE_STORE, "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider")
    yield spark
    spark.conf.set(STATE_STORE, ROCKSDB)


def _texts(spark, data):
    return stream_jobs.stream_result_log(spark, data).select("key", "value")


def test_stored_texts_of_windows_are_compact(spark, tmp_path):
    text = F.concat(F.lit("OrderItem [itemName=pen, quantity=3, windowStart="), (T0 + F.col("id") * 5000).cast("string"), F.lit("]"))
    table = BatchTable(spark, f"{tmp_path}/lines", stream_jobs.LINES)
    table.write(spark.range(0, 100_000, 1, 1).select(F.col("id").alias("offset"), text.alias("line")), 0)
    assert table.read().count() == 100_000
    assert sum(f.stat().st_size for f in tmp_path.rglob("*.parquet")) < 500_000
