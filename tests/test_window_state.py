"""Window sums in the state store: revisions, restarts, lateness and expiry.

The orders and buyers below are made up for the tests.
"""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from hopsale.operators import hopping
from hopsale.plans import log_jobs, stream_jobs
from tests.test_streaming import HOUR, T0, _frame, _logs, _same

SLIDE, DAY = 5_000, 24 * HOUR


def starts(t):
    return range(t - t % SLIDE - HOUR + SLIDE, t - t % SLIDE + 1, SLIDE)


def order(offset, user, item, t, quantity):
    return user, {"userName": user, "itemName": item, "transactionTs": t, "quantity": quantity}, 0, offset, t


def test_each_batch_reads_and_emits_what_its_orders_touch(spark, tmp_path):
    rnd = random.Random(8)
    data, root = f"{tmp_path}/data", f"{tmp_path}/run"
    newest = T0 + 30 * HOUR
    first = [order(i, f"u{i % 4}", f"i{i % 3}", T0 + rnd.randint(0, 2 * HOUR), rnd.choice((1, 2, 0, -1))) for i in range(40)]
    waves = [
        # Buyer u1 is too old until the third wave, u3 stays unknown.
        ([("u0", {"userName": "u0", "age": 20}, 0, 0, T0), ("u1", {"userName": "u1", "age": 40}, 0, 1, T0),
          ("u2", {"userName": "u2", "age": 35}, 0, 2, T0)], first),
        ([], [order(100, "u0", "i1", newest, 7)]),
        ([("u1", {"userName": "u1", "age": 18}, 0, 5, T0)],
         # Long closed, partly closed, and on time; the first record again.
         [order(101, "u0", "i0", T0, 100), order(102, "u1", "i2", newest - DAY - 40 * 60_000, 8),
          order(103, "u2", "i1", newest - HOUR // 2, 9), first[0]]),
    ]
    ages, sums, seen = {}, defaultdict(int), None
    for wave, (users, orders) in enumerate(waves):
        for name, rows in (("user", users), ("order", orders)):
            _frame(spark, rows, f"{name}s").write.mode("append").parquet(f"{data}/{name}_log.parquet")
        ages.update({key: payload["age"] for key, payload, *_ in users})
        before = {r.batch for r in stream_jobs.run_window_updates(spark, data, root).read().select("batch").collect()}
        touched = set()
        for _, p, _, offset, t in orders:
            if 18 <= ages.get(p["userName"], 0) <= 35 and not (wave and offset < 100):
                for start in starts(t):
                    if seen is None or start + HOUR >= seen - DAY:
                        sums[p["itemName"], start] += p["quantity"]
                        touched.add((p["itemName"], start))
        seen = max([t for *_, t in orders] + [seen or 0])
        table = stream_jobs.run_window_updates(spark, data, root)  # a restart without new records changes nothing
        assert {r.batch for r in table.read().select("batch").collect()} == before
        emitted = hopping.explode_segments(table.read().where(F.col("batch") == max(before)), SLIDE)
        assert {(r.item_name, r.window_start): r.quantity for r in emitted.collect()} == {w: sums[w] for w in touched}
    got = {(r.item_name, r.window_start): r.quantity for r in stream_jobs.stream_item_window_updates(spark, data, root).collect()}
    assert got == dict(sums)
    # Hours whose last window is closed have left the state, though the stream was restarted since.
    held = spark.read.format("statestore").option("path", f"{root}/checkpoint").option("operatorId", 0).option(
        "stateVarName", "points").load()
    hours = {r.key.chunk for r in held.select("key").collect()}
    assert hours and min(hours) + 2 * HOUR - SLIDE >= newest - DAY


def test_one_order_gives_records_for_its_item_only(spark, tmp_path):
    order_log, user_log, item_log = _logs(spark)
    for name, log in (("order", order_log), ("user", user_log), ("item", item_log)):
        log.write.parquet(f"{tmp_path}/data/{name}_log.parquet")
    handed = []
    stream_jobs.run_windowed_sales(spark, f"{tmp_path}/data", f"{tmp_path}/run")
    _frame(spark, [("u99", {"userName": "u99", "age": 30}, 0, 900, T0)], "users").write.mode("append").parquet(
        f"{tmp_path}/data/user_log.parquet")
    new = _frame(spark, [order(900, "u99", "i1", T0 + HOUR, 1000)], "orders")
    new.write.mode("append").parquet(f"{tmp_path}/data/order_log.parquet")
    job = stream_jobs.run_windowed_sales(spark, f"{tmp_path}/data", f"{tmp_path}/run",
                                         sink=lambda records, batch: handed.extend(r.value.decode() for r in records.collect()))
    assert len(handed) == len(starts(T0)) == 720 and all("[itemName=i1," in text for text in handed)
    _same(job.current(), log_jobs.windowed_sales(spark, f"{tmp_path}/data"))
