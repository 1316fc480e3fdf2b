"""Deliberately broken or extreme records and lines, made up for these tests."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from hopsale import schemas
from hopsale.operators import sales
from hopsale.plans import file_jobs, log_jobs, stream_jobs
from hopsale.sources import feeds, logs

NOON = dt.datetime(2026, 3, 2, 12)
NOON_MS = 1772452800000


def log(spark, topic, payloads):
    rows = [(k.encode(), None if v is None else v if isinstance(v, bytes) else json.dumps(v).encode(), topic, 0, i, NOON)
            for i, (k, v) in enumerate(payloads)]
    return spark.createDataFrame(rows, schemas.ENVELOPE)


def order(item="pen", ts=NOON_MS, quantity=1):
    return {"userName": "ann", "itemName": item, "transactionTs": ts, "quantity": quantity}


def write_logs(spark, folder, orders, users=(), items=()):
    for name, rows in (("order", orders), ("user", users), ("item", items)):
        log(spark, name + "s", rows).repartition(3 if name == "order" else 1).write.parquet(f"{folder}/{name}_log.parquet")
    return str(folder)


BROKEN = [b'{"userName":"a"}{"userName":"b"}', b'{"userName":"a"} junk }', b'{"userName":"a"},"x"', b'{"userName":"a"},{}',
          b'{"userName":"\xff"}', b'{"userName":"a"', b"[1]", b"", b"7"]


def test_a_payload_is_one_object_in_utf8(spark, tmp_path):
    good = [b' {"userName":"a"}\n', b'{"userName":"a","x":{"y":["}"]}}', '{"userName":"é🎉"}'.encode()]
    rows = log(spark, "orders", [("k", v) for v in BROKEN + good + [None]])
    assert sorted(r.offset for r in logs.decode_orders(rows).collect()) == [9, 10, 11]
    bad = {r.offset: (r.reason, r.value) for r in logs.quarantine(rows, deletes_allowed=False).collect()}
    assert {i: reason for i, (reason, _) in bad.items()} == {**dict.fromkeys(range(9), "malformed"), 12: "null_value"}
    assert bad[4][1] == '{"userName":"�"}'
    folder = write_logs(spark, tmp_path, [("k", v) for v in BROKEN + good])
    assert sorted(r.offset for r in stream_jobs.stream_decode_orders(spark, folder).collect()) == [9, 10, 11]


def test_extreme_times_fall_back_to_the_record_time(spark, tmp_path):
    extremes = [(1 << 63) - 1, -(1 << 63), 9223372036854776]
    folder = write_logs(spark, tmp_path, [("ann", order(ts=t)) for t in [NOON_MS + 1000, *extremes]],
                        [("ann", {"userName": "ann", "age": 20})],
                        [("pen", {"itemName": "pen", "category": "office", "price": 2.0})])
    times = log_jobs.log_event_time(spark, folder).where("topic = 'orders'").orderBy("offset").collect()
    assert [r.event_time for r in times] == [NOON + dt.timedelta(seconds=1)] + [NOON] * 3
    board = log_jobs.sales_leaderboard(spark, folder)
    assert board.count() == 720
    assert board.where(f"window_start = {NOON_MS}").first().total == 8.0


def test_sums_of_extreme_totals(spark):
    inf, nan = float("inf"), float("nan")
    cases = {"inf": ([inf, 1.0], inf), "both": ([inf, -inf], nan), "nan": ([nan, 1.0], nan), "none": ([None], None),
             "large": ([1e300, 2.5, -1e300], 2.5), "beyond": ([2.0 ** 63] * 5, 5 * 2.0 ** 63), "tenths": ([0.1] * 10, 1.0)}
    rows = [(name, "pen", 1, 1.0, x, i) for name, (xs, _) in cases.items() for i, x in enumerate(xs)]
    partials = spark.createDataFrame(rows, "category string, item_name string, quantity int, price double, total double, file int")
    got = {r.category: r.total for r in sales.merge_partials(partials, "file").collect()}
    assert {k: repr(v) for k, v in got.items()} == {k: repr(v) for k, (_, v) in cases.items()}


def test_a_replay_in_small_batches_gives_the_same_windows(spark, tmp_path):
    users, items = [("ann", {"userName": "ann", "age": 20})], [("pen", {"itemName": "pen", "category": "office", "price": 2.0})]
    folder = write_logs(spark, tmp_path, [("ann", order(ts=NOON_MS + i * 7000)) for i in range(9)], users, items)
    topology = stream_jobs.run_sales(spark, folder, ("sales",), "small-batches", max_files_per_trigger=1)
    assert sorted(topology.current("sales").collect()) == sorted(log_jobs.windowed_sales(spark, folder).collect())


def test_long_lines_split_in_linear_time(spark):
    lines = {"a , b,\tc ,4,,": ["a", "b", "c", "4"], " a,b,c, d ": [" a", "b", "c", "d "], ", ,a,b,c": None, ",,,": None,
             "a,b," + " " * 1_000_000 + ",4": ["a", "b", "", "4"], " " * 1_000_000 + "x": None, "a" + "," * 1_000_000: None}
    feed = spark.createDataFrame(list(enumerate(lines)), "n int, line string").select(
        "n", feeds.split_fields(F.col("line")).alias("parts")).select("n", feeds.trimmed_fields(F.col("parts")).alias("f"))
    got = {r.n: r.f for r in feed.where("size(f) = 4").collect()}
    assert got == {n: f for n, f in enumerate(lines.values()) if f}


def write_feeds(spark, folder, bad_price=False):
    lines = {"order": ["ann, pen, 2026-03-02 12:00:00, 3", "bob,ink,2026-03-02 12:00:01,1"], "user": ["ann, here, f, 20"],
             "item": ["pen, there, office, 2.5", "ink, there, office, Infinity"] + ["cap, there, hats, n/a"] * bad_price}
    for name, own in lines.items():
        spark.createDataFrame([("f.csv", i + 1, x) for i, x in enumerate(own)], schemas.FEED_LINE).write.parquet(
            f"{folder}/{name}_feed.parquet")
    return str(folder)


def test_published_records(spark, tmp_path):
    folder = write_feeds(spark, tmp_path)
    orders = {bytes(r.key): json.loads(bytes(r.value)) for r in file_jobs.publish_order_file(spark, folder).collect()}
    assert orders == {b"ann": order("pen", NOON_MS, 3), b"bob": {**order("ink", NOON_MS + 1000, 1), "userName": "bob"}}
    assert [bytes(r.value) for r in file_jobs.publish_user_file(spark, folder).collect()] == [
        b'{"userName":"ann","userAddress":"here","gender":"f","age":20}']
    items = file_jobs.publish_item_file(spark, folder)
    assert {r.item_name: r.price for r in logs.decode_items(items).collect()} == {"pen": 2.5, "ink": float("inf")}
    text = stream_jobs.files_to_result_text(spark, folder)
    assert text.count() == 720 and "itemName=pen, quantity=3" in text.first().value


def test_strict_publishing_writes_nothing_on_a_bad_value(spark, tmp_path):
    folder = write_feeds(spark, tmp_path, bad_price=True)
    with pytest.raises(ValueError):
        file_jobs.publish_files(spark, folder, f"{tmp_path}/out", strict=True)
    assert not (tmp_path / "out").exists()
    assert spark.read.parquet(file_jobs.publish_files(spark, folder, f"{tmp_path}/out")["rejects"]).count() == 1


def test_audit_lines_are_appended(spark, tmp_path):
    folder = write_logs(spark, tmp_path, [("ann", order())])
    for _ in range(2):
        logs.append_text(log_jobs.export_log_text(spark, folder), f"{tmp_path}/audit")
    lines = [r.value for r in spark.read.text(f"{tmp_path}/audit").collect()]
    assert len(lines) == 2 and lines[0] == lines[1] and "offset = 0, key = ann" in lines[0]


def test_changelog_stream_resumes_in_its_folder(spark, tmp_path):
    folder, root = write_logs(spark, tmp_path / "logs", [("ann", order())], [("ann", {"userName": "ann", "age": 20})]), f"{tmp_path}/run"
    assert [r.age for r in stream_jobs.stream_users_latest(spark, folder, root).collect()] == [20]
    more = log(spark, "users", [("", None), ("ann", {"userName": "ann", "age": 21}), ("bob", {"userName": "bob", "age": 30})])
    more.where("offset > 0").write.mode("append").parquet(f"{folder}/user_log.parquet")
    assert sorted((r.user_name, r.age) for r in stream_jobs.stream_users_latest(spark, folder, root).collect()) == [("ann", 21), ("bob", 30)]


def test_the_last_of_repeated_fields_counts(spark):
    record = [(b"a", b'{"userName":"a","age":1,"age":2}', "users", 0, 0, None)]
    assert [r.age for r in logs.decode_users(spark.createDataFrame(record, schemas.ENVELOPE)).collect()] == [2]
