"""Feed jobs against their reference SQL, on the odd tables and at sf0.01."""

from __future__ import annotations

import json
import math

import pytest
from pyspark.sql import functions as F

from hopsale import schemas
from hopsale.plans import file_jobs, file_jobs_sql
from hopsale.sources import feeds, logs
from tests.conftest import assert_matches_sql

CASES = [
    ("ingest_orders", "INGESTED_ORDERS"),
    ("ingest_users", "INGESTED_USERS"),
    ("ingest_items", "INGESTED_ITEMS"),
    ("feed_rejects", "FEED_REJECTS"),
    ("file_users_latest", "FILE_USERS_LATEST"),
    ("file_items_latest", "FILE_ITEMS_LATEST"),
    ("windowed_sales_from_files", "WINDOWED_SALES_FROM_FILES"),
    ("sales_leaderboard_from_files", "SALES_LEADERBOARD_FROM_FILES"),
]


@pytest.mark.parametrize("job,sql_name", CASES, ids=[c[0] for c in CASES])
def test_job_on_odd_tables(spark, odd, scratch_dir, job, sql_name):
    df = getattr(file_jobs, job)(spark, odd)
    assert_matches_sql(df, odd, getattr(file_jobs_sql, sql_name), scratch_dir, "odd-" + job)


@pytest.mark.parametrize("job,sql_name", CASES[:4], ids=[c[0] for c in CASES[:4]])
def test_job_at_sf001(spark, sf001, scratch_dir, job, sql_name):
    df = getattr(file_jobs, job)(spark, sf001)
    assert_matches_sql(df, sf001, getattr(file_jobs_sql, sql_name), scratch_dir, "sf001-" + job)


@pytest.mark.parametrize("split_bytes", ["500b", "128m"])
def test_text_files_keep_line_numbers_however_they_are_split(spark, tmp_path, split_bytes):
    texts = {"a b+c%.csv": "".join(f"line {i}{chr(120) * (i % 90)}\n" for i in range(400)), "no end.csv": "\n\none\r\ntwo\n\nlast",
             "long.csv": "y" * 3000 + "\nshort\n", "empty.csv": ""}
    (tmp_path / "in/file_name=day%3A1").mkdir(parents=True)
    for name, text in texts.items():
        (tmp_path / "in" / name).write_bytes(text.encode())
    (tmp_path / "in/file_name=day%3A1/part.txt").write_bytes(b"first\nsecond")
    before = {name: spark.conf.get(name) for name in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        for name in before:
            spark.conf.set(name, split_bytes)
        files = feeds.read_text_files(spark, f"{tmp_path}/in/*.csv")
        got = {(r.file_name, r.line_no): r.line for r in files.collect()}
        folder = feeds.read_text_files(spark, f"{tmp_path}/in/file_name=day%3A1").collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    wanted = {(name, i): line for name, text in texts.items() for i, line in enumerate(text.splitlines(), 1)}
    assert got == wanted
    assert sorted(map(tuple, folder)) == [("day:1", 1, "first"), ("day:1", 2, "second")]


def test_merge_partial_sales(spark, odd):
    got = {(r.category, r.item_name): r for r in file_jobs.merge_partial_sales(spark, odd).collect()}
    from tests.conftest import duck_with_tables
    exp = duck_with_tables(odd).execute(file_jobs_sql.MERGE_PARTIAL_SALES).fetchall()
    assert len(got) == len(exp)
    for cat, item, q, price, total in exp:
        g = got[(cat, item)]
        assert g.quantity == q
        assert (g.price == price) or (math.isnan(g.price) and math.isnan(price))
        assert g.total == pytest.approx(total, rel=1e-12, nan_ok=True)


LINES = [
    # made-up feed lines for the cleaning rules
    ("a.csv", 1, ""), ("a.csv", 2, " \t\r"), ("a.csv", 3, "u, i, 2016-11-11 00:00:01"),
    ("a.csv", 4, "u, i, 2016-11-11 00:00:01, 4, x"), ("a.csv", 5, "u, i,2016-11-11 00:00:01,4,,"),
    ("a.csv", 6, "u, i, 2016-11-11 00:00:01, x"), ("a.csv", 7, "u, i, 2016-02-30 00:00:01, 1"),
    ("a.csv", 8, " u , i , 2016-11-11 00:00:01 , 2\r"), ("a.csv", 9, "u, i, 2016-11-11 00:00:01, +7"),
    ("a.csv", 10, "u, i, 2016-11-11 00:00:01, 2147483648"),
]


def test_order_line_rules(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        feed = spark.createDataFrame(LINES, "file_name string, line_no long, line string")
        got = {r.line_no: r for r in feeds.ingest_orders(feed).collect()}
        rej = {r.line_no: r.reason for r in feeds.rejects(feed, feeds.ORDER_LAYOUT, "orders").collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert set(got) == {5, 9}
    assert got[5].user_name == "u" and got[5].transaction_ts == 1478822401000 and got[5].quantity == 4
    assert got[9].quantity == 7
    assert rej == {1: "blank", 2: "blank", 3: "fields", 4: "fields", 6: "value", 7: "value",
                   8: "value", 10: "value"}


def test_encode_round_trip(spark, odd):
    """Encoding typed rows and decoding the payload gives the same values back."""
    for job, fields in ((file_jobs.encode_order_json, schemas.ORDER_FIELDS),
                        (file_jobs.encode_user_json, schemas.USER_FIELDS),
                        (file_jobs.encode_item_json, schemas.ITEM_FIELDS)):
        typed = {file_jobs.encode_order_json: file_jobs.ingest_orders,
                 file_jobs.encode_user_json: file_jobs.ingest_users,
                 file_jobs.encode_item_json: file_jobs.ingest_items}[job](spark, odd)
        one_file = typed.first().file_name
        enc = job(spark, odd).where(F.col("file_name") == one_file)
        rows = enc.collect()
        for r in rows:
            obj = json.loads(r.value)
            assert list(obj) == [j for _, j, _ in fields]
        as_log = enc.select(F.lit(None).cast("binary").alias("key"),
                            F.encode("value", "UTF-8").alias("value"), F.lit("t").alias("topic"),
                            F.lit(0).alias("partition"), F.col("line_no").alias("offset"),
                            F.current_timestamp().alias("timestamp"))
        decoded = logs.decode_orders(as_log) if fields is schemas.ORDER_FIELDS else (
            logs.decode_users(as_log) if fields is schemas.USER_FIELDS else logs.decode_items(as_log))
        cols = [c for c, _, _ in fields]
        back = decoded.select(F.col("offset").alias("line_no"), *cols)
        orig = typed.where(F.col("file_name") == one_file)
        b = {r.line_no: tuple(r)[1:] for r in back.collect()}
        for r in orig.select("line_no", *cols).collect():
            vals = tuple(r)[1:]
            if any(isinstance(v, float) and (math.isnan(v) or math.isinf(v)) for v in vals):
                continue
            assert b[r.line_no] == vals


def test_result_log_is_compact(spark, odd, tmp_path):
    file_jobs.render_result_records(spark, odd, f"{tmp_path}/out")
    size = sum(f.stat().st_size for f in (tmp_path / "out" / "result_log").glob("*.parquet"))
    rows = spark.read.parquet(f"{tmp_path}/out/result_log")
    assert rows.count() > 10_000 and size < 8 * rows.count()
