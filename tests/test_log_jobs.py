"""Log jobs against their reference SQL, on the odd tables and at sf0.01."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from hopsale.plans import log_jobs, log_jobs_sql
from tests.conftest import assert_matches_sql

CASES = [
    ("decode_order_log", "DECODED_ORDERS"),
    ("decode_user_log", "DECODED_USERS"),
    ("decode_item_log", "DECODED_ITEMS"),
    ("log_quarantine", "LOG_QUARANTINE"),
    ("log_event_time", "LOG_EVENT_TIME"),
    ("users_latest", "USERS_LATEST"),
    ("items_latest", "ITEMS_LATEST"),
    ("user_versions", "USER_VERSIONS"),
    ("item_versions", "ITEM_VERSIONS"),
    ("orders_with_users", "ORDERS_WITH_USERS"),
    ("young_buyer_orders", "YOUNG_BUYER_ORDERS"),
    ("orders_with_users_asof", "ORDERS_WITH_USERS_ASOF"),
    ("unmatched_orders", "UNMATCHED_ORDERS"),
    ("item_hopping_quantity", "ITEM_HOPPING_QUANTITY"),
    ("windowed_sales", "WINDOWED_SALES"),
    ("sales_leaderboard", "SALES_LEADERBOARD"),
    ("windowed_sales_ranked", "WINDOWED_SALES_RANKED"),
    ("hourly_item_sales", "HOURLY_ITEM_SALES"),
    ("trailing_hour_sales", "TRAILING_HOUR_SALES"),
    ("trailing_hour_leaderboard", "TRAILING_HOUR_LEADERBOARD"),
    ("scan_log_partition", "SCAN_LOG_PARTITION"),
    ("export_log_text", "EXPORT_LOG_TEXT"),
    ("windowed_sales_asof", "WINDOWED_SALES_ASOF"),
    ("sales_leaderboard_asof", "SALES_LEADERBOARD_ASOF"),
]


@pytest.mark.parametrize("job,sql_name", CASES, ids=[c[0] for c in CASES])
def test_job_on_odd_tables(spark, odd, scratch_dir, job, sql_name):
    df = getattr(log_jobs, job)(spark, odd)
    assert_matches_sql(df, odd, getattr(log_jobs_sql, sql_name), scratch_dir, "odd-" + job)


@pytest.mark.parametrize("job,sql_name", [c for c in CASES if c[0] in (
    "decode_order_log", "users_latest", "orders_with_users_asof", "windowed_sales",
    "sales_leaderboard", "trailing_hour_leaderboard", "sales_leaderboard_asof")])
def test_job_at_sf001(spark, sf001, scratch_dir, job, sql_name):
    df = getattr(log_jobs, job)(spark, sf001)
    assert_matches_sql(df, sf001, getattr(log_jobs_sql, sql_name), scratch_dir, "sf001-" + job)


def test_repartitioned_logs_keep_tables_and_order(spark, odd, tmp_path):
    new = log_jobs.repartition_logs(spark, odd, str(tmp_path))
    names = ("order", "user", "item")
    assert new.count() == sum(spark.read.parquet(f"{odd}/{n}_log.parquet").distinct().count() for n in names)
    for name in names:
        one = new.where(F.col("topic") == f"{name}s").drop("old_partition", "old_offset")
        one.write.parquet(f"{tmp_path}/data/{name}_log.parquet")
    for job in (log_jobs.users_latest, log_jobs.items_latest):
        was, now = job(spark, odd), job(spark, f"{tmp_path}/data")
        assert was.exceptAll(now).isEmpty() and now.exceptAll(was).isEmpty()
    positions = {}
    for r in new.select("topic", "partition", "offset", "key", "old_offset", "old_partition").collect():
        positions.setdefault((r.topic, r.partition), []).append((r.offset, r.old_offset, r.old_partition))
    for rows in positions.values():
        rows.sort()
        assert [r[0] for r in rows] == list(range(len(rows)))
        assert [r[1:] for r in rows] == sorted(r[1:] for r in rows)
    assert new.groupBy("topic", "key").agg(F.countDistinct("partition").alias("n")).where("n > 1").isEmpty()
    # One partition is read without the others.
    assert spark.read.parquet(f"{tmp_path}/logs/topic=orders/partition=1").count() == len(positions["orders", 1])


def test_export_appends_lines(spark, odd, tmp_path):
    for times in (1, 2):
        lines = log_jobs.export_log_text(spark, odd, out_dir=f"{tmp_path}/text")
        assert spark.read.text(f"{tmp_path}/text").count() >= times * lines.count() > 0
