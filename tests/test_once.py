"""Log records that are delivered again and late; all are made up for the tests."""

from __future__ import annotations

import random
from datetime import datetime, timezone

from hopsale import schemas
from hopsale.plans import stream_jobs


def test_records_pass_once_across_restarts(spark, tmp_path):
    def deliver(offsets):
        rows = [(None if at % 3 else b"k", None if at % 5 == 0 else b"%d" % at, "orders", at % 2, at,
                 None if at % 7 == 0 else datetime(2026, 1, 1 + at % 9, 23, 59, 59, 123456, timezone.utc)) for at in offsets]
        spark.createDataFrame(rows, schemas.ENVELOPE).write.mode("append").parquet(f"{tmp_path}/order_log.parquet")

    far = [70_000, 1 << 40, (1 << 62) + 1]
    for wave in ([*range(50, 90), *range(60, 70)], [*range(40, 95), *far], [0, 1, *far, 94, 95]):
        deliver(wave)
        got = stream_jobs.stream_orders_once(spark, str(tmp_path), f"{tmp_path}/run")
    log = spark.read.parquet(f"{tmp_path}/order_log.parquet").distinct()
    assert got.count() == log.count() == 2 + 56 + 3
    assert got.exceptAll(log).isEmpty() and got.schema == log.schema
