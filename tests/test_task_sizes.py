"""Large tables in sessions with few shuffle partitions; the orders are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from hopsale.plans import log_jobs
from tests.test_streaming import _logs


@pytest.mark.parametrize("job", [log_jobs.item_hopping_quantity, log_jobs.windowed_sales, log_jobs.windowed_sales_asof])
def test_few_shuffle_partitions_do_not_make_large_tasks(spark, tmp_path, job):
    for name, log in zip(("order", "user", "item"), _logs(spark), strict=True):
        log.write.parquet(f"{tmp_path}/{name}_log.parquet")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    try:
        windows = [r["count"] for r in job(spark, str(tmp_path)).groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len(windows) > 8 and max(windows) < sum(windows) / 4
