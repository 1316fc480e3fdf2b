"""Batch jobs over the raw text feeds of a data folder.

Each job takes ``(spark, data_dir)``; ``data_dir`` holds the ``order_feed``,
``user_feed`` and ``item_feed`` tables (one row per raw line).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopsale import schemas
from hopsale.functions.render import result_records
from hopsale.operators import sales
from hopsale.plans import log_jobs
from hopsale.session import COMPACT, run_folder, table_path
from hopsale.sources import feeds, publish

USER_ATTRS = ["user_address", "gender", "age"]
ITEM_ATTRS = ["item_address", "category", "price"]


def _feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return feeds.read_feed(spark, table_path(data_dir, name))


def import_text_files(spark: SparkSession, out_dir: str, orders: str, users: str, items: str,
                      line_end: str | None = None) -> str:
    """Read order, user and item text files into the feed tables of a new data folder.

    Returns ``out_dir``, which every job of this module then takes as its data folder.
    """
    for name, path in (("order_feed", orders), ("user_feed", users), ("item_feed", items)):
        feeds.read_text_files(spark, path, line_end).write.parquet(table_path(out_dir, name))
    return out_dir


def ingest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed orders from the raw order lines."""
    return feeds.ingest_orders(_feed(spark, data_dir, "order_feed"))


def ingest_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed users from the raw user lines."""
    return feeds.ingest_users(_feed(spark, data_dir, "user_feed"))


def ingest_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed items from the raw item catalogue lines."""
    return feeds.ingest_items(_feed(spark, data_dir, "item_feed"))


def feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw line that ingest drops or rejects, with the reason."""
    return feeds.all_rejects(_feed(spark, data_dir, "order_feed"),
                             _feed(spark, data_dir, "user_feed"),
                             _feed(spark, data_dir, "item_feed"))


def file_users_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current users from the user file: the newest line per name wins."""
    return feeds.newest_per_name(ingest_users(spark, data_dir), "user_name", USER_ATTRS)


def file_items_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current items from the item file: the newest line per name wins."""
    return feeds.newest_per_name(ingest_items(spark, data_dir), "item_name", ITEM_ATTRS)


def countable_file_orders(orders: DataFrame, users: DataFrame) -> DataFrame:
    """File orders by in-band buyers as ``item_name, t, quantity``."""
    u = users.where(sales.in_age_band(F.col("age"))).select(F.col("user_name").alias("_buyer"))
    return (orders.join(u, orders["user_name"] == u["_buyer"], "inner")
            .select("item_name", F.col("transaction_ts").alias("t"), "quantity"))


def _file_facts(spark, data_dir) -> DataFrame:
    return countable_file_orders(ingest_orders(spark, data_dir), file_users_latest(spark, data_dir))


def windowed_sales_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windowed sales computed straight from the raw text files."""
    return sales.windowed_sales(_file_facts(spark, data_dir), file_items_latest(spark, data_dir))


def sales_leaderboard_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 10 per category and tick computed from the raw text files."""
    return sales.ranked_window_sales(_file_facts(spark, data_dir),
                                     file_items_latest(spark, data_dir), schemas.TOP_N)


def partial_sales_by_file(orders: DataFrame, users: DataFrame, items: DataFrame) -> DataFrame:
    """Per order file and (category, item): in-band quantity, price and revenue.

    Orders of unknown items are skipped.
    """
    u = users.where(sales.in_age_band(F.col("age"))).select(F.col("user_name").alias("_buyer"))
    o = orders.join(u, orders["user_name"] == u["_buyer"], "inner")
    sums = o.groupBy("file_name", "item_name").agg(
        F.sum(F.col("quantity").cast("long")).alias("quantity"))
    return (sums.join(items.select("item_name", "category", "price"), "item_name", "inner")
            .withColumn("total", F.col("quantity") * F.col("price")))


def merge_partial_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-file partial sales merged into one row per (category, item)."""
    partials = partial_sales_by_file(ingest_orders(spark, data_dir),
                                     file_users_latest(spark, data_dir),
                                     file_items_latest(spark, data_dir))
    return sales.merge_partials(partials, "file_name")


def encode_order_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """JSON payloads of the typed order lines."""
    return publish.encode(ingest_orders(spark, data_dir), schemas.ORDER_FIELDS,
                          ["file_name", "line_no"])


def encode_user_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """JSON payloads of the typed user lines."""
    return publish.encode(ingest_users(spark, data_dir), schemas.USER_FIELDS,
                          ["file_name", "line_no"])


def encode_item_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """JSON payloads of the typed item lines."""
    return publish.encode(ingest_items(spark, data_dir), schemas.ITEM_FIELDS,
                          ["file_name", "line_no"])


def _publish_file(spark: SparkSession, data_dir: str, name: str, layout, make, out_dir: str | None, strict: bool) -> DataFrame:
    feed, out_dir = _feed(spark, data_dir, f"{name}_feed"), out_dir or run_folder(spark, f"publish-{name}s")
    rejected = feeds.rejects(feed, layout, f"{name}s")
    if strict and not rejected.where("reason = 'value'").isEmpty():
        raise ValueError(f"the {name} feed holds lines with bad values; nothing was published")
    rejected.write.parquet(f"{out_dir}/rejects")
    return publish.write_log(make(feed), f"{out_dir}/{name}_log")


def publish_order_file(spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False) -> DataFrame:
    """Publish the accepted order lines as an order log, routed by buyer.

    Writes ``order_log`` and ``rejects`` under ``out_dir``, by default a new folder beside the
    session's checkpoints. With ``strict``, a line with a bad value stops the run before
    anything is written.
    """
    return _publish_file(spark, data_dir, "order", feeds.ORDER_LAYOUT,
                         lambda feed: publish.publish_orders(feeds.ingest_orders(feed)), out_dir, strict)


def publish_user_file(spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False) -> DataFrame:
    """Publish the accepted user lines as a user changelog; outputs as for orders."""
    return _publish_file(spark, data_dir, "user", feeds.USER_LAYOUT,
                         lambda feed: publish.publish_users(feeds.ingest_users(feed)), out_dir, strict)


def publish_item_file(spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False) -> DataFrame:
    """Publish the accepted item lines as an item changelog; outputs as for orders."""
    return _publish_file(spark, data_dir, "item", feeds.ITEM_LAYOUT,
                         lambda feed: publish.publish_items(feeds.ingest_items(feed)), out_dir, strict)


def render_result_records(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Windowed sales rows as keyed text records, written to a result log under ``out_dir``."""
    path = f"{out_dir or run_folder(spark, 'result-records')}/result_log"
    result_records(log_jobs.windowed_sales(spark, data_dir)).write.options(**COMPACT).parquet(path)
    return spark.read.parquet(path)


def publish_files(spark: SparkSession, data_dir: str, out_dir: str,
                  strict: bool = False) -> dict[str, str]:
    """Publish the three feeds as log tables under ``out_dir``.

    Rejected lines go to ``out_dir/rejects`` (quarantine). With ``strict``
    any rejected line fails the run before anything is written.
    """
    order_feed = _feed(spark, data_dir, "order_feed")
    user_feed = _feed(spark, data_dir, "user_feed")
    item_feed = _feed(spark, data_dir, "item_feed")
    rejected = feeds.all_rejects(order_feed, user_feed, item_feed)
    if strict:
        bad = rejected.where(F.col("reason") == "value")
        if not bad.isEmpty():
            raise ValueError("feeds hold lines with bad values; nothing was published")
    paths = {name: f"{out_dir}/{name}" for name in ("order_log", "user_log", "item_log")}
    publish.write_log(publish.publish_orders(feeds.ingest_orders(order_feed)), paths["order_log"])
    publish.write_log(publish.publish_users(feeds.ingest_users(user_feed)), paths["user_log"])
    publish.write_log(publish.publish_items(feeds.ingest_items(item_feed)), paths["item_log"])
    paths["rejects"] = f"{out_dir}/rejects"
    rejected.write.mode("error").parquet(paths["rejects"])
    return paths
