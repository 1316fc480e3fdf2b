"""Batch jobs over the keyed log tables of a data folder.

Each job takes ``(spark, data_dir)``; ``data_dir`` holds ``order_log``,
``user_log`` and ``item_log`` parquet tables in the record-envelope schema.
The jobs only declare DataFrame plans; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopsale import schemas
from hopsale.functions.keys import java_string_hash, partition_for
from hopsale.operators import changelog, hopping, sales
from hopsale.session import run_folder, table_path
from hopsale.sources import logs, publish

USER_ATTRS = ["user_address", "gender", "age"]
ITEM_ATTRS = ["item_address", "category", "price"]

# The hour that ends at 2026-03-04 12:00:00 UTC, the default tick of the
# trailing-hour reports.
DEFAULT_TICK_MS = 1772625600000


def _log(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return logs.read_log(spark, table_path(data_dir, name))


def orders(spark, data_dir) -> DataFrame:
    """Decoded orders, dealt out by record first: a log of few files is decoded by all tasks,
    and copies of a record meet without another shuffle."""
    log = hopping.dealt_out(_log(spark, data_dir, "order_log"), "topic", "partition", "offset")
    return logs.decode_orders(log)


def user_changes(spark, data_dir) -> DataFrame:
    return logs.decode_users(_log(spark, data_dir, "user_log"))


def item_changes(spark, data_dir) -> DataFrame:
    return logs.decode_items(_log(spark, data_dir, "item_log"))


# -- decoding ---------------------------------------------------------------

def decode_order_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed orders with log position; undecodable payloads left for quarantine."""
    return orders(spark, data_dir)


def decode_user_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed user versions and deletes."""
    return user_changes(spark, data_dir)


def decode_item_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed item versions and deletes."""
    return item_changes(spark, data_dir)


def log_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of the three logs whose payload cannot be decoded, with the reason."""
    return logs.log_quarantine(_log(spark, data_dir, "order_log"),
                               _log(spark, data_dir, "user_log"),
                               _log(spark, data_dir, "item_log"))


def log_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event time of every record, by record kind."""
    return logs.event_time(_log(spark, data_dir, "order_log"),
                           _log(spark, data_dir, "user_log"),
                           _log(spark, data_dir, "item_log"))


def route_log_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition of every distinct record key for two and three partitions."""
    keys = None
    for name in ("order_log", "user_log", "item_log"):
        k = _log(spark, data_dir, name).select("topic", F.col("key").cast("string").alias("key"))
        keys = k if keys is None else keys.unionByName(k)
    keys = keys.distinct()
    h = java_string_hash(F.col("key"))
    return keys.select("topic", "key", h.alias("java_hash"),
                       partition_for(h, 2).alias("partition_2"),
                       partition_for(h, 3).alias("partition_3"))


def scan_log_partition(spark: SparkSession, data_dir: str, partition: int = 0) -> DataFrame:
    """One partition of the order log with record metadata."""
    return logs.scan_partition(_log(spark, data_dir, "order_log"), [partition])


def export_log_text(spark: SparkSession, data_dir: str, partition: int | None = 0,
                    client_id: str = "consumer11", out_dir: str | None = None) -> DataFrame:
    """Append audit lines for the records of an order-log partition (all when None) to a text
    folder, by default a new one beside the session's checkpoints, and return them."""
    parts = None if partition is None else [partition]
    lines = logs.export_lines(logs.scan_partition(_log(spark, data_dir, "order_log"), parts), client_id)
    logs.append_text(lines, out_dir or f"{run_folder(spark, 'export')}/text")
    return lines


def repartition_logs(spark: SparkSession, data_dir: str, out_dir: str | None = None, partitions: int = 2) -> DataFrame:
    """Rewrite the three logs so that equal keys share one of ``partitions`` and keep their order.

    The new logs lie under ``out_dir`` in a folder for each topic and partition, which can be
    read alone.
    """
    path = f"{out_dir or run_folder(spark, 'repartitioned')}/logs"
    three = [logs.distinct_records(_log(spark, data_dir, f"{name}_log")) for name in ("order", "user", "item")]
    rows = publish.repartitioned(three[0].unionByName(three[1]).unionByName(three[2]), partitions)
    rows.write.partitionBy("topic", "partition").parquet(path)
    return spark.read.schema(rows.schema).parquet(path).select(rows.columns)


# -- dimension tables --------------------------------------------------------

def users_latest_table(changes: DataFrame) -> DataFrame:
    return changelog.latest(changes, "user_name", USER_ATTRS)


def items_latest_table(changes: DataFrame) -> DataFrame:
    return changelog.latest(changes, "item_name", ITEM_ATTRS)


def users_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current user table: latest record per key, deletes applied."""
    return users_latest_table(user_changes(spark, data_dir))


def items_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current item table: latest record per key, deletes applied."""
    return items_latest_table(item_changes(spark, data_dir))


def user_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user version with its validity interval."""
    return changelog.versions(user_changes(spark, data_dir), "user_name", USER_ATTRS)


def item_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every item version with its validity interval."""
    return changelog.versions(item_changes(spark, data_dir), "item_name", ITEM_ATTRS)


# -- enrichment --------------------------------------------------------------

def orders_with_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every decoded order with its buyer's current age."""
    return sales.orders_with_users(orders(spark, data_dir), users_latest(spark, data_dir))


def young_buyer_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders by buyers aged 18 to 35, with the age."""
    return sales.young_buyer_orders(orders(spark, data_dir), users_latest(spark, data_dir))


def users_asof(order_rows: DataFrame, changes: DataFrame) -> DataFrame:
    """Orders with the buyer's age as of the order's event time."""
    iv = changelog.validity_intervals(changes)
    return changelog.asof_join(order_rows, F.col("key"), sales.order_time_ms(), iv, ["age"])


def orders_with_users_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every decoded order with the buyer's age as it was at the order's time."""
    j = users_asof(orders(spark, data_dir), user_changes(spark, data_dir))
    return j.select("partition", "offset", F.col("key").alias("user_name"), "item_name",
                    "transaction_ts", "quantity", "age")


def unmatched_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose buyer or item has no current record."""
    return sales.unmatched_orders(orders(spark, data_dir), users_latest(spark, data_dir),
                                  items_latest(spark, data_dir))


# -- windowed sales -----------------------------------------------------------

def countable(spark, data_dir) -> DataFrame:
    return sales.countable_orders(orders(spark, data_dir), users_latest(spark, data_dir))


def item_hopping_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item and 1 h / 5 s window: quantity of in-band buyers, zero kept."""
    return sales.item_window_quantities(countable(spark, data_dir)).select(
        "item_name", "window_start", "window_end", "quantity")


def windowed_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item and 1 h / 5 s window: positive quantity, category, price, revenue."""
    return sales.windowed_sales(countable(spark, data_dir), items_latest(spark, data_dir))


def sales_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every 5 s tick: top 10 items by revenue per category over the trailing hour."""
    return sales.ranked_window_sales(countable(spark, data_dir), items_latest(spark, data_dir),
                                     schemas.TOP_N)


def windowed_sales_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windowed sales of priced items with their revenue rank, no cut."""
    return sales.ranked_window_sales(countable(spark, data_dir), items_latest(spark, data_dir),
                                     None)


def hourly_item_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item and calendar hour: the tumbling case of the windowed sales."""
    return sales.windowed_sales(countable(spark, data_dir), items_latest(spark, data_dir),
                                size_ms=3_600_000, slide_ms=3_600_000)


def trailing_hour_sales(spark: SparkSession, data_dir: str,
                        tick_ms: int = DEFAULT_TICK_MS) -> DataFrame:
    """Item sales over the hour ending at one tick."""
    return sales.trailing_sales(countable(spark, data_dir), items_latest(spark, data_dir),
                                tick_ms)


def trailing_hour_leaderboard(spark: SparkSession, data_dir: str,
                              tick_ms: int = DEFAULT_TICK_MS) -> DataFrame:
    """Top 10 per category over the hour ending at one tick."""
    return sales.leaderboard(trailing_hour_sales(spark, data_dir, tick_ms), schemas.TOP_N)


# -- point-in-time sales --------------------------------------------------------

def countable_asof(spark, data_dir) -> DataFrame:
    """Countable orders with the buyer's age as of the order's event time."""
    j = users_asof(orders(spark, data_dir), user_changes(spark, data_dir))
    j = j.where(sales.in_age_band(F.col("age")) & F.col("item_name").isNotNull()
                & F.col("quantity").isNotNull())
    return j.select("item_name", sales.order_time_ms().alias("t"), "quantity")


def item_history(spark, data_dir) -> DataFrame:
    """Validity intervals of the item changelog, for point-in-time prices."""
    return changelog.validity_intervals(item_changes(spark, data_dir))


def windowed_sales_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windowed sales with the buyer's age at order time and the item version
    current just before each window's end, so replays give the same history."""
    return sales.windowed_sales(countable_asof(spark, data_dir), None,
                                item_history=item_history(spark, data_dir))


def sales_leaderboard_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top-10-per-category leaderboard over the point-in-time windowed sales."""
    return sales.ranked_window_sales(countable_asof(spark, data_dir), None, schemas.TOP_N,
                                     item_history=item_history(spark, data_dir))
