"""Streaming jobs over the keyed log tables of a data folder.

Besides the log streams, :class:`OrderFileIngest` watches a folder of order
text files and publishes each new file to an order log, and
:func:`files_to_result_text` runs the whole path from text files to the
result log and its text dump.

Each job reads the logs of ``data_dir`` as streams from the earliest record,
processes everything available in micro-batches (the ``availableNow``
trigger), stops, and returns its output table. The same handlers run
continuously with a processing-time trigger (see :func:`start_sales`).
Checkpoints, state and outputs go to a fresh folder under the session's
checkpoint folder; a restart with the same folder (``root``) resumes where it stopped.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hopsale import schemas
from hopsale.operators import sales
from hopsale.plans.file_jobs import publish_files
from hopsale.plans.running_sales import RunningSales
from hopsale.session import run_folder, table_path
from hopsale.sources import feeds, logs, publish
from hopsale.streaming import runner, window_state
from hopsale.streaming.once import records_once
from hopsale.streaming.sources import feed_file_stream, log_stream
from hopsale.streaming.state import BatchTable, VersionedTable
from hopsale.streaming.topology import (ITEM_ATTRS, USER_ATTRS, ChangelogSnapshot,
                                        SalesTopology, start_sales_stream, tagged_logs)

RESULT_PARTITIONS = 2


def log_glob(data_dir: str, name: str) -> str:
    """A file-stream path for a log table (a file or a folder of files)."""
    return table_path(data_dir, name) + "*"


def log_paths(data_dir: str, names=("order", "user", "item")) -> dict[str, str]:
    return {n: log_glob(data_dir, f"{n}_log") for n in names}


def stream_orders_once(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Records of the order log, each passed on once, however often and late it is delivered."""
    root = root or run_folder(spark, "orders-once")
    records = records_once(log_stream(spark, log_glob(data_dir, "order_log")), ["topic", "partition"])
    runner.run_to_end(records.writeStream.format("parquet").option("path", f"{root}/records"), f"{root}/checkpoint")
    return spark.read.schema(records.schema).parquet(f"{root}/records")


# -- the sales topology -----------------------------------------------------------

def run_sales(spark: SparkSession, data_dir: str, outputs, name: str,
              logs_read=("order", "user", "item"), root: str | None = None,
              max_files_per_trigger: int | None = None, **options) -> SalesTopology:
    """Run the sales topology over the logs of ``data_dir`` until caught up."""
    root = root or run_folder(spark, name)
    topo = SalesTopology(spark, f"{root}/state", outputs, **options)
    q = start_sales_stream(topo, log_paths(data_dir, logs_read), f"{root}/checkpoint",
                           max_files_per_trigger=max_files_per_trigger)
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(f"{name} failed: {q.exception()}")
    return topo


def start_sales(spark: SparkSession, data_dir: str, root: str, outputs=("leaderboard",),
                trigger: dict | None = None, max_files_per_trigger: int | None = None, **options):
    """Start the sales topology continuously (default: every five seconds)."""
    topo = SalesTopology(spark, f"{root}/state", outputs, **options)
    q = start_sales_stream(topo, log_paths(data_dir), f"{root}/checkpoint",
                           trigger or {"processingTime": "5 seconds"},
                           max_files_per_trigger=max_files_per_trigger)
    return topo, q


def run_windowed_sales(spark: SparkSession, data_dir: str, root: str, **options) -> RunningSales:
    """Keep windowed sales as sums in the state store, with a result log of their revisions."""
    job = RunningSales(spark, root, **options)
    job.run(*(log_stream(spark, path) for path in log_paths(data_dir).values()))
    return job


def stream_windowed_sales(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Windowed sales kept by the stream, with every revision also written to a result log
    keyed by category."""
    return run_windowed_sales(spark, data_dir, root or run_folder(spark, "windowed-sales")).current()


def stream_result_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The result log of the windowed sales stream: one keyed text record per revised window,
    routed to a partition by the category's Java string hash, with gap-free offsets per partition."""
    job = run_windowed_sales(spark, data_dir, run_folder(spark, "result-log"), partitions=RESULT_PARTITIONS)
    return job.log.records().select(
        "partition", "offset", F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"), "timestamp")


def stream_sales_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top-10-per-category leaderboard kept by the streaming topology."""
    return run_sales(spark, data_dir, ("leaderboard",), "sales-leaderboard").current(
        "leaderboard")


def stream_windowed_sales_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windowed sales kept by the streaming topology with point-in-time buyers
    and items, so the result does not depend on how the logs interleave."""
    return run_sales(spark, data_dir, ("sales",), "windowed-sales-asof", asof=True).current(
        "sales")


def stream_trailing_hour_report(spark: SparkSession, data_dir: str,
                                clock: str = "event") -> DataFrame:
    """After every micro-batch, the top 10 items per category for the hour that
    ends at the current tick. A replay of recorded logs ticks by the largest
    event time seen; a live run (``clock="processing"``) by the wall clock."""
    topo = run_sales(spark, data_dir, (), "trailing-hour-report", report=clock)
    return topo.report_table.read().drop("batch")


def run_window_updates(spark: SparkSession, data_dir: str, root: str) -> BatchTable:
    """Sum what buyers aged 18 to 35 order into hopping windows, keeping the sums as keyed state.

    Returns the table of revisions: per micro-batch, only the windows that its orders fall
    in. The same ``root`` resumes from its checkpoint.
    """
    revisions = BatchTable(spark, f"{root}/revisions", T.StructType.fromDDL(window_state.RUNS))
    orders = tagged_logs(spark, {"order": log_glob(data_dir, "order_log")}).drop("log")
    users = log_stream(spark, log_glob(data_dir, "user_log"))
    purchases = window_state.young_purchases(logs.decode_orders(orders, distinct=False), logs.decode_users(users, distinct=False))
    runner.run_to_end(window_state.revised_runs(purchases).writeStream.foreachBatch(revisions.write), f"{root}/checkpoint")
    return revisions


def stream_item_window_updates(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Last revision of every per-item hopping-window quantity (any sign)."""
    revisions = run_window_updates(spark, data_dir, root or run_folder(spark, "item-window-updates"))
    return window_state.last_revisions(revisions.read(), ["quantity"]).select(
        "item_name", "window_start", (F.col("window_start") + schemas.WINDOW_SIZE_MS).alias("window_end"), "quantity")


# -- changelog snapshots -----------------------------------------------------------

def _run_changelog(spark: SparkSession, data_dir: str, log: str, name_col: str,
                   attrs, decode, root: str | None) -> DataFrame:
    root = root or run_folder(spark, f"{log}-latest")
    snap = ChangelogSnapshot(spark, f"{root}/snapshot", name_col, attrs)

    def handle(batch: DataFrame, batch_id: int) -> None:
        snap.apply(decode(batch.drop("log")), batch_id)

    stream = tagged_logs(spark, {log: log_glob(data_dir, f"{log}_log")})
    runner.run_to_end(stream.writeStream.foreachBatch(handle), f"{root}/checkpoint")
    return snap.read_current()


def stream_users_latest(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Current user table kept up to date from the user changelog stream."""
    return _run_changelog(spark, data_dir, "user", "user_name", USER_ATTRS,
                          logs.decode_users, root)


def stream_items_latest(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Current item table kept up to date from the item changelog stream."""
    return _run_changelog(spark, data_dir, "item", "item_name", ITEM_ATTRS,
                          logs.decode_items, root)


# -- decoding, enrichment and export ------------------------------------------------

ORDERS = T.StructType([
    T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
    T.StructField("key", T.StringType()), T.StructField("user_name", T.StringType()),
    T.StructField("item_name", T.StringType()), T.StructField("transaction_ts", T.LongType()),
    T.StructField("quantity", T.IntegerType()), T.StructField("record_ts", T.TimestampType())])
QUARANTINE = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()), T.StructField("reason", T.StringType())])
YOUNG = T.StructType(ORDERS.fields[:2] + [
    T.StructField("user_name", T.StringType()), T.StructField("item_name", T.StringType()),
    T.StructField("transaction_ts", T.LongType()), T.StructField("quantity", T.IntegerType()),
    T.StructField("age", T.IntegerType())])
LINES = T.StructType([T.StructField("offset", T.LongType()), T.StructField("line", T.StringType())])


def decode_orders_to(root: str, spark: SparkSession, data_dir: str) -> tuple[BatchTable, BatchTable]:
    """Run the order decoder into ``root``; returns the order and quarantine tables."""
    orders = BatchTable(spark, f"{root}/orders", ORDERS)
    quarantine = BatchTable(spark, f"{root}/quarantine", QUARANTINE)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.drop("log").persist(StorageLevel.MEMORY_AND_DISK)
        orders.write(logs.decode_orders(batch), batch_id)
        quarantine.write(logs.quarantine(batch, deletes_allowed=False), batch_id)
        batch.unpersist()

    stream = tagged_logs(spark, {"order": log_glob(data_dir, "order_log")})
    runner.run_to_end(stream.writeStream.foreachBatch(handle), f"{root}/checkpoint")
    return orders, quarantine


def stream_decode_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed orders decoded from the order log stream, each record exactly once;
    undecodable records go to a quarantine table."""
    orders, _ = decode_orders_to(run_folder(spark, "decode-orders"), spark, data_dir)
    return orders.read().drop("batch")


def stream_young_buyer_orders(spark: SparkSession, data_dir: str,
                              root: str | None = None) -> DataFrame:
    """Streaming orders enriched with the buyer's current age, buyers aged 18 to 35.

    Each micro-batch first folds its user changes into the user snapshot,
    then joins its orders with that snapshot.
    """
    root = root or run_folder(spark, "young-buyer-orders")
    users = ChangelogSnapshot(spark, f"{root}/users", "user_name", USER_ATTRS)
    out = BatchTable(spark, f"{root}/orders", YOUNG)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        state = users.apply(logs.decode_users(batch.where(F.col("log") == "user").drop("log")),
                            batch_id)
        orders = logs.decode_orders(batch.where(F.col("log") == "order").drop("log"))
        out.write(sales.young_buyer_orders(orders, users.current(state)), batch_id)
        batch.unpersist()

    stream = tagged_logs(spark, log_paths(data_dir, ("order", "user")))
    runner.run_to_end(stream.writeStream.foreachBatch(handle), f"{root}/checkpoint")
    return out.read().drop("batch")


def stream_export_log(spark: SparkSession, data_dir: str, partition: int | None = 0,
                      client_id: str = "consumer11", root: str | None = None) -> DataFrame:
    """Audit lines appended for each new record of an order-log partition.

    Each micro-batch appends its lines to a text folder (one sub-folder per
    batch, replaced on retry) and keeps ``(offset, line)`` rows beside it.
    """
    root = root or run_folder(spark, "export-log")
    lines = BatchTable(spark, f"{root}/lines", LINES)
    text_root = f"{root}/text"

    def handle(batch: DataFrame, batch_id: int) -> None:
        recs = logs.scan_partition(batch.drop("log"), None if partition is None else [partition])
        rows = logs.export_lines(recs, client_id)
        lines.write(rows, batch_id)
        lines.read_batch(batch_id).select("line").write.mode("overwrite").text(
            f"{text_root}/batch={batch_id}")

    stream = log_stream(spark, log_glob(data_dir, "order_log")).dropDuplicates(
        ["topic", "partition", "offset"])
    runner.run_to_end(stream.writeStream.foreachBatch(handle), f"{root}/checkpoint")
    return lines.read().drop("batch")


# -- the manual end-to-end run ---------------------------------------------------------

def files_to_result_text(spark: SparkSession, data_dir: str,
                         client_id: str = "consumer11") -> DataFrame:
    """Publish the order, user and item text feeds to logs, run the sales
    topology over them, and dump its result log as audit text (gzip files).

    Rejected feed lines go to a quarantine table beside the logs. Returns the
    result log's records as ``key, value`` text, one row per record.
    """
    root = run_folder(spark, "files-to-result")
    paths = publish_files(spark, data_dir, f"{root}/logs")
    topo = SalesTopology(spark, f"{root}/state", ("sales",),
                         result_partitions=RESULT_PARTITIONS)
    stream = tagged_logs(spark, {"order": paths["order_log"], "user": paths["user_log"],
                                 "item": paths["item_log"]})
    runner.run_to_end(stream.writeStream.foreachBatch(topo.process), f"{root}/checkpoint")
    records = topo.result_log_records()
    text = logs.export_lines(logs.scan_partition(records, None, distinct=False), client_id)
    text.select("line").write.mode("overwrite").text(f"{root}/result_text", compression="gzip")
    return records.select(F.col("key").cast("string").alias("key"),
                          F.col("value").cast("string").alias("value"))


# -- watching a folder of order files ---------------------------------------------------

REJECTS = T.StructType([
    T.StructField("feed", T.StringType()), T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()), T.StructField("line", T.StringType()),
    T.StructField("reason", T.StringType())])
LOG_TAIL = T.StructType([T.StructField("partition", T.IntegerType()),
                         T.StructField("next_offset", T.LongType())])


class OrderFileIngest:
    """Publishes the accepted lines of order files arriving in a folder to an order log.

    Each micro-batch takes the new files, parses their lines as the batch
    ingest does, and appends keyed records to the log under ``root``.
    Offsets continue each partition's sequence from earlier batches, in
    (file, line) order within a batch. Rejected lines go to a quarantine
    table with their reason.
    """

    def __init__(self, spark: SparkSession, root: str, num_partitions: int = 2):
        self.spark = spark
        self.root = root.rstrip("/")
        self.num_partitions = num_partitions
        self.log = BatchTable(spark, f"{self.root}/order_log", schemas.ENVELOPE)
        self.rejects = BatchTable(spark, f"{self.root}/rejects", REJECTS)
        self.tail = VersionedTable(spark, f"{self.root}/log_tail", LOG_TAIL)

    def process(self, lines: DataFrame, batch_id: int) -> None:
        lines = lines.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            recs = publish.publish_orders(feeds.ingest_orders(lines), self.num_partitions)
            prev = self.tail.read(before=batch_id)
            recs = recs.join(F.broadcast(prev), "partition", "left").withColumn(
                "offset", F.col("offset") + F.coalesce(F.col("next_offset"), F.lit(0)))
            self.log.write(recs, batch_id)
            self.rejects.write(feeds.rejects(lines, feeds.ORDER_LAYOUT, "orders"), batch_id)
            ends = (self.log.read_batch(batch_id).groupBy("partition")
                    .agg((F.max("offset") + 1).alias("next_offset")))
            self.tail.write(prev.unionByName(ends).groupBy("partition")
                            .agg(F.max("next_offset").alias("next_offset")), batch_id)
        finally:
            lines.unpersist()

    def run(self, folder: str, trigger: dict | None = None):
        """Watch ``folder``; with no trigger, process the files present and stop."""
        w = feed_file_stream(self.spark, folder).writeStream.foreachBatch(self.process)
        if trigger is None:
            runner.run_to_end(w, f"{self.root}/checkpoint")
            return None
        return runner.start(w, f"{self.root}/checkpoint", trigger)

    def records(self) -> DataFrame:
        return self.log.read().drop("batch")
