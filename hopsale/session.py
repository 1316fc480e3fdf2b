"""Session helpers: a SparkSession tuned for the purchase-analytics jobs.

The jobs never depend on the session time zone (all instants are handled as
epoch milliseconds or UTC-parsed text), but UTC keeps displayed timestamps
unambiguous. Adaptive query execution is left on so that joins against the
user and item tables become broadcast joins when the runtime size of the
dimension is small, and skewed buyer or item keys are split automatically.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Runtime (measured) size bound under which AQE broadcasts a join side.
    "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
    # A JSON object may name a field twice; the last value counts.
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}

# For tables of windows, whose neighbours differ in few digits: an eighth of the default's size.
COMPACT = {"compression": "zstd", "parquet.writer.version": "PARQUET_2_0"}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "hopsale", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a SparkSession with the defaults above."""
    builder = SparkSession.builder.master(master).appName(app_name)
    settings = dict(DEFAULT_CONF)
    settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for k, v in settings.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Taken from ``spark.checkpoint.dir`` (or the SparkContext's checkpoint
    directory). All machines of a cluster must share it, so the jobs never
    choose a folder of their own.
    """
    current = spark.sparkContext._jsc.sc().getCheckpointDir()
    root = spark.conf.get("spark.checkpoint.dir", None) or (current.get() if current.isDefined() else None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder for their checkpoints")
    return root


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the checkpoint root for one run."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def table_path(data_dir: str, name: str) -> str:
    """Path of a named parquet table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"
