"""Streaming sources: log tables and feed folders as Structured Streaming inputs.

In production the logs come from the message broker
(``readStream.format("kafka")`` yields the same envelope columns once the
``timestamp`` type is kept); here and in tests they are parquet files landing
in a folder, read with the file source, which records processed files in the
checkpoint so that each file is read exactly once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopsale import schemas


def log_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Envelope records of the parquet log files under ``folder``.

    ``file_glob`` restricts the files read (for example ``order_log*``).
    The stream starts from the earliest file when its checkpoint is new.
    """
    r = spark.readStream.schema(schemas.ENVELOPE).format("parquet")
    if file_glob:
        r = r.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.load(folder).select(*schemas.ENVELOPE.fieldNames())


def kafka_log_stream(spark: SparkSession, bootstrap: str, topics: list[str]) -> DataFrame:
    """Envelope records from a Kafka cluster, from the earliest offsets.

    Needs the Spark Kafka connector on the classpath.
    """
    return (spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap)
            .option("subscribe", ",".join(topics))
            .option("startingOffsets", "earliest")
            .load()
            .select("key", "value", "topic", "partition", "offset", "timestamp"))


def feed_file_stream(spark: SparkSession, folder: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of text files arriving in ``folder``: ``file_name, line_no, line``.

    Each file is read whole so that lines keep their 1-based numbers; line
    ends are split on ``\\n`` and kept otherwise (a ``\\r`` stays in the line).
    A file's name is its ``file_name=<name>`` folder when files are laid out
    that way, otherwise the file's own name. The file source records the
    files it has processed in the checkpoint, so each file is read once,
    also across restarts.
    """
    r = spark.readStream.format("text").option("wholetext", "true")
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = r.load(folder)
    if "file_name" in raw.columns:
        name = F.col("file_name")
    else:
        name = F.regexp_extract(F.input_file_name(), "([^/]*)$", 1)
    files = raw.select(name.alias("file_name"), F.col("value").alias("text"))
    # A trailing newline ends the last line; it does not start a new one.
    body = F.regexp_replace(F.col("text"), "\\n\\z", "")
    lines = files.select("file_name", F.posexplode(F.split(body, "\\n", -1)).alias("pos", "line"))
    return lines.select("file_name", (F.col("pos") + 1).cast("long").alias("line_no"), "line")
