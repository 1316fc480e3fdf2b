"""State tables of streaming jobs, kept as parquet folders under a run root.

Structured Streaming replays a micro-batch with the same id and the same
input after a failure, so every write here is keyed by the batch id and
overwrites what an earlier attempt of that batch left:

* a :class:`BatchTable` holds one folder per batch (``batch=<id>``), optionally
  partitioned further (for example by event hour, so that later batches read
  only the hours they need). The table is the union of all batch folders;
* a :class:`VersionedTable` holds a full new version per batch (``v=<id>``)
  and is read at the newest committed version older than a given batch, so a
  retried batch always starts from the state its first attempt saw.

Both tables can drop what no later batch needs, but only folders that they wrote
themselves since they were opened.

A folder counts once the writer's ``_SUCCESS`` marker is present. Listing
folders is a metadata call on the driver; no data passes through it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from hopsale.session import COMPACT


def _fs(spark: SparkSession, root: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path, jvm


def committed_ids(spark: SparkSession, root: str, prefix: str) -> list[int]:
    """Ids ``N`` of sub-folders ``<prefix>=N`` of ``root`` holding ``_SUCCESS``."""
    fs, path, jvm = _fs(spark, root)
    if not fs.exists(path):
        return []
    ids = []
    for st in fs.listStatus(path):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(prefix + "="):
            marker = jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")
            if fs.exists(marker):
                ids.append(int(name.split("=", 1)[1]))
    return sorted(ids)


def _remove(spark: SparkSession, folders: list[str]) -> None:
    for folder in folders:
        fs, path, _ = _fs(spark, folder)
        fs.delete(path, True)


class BatchTable:
    """An append-only table written one folder per micro-batch."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType,
                 partition_by: list[str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.partition_by = partition_by or []
        self.written: set[int] = set()

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write the rows of one batch, replacing an earlier attempt's rows."""
        w = df.select(*self.schema.fieldNames()).write.mode("overwrite").options(**COMPACT)
        if self.partition_by:
            w = w.partitionBy(*self.partition_by)
        w.parquet(f"{self.root}/batch={batch_id}")
        self.written.add(batch_id)

    def drop(self, ids: list[int]) -> None:
        """Delete the rows of the given batches, as far as this object wrote them."""
        own = self.written.intersection(ids)
        _remove(self.spark, [f"{self.root}/batch={i}" for i in own])
        self.written -= own

    def read_batch(self, batch_id: int) -> DataFrame:
        """The rows one batch wrote (its partition columns included)."""
        return (self.spark.read.schema(self.schema)
                .parquet(f"{self.root}/batch={batch_id}")
                .select(*self.schema.fieldNames()))

    def read(self, upto: int | None = None) -> DataFrame:
        """All rows of committed batches (``<= upto`` when given), with ``batch``."""
        ids = committed_ids(self.spark, self.root, "batch")
        if upto is not None:
            ids = [i for i in ids if i <= upto]
        return self.read_batches(ids)

    def read_batches(self, ids: list[int]) -> DataFrame:
        """The rows of the given batches, with ``batch``."""
        full = T.StructType(list(self.schema.fields) + [T.StructField("batch", T.LongType())])
        if not ids:
            return self.spark.createDataFrame([], full)
        paths = [f"{self.root}/batch={i}" for i in ids]
        df = (self.spark.read.schema(full).option("basePath", self.root)
              .parquet(*paths))
        return df.select(*full.fieldNames())


class VersionedTable:
    """A table rewritten whole by each micro-batch that changes it."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.written: set[int] = set()

    def latest_id(self, before: int | None = None) -> int | None:
        ids = committed_ids(self.spark, self.root, "v")
        if before is not None:
            ids = [i for i in ids if i < before]
        return ids[-1] if ids else None

    def read(self, before: int | None = None) -> DataFrame:
        """The newest committed version older than batch ``before`` (empty if none)."""
        v = self.latest_id(before)
        if v is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.root}/v={v}")

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Store ``df`` as the version of ``batch_id`` and return it read back.

        Reading the written version back cuts the lineage: later batches
        start from files, not from a plan that grows with every batch. The
        version before stays for a retry of this batch; older ones are deleted.
        """
        path = f"{self.root}/v={batch_id}"
        df.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(path)
        self.written.add(batch_id)
        old = {i for i in self.written if i < (self.latest_id(before=batch_id) or 0)}
        _remove(self.spark, [f"{self.root}/v={i}" for i in old])
        self.written -= old
        return self.spark.read.schema(self.schema).parquet(path)
