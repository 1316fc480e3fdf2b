"""Starting streaming queries and placing their checkpoints.

Checkpoints and state tables live under the session's shared checkpoint
folder (``spark.checkpoint.dir``). Keyed state with timers needs Spark's RocksDB state
store, so every query started here uses it, whatever the session's own setting is.
"""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def start(writer: DataStreamWriter, checkpoint: str, trigger: dict | None = None,
          name: str | None = None) -> StreamingQuery:
    """Start ``writer`` with its checkpoint folder and a trigger.

    ``trigger`` is passed to ``DataStreamWriter.trigger``; the default,
    ``{"availableNow": True}``, processes everything available and stops.
    Production runs pass ``{"processingTime": "5 seconds"}``.
    """
    w = writer.option("checkpointLocation", checkpoint).trigger(
        **(trigger or {"availableNow": True}))
    if name:
        w = w.queryName(name)
    # A query keeps the settings that the session has when it starts.
    conf = writer._spark.conf
    before = conf.get(STATE_STORE)
    conf.set(STATE_STORE, ROCKSDB)
    try:
        return w.start()
    finally:
        conf.set(STATE_STORE, before)


def run_to_end(writer: DataStreamWriter, checkpoint: str, name: str | None = None) -> None:
    """Process all available input in micro-batches, then stop; errors are raised."""
    q = start(writer, checkpoint, None, name)
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(f"streaming query failed: {q.exception()}")
