"""A corpus as token ids in Arrow files of equal-length sequences.

Each file is an Arrow IPC file: a stream of record batches with a footer that
locates them, so any sequence can be read without the ones before it. A row is
one sequence:

* ``ids``: fixed-size list of token ids, 16 bits wide where the vocabulary fits;
* ``mask``: fixed-size list of booleans, false for padding;
* ``documents`` and ``ends``: the keys of the documents that end in the sequence, in
  order, and the positions of their last ids.

Documents follow each other without gaps, in ascending order of their key over
all files, and only a file's last sequence is padded.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hopsale.llm.pieces import id_encoder

SEQUENCES_PER_BATCH = 256
ROWS_AT_ONCE = 5000
KEPT_PIECES = 900_000
MANIFEST = "part int, file string, n_documents bigint, n_tokens bigint"


class SequenceWriter:
    """Appends documents to one file as sequences of ``length`` ids."""

    def __init__(self, sink, key_type: pa.DataType, length: int, dtype: np.dtype):
        self.length, self.dtype, self.key_type = length, dtype, key_type
        self.schema = pa.schema({
            "ids": pa.list_(pa.from_numpy_dtype(dtype), length),
            "mask": pa.list_(pa.bool_(), length),
            "documents": pa.list_(key_type),
            "ends": pa.list_(pa.int32()),
        })
        self.writer = pa.ipc.new_file(sink, self.schema)
        self.ids, self.keys, self.ends = [], [], []
        self.held = self.n_tokens = self.n_documents = 0

    def add(self, key, ids: np.ndarray) -> None:
        self.ids.append(ids)
        self.held += len(ids)
        self.keys.append(key)
        self.ends.append(self.held - 1)
        self.n_tokens += len(ids)
        self.n_documents += 1
        if self.held >= self.length * SEQUENCES_PER_BATCH:
            self._write(self.held // (self.length * SEQUENCES_PER_BATCH) * SEQUENCES_PER_BATCH)

    def _write(self, rows: int) -> None:
        """Write ``rows`` sequences, padding the last, and keep the rest.

        All batches but a file's last are full, so a row's batch follows from its number.
        """
        size = rows * self.length
        held, ends = np.concatenate(self.ids), np.array(self.ends, np.int64)
        done = int(np.searchsorted(ends, size))
        ids, used = np.zeros(size, self.dtype), min(size, self.held)
        ids[:used] = held[:used]
        offsets = pa.array(np.searchsorted(ends[:done], np.arange(rows + 1) * self.length), pa.int32())
        columns = [
            pa.FixedSizeListArray.from_arrays(pa.array(ids), self.length),
            pa.FixedSizeListArray.from_arrays(pa.array(np.arange(size) < used), self.length),
            pa.ListArray.from_arrays(offsets, pa.array(self.keys[:done], self.key_type)),
            pa.ListArray.from_arrays(offsets, pa.array(ends[:done] % self.length, pa.int32())),
        ]
        for at in range(0, rows, SEQUENCES_PER_BATCH):
            batch = pa.record_batch([c.slice(at, SEQUENCES_PER_BATCH) for c in columns], schema=self.schema)
            self.writer.write_batch(batch)
        self.ids, self.held = [held[used:]], self.held - used
        self.keys, self.ends = self.keys[done:], (ends[done:] - used).tolist()

    def close(self) -> None:
        if self.held:
            self._write(-(-self.held // self.length))
        self.writer.close()


def write_token_files(documents: DataFrame, folder: str, tokenizer_file: str, end_id: int,
                      length: int = 2048, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode all documents into Arrow files in ``folder``; return one row per file.

    ``end_id`` follows each document; a null or empty text is that id alone. Rows
    with equal keys are ordered by their text, a null key comes first. ``folder``
    is a path or URI that all executors share. A repeated task writes a file of
    its own and only files of successful tasks are listed, so lost executors do
    no harm. An empty table gives no rows.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = id_encoder(tokenizer_file, KEPT_PIECES), end_id.to_bytes(4, "little")
        part, writer = TaskContext.get().partitionId(), None
        files, root = fs.FileSystem.from_uri(folder)
        name = f"part-{part:05d}-{uuid.uuid4().hex}.arrow"
        for batch in (b.slice(at, ROWS_AT_ONCE) for b in batches for at in range(0, len(b), ROWS_AT_ONCE)):
            keys = batch.column(0)
            if writer is None:
                files.create_dir(root, recursive=True)
                sink = files.open_output_stream(f"{root}/{name}")
                writer = SequenceWriter(sink, keys.type, length, dtype)
            for one, ids in zip(keys.to_pylist(), encoder(batch.column(1)).to_pylist()):
                writer.add(one, np.frombuffer(ids + end, "<u4").astype(dtype))
        if writer is not None:
            writer.close()
            sink.close()
            row = [part, f"{folder.rstrip('/')}/{name}", writer.n_documents, writer.n_tokens]
            yield pa.record_batch([pa.array([v]) for v in row[:2]] + [pa.array([v], pa.int64()) for v in row[2:]],
                                  names=["part", "file", "n_documents", "n_tokens"]).cast(
                pa.schema({"part": pa.int32(), "file": pa.string(), "n_documents": pa.int64(), "n_tokens": pa.int64()}))

    widest = max(Tokenizer.from_file(tokenizer_file).get_vocab_size(), end_id + 1)
    dtype = np.dtype("<u2" if widest <= 1 << 16 else "<u4")
    ordered = (documents.select(F.col(key), F.col(text))
               .repartitionByRange(key, F.xxhash64(text))
               .sortWithinPartitions(key, text))
    return ordered.mapInArrow(write, MANIFEST).checkpoint()


def open_token_file(file: str) -> pa.ipc.RecordBatchFileReader:
    """Open a token file for random access; a local file is mapped, not read."""
    files, path = fs.FileSystem.from_uri(file)
    local = isinstance(files, fs.LocalFileSystem)
    return pa.ipc.open_file(pa.memory_map(path) if local else files.open_input_file(path))


def sequence(reader: pa.ipc.RecordBatchFileReader, row: int) -> tuple[np.ndarray, pa.BooleanArray]:
    """Ids and mask of one sequence, as views of the file's bytes."""
    batch = reader.get_batch(row // SEQUENCES_PER_BATCH)
    at = row % SEQUENCES_PER_BATCH
    return batch.column("ids")[at].values.to_numpy(zero_copy_only=True), batch.column("mask")[at].values


def file_documents(file: str) -> Iterator[tuple[list, list[bytes]]]:
    """Keys and ids (little-endian, 32 bits) of a file's documents, batch by batch."""
    reader, begun = open_token_file(file), []
    for i in range(reader.num_record_batches):
        batch = reader.get_batch(i)
        ids, length = batch.column("ids").flatten().to_numpy(zero_copy_only=True), batch.schema.field("ids").type.list_size
        data, rows = ids.astype("<u4").tobytes(), np.repeat(np.arange(len(batch)), batch.column("ends").value_lengths())
        ends = rows * length + batch.column("ends").flatten().to_numpy() + 1
        texts, start = [], 0
        for end in ends.tolist():
            texts.append(b"".join([*begun, data[4 * start:4 * end]]))
            begun, start = [], end
        begun.append(data[4 * start:])
        yield batch.column("documents").flatten().to_pylist(), texts


def read_token_files(manifest: DataFrame, key_type: str = "bigint") -> DataFrame:
    """Read documents back: ``key``, ``start`` (ids before it in all files) and ``ids``.

    ``ids`` holds the document's ids, its end included, as little-endian unsigned
    32-bit integers.
    """
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    files = manifest.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                for keys, ids in file_documents(file):
                    sizes = np.array([len(x) // 4 for x in ids], np.int64)
                    starts = start + np.cumsum(sizes) - sizes
                    start += int(sizes.sum())
                    yield pa.record_batch([pa.array(keys, wanted), pa.array(starts, pa.int64()),
                                           pa.array(ids, pa.binary())], names=["key", "start", "ids"])

    from pyspark.sql.pandas.types import to_arrow_type
    from pyspark.sql.types import _parse_datatype_string

    wanted = to_arrow_type(_parse_datatype_string(key_type))
    return (files.select("file", "start").repartition(max(1, manifest.count()))
            .mapInArrow(read, f"key {key_type}, start bigint, ids binary"))
