"""Packing documents into equal training sequences.

Documents that fit a sequence are gathered into groups of about ``WINDOWS``
sequences and dealt out whole by Karmarkar-Karp multiway differencing: partial
partitions with opposing imbalances merge until all windows are nearly equal.
Where one still exceeds its capacity, the window count rises. Longer documents are
cut into whole sequences, and what is left of them fills the room in the windows.
Only if that is too little are some of the shorter documents cut too.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopsale.llm.pieces import id_encoder

WINDOWS = 16
SPARE_WINDOWS = 4
PIECES_PER_BATCH = 4096


def differencing(sizes: list[int], windows: int) -> list[list[int]]:
    """Deal ``sizes`` into ``windows`` windows of nearly equal sums.

    Returns the positions of the sizes in each window; some may be empty. The two
    partitions with the largest imbalance merge first: the largest windows of one
    meet the smallest of the other.
    """
    heap = [(-size, at, [(size, [at])]) for at, size in enumerate(sizes)]
    heapq.heapify(heap)
    serial = len(sizes)
    while len(heap) > 1:
        a, b = heapq.heappop(heap)[2], heapq.heappop(heap)[2]
        both = max(0, len(a) + len(b) - windows)  # the rest meets an empty window
        cut_a, cut_b = len(a) - both, len(b) - both
        merged = a[:cut_a] + b[:cut_b] + [
            (x[0] + y[0], x[1] + y[1]) for x, y in zip(a[cut_a:], reversed(b[cut_b:]))]
        merged.sort(key=lambda window: -window[0])
        least = merged[-1][0] if len(merged) == windows else 0
        merged = [(size - least, items) for size, items in merged]
        heapq.heappush(heap, (-merged[0][0], serial, merged))
        serial += 1
    dealt = [items for _, items in heap[0][2]] if heap else []
    return dealt + [[] for _ in range(windows - len(dealt))]


def pack_group(sizes: list[int], capacity: int) -> list[list[int]]:
    """Positions of the sizes in each window, none of which exceeds ``capacity``.

    The first attempt has as few windows as could hold all sizes. Where a window
    exceeds the capacity, the count rises and all sizes are dealt out anew. No single
    size may exceed the capacity.
    """
    windows = max(1, -(-sum(sizes) // capacity))
    while True:
        dealt = differencing(sizes, windows)
        if all(sum(sizes[at] for at in items) <= capacity for items in dealt):
            return [items for items in dealt if items]
        windows += 1


def _size(cuts: list[tuple]) -> int:
    return sum(length for *_, length in cuts)


class Packer:
    """Turns a stream of documents' ids into pieces with a place in a sequence."""

    def __init__(self, length: int, first_sequence: int):
        self.length, self.sequence = length, first_sequence
        self.whole: list[tuple] = []  # (document, first id, ids) of documents that fit a sequence
        self.loose: list[tuple] = []  # the same of what may be cut anywhere
        self.held = self.spare = 0  # ids in either

    def add(self, document: tuple, n_tokens: int) -> Iterator[tuple]:
        """Yields (document, start, length, sequence, offset) of finished pieces."""
        if n_tokens <= self.length:
            self.whole.append((document, 0, n_tokens))
            self.held += n_tokens
            if self.held >= WINDOWS * self.length:
                yield from self._pack()
            return
        full = n_tokens - n_tokens % self.length
        for start in range(0, full, self.length):
            yield document, start, self.length, self.sequence, 0
            self.sequence += 1
        if full < n_tokens:
            self._loosen([(document, full, n_tokens - full)])
        while self.spare > SPARE_WINDOWS * self.length:
            yield from self._filled([], self.length)

    def _loosen(self, cuts: list[tuple]) -> None:
        self.loose += cuts
        self.spare += _size(cuts)

    def _filled(self, cuts: list[tuple], size: int) -> Iterator[tuple]:
        """One sequence of ``size`` ids: the given cuts and as many loose ids as there is room for."""
        room = size - _size(cuts)
        self.spare -= room
        while room:
            document, start, length = self.loose.pop()
            taken = min(room, length)
            cuts.append((document, start, taken))
            if length > taken:
                self.loose.append((document, start + taken, length - taken))
            room -= taken
        offset = 0
        for document, start, length in cuts:
            yield document, start, length, self.sequence, offset
            offset += length
        self.sequence += 1

    def _pack(self) -> Iterator[tuple]:
        """Deal out whole documents. If loose ids can't fill all windows, the emptiest are taken apart."""
        dealt = pack_group([length for *_, length in self.whole], self.length)
        windows = sorted(([self.whole[at] for at in items] for items in dealt), key=_size)
        self.whole, self.held = [], 0
        while windows:
            fullest = windows.pop()
            while self.length - _size(fullest) > self.spare and windows:
                self._loosen(windows.pop(0))
            if self.length - _size(fullest) > self.spare:
                self._loosen(fullest)
            else:
                yield from self._filled(fullest, self.length)

    def close(self) -> Iterator[tuple]:
        """The last group: whole sequences, then shorter ones of a power of two each."""
        if self.whole:
            yield from self._pack()
        while self.spare:
            yield from self._filled([], self.length if self.spare >= self.length else 1 << (self.spare.bit_length() - 1))


def pack_documents(documents: DataFrame, tokenizer_file: str, end_id: int, length: int = 1024,
                   key: str = "doc_id", text: str = "text") -> DataFrame:
    """Pack all documents into sequences of at most ``length`` ids.

    Returns one row per piece: the key, ``start`` (ids of its document before the
    piece), ``length``, ``ids`` (little-endian unsigned 32-bit integers),
    ``doc_tokens``, ``sequence_id`` and ``offset`` within the sequence. ``end_id``
    follows each document, so null and empty texts are one id long. Sequences are
    full, but for a few at the end of each task whose lengths are powers of two and
    need no padding either. Each task packs the rows it reads: nothing is shuffled,
    and a repeated task gives the same sequences. Repeated rows are packed each.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = id_encoder(tokenizer_file), end_id.to_bytes(4, "little")
        packer = Packer(length, TaskContext.get().partitionId() << 33)
        ready: list[tuple] = []

        def rows() -> pa.RecordBatch:
            keys, ids = zip(*(piece[0] for piece in ready))
            start, size, sequence, offset = np.array([piece[1:] for piece in ready], np.int64).T
            cut = [x[4 * a:4 * (a + n)] for x, a, n in zip(ids, start.tolist(), size.tolist())]
            return pa.record_batch(
                [pa.array(keys, key_type), pa.array(start), pa.array(size), pa.array(cut, pa.binary()),
                 pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(sequence), pa.array(offset)],
                names=["key", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

        key_type = None
        for batch in batches:
            key_type = batch.column(0).type
            for one, ids in zip(batch.column(0).to_pylist(), encoder(batch.column(1)).to_pylist()):
                ready += packer.add((one, ids + end), len(ids) // 4 + 1)
                if len(ready) >= PIECES_PER_BATCH:
                    yield rows()
                    ready.clear()
        ready += packer.close()
        if ready:
            yield rows()

    kind = documents.select(key).schema[0].dataType.simpleString()
    return (documents.select(F.col(key), F.col(text))
            .mapInArrow(pack, f"key {kind}, start bigint, length bigint, ids binary, "
                              "doc_tokens bigint, sequence_id bigint, offset bigint")
            .withColumnRenamed("key", key))
