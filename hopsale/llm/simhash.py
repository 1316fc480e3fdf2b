"""Near duplicates by SimHash: 64-bit fingerprints that differ in a few bits.

All fingerprints within the radius are found exactly. Two that differ in at most
r bits agree in one of r + 1 blocks of their bits, and their numbers of set bits
differ by r at most. Tiles therefore hold the fingerprints that share a block's
value, split by their bit counts; a tile meets only tiles whose counts are within
the radius. Tiles are compared with exclusive-or and bit counts in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopsale.llm.components import connected_components

SEED = 42
SHINGLES_PER_COUNT = 1 << 16
CELLS_PER_COMPARISON = 1 << 20
COMMON_PRINTS = 1000


def text_fingerprint(text: bytes, shingle_words: int) -> int:
    """A bit is set if it is set in more than half of the shingles' hashes."""
    words = text.lower().split()  # for bytes: A-Z, and blanks of ASCII only
    if not words:
        return 0
    joined, size = b" ".join(words), min(shingle_words, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))[:len(words) - size + 1].tolist()
    ends = ends[size - 1:].tolist()
    digest, set_bits = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, len(starts), SHINGLES_PER_COUNT):
        hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(
            starts[at:at + SHINGLES_PER_COUNT], ends[at:at + SHINGLES_PER_COUNT])], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        set_bits += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * set_bits > len(starts), bitorder="little").tobytes(), "little", signed=True)


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """64-bit SimHash of each whole text over its word shingles, repeats included.

    Letters A-Z are lower-cased and words end at ASCII white space. A text with
    fewer words than a shingle is one shingle; one without words, or null, gets 0.
    """

    @F.arrow_udf("bigint")
    def fingerprint(texts: pa.Array) -> pa.Array:
        data = texts.cast(pa.large_binary() if pa.types.is_large_string(texts.type) else pa.binary())
        return pa.array([text_fingerprint(x or b"", shingle_words) for x in data.to_pylist()], pa.int64())

    return fingerprint(text)


def linked_in_tile(prints: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.uint64]]:
    """Groups of distinct fingerprints that links within the tile connect.

    Each is compared with all that have no group yet. One link per member to the
    group's first one is enough, so a dense group doesn't yield all its pairs.
    """
    left = prints
    while len(left) > 1:
        first, new, left = left[0], left[:1], left[1:]
        while len(new) and len(left):
            near, rows = np.zeros(len(left), bool), max(1, CELLS_PER_COMPARISON // len(left))
            for at in range(0, len(new), rows):
                near |= (np.bitwise_count(new[at:at + rows, None] ^ left) <= radius).any(axis=0)
            new, left = left[near], left[~near]
            if len(new):
                yield new, first


def near_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints within ``radius`` bits.

    ``prints`` has one column ``fingerprint`` (64 bits). Fingerprints that differ in
    at most ``radius`` bits are in one connected component of the links, and each
    link joins two of the same component.
    """
    edges = [64 * i // (radius + 1) for i in range(radius + 2)]
    blocks = [F.shiftrightunsigned("fingerprint", low).bitwiseAND((1 << (high - low)) - 1 if high - low < 64 else -1)
              for low, high in zip(edges, edges[1:])]
    tiles = (prints.select("fingerprint").distinct()
             .select("fingerprint", F.posexplode(F.array(*blocks)).alias("block", "value"))
             .select("fingerprint", "block", "value", F.explode(F.sequence(
                 F.bit_count("fingerprint"), F.bit_count("fingerprint") + radius)).alias("bits")))
    keys = ["block", "value", "bits"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None

        def links(rows: np.ndarray) -> pa.RecordBatch | None:
            starts = np.flatnonzero(np.r_[True, (rows[1:, 1:] != rows[:-1, 1:]).any(axis=1)])
            ends = np.r_[starts[1:], len(rows)]
            many = ends - starts > 1
            found = [(near, np.full(len(near), first)) for a, b in zip(starts[many].tolist(), ends[many].tolist())
                     for near, first in linked_in_tile(rows[a:b, 0].astype(np.uint64), radius)]
            if not found:
                return None
            return pa.record_batch([pa.array(np.concatenate(side).view(np.int64)) for side in zip(*found)], names=["a", "b"])

        for batch in batches:
            rows = np.stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns], axis=1)
            held = rows if held is None else np.concatenate((held, rows))
            open_from = int((held[:, 1:] != held[-1, 1:]).any(axis=1).nonzero()[0].max(initial=-1)) + 1 if len(held) else 0
            if open_from and (found := links(held[:open_from])):
                yield found
            held = held[open_from:]
        if held is not None and len(held) and (found := links(held)):
            yield found

    return tiles.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(compare, "a bigint, b bigint")


def near_duplicate_groups(documents: DataFrame, radius: int = 2, shingle_words: int = 3,
                          key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: key, ``fingerprint`` and ``component_id``.

    Documents are linked if their fingerprints differ in at most ``radius`` bits;
    ``component_id`` is the smallest key that links reach, the document's own
    included. Documents with equal fingerprints are compared once, however many
    there are. Texts without words share fingerprint 0. A null key gets a component
    like any other but names none.
    """
    printed = documents.select(F.col(key), simhash(F.col(text), shingle_words).alias("fingerprint")).checkpoint()
    distinct = printed.groupBy("fingerprint").agg(F.min(key).alias("least"), F.count("*").alias("copies")).checkpoint()
    roots = connected_components(near_links(distinct, radius))
    classes = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint"))
    least = classes.groupBy("root").agg(F.min("least").alias("component_id"))
    named = classes.join(least, "root").select(
        F.col("fingerprint").alias("print"), "component_id", (F.col("copies") > printed.count() // COMMON_PRINTS).alias("common")).checkpoint()
    # Fewer than COMMON_PRINTS fingerprints can be this common. All tasks get those, so copies of one text needn't meet.
    common, others = F.broadcast(named.where("common")), named.where("not common")
    alike = F.col("fingerprint") == F.col("print")
    rare = printed.join(common, alike, "left_anti").join(others, alike)
    return printed.join(common, alike).unionByName(rare).select(key, "fingerprint", "component_id")
