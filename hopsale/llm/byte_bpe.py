"""Byte-level BPE encoding and decoding from a file of merge ranks.

A text is split by the tokenizer's pattern and every match is encoded on its
own, in two tiers. Most matches are tokens themselves: a minimal perfect hash
finds those, one slot per token and no probing. The others are merged from
their bytes, lowest rank first, with a heap of candidate pairs over linked
bytes, so that even a match of a million bytes takes n log n steps.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from hopsale.llm.pieces import PieceEncoder

# The split pattern that belongs to the public rank files, as published with them.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

KEYS_PER_BUCKET = 3
SEEDS_PER_TRY = 64


def key_hashes(keys: Iterable[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, keys), np.uint64)


class PerfectHash:
    """A minimal perfect hash of distinct byte strings: n keys, n slots.

    Keys fall into small buckets. Every bucket, largest first, stores the seed
    that sends its keys to free slots; a bucket of one key stores the slot
    itself, as a negative number, so the last free slots are never searched for.
    """

    def __init__(self, keys: list[bytes]):
        hashes = key_hashes(keys)
        self.size, self.buckets = len(keys), max(1, len(keys) // KEYS_PER_BUCKET)
        bucket = (hashes % np.uint64(self.buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        starts = np.searchsorted(bucket[order], np.arange(self.buckets + 1))
        taken = np.zeros(self.size, bool)
        self.seeds = np.zeros(self.buckets, np.int64)
        self.slots = np.zeros(self.size, np.int64)  # of each key, in the given order
        counts = np.diff(starts)
        for b in np.argsort(-counts, kind="stable")[:np.count_nonzero(counts > 1)]:
            own, first = order[starts[b]:starts[b + 1]], 0
            while True:
                seeds = np.arange(first, first + SEEDS_PER_TRY)
                at = np.sort(self._slot(hashes[own][None, :], seeds[:, None]), axis=1)
                fits = ~taken[at].any(axis=1) & (np.diff(at, axis=1) > 0).all(axis=1)
                if fits.any():
                    break
                first += SEEDS_PER_TRY
            self.seeds[b] = seeds[fits.argmax()]
            self.slots[own] = self._slot(hashes[own], self.seeds[b])
            taken[self.slots[own]] = True
        single = np.flatnonzero(counts == 1)
        free = np.flatnonzero(~taken)
        self.slots[order[starts[single]]] = free
        self.seeds[single] = -1 - free

    def _slot(self, hashes: np.ndarray, seeds: np.ndarray) -> np.ndarray:
        mixed = (hashes ^ (np.asarray(seeds).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))) * np.uint64(0xBF58476D1CE4E5B9)
        return ((mixed >> np.uint64(32)) % np.uint64(self.size)).astype(np.int64)

    def lookup(self, keys: list[bytes]) -> np.ndarray:
        """The slot of every key; any slot for a string that is not a key."""
        if not keys:
            return np.zeros(0, np.int64)
        hashes = key_hashes(keys)
        seeds = self.seeds[(hashes % np.uint64(self.buckets)).astype(np.int64)]
        return np.where(seeds < 0, -1 - seeds, self._slot(hashes, np.maximum(seeds, 0)))


class ByteBpe:
    """Encodes and decodes with the tokens and ranks of one vocabulary.

    ``encode`` maps an Arrow array of texts to their ids, each distinct piece once.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, self.pattern = ranks, regex.compile(SPLIT_PATTERN)
        self.tokens = {rank: token for token, rank in ranks.items()}
        keys = list(ranks)
        self.whole = PerfectHash(keys)
        self.slot_keys = [b""] * len(keys)
        self.slot_ids = [0] * len(keys)
        for key, slot in zip(keys, self.whole.slots.tolist()):
            self.slot_keys[slot], self.slot_ids[slot] = key, ranks[key]
        self.encode = PieceEncoder(self.encoded)

    def merged(self, piece: bytes) -> list[int]:
        """Ids of a piece that is no token itself: merge the lowest rank first."""
        ranks, n = self.ranks, len(piece)
        parts: list[bytes | None] = [piece[i:i + 1] for i in range(n)]
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(rank, i, 2) for i in range(n - 1) if (rank := ranks.get(piece[i:i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, size = heapq.heappop(heap)
            if parts[i] is None or (j := after[i]) == n or len(parts[i]) + len(parts[j]) != size:
                continue  # one of the two has merged with another part since
            parts[i] += parts[j]
            parts[j] = None
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if (rank := ranks.get(parts[i] + parts[k])) is not None:
                    heapq.heappush(heap, (rank, i, size + len(parts[k])))
            if (h := before[i]) >= 0 and (rank := ranks.get(parts[h] + parts[i])) is not None:
                heapq.heappush(heap, (rank, h, len(parts[h]) + size))
        return [ranks[part] for part in parts if part is not None]

    def encoded(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        split = [[match.encode() for match in self.pattern.findall(text)] for text in texts]
        matches = list(chain.from_iterable(split))
        ids = iter([[self.slot_ids[slot]] if self.slot_keys[slot] == match else self.merged(match)
                    for match, slot in zip(matches, self.whole.lookup(matches).tolist())])
        return [np.array(list(chain.from_iterable(islice(ids, len(own)))), "<u4").tobytes() for own in split]

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def load_ranks(ranks_file: str) -> ByteBpe:
    """The vocabulary of a rank file; kept for the Python worker's next tasks."""
    with open(ranks_file, "rb") as file:
        return ByteBpe({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)})


def encode_bytes(text: Column, ranks_file: str) -> Column:
    """Token ids of each whole text, as little-endian unsigned 32-bit integers.

    Null and empty texts have no ids. Special tokens' strings are ordinary text.
    ``ranks_file`` holds a base64 token and its rank per line; every executor
    opens it by this path.
    """

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = load_ranks(ranks_file)
        for texts in batches:
            yield bpe.encode(texts)

    return encode(text)


def decode_bytes(ids: Column, ranks_file: str) -> Column:
    """The bytes that token ids stand for; the inverse of ``encode_bytes``."""

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = load_ranks(ranks_file)
        for each in batches:
            yield pa.array((bpe.decode(x or b"") for x in each.to_pylist()), pa.binary())

    return decode(ids)


def round_trip(text: Column, ranks_file: str) -> Column:
    """``ids`` of each whole text and the bytes ``decoded`` from them, in one pass.

    For checks of a corpus: one Python worker does both, where ``decode_bytes`` of
    ``encode_bytes`` would need two with the vocabulary in memory.
    """

    @F.arrow_udf("ids binary, decoded binary")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = load_ranks(ranks_file)
        for texts in batches:
            ids = bpe.encode(texts)
            decoded = pa.array((bpe.decode(x.as_buffer()) for x in ids), pa.binary())
            yield pa.StructArray.from_arrays([ids, decoded], names=["ids", "decoded"])

    return both(text)
