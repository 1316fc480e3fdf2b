"""Encoding texts piece by piece, each distinct piece once.

The tokenizers served here split texts at white space before they merge symbols. A
text can be cut before every blank or line end that a word follows: such a blank
starts a token or stands alone, and what is before it is encoded alike with or without
the rest. So the ids of the pieces, joined, are those of the whole text. Most words of
a corpus repeat, which saves most of the tokenizer's work.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

GROUP_BYTES = 1 << 23
BATCH_BYTES = 1 << 16
LONGEST_KEPT_PIECE = 64
KEPT_PIECES = 500_000

# Bytes by what they say about a cut: ASCII white space can start a piece if a byte that
# surely belongs to no white space follows. C2, E1, E2 and E3 begin the other white space.
BLANK, SOLID = 1, 2
BYTE_KIND = np.where(np.arange(256) > 32, SOLID, 0).astype(np.uint8)
BYTE_KIND[[9, 10, 11, 12, 13, 32]] = BLANK
BYTE_KIND[[0x7F, 0xC2, 0xE1, 0xE2, 0xE3]] = 0


def split_pieces(texts: pa.StringArray, whole: np.ndarray) -> tuple[pa.StringArray, np.ndarray]:
    """The pieces of all texts, and the number of pieces before each text and after the last.

    Texts marked in ``whole`` are one piece.
    """
    bounds = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0]:bounds[-1]]
    bounds = bounds - bounds[0]
    kind, starts = BYTE_KIND[data], np.zeros(len(data) + 1, bool)
    starts[:-2] = (kind[:-1] == BLANK) & (kind[1:] == SOLID)
    starts[bounds[1:] - 1] = False  # what follows there is another text
    for text in np.flatnonzero(whole):
        starts[bounds[text]:bounds[text + 1]] = False
    starts[bounds] = True
    at = np.flatnonzero(starts[:len(data)])
    offsets = np.append(at, len(data)).astype(np.int32)
    return pa.StringArray.from_buffers(len(at), pa.py_buffer(offsets), pa.py_buffer(data)), np.searchsorted(at, bounds)


def byte_balanced(pieces: list[str], size: int = BATCH_BYTES) -> Iterator[list[str]]:
    """Batches of about ``size`` bytes in UTF-8; a piece's first byte decides its batch."""
    ends = np.cumsum(np.fromiter(map(len, map(str.encode, pieces)), np.int64, len(pieces)))
    cuts = np.searchsorted(ends, np.arange(size, (ends[-1] if len(ends) else 0) + size, size)) + 1
    start = 0
    for end in np.unique(np.minimum(cuts, len(pieces))).tolist():
        yield pieces[start:end]
        start = end


class PieceEncoder:
    """Maps texts to their token ids, or to the number of them.

    ``learn`` gives the value of each piece in a list: ids as bytes, or a count. Values
    of short pieces are remembered. Texts that hold one of ``special`` are not cut.
    """

    def __init__(self, learn: Callable[[list[str]], list], special: list[str] = (), counts: bool = False,
                 most_kept: int | None = None):
        self.most_kept = most_kept or KEPT_PIECES
        self.learn, self.special, self.counts = learn, special, counts
        self.known: dict[str, object] = {}

    def __call__(self, texts: pa.Array) -> pa.Array:
        """The value of each text; null counts as the empty text."""
        texts = pc.fill_null(texts, "")
        ends = np.cumsum(pc.binary_length(texts).to_numpy())
        done, cuts = [], np.flatnonzero(np.diff(ends // GROUP_BYTES)) + 1
        for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(texts)]):
            done.append(self._group(texts.slice(start, end - start).cast(pa.string())))
        return pa.concat_arrays(done)

    def _group(self, texts: pa.StringArray) -> pa.Array:
        whole = np.zeros(len(texts), bool)
        for token in self.special:
            whole |= pc.match_substring(texts, token).to_numpy(zero_copy_only=False)
        pieces, first = split_pieces(texts, whole)
        coded = pieces.dictionary_encode()
        values = self._values(coded.dictionary.to_pylist())
        if self.counts:
            before = np.append(0, np.cumsum(np.array(values, np.int64)[coded.indices.to_numpy()]))
            return pa.array(np.diff(before[first]))
        ids = pa.array(values, pa.binary()).take(coded.indices)
        offsets = np.frombuffer(ids.buffers()[1], np.int32)[first] if len(ids) else np.zeros(len(first), np.int32)
        return pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(offsets), ids.buffers()[2] or pa.py_buffer(b"")])

    def _values(self, pieces: list[str]) -> list:
        values = list(map(self.known.get, pieces))
        new = [at for at, value in enumerate(values) if value is None]
        for at, value in zip(new, (v for batch in byte_balanced([pieces[at] for at in new]) for v in self.learn(batch))):
            values[at] = value
            if len(pieces[at]) <= LONGEST_KEPT_PIECE:
                self.known[pieces[at]] = value
        if len(self.known) > self.most_kept:  # common pieces turn up early in a corpus, so the late half goes
            for piece in list(self.known)[self.most_kept // 2:]:
                del self.known[piece]
        return values


def library_encoder(tokenizer_file: str, keep: Callable, counts: bool = False,
                    most_kept: int | None = None) -> PieceEncoder:
    """An encoder for a ``tokenizers`` JSON file; ``keep`` makes a piece's value from its encoding.

    Special tokens' strings inside texts are treated as the library does by default.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs the tasks in parallel
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    with open(tokenizer_file, encoding="utf-8") as file:
        special = [token["content"] for token in json.load(file)["added_tokens"]]

    def learn(pieces: list[str]) -> list:
        return [keep(e) for e in tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]

    return PieceEncoder(learn, special, counts, most_kept)


@lru_cache(maxsize=2)
def id_encoder(tokenizer_file: str, most_kept: int | None = None) -> PieceEncoder:
    """Texts to ids as little-endian unsigned 32-bit integers; kept for the worker's next tasks."""
    return library_encoder(tokenizer_file, lambda e: np.array(e.ids, "<u4").tobytes(), most_kept=most_kept)


@lru_cache(maxsize=2)
def length_encoder(tokenizer_file: str) -> PieceEncoder:
    """Texts to their number of tokens; kept for the worker's next tasks."""
    return library_encoder(tokenizer_file, len, counts=True)
