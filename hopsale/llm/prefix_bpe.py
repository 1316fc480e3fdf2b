"""Encoding and decoding with SentencePiece BPE models by a table of last tokens.

Every prefix of a text has one encoding, and so one last token. A piece that ends
where the prefix ends is that token if, next to the last token of what is before
it, merging would leave both as they are. An automaton finds the pieces that end at
each position, one pass fills the table from left to right, and the ids are read
off it backwards. No queue of merges over the text is needed.
"""

from __future__ import annotations

import codecs
from collections.abc import Iterator
from functools import cache, lru_cache
from operator import add

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

from hopsale.llm.pieces import PieceEncoder

BLANK = "▁"  # how models write a blank
KEPT_PAIRS, KEPT_PIECES = 1 << 17, 300_000  # remembered in each Python worker

codecs.register_error("replace-bytes", lambda e: ("�" * (e.end - e.start), e.end))


class PrefixBpe(PieceEncoder):
    """One model. Calling it maps an Arrow array of texts to lists of ids.

    The model must be of the BPE type, leave texts as they are but for one blank put
    before them, and know all 256 bytes, as models with byte fallback do.
    """

    def __init__(self, model_file: str):
        super().__init__(self.encoded, most_kept=KEPT_PIECES)
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        if model.normalize(" Ａ  b ") != f"{BLANK * 2}Ａ{BLANK * 2}b{BLANK}":
            raise ValueError(f"{model_file}: only models that keep texts as they are can be used")
        self.scores, self.coded, self.automaton = {}, {}, ahocorasick.Automaton()
        surfaces, byte_ids, self.cuts = [], {}, np.ones((256, 256), bool)
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                surfaces.append(bytes([int(piece[1:-1], 16)]))
                byte_ids[surfaces[-1]] = np.int32(i).tobytes()
            elif model.is_control(i) or model.is_unknown(i):
                surfaces.append(model.decode([i]).encode())
            else:
                self.scores[piece], self.coded[piece] = model.get_score(i), np.int32(i).tobytes()
                surfaces.append(piece.replace(BLANK, " ").encode())
                each = np.frombuffer(surfaces[-1], np.uint8)
                self.cuts[each[:-1], each[1:]] = False
                if len(piece) > 1:
                    self.automaton.add_word(piece, (len(piece), piece))
        self.automaton.make_automaton()
        self.cuts[:, 0x80:0xC0] = False  # inside a character
        self.byte_ids = [byte_ids[bytes([i])] for i in range(256)]
        self.surfaces = pa.array(surfaces, pa.binary())
        self.after_blank = np.array([model.id_to_piece(i).startswith(BLANK) for i in range(len(surfaces))])
        self.edges, self.apart = cache(self.edges), lru_cache(KEPT_PAIRS)(self.apart)

    def merges(self, text: str) -> Iterator[list[str]]:
        """The parts of a short text after each merge: best score first, then leftmost."""
        parts, scores = list(text), self.scores
        yield parts
        while True:
            best, at = None, 0
            for i, both in enumerate(map(add, parts, parts[1:])):
                if both in scores and (best is None or scores[both] > best):
                    best, at = scores[both], i
            if best is None:
                return
            parts = [*parts[:at], parts[at] + parts[at + 1], *parts[at + 2:]]
            yield parts

    def edges(self, piece: str) -> tuple[list[str], list[str]] | None:
        """All first and all last parts that merging goes through to make the piece.

        None for a piece that merging its own characters doesn't give.
        """
        steps = list(self.merges(piece))
        return tuple(list({parts[side] for parts in steps}) for side in (0, -1)) if steps[-1] == [piece] else None

    def apart(self, before: str, piece: str) -> bool:
        """Whether two tokens stay as they are next to each other."""
        if (own := self.edges(piece)) is None:
            return False
        if not before or not any(a + b in self.scores for a in self.edges(before)[1] for b in own[0]):
            return True
        *_, parts = self.merges(before + piece)
        return parts == [before, piece]

    def tokens(self, text: str) -> list[str]:
        """The tokens of a text; characters that the model lacks are tokens of their own."""
        last, apart = ["", *text], self.apart  # the last token of each prefix, unless a longer piece is found
        for end, (size, piece) in self.automaton.iter(text):
            if len(last[end + 1]) == 1 and apart(last[end + 1 - size], piece):
                last[end + 1] = piece
        found, at = [], len(text)
        while at:
            found.append(last[at])
            at -= len(last[at])
        return found[::-1]

    def encoded(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as 32-bit integers; characters that the model lacks become bytes."""
        coded, byte_ids = self.coded, self.byte_ids
        return [b"".join([coded.get(token) or b"".join([byte_ids[x] for x in token.encode()])
                          for token in self.tokens(text.replace(" ", BLANK))]) for text in texts]

    def _group(self, texts: pa.StringArray) -> pa.ListArray:
        """Ids of texts, cut between characters that stand side by side in no piece."""
        texts = pc.replace_substring(texts, BLANK, " ")
        texts = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, ""))
        bounds = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0]:bounds[-1]]
        bounds = bounds - bounds[0]
        starts = np.zeros(len(data) + 1, bool)
        starts[1:-1] = self.cuts[data[:-1], data[1:]]
        starts[bounds] = True
        at = np.flatnonzero(starts[:len(data)])
        pieces = pa.StringArray.from_buffers(len(at), pa.py_buffer(np.append(at, len(data)).astype(np.int32)), pa.py_buffer(data))
        coded = pieces.dictionary_encode()
        ids = pa.array(self._values(coded.dictionary.to_pylist()), pa.binary()).take(coded.indices)
        ends = np.frombuffer(ids.buffers()[1], np.int32) if len(ids) else np.zeros(1, np.int32)
        return pa.ListArray.from_arrays(pa.array(ends[np.searchsorted(at, bounds)] // 4), pa.array(
            np.frombuffer(ids.buffers()[2] or b"", "<i4")))

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """The texts that lists of ids stand for, without the blank put before them.

        Bytes that form no character become U+FFFD each. Null counts as no ids.
        """
        counts = np.append(0, np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy()))
        ids = pc.list_flatten(ids)
        parts = self.surfaces.take(ids)
        ends = np.append(0, np.cumsum(pc.binary_length(parts).to_numpy()))[counts]
        data = memoryview(parts.buffers()[2] or b"")
        some = counts[:-1] < counts[1:]
        ends_before = ends[:-1].copy()
        ends_before[some] += self.after_blank[ids.to_numpy()[counts[:-1][some]]]
        return pa.array((str(data[a:b], "utf-8", "replace-bytes") for a, b in zip(ends_before.tolist(), ends[1:].tolist())),
                        pa.string())


@lru_cache(maxsize=2)
def load_model(model_file: str) -> PrefixBpe:
    """The model of a file; kept for the Python worker's next tasks."""
    return PrefixBpe(model_file)


def encode_pieces(text: Column, model_file: str) -> Column:
    """Token ids of each whole text, without begin or end tokens.

    Null and empty texts have no ids. Names of special tokens are ordinary text.
    Every executor opens ``model_file`` by this path.
    """

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = load_model(model_file)
        for texts in batches:
            yield model(texts)

    return encode(text)


def decode_pieces(ids: Column, model_file: str) -> Column:
    """The text that token ids stand for; the inverse of ``encode_pieces``."""

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = load_model(model_file)
        for each in batches:
            yield model.decode(each)

    return decode(ids)


def round_trip(text: Column, model_file: str) -> Column:
    """``ids`` of each whole text and the text ``decoded`` from them, in one Python worker."""

    @F.arrow_udf("ids array<int>, decoded string")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = load_model(model_file)
        for texts in batches:
            ids = model(texts)
            yield pa.StructArray.from_arrays([ids, model.decode(ids)], names=["ids", "decoded"])

    return both(text)
