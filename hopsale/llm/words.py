"""Cutting Arrow arrays of texts into words with numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def split_words(texts: pa.StringArray, inside: np.ndarray, written: np.ndarray | None = None) -> tuple[pa.StringArray, np.ndarray]:
    """The words of all texts, and the number of words before each text and after the last.

    ``inside`` says of each of the 256 bytes whether it belongs to words; ``written``
    may give another byte to write for each.
    """
    bounds = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0]:bounds[-1]]
    bounds = bounds - bounds[0]
    solid = inside[data]
    starts = solid.copy()
    starts[1:] &= ~solid[:-1]
    first = bounds[:-1][bounds[:-1] < len(data)]
    starts[first] = solid[first]
    at = np.flatnonzero(starts)
    offsets = np.append(np.cumsum(solid)[at] - 1, np.count_nonzero(solid)).astype(np.int32)
    data = data[solid] if written is None else written[data[solid]]
    return pa.StringArray.from_buffers(len(at), pa.py_buffer(offsets), pa.py_buffer(data)), np.searchsorted(at, bounds)


def byte_groups(texts: pa.Array, size: int) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about ``size`` bytes; a longer text is a range of its own or ends one."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy())
    cuts = (np.flatnonzero(np.diff(ends // size)) + 1).tolist()
    return zip([0, *cuts], [*cuts, len(texts)])
