"""Periodic runs in texts: stretches of words that repeat themselves at once.

A run of period p covers at least two periods, so it holds two neighbours of the grid
0, p, 2p, ... whose words are equal. All grids together have about n log n places. At
each such place, two queries for longest common extensions (LCE), to the right and to
the left, give the whole run.

Queries compare a few words until both positions fall on a difference cover: a set of
positions, six in 31, that any two positions reach after equally many steps. Only the
suffixes that begin there are sorted; beyond them, the answer is the least common
prefix between two places of that order, which a sparse table looks up.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from hopsale.llm.words import byte_groups, split_words

# Every difference modulo 31 occurs between two members.
CYCLE, COVER = 31, np.array([0, 1, 3, 8, 12, 18])
GROUP_BYTES = 1 << 22
PLACES_AT_ONCE = 1 << 19

NOT_BLANK = ~np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def steps_to_cover() -> np.ndarray:
    """By the remainders of two positions, the steps after which both are on the cover."""
    on = np.isin(np.arange(CYCLE), COVER)
    first, second, far = np.ogrid[:CYCLE, :CYCLE, :CYCLE]
    return (on[(first + far) % CYCLE] & on[(second + far) % CYCLE]).argmax(axis=2)


STEPS = steps_to_cover()


class Extensions:
    """How many words are equal from two positions of a sequence on.

    ``words`` are numbers from 1 on; the last one occurs nowhere else. Memory is about
    40 bytes a word.
    """

    def __init__(self, words: np.ndarray):
        self.words = np.concatenate((words, np.zeros(2 * CYCLE, words.dtype)))
        starts = (np.arange(0, len(words), CYCLE)[:, None] + COVER).ravel()
        starts = starts[starts < len(words)]
        blocks = np.lib.stride_tricks.sliding_window_view(self.words, CYCLE)[starts].astype(">u4")
        rank = np.unique(blocks.view(f"V{4 * CYCLE}").ravel(), return_inverse=True)[1]
        # Sorted by the first 31 words, then by twice as many as before until all differ.
        levels, shift = [], len(COVER)
        while rank.max() + 1 < len(rank):
            levels.append((rank, shift))
            after = np.zeros(len(rank), np.int64)
            after[:-shift] = rank[shift:] + 1
            rank = np.unique(rank * (len(rank) + 1) + after, return_inverse=True)[1]
            shift *= 2
        self.rank, order = rank, np.argsort(rank)
        a, b, same = order[:-1].copy(), order[1:].copy(), np.zeros(len(order) - 1, np.int64)
        for level, shift in reversed(levels):
            equal = level[a] == level[b]
            a[equal] += shift
            b[equal] += shift
            same[equal] += shift // len(COVER) * CYCLE
        same += self._compare(starts[a], starts[b], np.full(len(a), CYCLE))
        rows = [same.astype(np.int32)]  # row r: the least of 2 ** r neighbours
        while len(rows[-1]) > 1 << len(rows) - 1:
            half = 1 << len(rows) - 1
            rows.append(np.minimum(rows[-1][:-half], rows[-1][half:]))
        self.least, self.row_starts = np.concatenate(rows), np.cumsum([0, *map(len, rows)])

    def _compare(self, i: np.ndarray, j: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Equal words from each pair of positions on, ``most`` at most."""
        same, live = np.zeros(len(i), np.int64), np.arange(len(i))
        for step in range(CYCLE):
            live = live[(most[live] > step) & (self.words[i[live] + step] == self.words[j[live] + step])]
            if not len(live):
                break
            same[live] += 1
        return same

    def __call__(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """The number of equal words from ``i`` and from ``j`` on, which must differ."""
        far = STEPS[i % CYCLE, j % CYCLE]
        same = self._compare(i, j, far)
        on = np.flatnonzero(same == far)
        ranks = [self.rank[at // CYCLE * len(COVER) + np.searchsorted(COVER, at % CYCLE)] for at in (i[on] + far[on], j[on] + far[on])]
        low, high = np.minimum(*ranks), np.maximum(*ranks)
        row = np.frexp(high - low)[1] - 1
        at = self.row_starts[row]
        same[on] += np.minimum(self.least[at + low], self.least[at + high - (1 << row)])
        return same


def grid_places(words: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``(place, period)`` where a place of the period's grid and the next one have equal words.

    Short periods go through their grid; long ones share the number of the place in it.
    """
    root = isqrt(len(words))
    for period in range(1, min(root, longest) + 1):
        grid = words[::period]
        found = np.flatnonzero(grid[1:] == grid[:-1]) * period
        yield found, np.full(len(found), period)
    for number in range(1, root + 1):
        last = min(longest, (len(words) - 1) // (number + 1))
        if last <= root:
            break
        here, there = (words[n * (root + 1):n * last + 1:n] for n in (number, number + 1))
        period = np.flatnonzero(here == there) + root + 1
        yield period * number, period


def in_blocks(places: Iterator[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    held, size = [], 0
    for each in places:
        held.append(each)
        size += len(each[0])
        if size >= PLACES_AT_ONCE:
            yield tuple(map(np.concatenate, zip(*held)))
            held, size = [], 0
    if size:
        yield tuple(map(np.concatenate, zip(*held)))


def least_periods(runs: np.ndarray) -> np.ndarray:
    """One row for each start and end, with the smallest period."""
    runs = runs[np.lexsort(runs.T[::-1])]
    return runs[np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1))] if len(runs) else runs


def find_runs(words: np.ndarray, longest: int, least_words: int) -> np.ndarray:
    """Rows ``(start, end, period)`` of all runs, by start and end.

    The first and the last word occur nowhere else. ``longest`` is the longest period looked for.
    """
    found = np.zeros((0, 3), np.int64)
    right = left = None
    for i, period in in_blocks(grid_places(words, longest)):
        if right is None:
            right, left = Extensions(words), Extensions(words[::-1])
        before = left(len(words) - i, len(words) - i - period)
        first = before < period  # else the place before on the grid is in the same run
        i, period, start = i[first], period[first], (i - before)[first]
        end = i + period + right(i, i + period)
        held = end - start >= np.maximum(least_words, 2 * period)
        found = least_periods(np.concatenate((found, np.stack((start, end, period), axis=1)[held])))
    return found


def collapse(texts: pa.StringArray, least_words: int) -> pa.StructArray:
    """``runs`` and ``collapsed`` of each text; all texts are searched as one sequence."""
    words, first = split_words(texts, NOT_BLANK)
    counts = np.diff(first)
    codes = words.dictionary_encode().indices.to_numpy() + 1
    # A word of its own before each text and after the last, so that no run leaves its text.
    marks = len(codes) + 1 + np.arange(len(first))
    joined = np.insert(codes, first, marks).astype(np.uint32)
    runs = find_runs(joined, int(counts.max(initial=0)) // 2, least_words)
    text = np.searchsorted(first + np.arange(len(first)), runs[:, 0], side="right") - 1
    start, end, period = runs[:, 0] - text - 1, runs[:, 1] - text - 1, runs[:, 2]
    change = np.zeros(len(codes) + 1, np.int64)
    np.add.at(change, start + period, 1)
    np.add.at(change, end, -1)
    kept = np.cumsum(change[:-1]) == 0
    offsets = np.append(0, np.cumsum(kept))[first].astype(np.int32)
    collapsed = pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets), words.filter(pa.array(kept))), " ")
    order = np.lexsort((period, start))
    rows = pa.StructArray.from_arrays([pa.array(x[order]) for x in (start - first[text], end - start, period)],
                                      names=["start", "length", "period"])
    found = pa.ListArray.from_arrays(pa.array(np.searchsorted(text[order], np.arange(len(first))).astype(np.int32)), rows)
    return pa.StructArray.from_arrays([found, collapsed], names=["runs", "collapsed"])


def repeated_runs(text: Column, least_words: int = 12) -> Column:
    """``runs`` of each whole text, and the text ``collapsed`` to the first period of each.

    Words end at ASCII white space. A run is a stretch of words with smallest period
    ``period`` (words that far apart are equal) that is at least two periods and
    ``least_words`` long and can't be made longer. ``start`` counts words from 0. Runs
    come by start, then period. In ``collapsed`` a word is left out if any run holds it
    after its first period, and one blank is between words. Null and empty texts have
    no runs and collapse to the empty text. A text is searched as a whole, in about 150
    bytes of memory a word.
    """

    @F.arrow_udf("runs array<struct<start bigint, length bigint, period bigint>>, collapsed string")
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            texts = pc.fill_null(texts, "")
            yield pa.concat_arrays([collapse(texts.slice(a, b - a).cast(pa.string()), least_words)
                                    for a, b in byte_groups(texts, GROUP_BYTES)])

    return search(text)
