"""A minimal acyclic transducer: a set of words, and the place of each in their order."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa


class Transducer:
    """Maps each of its words to its ordinal among them in byte order, from 0.

    Words come sorted and without repeats. A state whose word ends are all known is
    replaced by an equal earlier one, so common endings are stored once. Every arc
    carries the number of words that come before those behind it; along a word's path
    these add up to its ordinal.
    """

    def __init__(self, words: Iterable[bytes]):
        known: dict[tuple, int] = {}
        self.ends, sizes, keys, targets, before = [], [], [], [], []

        def settled(ends: bool, arcs: list[tuple[int, int]]) -> int:
            state = known.setdefault((ends, *arcs), len(known))
            if state == len(sizes):
                size = int(ends)
                for byte, target in arcs:
                    keys.append(state << 8 | byte)
                    targets.append(target)
                    before.append(size)
                    size += sizes[target]
                sizes.append(size)
                self.ends.append(ends)
            return state

        last, path = b"", [[False, []]]  # the states along the last word, which may still get arcs

        def settle(depth: int) -> None:
            while len(path) > depth + 1:
                state = settled(*path.pop())
                path[-1][1].append((last[len(path) - 1], state))

        for word in words:
            shared = next((i for i, (a, b) in enumerate(zip(last, word)) if a != b), min(len(last), len(word)))
            settle(shared)
            path.extend([False, []] for _ in range(len(word) - shared))
            path[-1][0], last = True, word
        settle(0)
        self.start = settled(*path[0])
        self.size = sizes[self.start]
        self.ends = np.array(self.ends)
        self.keys, self.targets, self.before = (np.array(x, np.int64) for x in (keys, targets, before))

    def ordinals(self, words: pa.Array) -> np.ndarray:
        """The ordinal of every word, -1 for others; all words take each step together."""
        bounds = np.frombuffer(words.buffers()[1], np.int32)[words.offset:words.offset + len(words) + 1]
        data = np.frombuffer(words.buffers()[2] or b"", np.uint8)
        state, ordinal, live = np.full(len(words), self.start), np.zeros(len(words), np.int64), np.arange(len(words))
        at = bounds[:-1].astype(np.int64)
        while True:
            live = live[at[live] < bounds[1:][live]]
            if not len(live):
                break
            key = state[live] << 8 | data[at[live]]
            arc = np.searchsorted(self.keys, key)
            found = np.append(self.keys, -1)[arc] == key
            state[live[~found]] = -1
            live, arc = live[found], arc[found]
            state[live] = self.targets[arc]
            ordinal[live] += self.before[arc]
            at[live] += 1
        return np.where((state >= 0) & self.ends[state], ordinal, -1)
