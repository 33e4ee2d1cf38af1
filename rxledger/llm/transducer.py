"""A minimal acyclic transducer: a sorted word list as shared states, which gives each word its ordinal."""

from __future__ import annotations

from collections.abc import Iterable
from os.path import commonprefix

import numpy as np


class Transducer:
    """Words share the states of equal beginnings and equal ends.

    Every arc knows how many words of its state come before it in order, so
    the sum along a word's path is the word's place in the sorted list.
    """

    def __init__(self, words: Iterable[bytes]):
        """``words`` come sorted, each once."""
        states: dict[tuple, int] = {}
        path: list[tuple[list, list]] = [([], [])]  # of each open state: whether a word ends there, and its arcs
        last = b""

        def close(depth: int) -> None:
            while len(path) > depth + 1:
                ends, arcs = path.pop()
                path[-1][1].append((last[len(path) - 1], states.setdefault((bool(ends), tuple(arcs)), len(states))))

        for word in words:
            close(len(commonprefix((last, word))))
            path += [([], []) for _ in word[len(path) - 1 :]]
            path[-1][0].append(True)
            last = word
        close(0)
        self.root = states.setdefault((bool(path[0][0]), tuple(path[0][1])), len(states))
        below, arc, to, skip = [], [], [], []
        for k, (ends, arcs) in enumerate(states):
            total = int(ends)
            for label, state in arcs:
                arc.append(k * 256 + label)
                to.append(state)
                skip.append(total)
                total += below[state]
            below.append(total)
        self.size = below[self.root]
        self.ends = np.array([ends for ends, _ in states], bool)
        self.arc, self.to, self.skip = (np.array(x, np.int64) for x in (arc, to, skip))

    def walk(self, data: np.ndarray, start: np.ndarray, length: np.ndarray, state: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Where the path of each word ``data[start : start + length]`` leads, -1 if it breaks off; and the sum along it."""
        state = np.full(start.size, self.root) if state is None else state.copy()
        total = np.zeros(start.size, np.int64)
        if not self.arc.size:
            return np.where(length > 0, -1, state), total
        going, k = np.flatnonzero((length > 0) & (state >= 0)), 0
        while going.size:
            arc = state[going] * 256 + data[start[going] + k]
            at = np.minimum(np.searchsorted(self.arc, arc), self.arc.size - 1)
            known = self.arc[at] == arc
            state[going] = np.where(known, self.to[at], -1)
            total[going] += self.skip[at]
            k += 1
            going = going[known & (length[going] > k)]
        return state, total

    def ordinals(self, data: np.ndarray, start: np.ndarray, length: np.ndarray, state: np.ndarray | None = None) -> np.ndarray:
        """The ordinal of each word, counted from where its path begins; -1 for others."""
        state, total = self.walk(data, start, length, state)
        return np.where((state >= 0) & self.ends[state], total, -1)
