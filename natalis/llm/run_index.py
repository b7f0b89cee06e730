"""A run-compressed Burrows-Wheeler index over many short byte strings."""

from __future__ import annotations

import numpy as np


def _dense(key: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Ranks from 0 without gaps, equal for equal keys."""
    rank = np.empty(len(key), np.int64)
    rank[order] = np.r_[0, np.cumsum(key[order][1:] != key[order][:-1])] if len(key) else 0
    return rank


class RunIndex:
    """Finds which substrings of a fixed length the indexed strings share.

    The transform lists, for all suffixes in sorted order, the byte before each. In repetitive
    data it consists of long runs, and only runs are kept: where a run begins, where its first
    row leads when the text is read backwards (the rest of the run follows on), and the text
    position at its last row. Strings are streamed through the index from their ends; each step
    gives the row of the next longer suffix, and rows between the same two borders begin with
    the same ``length`` bytes.
    """

    def __init__(self, data: np.ndarray, bounds: np.ndarray, length: int):
        """``data`` holds the strings one after another; string i is ``data[bounds[i]:bounds[i + 1]]``."""
        n_strings = len(bounds) - 1
        self.sizes = np.diff(bounds)
        # Each string gets an end mark of its own, smaller than all bytes, so no two suffixes are equal.
        self.ends = bounds[1:] + np.arange(n_strings)
        text = np.empty(len(data) + n_strings, np.int64)
        is_end = np.zeros(len(text), bool)
        is_end[self.ends] = True
        text[is_end], text[~is_end] = np.arange(n_strings), data.astype(np.int64) + n_strings
        order, shared, offset = self._sort(text, n_strings + 256, length)

        before = text[order - 1]
        heads = np.flatnonzero(np.r_[True, before[1:] != before[:-1]])
        row = np.empty(len(order), np.int64)
        row[order] = np.arange(len(order))
        self.n_rows = len(order)
        self.run_starts = heads
        self.run_leads = row[order[heads] - 1]
        self.run_samples = order[np.r_[heads[1:], len(order)] - 1]
        self.end_rows = row[self.ends]
        # Neighbours in sorted order share ``length`` bytes if two overlapping parts agree.
        a, b = order[:-1], order[1:]
        last = len(text) - 1
        same = (shared[a] == shared[b]) & (shared[np.minimum(a + offset, last)] == shared[np.minimum(b + offset, last)])
        self.borders = np.flatnonzero(np.r_[True, ~same])

    @staticmethod
    def _sort(text: np.ndarray, symbols: int, length: int) -> tuple[np.ndarray, np.ndarray, int]:
        """Sorted suffixes by doubling; also ranks by a prefix of at most ``length`` symbols that
        covers it twice, and the offset of the second part."""
        depth = min(length, int(62 / np.log2(symbols)))
        key = np.zeros(len(text), np.int64)
        for i in range(depth):
            key *= symbols
            key[:len(text) - i] += text[i:]
        shared = offset = None
        while True:
            order = np.argsort(key)
            rank = _dense(key, order)
            if depth <= length:
                shared, offset = rank, length - depth
            if len(order) == 0 or rank[order[-1]] == len(order) - 1:
                if shared is not None and offset > depth:
                    offset = length - depth  # all suffixes already differ, so any offset will do
                return order, shared, offset
            following = np.zeros(len(text), np.int64)
            following[:max(0, len(text) - depth)] = rank[depth:] + 1
            key = rank * (len(text) + 1) + following
            depth *= 2

    def step_back(self, row: np.ndarray) -> np.ndarray:
        """Rows of the suffixes that are one byte longer."""
        run = np.searchsorted(self.run_starts, row, "right") - 1
        return self.run_leads[run] + row - self.run_starts[run]

    def locate(self, row: np.ndarray) -> np.ndarray:
        """Text positions (end marks count) of some rows: read on backwards to the end of a run."""
        run_ends = np.r_[self.run_starts[1:], self.n_rows] - 1
        place, open_rows, steps = np.empty(len(row), np.int64), np.arange(len(row)), 0
        while len(open_rows):
            run = np.searchsorted(self.run_starts, row, "right") - 1
            known = run_ends[run] == row
            place[open_rows[known]] = (self.run_samples[run[known]] + steps) % self.n_rows
            open_rows, row, steps = open_rows[~known], self.step_back(row[~known]), steps + 1
        return place

    def long_matches(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(string, start, group) of every substring of that length; equal ones share a group."""
        by_size = np.argsort(-self.sizes, kind="stable")
        row, sizes = self.end_rows[by_size], self.sizes[by_size]
        found = []
        for step in range(1, int(sizes.max(initial=0)) + 1):
            alive = int(np.searchsorted(-sizes, -step, "right"))
            row = self.step_back(row[:alive])
            if step >= length:
                found.append((by_size[:alive], sizes[:alive] - step, np.searchsorted(self.borders, row, "right") - 1))
        if not found:
            return (np.zeros(0, np.int64),) * 3
        return tuple(np.concatenate(x) for x in zip(*found))
