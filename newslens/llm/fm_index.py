"""An FM-index over a sequence of integer symbols, searched for many patterns at once."""

from __future__ import annotations

import numpy as np

SAMPLE = 8


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in order, by prefix doubling."""
    n = len(symbols)
    rank, width = symbols.astype(np.int64) + 1, 1
    while True:
        after = np.zeros(n, dtype=np.int64)
        after[: max(0, n - width)] = rank[width:]
        key = rank * (max(n, int(rank.max(initial=0))) + 1) + after
        order = np.argsort(key, kind="stable")
        ordered = key[order]
        step = np.ones(n, dtype=np.int64)
        step[1:] = ordered[1:] != ordered[:-1]
        place = np.cumsum(step)
        if not n or place[-1] == n:
            return order
        rank = np.empty(n, dtype=np.int64)
        rank[order] = place
        # The first round also ranks by the following symbol, so the width doubles from there.
        width *= 2


class WaveletMatrix:
    """Counts of a symbol before a position, in one step per bit of the alphabet."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.levels = []
        for b in range(bits - 1, -1, -1):
            one = (symbols >> b & 1).astype(bool)
            zeros_before = np.zeros(len(symbols) + 1, dtype=np.int64)
            np.cumsum(~one, out=zeros_before[1:])
            self.levels.append((b, zeros_before, zeros_before[-1]))
            symbols = np.concatenate([symbols[~one], symbols[one]])

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often ``symbol`` occurs before ``at``, for arrays of both."""
        low = np.zeros_like(at)
        for b, zeros_before, zeros in self.levels:
            one = (symbol >> b & 1).astype(bool)
            at_zero, low_zero = zeros_before[at], zeros_before[low]
            at = np.where(one, zeros + at - at_zero, at_zero)
            low = np.where(one, zeros + low - low_zero, low_zero)
        return at - low


class FMIndex:
    """Finds every occurrence of patterns in ``symbols`` (integers from 0 to ``size`` - 1)."""

    def __init__(self, symbols: np.ndarray, size: int):
        # A final symbol below all others ends the text, so that every row has a predecessor.
        text = np.append(symbols.astype(np.int64) + 1, 0)
        order = suffix_array(text)
        self.last = text[order - 1]
        self.before = np.zeros(size + 2, dtype=np.int64)
        np.cumsum(np.bincount(text, minlength=size + 1), out=self.before[1:])
        self.ranks = WaveletMatrix(self.last, max(1, int(size).bit_length()))
        self.sampled = order % SAMPLE == 0
        self.sample_no = np.cumsum(self.sampled) - 1
        self.samples = order[self.sampled]

    def _step(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        return self.before[symbol] + self.ranks.rank(symbol, row)

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pattern numbers and positions of all occurrences; ``patterns`` has a row for each."""
        found = np.arange(len(patterns))
        low = np.zeros(len(patterns), dtype=np.int64)
        high = np.full(len(patterns), len(self.last), dtype=np.int64)
        for column in range(patterns.shape[1] - 1, -1, -1):
            symbol = patterns[found, column].astype(np.int64) + 1
            low, high = self._step(symbol, low), self._step(symbol, high)
            left = high > low
            found, low, high = found[left], low[left], high[left]
        counts = high - low
        rows = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        return np.repeat(found, counts), self._locate(rows)

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Positions of suffixes: back through the text to the nearest sampled one."""
        position = np.empty(len(rows), dtype=np.int64)
        open_rows, steps = np.arange(len(rows)), 0
        while len(open_rows):
            done = self.sampled[rows]
            position[open_rows[done]] = self.samples[self.sample_no[rows[done]]] + steps
            open_rows, rows = open_rows[~done], rows[~done]
            rows, steps = self._step(self.last[rows], rows), steps + 1
        return position
