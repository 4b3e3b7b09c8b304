"""An FM-index over the word numbers of many texts, searched in both directions at once.

Rows of a side are the places of the text sorted by the symbols from there on.
A phrase is an interval of such rows. The symbols before the rows of an
interval name all phrases longer by one word, and their ranks give the longer
phrases' intervals. A second side, over the text read backwards, extends to the
right; both intervals of a phrase are kept in step, so either side can go next.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

STOP = 0        # the symbol between pieces of text, part of no phrase


class Side:
    """One direction of the index: the symbol before each sorted row, and that symbol's place among all rows."""

    def __init__(self, symbols: np.ndarray, depth: int):
        key = symbols.astype(np.int64)
        for step in range(1, depth):
            if step > 1:
                key = np.unique(key, return_inverse=True)[1]
            key = symbols * np.int64(len(symbols) + 1) + np.roll(key, -1)
        self.before = np.roll(symbols, 1)[np.argsort(key, kind="stable")]
        self.rank = np.empty(len(symbols), np.int32)
        self.rank[np.argsort(self.before, kind="stable")] = np.arange(len(symbols), dtype=np.int32)

    def extended(self, low: np.ndarray, other: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, ...]:
        """All phrases longer by one word: the shorter phrase's number, the new word, and both intervals."""
        ends = np.cumsum(size)
        owner = np.repeat(np.arange(len(size)), size)
        rows = np.arange(len(owner)) + np.repeat(low - ends + size, size)
        symbol = self.before[rows]
        order = np.argsort(owner * (np.int64(symbol.max(initial=0)) + 1) + symbol, kind="stable")
        owner, symbol = owner[order], symbol[order]
        starts = np.flatnonzero(np.diff(owner, prepend=-1) | np.diff(symbol, prepend=-1))
        longer = np.diff(starts, append=len(order))
        kept = symbol[starts] != STOP
        starts, longer = starts[kept], longer[kept]
        owner, symbol = owner[starts], symbol[starts]
        return owner, symbol, self.rank[rows[order[starts]]], other[owner] + starts - (ends - size)[owner], longer


def phrases(symbols: np.ndarray, longest: int) -> Iterator[tuple[list[np.ndarray], np.ndarray]]:
    """All phrases of 1 to ``longest`` words with their counts, one length at a time.

    ``symbols`` numbers the words from 1, without gaps, and ends with ``STOP``. Each
    length gives one array per word of its phrases, in order, and the counts.
    """
    size = np.bincount(symbols)
    low = np.cumsum(size) - size
    words, low, size = [np.arange(1, len(size))], low[1:], size[1:]
    yield words, size
    if longest > 1:
        left, right = Side(symbols, longest - 1), Side(symbols[::-1], longest - 1)
        lows = {left: low, right: low}
    for length in range(2, longest + 1):
        side, still = (right, left) if length % 2 == 0 else (left, right)
        owner, word, lows[side], lows[still], size = side.extended(lows[side], lows[still], size)
        words = [column[owner] for column in words]
        words = [*words, word] if side is right else [word, *words]
        yield words, size
