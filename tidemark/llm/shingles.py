"""Word shingles of whole texts as 64-bit numbers, computed batch by batch with numpy.

A text is lower-cased for A to Z only and cut at ASCII white space. Its
shingles are the runs of ``size`` consecutive words; a text with fewer words
has its whole word sequence as one shingle, and a text without words has none.
"""

from __future__ import annotations

import numpy as np
import xxhash

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_WORDS_KEPT = 100_000


class _WordCodes(dict):
    """A bounded memo of word hashes; it only saves time, a code never depends on it."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= _WORDS_KEPT:
            self.clear()
        code = self[word] = xxhash.xxh3_64_intdigest(word)
        return code


_codes = _WordCodes()


def words_of(text: str | None) -> list[bytes]:
    """The lower-cased words: ``bytes`` methods treat exactly A-Z and ASCII white space."""
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finishing steps of a multiply-xorshift hash)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """The distinct shingles of one text, ascending."""
    words = words_of(text)
    if not words:
        return np.empty(0, np.uint64)
    codes = np.fromiter(map(_codes.__getitem__, words), np.uint64, len(words))
    width = min(size, len(codes))
    rolled = np.full(len(codes) - width + 1, width, np.uint64)
    for at in range(width):
        rolled = rolled * _FACTOR + codes[at : at + len(rolled)]
    return np.unique(mixed(rolled))
