"""Word hashes of whole Arrow batches of texts, computed on the UTF-8 bytes with numpy.

A byte table says what a word is: it maps each byte to the value that is hashed, and
separators to 0. UTF-8 encodes every character beyond ASCII in bytes of 0x80 and more,
so a table can split at ASCII characters without decoding anything.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are hashed in blocks of about this many bytes, which bounds the memory of the number arrays.
BLOCK_BYTES = 1 << 19

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def _table(separators: list[int], lower: bool) -> np.ndarray:
    values = np.arange(1, 257, dtype=np.uint64)
    if lower:
        values[65:91] = values[97:123]
    values[separators] = 0
    return values


_BLANKS = [0x20, *range(0x09, 0x0E)]
#: Words are runs without white space, as written.
AS_WRITTEN = _table(_BLANKS, lower=False)
#: The same with A-Z in lower case.
LOWER_CASE = _table(_BLANKS, lower=True)
#: Words are runs of ASCII letters and digits and of all characters beyond ASCII, in lower case.
ALPHANUMERIC = _table([b for b in range(128) if not chr(b).isalnum()], lower=True)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every bit (the SplitMix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, n: int, kept: dict = {}) -> np.ndarray:
    """``base`` to the power 0 .. n-1, modulo 2**64."""
    if len(kept.get(base, ())) < n:
        steps = np.full(max(n, 1 << 16), base, dtype=np.uint64)
        steps[0] = 1
        kept[base] = np.multiply.accumulate(steps)
    return kept[base][:n]


@dataclass
class Words:
    """The words of consecutive texts: ``first[i]:first[i + 1]`` are those of text i."""

    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray  # byte positions in data
    ends: np.ndarray
    data: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def _all_windows(self, size: int) -> np.ndarray:
        """A hash for every ``size`` consecutive words, also of those that span two texts."""
        n = len(self.hashes)
        total = np.zeros(n + 1, np.uint64)
        np.cumsum(self.hashes * _powers(_BASE, n), out=total[1:])
        return mix((total[size:] - total[:-size]) * _powers(_INVERSE, max(0, n - size + 1)) + np.uint64(size))

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of ``size`` consecutive words of one text, and the position of the first word."""
        n = len(self.hashes)
        if n < size:
            return np.empty(0, np.uint64), np.empty(0, np.int64)
        left = np.repeat(self.first[1:], self.counts) - np.arange(n)
        at = np.flatnonzero(left[: n - size + 1] >= size)
        return self._all_windows(size)[at], at

    def runs(self, size: int, gram: int) -> Runs:
        """The windows of ``size`` words, cut into runs whose smallest ``gram``-word hash is the same.

        Equal windows always fall into runs with equal keys, wherever they stand.
        """
        windows, at = self.windows(size)
        if not len(at):
            return Runs(windows, at, at, np.zeros(1, np.int64), at)
        keys = _sliding_min(self._all_windows(gram), size - gram + 1)[at]
        texts = np.searchsorted(self.first, at, "right") - 1
        begins = np.ones(len(at), bool)
        begins[1:] = (keys[1:] != keys[:-1]) | (texts[1:] != texts[:-1])
        begin = np.flatnonzero(begins)
        return Runs(windows, keys[begin], texts[begin], np.append(begin, len(at)), at[begin] - self.first[texts[begin]])


@dataclass
class Runs:
    """Runs of consecutive windows: run i holds ``windows[first[i]:first[i + 1]]``."""

    windows: np.ndarray
    keys: np.ndarray
    texts: np.ndarray  # index of the text in its block
    first: np.ndarray
    positions: np.ndarray  # of the first window's first word in its text


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def hash_words(texts: pa.Array, table: np.ndarray) -> Iterator[tuple[int, Words]]:
    """The words of a column of texts, in blocks: the index of the block's first text, and its words.

    A missing text counts as empty. Equal words have equal hashes in every task.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + BLOCK_BYTES, "right")) - 1)
        yield at, _hash_block(data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at], table)
        at = to


def _hash_block(data: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> Words:
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = (table != 0)[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[offsets] = inside[offsets]
    starts = np.flatnonzero(begins)
    first = np.searchsorted(starts, offsets)
    if not len(starts):
        return Words(np.empty(0, np.uint64), first, starts, starts, data)
    # A word ends before the next separator or text.
    stops = ~inside
    stops[offsets] = True
    stops = np.flatnonzero(stops)
    ends = stops[np.searchsorted(stops, starts, "right")]
    lengths = ends - starts
    begin = np.zeros(len(starts), np.int64)
    np.cumsum(lengths[:-1], out=begin[1:])
    place = np.arange(int(lengths.sum())) - np.repeat(begin, lengths)
    weights = mix(np.arange(1, int(lengths.max()) + 1, dtype=np.uint64) * _BASE) | np.uint64(1)
    hashes = np.add.reduceat(table[data[inside[:-1]]] * weights[place], begin)
    return Words(mix(hashes), first, starts, ends, data)
