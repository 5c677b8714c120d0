"""Reorder documents so that a model learns to fill in a missing middle.

A text is cut at the ends of two of its words. To find the cuts, a rolling hash splits the text
into chunks at places that depend on the content alone, so that copied passages fall into equal
chunks. What a chunk adds to the word count is remembered by its whole content; chunk counts
add up to the text's, and only the chunks that hold a cut are read word by word.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from churnwise.llm.wording import mix

PREFIX, SUFFIX, MIDDLE = MARKS = ("<P>", "<S>", "<M>")
#: Percentage of documents that are reordered, and of these, that put the suffix first.
RATE, SUFFIX_FIRST = 50, 80

_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64)).astype(np.uint32)
# Chunks are 256 bytes long on average.
_CUT_BITS = 8
# Chunks that a process remembers before it starts anew; about 100 MB.
_REMEMBERED = 200_000
# Texts are hashed in blocks of this many bytes, which bounds the memory of the number arrays.
_BLOCK = 1 << 20
_WINDOW = 32
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def chunk_ends(text: bytes) -> list[int]:
    """Where the chunks of a text end: behind bytes whose hash with the 31 before them has no high bits."""
    ends = []
    for start in range(0, len(text), _BLOCK):
        before = min(start, _WINDOW)
        hashes = _BYTE_VALUES[np.frombuffer(text, np.uint8, min(_BLOCK, len(text) - start) + before, start - before)]
        span = 1
        while span < _WINDOW:  # after each step, a hash covers twice as many bytes
            wider = hashes.copy()
            wider[span:] += hashes[:-span] << np.uint32(span)
            hashes, span = wider, 2 * span
        low = hashes >> np.uint32(32 - _CUT_BITS) == 0
        low[1:] &= ~low[:-1]  # one cut only where a stretch repeats a single character
        ends += (np.flatnonzero(low[before:]) + start + 1).tolist()
    return ends if ends and ends[-1] == len(text) else ends + [len(text)]


class WordCounts:
    """Counts and finds words by chunk, remembering what each chunk holds."""

    def __init__(self):
        self.chunks: dict[bytes, tuple[int, bool, bool]] = {}

    def _summary(self, chunk: bytes) -> tuple[int, bool, bool]:
        """The number of words or parts of words, and whether the chunk begins and ends inside one."""
        if (found := self.chunks.get(chunk)) is None:
            if len(self.chunks) >= _REMEMBERED:
                self.chunks.clear()
            found = self.chunks[chunk] = (len(chunk.split()), not chunk[:1].isspace(), not chunk[-1:].isspace())
        return found

    def of(self, text: bytes) -> tuple[int, list[tuple[int, int]]]:
        """The number of units, and per chunk its begin and the number of words that end before it.

        A unit is a word with the white space before it; white space at the end is one more.
        """
        begin, words, inside, chunks = 0, 0, False, []
        for end in chunk_ends(text) if text else ():
            count, opens, closes = self._summary(text[begin:end])
            # A word that reaches into this chunk ends here or later.
            chunks.append((begin, words - (inside and opens)))
            words += count - (inside and opens)
            begin, inside = end, closes
        return words + (bool(text) and not inside), chunks

    @staticmethod
    def end_of(text: bytes, unit: int, n: int, chunks: list[tuple[int, int]]) -> int:
        """Where the unit with this number, counted from 1, ends; 0 for none."""
        if unit in (0, n):
            return len(text) if unit else 0
        low, high = 0, len(chunks)
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (middle, high) if chunks[middle][1] < unit else (low, middle)
        begin, before = chunks[low]
        return next(islice(_WORD.finditer(text, begin), unit - before - 1, None)).end()


def _draws(seed: int, doc_id: int | None) -> list[int]:
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[i : i + 4]) for i in (0, 4, 8, 12)]


def fill_in_middle(documents: DataFrame, seed: int = 42, rate: int = RATE, suffix_first: int = SUFFIX_FIRST) -> DataFrame:
    """Every document, ``rate`` percent of them with the middle moved to the end.

    Reads ``doc_id`` (an integer) and ``text``; other columns are ignored. Returns doc_id, n (words
    with the white space before them; white space at the end is one more), form, prefix_chars,
    middle_chars (both null if plain) and text. The forms are ``plain`` (as it was), ``psm`` (prefix,
    suffix, middle) and ``spm`` (suffix first, for ``suffix_first`` percent of those reordered).

    Cuts and forms are drawn from the seed and the document's id, so reruns agree and rows that repeat
    an id are cut by the same draws; a missing id counts as an empty one. Missing and empty texts stay
    plain and empty. Texts that hold one of the marks stay plain, so that ``restore`` is exact.
    """

    def reorder(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = WordCounts()
        for batch in batches:
            rows = []
            for doc_id, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                data = value.as_buffer().to_pybytes() if value.is_valid else b""
                n, chunks = counts.of(data)
                first, second, chance, order = _draws(seed, doc_id)
                if not data or chance % 100 >= rate or any(mark.encode() in data for mark in MARKS):
                    rows.append((doc_id, n, "plain", None, None, data.decode()))
                    continue
                cuts = sorted((first % (n + 1), second % (n + 1)))
                one, two = (counts.end_of(data, cut, n, chunks) for cut in cuts)
                prefix, middle, suffix = data[:one].decode(), data[one:two].decode(), data[two:].decode()
                if order % 100 < suffix_first:
                    form, text = "spm", SUFFIX + suffix + PREFIX + prefix + MIDDLE + middle
                else:
                    form, text = "psm", PREFIX + prefix + SUFFIX + suffix + MIDDLE + middle
                rows.append((doc_id, n, form, len(prefix), len(middle), text))
            if rows:
                kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]
                names = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "text"]
                yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)], names)

    return documents.selectExpr("cast(doc_id as long) as doc_id", "text").mapInArrow(
        reorder, "doc_id long, n long, form string, prefix_chars long, middle_chars long, text string"
    )


def restore(text: str, form: str) -> str:
    """The document as it was before ``fill_in_middle``."""
    if form == "plain":
        return text
    first, second = (PREFIX, SUFFIX) if form == "psm" else (SUFFIX, PREFIX)
    one, rest = text.removeprefix(first).split(second, 1)
    two, middle = rest.split(MIDDLE, 1)
    return one + middle + two if form == "psm" else two + middle + one
