"""Write a corpus as token ids to binary files that readers can enter at any document.

A file holds one Zstandard frame per document, in ascending order of ids, with the document's
token ids as little-endian integers. Two skippable frames follow, which ordinary decoders pass
over: the documents' ids, and a seek table with each frame's sizes and checksum. A reader
fetches the tables and then only the frames that it wants.
"""

from __future__ import annotations

import json
import os
import struct
import threading
import uuid
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from churnwise.llm.storage import new_folder, stored

# Magic numbers of skippable frames and of the seek table's end, from the Zstandard seekable format.
_IDS_FRAME = 0x184D2A50
_TABLE_FRAME = 0x184D2A5E
_TABLE_END = 0x8F92EAB1
_ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
#: Stands for a missing document id.
NO_ID = -(2**63)

# Words that an encoder remembers before it starts anew; about 200 MB.
_REMEMBERED = 1_000_000
# Texts are split into words in groups of about this many bytes, and the new words of a group encoded together.
_GROUP_BYTES = 1 << 21
# New words are encoded this many at a time, as one text with a mark after each.
_TOGETHER = 100
_MARK = "|"
# Seconds after which a process without work forgets them. Executors keep such processes, whose memory other stages need.
_IDLE = 2.0


class Encoder:
    """Token ids of whole texts, as bytes of little-endian 32-bit integers.

    Where a tokenizer treats words apart by white space separately, or each with the one blank
    before it, each distinct word is looked up once and remembered; the ids are those of the
    tokenizer itself.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        self.tokenizer = Tokenizer.from_str(definition)
        self.mark = self._whole([f" {_MARK}"])[0]
        self.forget()
        self.idle: threading.Timer | None = None
        steps, added = json.loads(definition), self.tokenizer.get_added_tokens_decoder().values()
        split = steps["pre_tokenizer"] or {}
        self.apart = bool(split and steps["normalizer"]) and all(
            self._whole([text])[0] == b"".join(self._whole(text.split()))
            for text in ("a b", " A,  b.\n", "it's\tnot\r\n\n1 é")
        )
        self.led = (
            not steps["normalizer"] and split.get("type") == "ByteLevel" and split["use_regex"] and not split["add_prefix_space"]
            and not any(t.lstrip or t.rstrip or t.single_word or " " in t.content for t in added)
        )

    def _whole(self, texts: list[str]) -> list[bytes]:
        found = [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return [struct.pack(f"<{len(ids)}I", *ids) for ids in found]

    def _after_blank(self, words: list[str]) -> dict[str, bytes]:
        """The ids of words that follow a blank. The mark's id shows where each word of a group ends."""
        found = {}
        plain = [word for word in words if _MARK not in word]
        groups = [plain[i : i + _TOGETHER] for i in range(0, len(plain), _TOGETHER)]
        lines = ["".join(f" {word} {_MARK}" for word in group) for group in groups]
        for group, ids in zip(groups, self._whole(lines)):
            ends = np.flatnonzero(np.frombuffer(ids, "<u4") == int.from_bytes(self.mark, "little")) * 4
            if len(ends) == len(group):
                starts = [0, *(ends + 4).tolist()]
                found.update((word, ids[start:end]) for word, start, end in zip(group, starts, ends.tolist()))
        rest = [word for word in words if word not in found]
        found.update(zip(rest, self._whole([f" {word}" for word in rest])))
        return found

    def _learn(self, known: dict[bytes, bytes | None], words: set[bytes], first: bool = False) -> None:
        new = {word: word.decode() for word in words.difference(known)}
        if self.led:
            # White space at a word's edge may belong to a longer stretch, which is one token.
            known.update((word, None) for word, text in new.items() if text.strip() != text or not text)
        texts = [text for word, text in new.items() if word not in known]
        ids = dict(zip(texts, self._whole(texts))) if first else self._after_blank(texts)
        known.update((text.encode(), found) for text, found in ids.items())

    def encode_all(self, texts: list[bytes]) -> list[bytes]:
        if self.apart:
            split = [text.split() for text in texts]
            self._learn(self.words, set().union(*split))
            found = [b"".join(map(self.words.__getitem__, words)) for words in split]
        elif self.led:
            split = [text.split(b" ") for text in texts]
            self._learn(self.firsts, {words[0] for words in split}, first=True)
            self._learn(self.words, set().union(*(words[1:] for words in split)))
            found = []
            for text, (first, *rest) in zip(texts, split):
                ids = [self.firsts[first], *map(self.words.__getitem__, rest)]
                found.append(b"".join(ids) if None not in ids else self._whole([text.decode()])[0])
        else:
            found = self._whole([text.decode() for text in texts])
        if len(self.words) > _REMEMBERED:
            self.forget()
        return found

    def encode_column(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text, in order; a missing text has none."""
        group, size = [], 0
        for text in texts:
            group.append(text.as_buffer().to_pybytes() if text.is_valid else b"")
            size += len(group[-1])
            if size > _GROUP_BYTES:
                yield from self.encode_all(group)
                group, size = [], 0
        yield from self.encode_all(group)

    def forget(self) -> None:
        self.words: dict[bytes, bytes | None] = {}
        self.firsts: dict[bytes, bytes | None] = {}  # words that begin a text

    def start(self) -> None:
        """Keeps the remembered words for the work that begins."""
        if self.idle:
            self.idle.cancel()
            self.idle.join()

    def rest(self) -> None:
        """Forgets the words unless more work comes soon."""
        self.idle = threading.Timer(_IDLE, self.forget)
        self.idle.daemon = True
        self.idle.start()


_encoders: dict[str, Encoder] = {}


def encoder_of(definition: str) -> Encoder:
    """The encoder of this process, which keeps the words it has seen from task to task."""
    if definition not in _encoders:
        _encoders.clear()
        _encoders[definition] = Encoder(definition)
    return _encoders[definition]


def _open(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:/") and not path.startswith("file://"):
        path = "file://" + path.removeprefix("file:")
    return fs.FileSystem.from_uri(path)


def write_file(path: str, documents: Iterable[tuple[int | None, bytes]]) -> tuple[int, int]:
    """Writes documents as (id, token ids as bytes); returns the numbers of documents and token ids."""
    system, name = _open(path)
    system.create_dir(name.rpartition("/")[0], recursive=True)
    pack, ids, table = zstandard.ZstdCompressor(level=3), [], []
    with system.open_output_stream(name, compression=None) as out:
        for doc_id, tokens in documents:
            frame = pack.compress(tokens)
            out.write(frame)
            ids.append(NO_ID if doc_id is None else doc_id)
            table.append((len(frame), len(tokens), xxhash.xxh64_intdigest(tokens) & 0xFFFFFFFF))
        names = np.array(ids, "<i8").tobytes()
        out.write(struct.pack("<II", _IDS_FRAME, len(names)) + names)
        entries = np.array(table, _ENTRY).tobytes()
        # The end of the table: number of frames, a flag for checksums, and the magic number.
        end = struct.pack("<IBI", len(table), 0x80, _TABLE_END)
        out.write(struct.pack("<II", _TABLE_FRAME, len(entries) + len(end)) + entries + end)
    return len(table), sum(x[1] for x in table) // 4


class TokenFile:
    """A written file: ``ids`` lists its documents, ``tokens(i)`` reads the i-th one alone."""

    def __init__(self, path: str):
        system, name = _open(path)
        self._file = system.open_input_file(name)
        size = self._file.size()
        n, _, magic = struct.unpack("<IBI", self._file.read_at(9, size - 9))
        if magic != _TABLE_END:
            raise ValueError(f"{path} has no seek table")
        at = size - 9 - n * _ENTRY.itemsize
        self.table = np.frombuffer(self._file.read_at(n * _ENTRY.itemsize, at), _ENTRY)
        self.ids = np.frombuffer(self._file.read_at(n * 8, at - 8 - n * 8), "<i8")
        self._starts = np.cumsum(self.table["packed"], dtype=np.int64) - self.table["packed"]
        self._unpack = zstandard.ZstdDecompressor()

    def tokens(self, i: int) -> bytes:
        entry = self.table[i]
        frame = self._file.read_at(int(entry["packed"]), int(self._starts[i]))
        tokens = self._unpack.decompress(frame, max_output_size=int(entry["size"]))
        if xxhash.xxh64_intdigest(tokens) & 0xFFFFFFFF != entry["checksum"]:
            raise ValueError(f"document {self.ids[i]} is damaged")
        return tokens

    def close(self) -> None:
        self._file.close()


def write_token_files(documents: DataFrame, tokenizer: str, end_id: int, folder: str | None = None) -> DataFrame:
    """Encodes every text and writes the files; returns one row per file, in the order of their documents.

    Reads ``doc_id`` and ``text``; other columns are ignored. ``tokenizer`` is the path of a
    tokenizer's JSON file, ``end_id`` follows each document, and ``folder`` defaults to a new
    one in the shared folder. Columns: part, path, n_documents, n_tokens, start (token ids
    in earlier files).

    A missing text counts as empty, rows with the same id are ordered by their texts, and
    rows without an id come first. Tasks that run again write new files; only files listed
    here belong to the result.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()
    folder = folder or new_folder(documents.sparkSession, "token-files")
    end = struct.pack("<I", end_id)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = encoder_of(definition), TaskContext.get().partitionId()

        def encoded() -> Iterator[tuple[int | None, bytes]]:
            for batch in batches:
                for doc_id, tokens in zip(batch.column(0).to_pylist(), encoder.encode_column(batch.column(1))):
                    yield doc_id, tokens + end

        path = f"{folder}/tokens-{part:06d}-{uuid.uuid4().hex}.zst"
        encoder.start()
        try:
            n_documents, n_tokens = write_file(path, encoded())
        finally:
            encoder.rest()
        yield pa.record_batch({
            "part": pa.array([part], pa.int32()), "path": [path],
            "n_documents": pa.array([n_documents], pa.int64()), "n_tokens": pa.array([n_tokens], pa.int64()),
        })

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    files = stored(
        rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
        .mapInArrow(write, "part int, path string, n_documents long, n_tokens long"),
        "token-file-list",
    )
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    return files.where("n_documents > 0").withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_token_files(files: DataFrame) -> DataFrame:
    """Every document of the listed files: doc_id, start (token ids before it), n_tokens and ids_crc32."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                file = TokenFile(path)
                sizes = file.table["size"].astype(np.int64) // 4
                checks = [zlib.crc32(file.tokens(i)) for i in range(len(sizes))]
                file.close()
                yield pa.record_batch({
                    "doc_id": pa.array(file.ids, mask=file.ids == NO_ID),
                    "start": pa.array(start + np.cumsum(sizes) - sizes),
                    "n_tokens": pa.array(sizes),
                    "ids_crc32": pa.array(checks, pa.int64()),
                })

    n_files = max(1, files.count())
    return files.select("path", "start").repartition(n_files).mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )
