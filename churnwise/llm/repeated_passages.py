"""Remove long passages that occur more than once in a corpus.

Every window of 35 words must be compared with all others. Consecutive windows mostly
share their smallest eight-word hash (the minimiser), so they travel together: one packed
string per run, sent to the bucket of its minimiser, where sorting finds the windows that
occur twice. Equal windows have equal minimisers and therefore meet.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.llm.storage import stored
from churnwise.llm.wording import AS_WRITTEN, hash_words, mix

#: Words of a window: passages of at least this length count as repeated.
WINDOW = 35
#: Words of a minimiser.
GRAM = 8
#: Minimisers with more runs than this are split: their windows go to buckets of their own.
HOT = 2_000

# Bytes of a packed window hash. Windows are only compared within a bucket, whose 64-bit key adds to them.
_PACKED = 6
_RUN = "bucket long, row_key long, position int, windows binary"


def _packed_runs(texts: DataFrame, window: int, gram: int) -> DataFrame:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, words in hash_words(batch.column(1), AS_WRITTEN):
                runs = words.runs(window, gram)
                packed = np.ascontiguousarray(runs.windows.view(np.uint8).reshape(-1, 8)[:, :_PACKED])
                offsets = (runs.first * _PACKED).astype(np.int32)
                yield pa.record_batch({
                    "bucket": pa.array(runs.keys.view(np.int64)),
                    "row_key": batch.column(0).take(pa.array(at + runs.texts)),
                    "position": pa.array(runs.positions.astype(np.int32)),
                    "windows": pa.BinaryArray.from_buffers(
                        pa.binary(), len(runs.keys), [None, pa.py_buffer(offsets), pa.py_buffer(packed)]
                    ),
                })

    return texts.select("row_key", "text").mapInArrow(pack, _RUN)


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stretches of windows that occur twice, from runs that come sorted by bucket.

    Whole buckets are taken together; the rows of the last bucket wait for the next batch.
    """
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        waiting.append(batch)
        buckets = batch.column(0)
        if sum(x.num_rows for x in waiting) < 20_000 or buckets[0] == buckets[-1]:
            continue
        values = buckets.to_numpy()
        cut = int(np.flatnonzero(values != values[-1])[-1]) + 1
        waiting[-1] = batch.slice(0, cut)
        yield _count(waiting)
        waiting = [batch.slice(cut)]
    if waiting:
        yield _count(waiting)


def _count(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    runs = pa.Table.from_batches(batches).combine_chunks()
    column = runs["windows"].chunk(0)
    offsets = np.frombuffer(column.buffers()[1], np.int32, len(column) + 1, column.offset * 4)
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    windows = np.zeros((len(data) // _PACKED, 8), np.uint8)
    windows[:, :_PACKED] = data.reshape(-1, _PACKED)
    sizes = np.diff(offsets) // _PACKED
    run = np.repeat(np.arange(len(sizes)), sizes)
    first = np.cumsum(sizes) - sizes
    names = mix(windows.view(np.uint64).ravel() ^ np.repeat(mix(runs["bucket"].to_numpy().view(np.uint64)), sizes))
    order = np.argsort(names)
    same = names[order][1:] == names[order][:-1]
    twice = np.zeros(len(names), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    # Neighbouring repeated windows of a run become one stretch.
    joined = np.zeros(len(names) + 1, bool)
    joined[1:-1] = twice[1:] & twice[:-1] & (run[1:] == run[:-1])
    begin = np.flatnonzero(twice & ~joined[:-1])
    end = np.flatnonzero(twice & ~joined[1:])
    start = runs["position"].to_numpy()[run[begin]] + begin - first[run[begin]]
    return pa.record_batch({
        "row_key": runs["row_key"].chunk(0).take(pa.array(run[begin])),
        "begin": pa.array(start.astype(np.int32)),
        "last": pa.array((start + end - begin).astype(np.int32)),
    })


def repeated_stretches(texts: DataFrame, window: int = WINDOW, gram: int = GRAM, hot: int = HOT) -> DataFrame:
    """Where the texts' repeated windows begin: row_key, begin, last (first and last position of a stretch)."""
    runs = _packed_runs(texts, window, gram)
    # Few minimisers can have more than ``hot`` runs, so the planner can send their list to all tasks.
    crowded = stored(
        runs.groupBy("bucket").count().where(F.col("count") > hot).select("bucket", F.lit(True).alias("crowded")),
        "hot-minimisers",
    )
    steps = F.expr(f"if(crowded, sequence(0, length(windows) div {_PACKED} - 1), array(-1L))")
    split = runs.join(crowded, "bucket", "left").withColumn("step", F.explode(steps.cast("array<int>")))
    alone = F.expr(f"substring(windows, step * {_PACKED} + 1, {_PACKED})")
    rows = split.select(
        F.when(F.col("step") < 0, F.col("bucket")).otherwise(F.xxhash64("bucket", alone)).alias("bucket"),
        "row_key",
        F.when(F.col("step") < 0, F.col("position")).otherwise(F.col("position") + F.col("step")).alias("position"),
        F.when(F.col("step") < 0, F.col("windows")).otherwise(alone).alias("windows"),
    )
    return rows.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(
        _repeated, "row_key long, begin int, last int"
    )


def remove_repeated_passages(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """Every document without the words of passages that occur more than once.

    Reads ``doc_id`` and ``text``; other columns are ignored. Returns doc_id, n_words,
    n_removed and kept_text (the remaining words, joined by one space). A word goes if any
    window of ``window`` words around it also begins anywhere else, in the same document or
    in another; all occurrences go, as judged on the input.

    Missing and empty texts have no words and stay empty, texts of fewer words than a
    window stay whole, and a repeated row counts as another occurrence of its text.
    """
    texts = documents.select(F.xxhash64("doc_id", "text").alias("row_key"), "doc_id", "text")
    stretches = repeated_stretches(texts, window).groupBy("row_key").agg(
        F.collect_set(F.struct("begin", "last")).alias("stretches")
    )

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, found in zip(batch.column(1), batch.column(2)):
                words = (text.as_buffer().to_pybytes() if text.is_valid else b"").split()
                n_words = len(words)
                if found.is_valid:
                    edges = np.zeros(n_words + 1, np.int32)
                    spans = found.values
                    np.add.at(edges, spans.field("begin").to_numpy(), 1)
                    np.add.at(edges, spans.field("last").to_numpy() + window, -1)
                    words = list(compress(words, (np.cumsum(edges[:-1]) == 0).tolist()))
                rows.append((n_words, n_words - len(words), b" ".join(words)))
            n_words, n_removed, kept = zip(*rows) if rows else ((), (), ())
            yield pa.record_batch({
                "doc_id": batch.column(0),
                "n_words": pa.array(n_words, pa.int64()),
                "n_removed": pa.array(n_removed, pa.int64()),
                "kept_text": pa.array(kept, pa.binary()).cast(pa.string()),
            })

    kind = documents.schema["doc_id"].dataType.simpleString()
    return texts.join(stretches, "row_key", "left").select("doc_id", "text", "stretches").mapInArrow(
        remove, f"doc_id {kind}, n_words long, n_removed long, kept_text string"
    )
