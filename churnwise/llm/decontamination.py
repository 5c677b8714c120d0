"""Find training documents that contain passages of benchmark items.

Winnowing keeps the smallest hash of five consecutive words in every window, so a
document and an item that share a whole window always share a fingerprint. Documents and
items are joined on fingerprints, which leaves few places; there the hashes of the full
windows are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwise.llm.lookup import rows_not_in
from churnwise.llm.storage import stored
from churnwise.llm.wording import ALPHANUMERIC, hash_words

#: Words of a window: this many words in the same order count as a copied passage.
WINDOW = 10
#: Words of a fingerprint.
GRAM = 5

# A word is a run of ASCII letters and digits and of characters beyond ASCII.
WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"


def _winnowed(texts: DataFrame, key: str, sizes: list[int], gram: int) -> DataFrame:
    """Runs of windows that share their fingerprint: key, size, fingerprint, position, windows."""

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, words in hash_words(batch.column(1), ALPHANUMERIC):
                for size in sizes:
                    runs = words.runs(size, min(gram, size))
                    yield pa.record_batch({
                        key: batch.column(0).take(pa.array(at + runs.texts)),
                        "size": pa.array(np.full(len(runs.keys), size, np.int32)),
                        "fingerprint": pa.array(runs.keys.view(np.int64)),
                        "position": pa.array(runs.positions.astype(np.int32)),
                        "windows": pa.ListArray.from_arrays(
                            pa.array(runs.first.astype(np.int32)), pa.array(runs.windows.view(np.int64))
                        ),
                    })

    kind = texts.schema[key].dataType.simpleString()
    return texts.select(key, "text").mapInArrow(
        select, f"{key} {kind}, size int, fingerprint long, position int, windows array<long>"
    )


def _item_windows(benchmark: DataFrame, window: int, gram: int) -> DataFrame:
    """Every window of every item; an item with fewer words is one window."""
    n_words = F.regexp_count("text", F.lit(WORD))
    items = benchmark.select("item_id", "text", F.least(n_words, F.lit(window)).alias("size")).where("size > 0")
    sizes = sorted(row[0] for row in items.select("size").distinct().collect())  # at most ``window`` numbers
    parts = [
        _winnowed(items.where(F.col("size") == size), "item_id", [size], gram).select(
            "item_id", "size", "fingerprint", F.explode("windows").alias("window")
        )
        for size in sizes
    ]
    if not parts:
        return _winnowed(items, "item_id", [window], gram).select(
            "item_id", "size", "fingerprint", F.explode("windows").alias("window")
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.union(part)
    return out.distinct()


def benchmark_overlap(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, gram: int = GRAM) -> DataFrame:
    """Per document, how many of its words lie in passages of benchmark items, and of which items.

    Reads ``doc_id`` and ``text`` of ``documents`` and ``item_id`` and ``text`` of
    ``benchmark``; other columns are ignored. Returns doc_id, n_words, n_hit (words inside
    any copied window), n_items and items (their ids as sorted strings).

    Missing and empty texts have no words and match nothing. A row that is repeated gets
    the same result each time, and so do rows that share a text. An item shorter than
    ``window`` words matches as a whole.
    """
    items = stored(_item_windows(benchmark, window, gram), "benchmark-windows")
    sizes = sorted(row[0] for row in items.select("size").distinct().collect())  # at most ``window`` numbers
    texts = documents.select(F.xxhash64("doc_id", "text").alias("row_key"), "doc_id", "text")
    counts = texts.select("row_key", "doc_id", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("n_words"))

    # Candidate places by fingerprint, then the whole windows there.
    near = _winnowed(texts, "row_key", sizes, gram).join(
        items.select("size", "fingerprint").distinct(), ["size", "fingerprint"], "left_semi"
    )
    places = near.select("row_key", "size", "position", F.posexplode("windows").alias("step", "window")).select(
        "row_key", "size", (F.col("position") + F.col("step")).alias("begin"), "window"
    )
    hits = stored(
        places.join(items.select("size", "window").distinct(), ["size", "window"], "left_semi").distinct(),
        "benchmark-hits",
    )

    before = Window.partitionBy("row_key").orderBy("begin", "size").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("begin") + F.col("size")
    reached = F.greatest("begin", F.coalesce(F.max(end).over(before), F.lit(0)))
    covered = hits.select("row_key", F.greatest(end - reached, F.lit(0)).alias("new")).groupBy("row_key").agg(
        F.sum("new").alias("n_hit")
    )
    found = (
        hits.select("row_key", "size", "window").distinct()
        .join(items.select("item_id", "size", "window"), ["size", "window"])
        .groupBy("row_key")
        .agg(F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    )
    result = counts.join(covered.join(found, "row_key", "left"), "row_key", "left")
    items_found = F.coalesce("items", F.array().cast("array<string>"))
    return result.select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.size(items_found).cast("long").alias("n_items"),
        items_found.alias("items"),
    )


def without_benchmark_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, with all their columns, that hold no window of a benchmark item."""
    key = F.xxhash64("doc_id", "text")
    overlap = benchmark_overlap(documents.select(key.alias("doc_id"), "text"), benchmark)
    hit = stored(overlap.where("n_hit > 0").select("doc_id").distinct(), "contaminated")
    return rows_not_in(documents, key, hit)
