"""Find the documents that match a text best by its words, with exact ranks.

The index keeps a sketch of every document: its terms are hashed to a few places, and each place
holds the highest count of the terms there. As a term weighs more the more often it occurs, the
places a query's terms fall on bound the document's score from above. One matrix product gives
the bounds of many documents for many queries. Documents are then scored exactly, highest bound
first, until no bound left reaches the scores found.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from churnwise.llm.storage import stored
from churnwise.llm.wording import ALPHANUMERIC, hash_words

# A sketch has 16 to 32 places per distinct term, between these limits. Counts of 255 stand for any higher one, too.
_FEWEST_PLACES, _MOST_PLACES = 1 << 8, 1 << 15
_MANY = 255
#: Queries that are looked up at once.
QUERIES = 256
# Places of all sketches that are compared with the queries at once, which bounds the memory of the matrices.
_CELLS = 1 << 22
# Documents whose sketches and terms are unpacked at once.
_ROWS = 2000
# Documents that are scored first; each time the next four times as many.
_FIRST = 16


def _terms(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """In blocks: the first text's index, the number of words by text, and per distinct term its text, hash and count."""
    for at, words in hash_words(texts, ALPHANUMERIC):
        owner = np.repeat(np.arange(len(words.counts)), words.counts)
        order = np.lexsort((words.hashes, owner))
        owner, hashes = owner[order], words.hashes[order]
        new = np.ones(len(owner), bool)
        new[1:] = (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1])
        first = np.flatnonzero(new)
        yield at, words.counts, owner[first], hashes[first], np.diff(np.append(first, len(owner)))


def index_documents(documents: DataFrame) -> DataFrame:
    """The search index, stored: doc_id, n_terms (with repeats), places, terms and counts.

    Reads ``doc_id`` (an integer) and ``text``; other columns are ignored. Terms are runs of ASCII
    letters and digits and of characters beyond ASCII, A-Z in lower case. Missing texts and texts
    without terms are left out. Rows that repeat an id are documents of their own.
    """

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, n_terms, owner, terms, counts in _terms(batch.column(1)):
                bounds = np.searchsorted(owner, np.arange(len(n_terms) + 1))
                width = 1 << np.ceil(np.log2(np.maximum(16 * np.diff(bounds), 1))).astype(int)
                width = np.clip(width, _FEWEST_PLACES, _MOST_PLACES)
                starts = np.append(0, np.cumsum(width))
                places = np.zeros(starts[-1], np.uint8)
                place = starts[owner] + (terms & (width[owner] - 1).astype(np.uint64)).astype(np.int64)
                np.maximum.at(places, place, np.minimum(counts, _MANY).astype(np.uint8))
                binary = lambda values, cuts: pa.Array.from_buffers(
                    pa.large_binary(), len(n_terms),
                    [None, pa.py_buffer((cuts * values.itemsize).astype(np.int64)), pa.py_buffer(np.ascontiguousarray(values))],
                ).cast(pa.binary())
                found = pa.record_batch({
                    "doc_id": batch.column(0).slice(at, len(n_terms)), "n_terms": pa.array(n_terms.astype(np.int64)),
                    "places": binary(places, starts), "terms": binary(terms, bounds), "counts": binary(counts.astype(np.uint32), bounds),
                })
                yield found.filter(pa.array(n_terms > 0))

    rows = documents.selectExpr("cast(doc_id as long) as doc_id", "text")
    return stored(rows.mapInArrow(sketch, "doc_id long, n_terms long, places binary, terms binary, counts binary"), "search-index")


def _weighted(index: DataFrame, items: DataFrame, n_documents: int) -> DataFrame:
    """Per item its terms and their weights, times the term's count in the item."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, _, owner, terms, counts in _terms(batch.column(1)):
                yield pa.record_batch({
                    "item_id": batch.column(0).take(pa.array(owner + at)), "term": pa.array(terms.view(np.int64)),
                    "times": pa.array(counts.astype(np.int64)),
                })

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                terms, counts = np.unique(np.frombuffer(b"".join(batch.column(0).to_pylist()), np.int64), return_counts=True)
                yield pa.record_batch({"term": pa.array(terms), "found": pa.array(counts.astype(np.int64))})

    key = items.schema["item_id"]
    wanted = items.select("item_id", "text").distinct().mapInArrow(
        split, StructType([key, StructField("term", LongType()), StructField("times", LongType())])
    )
    wanted = stored(wanted.groupBy("item_id", "term").agg(F.sum("times").alias("times")), "query-terms")
    found = index.select("terms").mapInArrow(tally, "term long, found long").join(wanted.select("term").distinct(), "term", "left_semi")
    found = found.groupBy("term").agg(F.sum("found").alias("found"))
    n_found = F.coalesce("found", F.lit(0))
    weight = F.floor(1000 * F.log((2.0 * n_documents + 2) / (2.0 * n_found + 1)))
    terms = F.sort_array(F.collect_list(F.struct("term", (weight * F.col("times")).alias("weight"))))
    return wanted.join(found, "term", "left").groupBy("item_id").agg(terms.alias("terms"))


@dataclass
class _Query:
    terms: np.ndarray  # ascending
    weights: np.ndarray
    scores: np.ndarray  # the best so far, with their documents
    doc_ids: np.ndarray


class _Search:
    """The best documents for a few queries, over batches of the index."""

    def __init__(self, queries: list[tuple[np.ndarray, np.ndarray]], best: int, n_documents: int, n_terms: int):
        none = np.empty(0, np.int64)
        self.queries = [_Query(*query, none, none) for query in queries]
        self.best, self.n_documents, self.n_terms = best, n_documents, n_terms
        self.folded: dict[int, np.ndarray] = {}

    def _weights(self, width: int) -> np.ndarray:
        """The queries' weights by place, for sketches of this width."""
        if width not in self.folded:
            table = np.zeros((width, len(self.queries)))
            for i, query in enumerate(self.queries):
                np.add.at(table[:, i], (query.terms & np.uint64(width - 1)).astype(np.int64), query.weights)
            # Rounding must not lower a bound.
            self.folded[width] = (table * (1 + 1e-3)).astype(np.float32)
        return self.folded[width]

    def add(self, batch: pa.RecordBatch) -> None:
        doc_ids, lengths = batch.column(0).to_pylist(), batch.column(1).to_numpy()
        doc_ids = np.array([_NO_ID if x is None else x for x in doc_ids], np.int64)
        norms = 25 + 75 * lengths * self.n_documents // self.n_terms
        places, terms, counts = (batch.column(i).to_pylist() for i in (2, 3, 4))
        widths = np.array([len(x) for x in places])
        for width in np.unique(widths).tolist():
            same = np.flatnonzero(widths == width)
            for i in range(0, len(same), step := max(1, _CELLS // width)):
                rows = same[i : i + step]
                most = np.frombuffer(b"".join([places[row] for row in rows]), np.uint8).reshape(len(rows), width).astype(np.float32)
                impacts = 1e9 * most / (1000 * most + 8 * norms[rows, None].astype(np.float32))
                impacts[most == _MANY] = 1e6
                bounds = impacts.astype(np.float32) @ self._weights(width)
                for query, bound in zip(self.queries, np.ascontiguousarray(bounds.T)):
                    self._rescore(query, rows, bound, doc_ids, norms, terms, counts)

    def _rescore(self, query: _Query, rows: np.ndarray, bounds: np.ndarray, doc_ids, norms, terms, counts) -> None:
        """Scores documents by descending bounds until these are below the scores found."""
        limit = lambda: query.scores[-1] if len(query.scores) == self.best else 1
        left = np.flatnonzero(bounds >= limit())
        left, take = left[np.argsort(-bounds[left])], _FIRST
        while len(left := left[bounds[left] >= limit()]):
            now, left, take = rows[left[:take]], left[take:], 4 * take
            own = np.frombuffer(b"".join([terms[row] for row in now]), np.uint64)
            owner = np.repeat(np.arange(len(now)), [len(terms[row]) // 8 for row in now])
            at = np.minimum(np.searchsorted(query.terms, own), len(query.terms) - 1)
            hit = np.flatnonzero(query.terms[at] == own)
            times = np.frombuffer(b"".join([counts[row] for row in now]), np.uint32)[hit].astype(np.int64)
            scores = np.zeros(len(now), np.int64)
            impacts = 1_000_000_000 * times // (1000 * times + 8 * norms[now[owner[hit]]])
            np.add.at(scores, owner[hit], query.weights[at[hit]] * impacts)
            scores, ids = np.append(query.scores, scores), np.append(query.doc_ids, doc_ids[now])
            order = np.lexsort((ids, -scores))[: self.best]
            order = order[scores[order] > 0]
            query.scores, query.doc_ids = scores[order], ids[order]


# Stands for a missing document id.
_NO_ID = -(2**63)


def search(index: DataFrame, items: DataFrame, best: int = 10) -> DataFrame:
    """The ``best`` documents for every item: item_id, rank (from 1), doc_id and score.

    Reads ``item_id`` and ``text`` of the items, whose texts are the queries. A document scores for each
    term that it shares with the item: more for rare terms, with a frequency that levels off, and
    relative to its length. Equal scores are ranked by ascending id, documents without an id first.

    Items that share an id count as one, to which each different text adds its terms. Items without
    terms and documents that share none with an item don't appear.
    """
    total = index.agg(F.count("*").alias("n"), F.sum("n_terms").alias("terms")).first()
    schema = StructType([
        items.schema["item_id"], StructField("doc_id", LongType()), StructField("score", LongType()),
    ])
    found = items.sparkSession.createDataFrame([], schema)

    def look_up(queries: tuple[Row, ...]) -> DataFrame:
        texts = [(np.array([t["term"] for t in q["terms"]], np.int64).view(np.uint64), np.array([t["weight"] for t in q["terms"]])) for q in queries]
        texts = [(terms[order := np.argsort(terms)], weights[order]) for terms, weights in texts]
        names = [q["item_id"] for q in queries]

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            task = _Search(texts, best, total["n"], total["terms"])
            for batch in batches:
                for at in range(0, batch.num_rows, _ROWS):
                    task.add(batch.slice(at, _ROWS))
            for name, query in zip(names, task.queries):
                if len(query.scores):
                    yield pa.record_batch({
                        "item_id": pa.array([name] * len(query.scores)), "doc_id": pa.array(query.doc_ids, mask=query.doc_ids == _NO_ID),
                        "score": pa.array(query.scores),
                    })

        return index.mapInArrow(run, schema)

    if total["n"]:
        # The driver holds one block of queries at a time, whatever their number.
        for block in batched(stored(_weighted(index, items, total["n"]), "queries").toLocalIterator(), QUERIES):
            found = found.union(stored(look_up(block), "found-documents"))
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")).cast(IntegerType())
    return found.withColumn("rank", rank).where(F.col("rank") <= best).select("item_id", "rank", "doc_id", "score")
