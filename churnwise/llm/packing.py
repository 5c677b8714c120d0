"""Pack documents into token sequences of one length, with as few sequences as possible.

How documents of certain lengths share a sequence is a configuration, and how often to use each
is a linear program over the number of documents of each length. Multiplicative weights solve
it: lengths that are still short of room gain in price, and a knapsack by dynamic programming
finds the configurations worth most at these prices. The rounded solution is a small table;
every document finds its place there by its length and its rank among those as long.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwise.llm.storage import stored
from churnwise.llm.token_files import encoder_of

CAPACITY = 2048

# Each configuration gives the scarcest of its lengths half the room it needs; the search goes on until all have enough.
_SHARE = 0.5
_ROUNDS = 60
# Configurations are used if they are worth this much of the best one.
_NEARLY = 0.85
# How fast a length loses in price as it gets room.
_RATE = 6.0


def _knapsack(lengths: np.ndarray, prices: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The highest price that fits into each room up to ``capacity``, and an item to put there (-1: leave a gap)."""
    best, item = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    fitting = np.searchsorted(lengths, np.arange(capacity + 1), "right")
    for room in range(1, capacity + 1):
        best[room] = best[room - 1]
        if n := fitting[room]:
            worth = best[room - lengths[:n]] + prices[:n]
            if worth[i := worth.argmax()] > best[room]:
                best[room], item[room] = worth[i], i
    return best, item


def _fractional(lengths: np.ndarray, needed: np.ndarray, capacity: int) -> dict[tuple[int, ...], float]:
    """Configurations, as sorted tuples of indexes of lengths, and how often each is used."""
    covered, uses = np.zeros(len(lengths)), Counter()
    for _ in range(_ROUNDS):
        # An empty sequence is worth its length, so prices start there.
        prices = lengths * np.exp(-_RATE * covered)
        best, item = _knapsack(lengths, prices, capacity)
        worth, done = prices + best[capacity - lengths], np.zeros(len(lengths), bool)
        for i in np.argsort(-worth, kind="stable"):
            if worth[i] < _NEARLY * best[capacity]:
                break
            if done[i]:
                continue
            chosen, room = [int(i)], capacity - lengths[i]
            while room > 0:
                if item[room] < 0:
                    room -= 1
                else:
                    chosen.append(int(item[room]))
                    room -= lengths[item[room]]
            kinds, times = np.unique(chosen, return_counts=True)
            use = _SHARE * (needed[kinds] / times).min()
            covered[kinds] += times * use / needed[kinds]
            done[kinds] = True
            uses[tuple(sorted(chosen))] += use
        if covered.min() >= 1:
            break
    return uses


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, dict[int, int]]]:
    """How to pack so many pieces of each length: (number of sequences, {length: pieces in each}).

    Takes time and memory by the number of different lengths, whatever the counts.
    """
    if not counts:
        return []
    lengths = np.array(sorted(counts), np.int64)
    left = np.array([counts[length] for length in lengths.tolist()], np.int64)
    plan = []

    def use(chosen: list[int], most: float) -> None:
        kinds, times = np.unique(chosen, return_counts=True)
        n = min(most, int((left[kinds] // times).min()))
        if n > 0:
            left[kinds] -= n * times
            plan.append((n, dict(zip(lengths[kinds].tolist(), times.tolist()))))

    uses = _fractional(lengths, left.astype(float), capacity)
    gap = lambda chosen: capacity - int(lengths[list(chosen)].sum())
    for chosen in sorted(uses, key=lambda chosen: (gap(chosen), -uses[chosen])):
        use(chosen, int(np.ceil(uses[chosen])))
    # Rounding leaves a few pieces: the longest first, each time filled up with the longest that fit.
    while left.any():
        chosen, free, room = [], left.copy(), capacity
        while len(fit := np.flatnonzero((free > 0) & (lengths <= room))):
            times = min(int(free[fit[-1]]), room // int(lengths[fit[-1]]))
            chosen += [fit[-1]] * times
            free[fit[-1]] -= times
            room -= times * int(lengths[fit[-1]])
        use(chosen, np.inf)
    return plan


class Places:
    """Where the n-th piece of a length goes, from a plan."""

    _RANKS = 1 << 44

    def __init__(self, plan: list[tuple[int, dict[int, int]]]):
        rows, ranks, sequence = [], Counter(), 0
        for n, pieces in plan:
            offset = 0
            for length, times in pieces.items():
                rows.append((length * self._RANKS + ranks[length], times, sequence, offset))
                ranks[length] += n * times
                offset += length * times
            sequence += n
        self.first, self.times, self.sequence, self.offset = np.array(sorted(rows), np.int64).reshape(-1, 4).T

    def of(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The sequence and the offset in it."""
        key = length * self._RANKS + rank
        row = np.searchsorted(self.first, key, "right") - 1
        copy, place = np.divmod(key - self.first[row], self.times[row])
        return self.sequence[row] + copy, self.offset[row] + place * length


def _pieces(documents: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """The documents' token ids in pieces that fit, numbered by length within each task (part, nth)."""
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()
    end = end_id.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, seen = encoder_of(definition), TaskContext.get().partitionId(), Counter()
        encoder.start()
        try:
            for batch in batches:
                rows = []
                for doc_id, tokens in zip(batch.column(0).to_pylist(), encoder.encode_column(batch.column(1))):
                    tokens += end
                    # Only the first piece may be short.
                    start, piece = 0, 0
                    stop = (len(tokens) // 4 - 1) % capacity + 1
                    while start * 4 < len(tokens):
                        length = stop - start
                        rows.append((doc_id, piece, start, length, tokens[start * 4 : stop * 4], part, seen[length]))
                        seen[length] += 1
                        start, stop, piece = stop, stop + capacity, piece + 1
                if rows:
                    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64()]
                    names = ["doc_id", "piece", "start", "length", "ids", "part", "nth"]
                    yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)], names)
        finally:
            encoder.rest()

    rows = documents.selectExpr("cast(doc_id as long) as doc_id", "text")
    return rows.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary, part int, nth long")


def packed_sequences(documents: DataFrame, tokenizer: str, end_id: int, capacity: int = CAPACITY) -> DataFrame:
    """Sequences of at most ``capacity`` token ids that hold all documents.

    Reads ``doc_id`` (an integer) and ``text``; other columns are ignored. ``tokenizer`` is the path of
    a tokenizer's JSON file, and ``end_id`` follows each document. Returns sequence_id, ids (little-endian
    32-bit integers) and pieces, an array of (offset, doc_id, piece, start, length) in their order.

    Documents that are longer than a sequence are cut into full ones and a shorter first piece; all others
    stay whole. A missing text counts as empty and is an end id alone. Repeated rows are packed each on its
    own, also those without an id.
    """
    pieces = stored(_pieces(documents, tokenizer, end_id, capacity), "pieces", compression="zstd")
    counts = stored(pieces.groupBy("length", "part").agg(F.count("*").alias("n")), "piece-counts")
    # At most one row per possible length.
    by_length = {row["length"]: row["n"] for row in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = Places(plan_sequences(by_length, capacity))

    @F.arrow_udf("struct<sequence_id: long, offset: long>")
    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        sequence, offset = places.of(length.to_numpy(), rank.to_numpy())
        return pa.StructArray.from_arrays([pa.array(sequence), pa.array(offset)], ["sequence_id", "offset"])

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = stored(counts.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")), "piece-ranks")
    placed = pieces.join(before, ["length", "part"]).withColumn("place", place("length", F.col("before") + F.col("nth")))
    placed = placed.select("place.*", "doc_id", "piece", "start", "length", "ids").repartition("sequence_id")
    piece = F.struct("offset", "doc_id", "piece", "start", "length", "ids")
    rows = placed.groupBy("sequence_id").agg(F.sort_array(F.collect_list(piece)).alias("pieces"))
    return rows.select(
        "sequence_id",
        F.aggregate("pieces", F.lit(b""), lambda ids, x: F.concat(ids, x["ids"])).alias("ids"),
        F.transform("pieces", lambda x: x.dropFields("ids")).alias("pieces"),
    )
