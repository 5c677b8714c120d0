"""Group documents whose word sets are nearly the same.

Every document becomes the set of its five-word shingles. SuperMinHash signatures of those
sets are cut into bands; documents that agree on a band are candidates, candidates are
confirmed on their full sets, and union-find turns the confirmed links into groups.

Large groups of copies stay cheap. Documents with equal sets count as one. Within a band's
bucket only a few pivots are compared with the other members at first; after that, only
members that are still in different groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.llm.graph import connected_components
from churnwise.llm.lookup import rows_in, rows_not_in
from churnwise.llm.storage import stored
from churnwise.llm.wording import LOWER_CASE, Words, hash_words, mix

SHINGLE = 5
#: Unless told otherwise, documents are linked when their sets share at least this percentage of their union.
SIMILARITY = 85

# Thirty bands of six values miss a pair once in a million times at a similarity of 0.85, once in 9,000 times at 0.8.
BANDS = 30
ROWS = 6
# The signature's length is a prime, so that every step below it visits all places.
_PLACES = 181
# Members of a bucket that one task compares with all others of the bucket, at the end.
_SHARE = 500
#: Pivots per bucket in successive rounds; None compares all members that are still apart.
PIVOTS = (1, 16, None)


def shingle_sets(words: Words) -> list[np.ndarray]:
    """The sorted distinct shingles of each text; a shorter text is one shingle as a whole."""
    hashes, at = words.windows(SHINGLE)
    bounds = np.searchsorted(at, words.first)
    sets = []
    for i, count in enumerate(words.counts):
        if 0 < count < SHINGLE:
            own = words.hashes[words.first[i] : words.first[i + 1]]
            sets.append(mix(np.array([hash(tuple(own.tolist())) & (2**64 - 1)], np.uint64)))
        else:
            sets.append(np.unique(hashes[bounds[i] : bounds[i + 1]]))
    return sets


def super_minhash(sets: list[np.ndarray]) -> np.ndarray:
    """One signature row per non-empty set.

    An element visits the signature's places in an order of its own, and its value at the
    n-th place lies between n and n + 1, so one element can hold few places with small
    values. Once all places of a set hold values below n, later visits can't change them
    and the set is finished.
    """
    elements = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    least = np.full((len(sets), _PLACES), np.iinfo(np.uint64).max, np.uint64)
    place = (mix(elements) % np.uint64(_PLACES)).astype(np.int64)
    step = (mix(~elements) % np.uint64(_PLACES - 1)).astype(np.int64) + 1
    for rank in range(_PLACES):
        value = (mix(elements + np.uint64(rank)) >> np.uint64(8)) | np.uint64(rank << 56)
        np.minimum.at(least.ravel(), owner * _PLACES + place, value)
        going = (least >> np.uint64(56)).max(axis=1) > rank
        more = going[owner]
        if not more.any():
            break
        elements, owner, step = elements[more], owner[more], step[more]
        place = (place[more] + step) % _PLACES
    return least


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    weights = mix(np.arange(1, ROWS + 1, dtype=np.uint64)) | np.uint64(1)
    for batch in batches:
        for at, words in hash_words(batch.column(1), LOWER_CASE):
            sets = shingle_sets(words)
            sizes = np.array([len(s) for s in sets])
            full = np.flatnonzero(sizes)
            names = np.zeros((2, len(sets)), np.uint64)
            bands = np.empty((0, BANDS), np.uint64)
            if len(full):
                sets = [sets[i] for i in full]
                bands = super_minhash(sets)[:, : BANDS * ROWS].reshape(-1, BANDS, ROWS)
                bands = mix((bands * weights).sum(axis=2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))
                elements, first = np.concatenate(sets), np.cumsum(sizes[full]) - sizes[full]
                names[0, full] = np.add.reduceat(mix(elements), first)
                names[1, full] = np.add.reduceat(mix(elements ^ np.uint64(0xD1B54A32D192ED03)), first)
            offsets = np.concatenate([[0], np.cumsum(sizes > 0)]) * BANDS
            yield pa.record_batch({
                "node": batch.column(0).slice(at, len(sizes)),
                "name": batch.column(2).slice(at, len(sizes)),
                "n_shingles": pa.array(sizes.astype(np.int64)),
                "set_a": pa.array(names[0].view(np.int64)),
                "set_b": pa.array(names[1].view(np.int64)),
                "bands": pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(bands.ravel().view(np.int64))),
            })


def _confirm(batches: Iterator[pa.RecordBatch], similarity: int) -> Iterator[pa.RecordBatch]:
    """Keeps the pairs whose full sets are similar enough."""
    for batch in batches:
        first, second = (
            [s for _, words in hash_words(batch.column(i), LOWER_CASE) for s in shingle_sets(words)] for i in (2, 3)
        )
        linked = []
        for x, y in zip(first, second):
            shared = len(x) + len(y) - len(np.union1d(x, y))
            linked.append(100 * shared >= similarity * (len(x) + len(y) - shared))
        yield batch.select([0, 1]).filter(pa.array(linked, pa.bool_()))


def _still_apart(members: DataFrame, groups: DataFrame) -> DataFrame:
    """The members of buckets that have more than one group, with their present groups."""
    members = members.drop("group").join(groups, "node", "left").withColumn("group", F.coalesce("component", "node")).drop("component")
    mixed = members.groupBy("band").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    return members.join(mixed.select("band"), "band")


def _with_own_shingles(members: DataFrame, texts: DataFrame, similarity: int) -> DataFrame:
    """The members with the number of their shingles that no other member has.

    Those with so many of them that they can't be similar to any other are left out.
    """

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, words in hash_words(batch.column(1), LOWER_CASE):
                sets = shingle_sets(words)
                owner = np.repeat(np.arange(len(sets)) + at, [len(s) for s in sets])
                yield pa.record_batch({
                    "node": batch.column(0).take(pa.array(owner)), "shingle": pa.array(np.concatenate(sets).view(np.int64))
                })

    present = texts.join(members.select("node").distinct(), "node", "left_semi")
    single = present.select("node", "text").mapInArrow(shingles, "node long, shingle long").groupBy("shingle").agg(
        F.count("*").alias("n"), F.min("node").alias("node")
    ).where("n = 1")
    own = single.groupBy("node").agg(F.count("*").alias("n_own"))
    members = members.drop("n_own").join(own, "node", "left").fillna({"n_own": 0})
    return members.where(100 * (F.col("n_shingles") - F.col("n_own")) >= similarity * F.col("n_shingles"))


def _candidates(members: DataFrame, pivots: int | None, similarity: int) -> DataFrame:
    """Pairs from different groups that share a bucket, one of them a pivot: a, b.

    Two sets share at most what each has in common with anyone. Pairs that can't be similar
    enough even so are left out.
    """
    members = members.select("band", "node", "n_shingles", "n_own", "weight", "group", "bands")
    chosen, keys = members, ["band"]
    if not pivots:
        # Crowded buckets are split: each part of one copy of the members meets all of the other copy.
        crowds = members.groupBy("band").agg(F.ceil(F.count("*") / _SHARE).cast("int").alias("parts"))
        members, keys = members.join(crowds, "band"), ["band", "part"]
        chosen = members.withColumn("part", F.pmod(F.hash("node"), "parts")).drop("parts")
        members = members.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts")
    else:
        # The member that shares most buckets with others is likely to be what the others were copied from.
        best = F.max_by(F.struct("node", "n_shingles", "n_own", "group", "bands"), F.struct("weight", "node"))
        chosen = members.groupBy("band", F.pmod(F.hash("node"), F.lit(pivots))).agg(best.alias("best")).select("band", "best.*")
    chosen = chosen.toDF(*[f"pivot_{c}" if c not in keys else c for c in chosen.columns])
    shared = F.least(F.col("n_shingles") - F.col("n_own"), F.col("pivot_n_shingles") - F.col("pivot_n_own"))
    close = 100 * shared >= similarity * (F.col("n_shingles") + F.col("pivot_n_shingles") - shared)
    # A pair that shares several bands comes up in one of them; with few pivots, each of these may have another pivot.
    once = F.lit(True)
    if not pivots:
        once = (F.col("node") < F.col("pivot_node")) & (F.array_min(F.array_intersect("bands", "pivot_bands")) == F.col("band"))
    return members.join(chosen, keys).where((F.col("group") != F.col("pivot_group")) & close & once).select(
        F.greatest("node", "pivot_node").alias("a"), F.least("node", "pivot_node").alias("b")
    ).distinct()


def _grouped(rows: DataFrame, similarity: int) -> DataFrame:
    """Rows of (node, name, text) as node, name, n_shingles and the smallest node of their group, if they have a node and words."""
    sketches = stored(rows.select("node", "text", "name").mapInArrow(
        _sketch, "node long, name long, n_shingles long, set_a long, set_b long, bands array<long>"
    ), "sketches")
    name = ["n_shingles", "set_a", "set_b"]
    sets = sketches.where("n_shingles > 0 and node is not null").groupBy(*name).agg(
        F.min("node").alias("node"), F.first("bands").alias("bands")
    )
    sets = stored(sets, "distinct-sets")

    # Most bands belong to one set alone. Only bands and nodes are shuffled to find the others.
    banded = sets.select("node", F.explode("bands").alias("band"))
    shared = stored(banded.groupBy("band").agg(F.count("*").alias("size")).where("size > 1"), "shared-bands")
    members = stored(banded.join(shared, "band"), "band-members")
    nodes = members.groupBy("node").agg(F.sum("size").alias("weight"))
    nodes = stored(nodes.join(sets.select("node", "n_shingles", "bands"), "node"), "candidates")
    members = stored(members.drop("size").join(nodes, "node"), "band-members")
    texts = stored(rows_in(rows.select("node", "text"), F.col("node"), nodes.select("node")), "candidate-texts")

    members = members.withColumns({"n_own": F.lit(0), "group": F.col("node")})
    groups, seen = None, None
    for pivots in PIVOTS:
        if groups is not None:
            members = _still_apart(members, groups)
            if pivots == PIVOTS[1]:
                members = stored(_with_own_shingles(members, texts, similarity), "band-members")
        pairs = _candidates(members, pivots, similarity)
        pairs = stored(pairs if seen is None else pairs.join(seen, ["a", "b"], "left_anti"), "candidate-pairs")
        found = (
            pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
            .select("a", "b", "text_a", "text_b").mapInArrow(partial(_confirm, similarity=similarity), "a long, b long")
        )
        found = found if groups is None else found.union(groups)
        groups = connected_components(found)
        seen = pairs if seen is None else seen.union(pairs)

    grouped = sets.drop("bands").join(groups, "node", "left").select(*name, F.coalesce("component", "node").alias("component"))
    component = F.when(F.col("node").isNotNull(), F.col("component"))
    return sketches.drop("bands").join(grouped, name, "left").select("node", "name", "n_shingles", component.alias("component"))


def near_duplicate_groups(documents: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """The group of near-duplicates that each document belongs to.

    Documents are linked when their sets share at least ``similarity`` percent of their union.
    The search is made for 80 and more; the further below, the more pairs it misses.

    Reads ``doc_id`` (an integer) and ``text``; other columns are ignored. Returns doc_id,
    n_shingles, component_id (the smallest id of the group) and kept (whether it is this one).

    Texts that are missing, empty or blank have no shingles and stay alone, as does a row
    without an id. Rows that share an id count as one document.
    """
    doc_id = F.col("doc_id").cast("long")
    grouped = _grouped(documents.select(doc_id.alias("node"), doc_id.alias("name"), "text"), similarity)
    component = F.coalesce("component", "node")
    return grouped.select(
        F.col("node").alias("doc_id"), "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("node") == component, F.lit(True)).alias("kept"),
    )


def without_near_duplicates(documents: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """One document of each group, with all its columns: the one with the smallest id.

    A document is a pair of id and text here, so texts that share an id are judged apart. Of rows
    that are equal in both, one stays, also if they have no text; a missing id is the smallest.
    """
    key = F.xxhash64("doc_id", "text", F.col("text").isNull())
    rows = documents.select(key.alias("node"), F.col("doc_id").cast("long").alias("name"), "text")
    grouped = stored(_grouped(rows, similarity).select("node", "name", F.coalesce("component", "node").alias("component")), "groups")
    stays = grouped.groupBy("component").agg(F.min_by("node", F.struct("name", "node")).alias("node"))
    copies = grouped.groupBy("node").agg(F.count("*").alias("n"))
    gone = stored(copies.join(stays, "node", "left_anti").select("node"), "near-duplicates")
    repeated = stored(copies.where("n > 1").join(gone, "node", "left_anti").select("node"), "repeated-rows")
    once = rows_in(documents, key, repeated).dropDuplicates(["doc_id", "text"])
    return rows_not_in(documents, key, gone.union(repeated)).union(once)
