"""Mix the sources of a corpus to target weights.

A document's draw is a hash of its id and text, so choosing all draws below a threshold is
a fair sample that every run repeats. The thresholds come from histograms: words are summed
by source and range of draws, and only the range in which a source's budget ends is looked
at more closely. Documents are then filtered by their own draw; nothing is sorted.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise.llm.storage import stored

#: Sources in order of their names weigh this much, over and over.
WEIGHTS = (5, 2, 1)
#: No document is taken more often than this.
MOST_COPIES = 3

WORD = r"[^\x20\x09-\x0D]+"
# Each look at the histogram settles so many bits of the threshold.
_BITS = 12
_LOOKS = 3


def _sized(documents: DataFrame) -> DataFrame:
    """The documents with their size in words, their draw and a source key that is never null."""
    return documents.withColumns({
        "_size": F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"),
        "_draw": F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - _BITS * _LOOKS),
        "_source": F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")),
    })


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """How many words to take of each source: _source, _source_size, _target.

    The targets add up to all words there are. They follow the weights, but stop at ``most``
    times the source's size; what is left over goes to the other sources by weight. That is
    one common level, which sources fill in the order in which they reach their limit. The
    table has a row per source, so its windows over all rows are small.
    """
    totals = sizes.groupBy("_source").agg(F.sum("_size").alias("_source_size"))
    by_name = Window.orderBy(F.col("_source") == "", "_source")
    place = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    weight = F.element_at(F.array(*map(F.lit, weights)), (place + 1).cast("int"))
    limit = F.lit(most) * F.col("_source_size")
    full = Window.orderBy("full_at", "_source")
    everything = Window.partitionBy()
    levels = (
        totals.withColumn("weight", weight).withColumn("full_at", limit / F.col("weight"))
        .withColumn("left", F.sum("_source_size").over(everything) - F.sum(limit).over(full) + limit)
        .withColumn("open", F.sum("weight").over(everything) - F.sum("weight").over(full) + F.col("weight"))
        .withColumn("level", F.col("left") / F.col("open"))
    )
    reached = F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "_source", "level"))
    level = F.min(reached).over(everything)["level"]
    return levels.withColumn("_target", F.least(limit.cast("double"), level * F.col("weight"))).select(
        "_source", "_source_size", "_target"
    )


def _before(order: str) -> Column:
    rows = Window.partitionBy("_source").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum("_size").over(rows), F.lit(0))


def draw_thresholds(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """What to take of each source: whole copies of all documents, and one more of those with low draws.

    Documents with over a hundredth of their source's words (at most a hundred of them) are
    drawn first, by a threshold of their own. The others then fill what these leave, so that a
    source misses its target by about half of a small document.
    """
    share = F.when(F.col("_source_size") > 0, F.col("_target") / F.col("_source_size")).otherwise(0.0)
    # One row per source; stored, so that the planner knows its size before it joins all documents to it.
    targets = stored(targets, "mix-targets")
    plan = targets.withColumn("_copies", F.floor(share)).withColumn("part", share - F.floor(share))
    rows = sizes.select("_source", "_size", "_draw").join(plan, "_source").where("part > 0 and _size > 0")
    is_large = 100 * F.col("_size") > F.col("_source_size")

    large = rows.where(is_large).withColumn("goal", F.col("part") * F.sum("_size").over(Window.partitionBy("_source")))
    large = large.withColumn("taken", _before("_draw") + F.col("_size") / 2 <= F.col("goal")).where("taken")
    large = large.groupBy("_source").agg(F.max("_draw").alias("_large_below"), F.sum("_size").alias("large_size"))

    plan = plan.join(large, "_source", "left").fillna({"_large_below": -1, "large_size": 0})
    plan = stored(plan.withColumn("budget", F.col("part") * F.col("_source_size") - F.col("large_size")), "mix-plan")

    open_rows = rows.where(~is_large).select("_source", "_size", "_draw").join(plan.select("_source", "budget"), "_source")
    settled = []
    for look in range(1, _LOOKS + 1):
        step = F.shiftright("_draw", _BITS * (_LOOKS - look))
        sums = open_rows.groupBy("_source", step.alias("range")).agg(
            F.sum("_size").alias("_size"), F.first("budget").alias("budget")
        ).withColumn("before", _before("range"))
        last = look == _LOOKS
        fits = F.col("before") + F.col("_size") / (2 if last else 1) <= F.col("budget")
        sums = stored(sums.withColumn("fits", fits), "mix-histogram")
        width = 1 << _BITS * (_LOOKS - look)
        settled.append(sums.where("fits").groupBy("_source").agg(((F.max("range") + 1) * width).alias("_small_below")))
        edge = sums.where("not fits").groupBy("_source").agg(F.min_by(F.struct("range", "before"), "range").alias("edge"))
        edge = edge.select("_source", F.col("edge.range").alias("range"), F.col("edge.before").alias("spent"))
        if not last:
            open_rows = open_rows.join(edge, "_source").where(step == F.col("range")).select(
                "_source", "_size", "_draw", (F.col("budget") - F.col("spent")).alias("budget")
            )
    # A later look only raises the threshold, within the range where the one before it stopped.
    small = reduce(DataFrame.union, settled).groupBy("_source").agg(F.max("_small_below").alias("_small_below"))
    return stored(
        plan.join(small, "_source", "left").fillna({"_small_below": 0})
        .select("_source", "_source_size", "_target", "_copies", "_large_below", "_small_below"),
        "mix-thresholds",
    )


def _times() -> Column:
    """How often the mix takes a document."""
    large = 100 * F.col("_size") > F.col("_source_size")
    extra = F.when(large, F.col("_draw") <= F.col("_large_below")).otherwise(F.col("_draw") < F.col("_small_below"))
    return F.col("_copies") + extra.cast("int")


def mix_report(documents: DataFrame) -> DataFrame:
    """What the mix takes of every document.

    Reads ``doc_id``, ``text`` and ``source``; other columns are ignored. Returns doc_id, size
    (words), source_size, target (both of its source) and taken (words, repeats counted).

    A missing text has no words, a missing source is a source of its own that comes last, and
    rows that repeat an id and text are taken together or not at all.
    """
    sizes = stored(_sized(documents.select("doc_id", "text", "source")).select("doc_id", "_source", "_size", "_draw"), "sizes")
    thresholds = draw_thresholds(sizes, source_targets(sizes))
    return sizes.join(thresholds, "_source").select(
        "doc_id", F.col("_size").alias("size"), F.col("_source_size").alias("source_size"),
        F.col("_target").alias("target"), (F.col("_size") * _times()).alias("taken"),
    )


def mixed(documents: DataFrame) -> DataFrame:
    """The documents that the mix takes, with all their columns, each as often as it is taken."""
    # Packed into one column, the documents' own names can't clash with those used here.
    rows = _sized(documents.select("doc_id", "text", "source", F.struct("*").alias("_row"))).drop("doc_id", "text", "source")
    sizes = stored(rows.select("_source", "_size", "_draw"), "sizes")
    thresholds = draw_thresholds(sizes, source_targets(sizes))
    copies = F.explode(F.sequence(F.lit(1), _times()))
    taken = rows.join(thresholds, "_source").where(_times() > 0).withColumn("_copy", copies)
    return taken.select("_row.*")
