"""Exact global row numbers and running totals without a single-partition window.

An unpartitioned ``Window.orderBy`` sends every row to one task. Here the rows
are range-partitioned on the order key instead, sorted within each partition,
and tagged with their position inside the partition. That tagged table is
checkpointed to the session's checkpoint folder, which fixes the sampled range
boundaries and the positions even if later jobs re-run or an executor is lost.
Each partition's row count (one small row per partition) gives its offset, and
a broadcast join adds it to the local position.

The order columns must form a unique key (add an id as the last tie-breaker),
so that positions are deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise.config import checkpoint_dir
from churnwise.functions.rules import ntile_of_rank

_PART_BITS = 33  # monotonically_increasing_id keeps the row's position in its low 33 bits


def _range_tagged(df: DataFrame, order: list[Column], partitions: int | None) -> DataFrame:
    checkpoint_dir(df.sparkSession)
    ranged = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    tagged = ranged.sortWithinPartitions(*order).withColumn("_rk_rid", F.monotonically_increasing_id())
    tagged = tagged.select(
        "*",
        F.shiftright("_rk_rid", _PART_BITS).alias("_rk_part"),
        F.col("_rk_rid").bitwiseAND((1 << _PART_BITS) - 1).alias("_rk_pos"),
    ).drop("_rk_rid")
    return tagged.checkpoint(eager=True)


def _offsets(tagged: DataFrame, sums: dict[str, Column]) -> DataFrame:
    """Per partition: rows (and sums) of all earlier partitions. One row per partition."""
    totals = tagged.groupBy("_rk_part").agg(F.count(F.lit(1)).alias("_rk_n"), *[c.alias(k) for k, c in sums.items()])
    before = Window.orderBy("_rk_part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("_rk_part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return totals.select(
        "_rk_part",
        F.coalesce(F.sum("_rk_n").over(before), F.lit(0)).alias("_rk_offset"),
        F.sum("_rk_n").over(everything).alias("_rk_total"),
        *[F.coalesce(F.sum(k).over(before), F.lit(0)).alias(f"_rk_before_{k}") for k in sums],
    )


def _as_columns(order: list[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def global_row_number(df: DataFrame, order: list[Column | str], name: str = "row_number",
                      partitions: int | None = None, total: str | None = None) -> DataFrame:
    """Add ``name`` = 1-based position of each row in ``order``, over the whole table.

    With ``total`` set, the table's row count is added under that name as well.
    """
    order_cols = _as_columns(order)
    tagged = _range_tagged(df, order_cols, partitions)
    offsets = _offsets(tagged, {})
    out = tagged.join(F.broadcast(offsets), "_rk_part").withColumn(
        name, (F.col("_rk_offset") + F.col("_rk_pos") + 1).cast("bigint")
    )
    out = out.drop("_rk_part", "_rk_pos", "_rk_offset")
    return out.withColumnRenamed("_rk_total", total) if total else out.drop("_rk_total")


def running_sums(df: DataFrame, order: list[Column | str], values: dict[str, Column | str],
                 row_number: str | None = None, partitions: int | None = None) -> DataFrame:
    """Add inclusive running sums of ``values`` (output name -> column) in ``order``.

    The running sum at a row covers that row and every row before it. With
    ``row_number`` set, the row's 1-based position is added as well.
    """
    order_cols = _as_columns(order)
    value_cols = {k: (F.col(v) if isinstance(v, str) else v) for k, v in values.items()}
    base = df.select("*", *[c.alias(f"_rk_v_{k}") for k, c in value_cols.items()])
    tagged = _range_tagged(base, order_cols, partitions)
    offsets = _offsets(tagged, {k: F.sum(f"_rk_v_{k}") for k in value_cols})
    within = Window.partitionBy("_rk_part").orderBy("_rk_pos").rowsBetween(Window.unboundedPreceding, 0)
    out = tagged.join(F.broadcast(offsets), "_rk_part")
    for k in value_cols:
        out = out.withColumn(k, F.col(f"_rk_before_{k}") + F.sum(f"_rk_v_{k}").over(within))
    if row_number:
        out = out.withColumn(row_number, (F.col("_rk_offset") + F.col("_rk_pos") + 1).cast("bigint"))
    drop = ["_rk_part", "_rk_pos", "_rk_offset", "_rk_total"] + [f"_rk_v_{k}" for k in value_cols] + [f"_rk_before_{k}" for k in value_cols]
    return out.drop(*drop)


def ntile(df: DataFrame, order: list[Column | str], tiles: int, name: str,
          partitions: int | None = None) -> DataFrame:
    """Add ``name`` = the SQL ``NTILE(tiles)`` bucket of each row in ``order``."""
    numbered = global_row_number(df, order, "_rank", partitions, total="_rk_total")
    return numbered.withColumn(name, ntile_of_rank("_rank", "_rk_total", tiles)).drop("_rank", "_rk_total")


def top_k(df: DataFrame, order: list[Column], k: int, columns: list[str], rank: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based ``rank``.

    ``orderBy().limit()`` plans as a distributed top-k (each task keeps k rows),
    so only k rows per task ever move; the final numbering runs over those k.
    """
    top = df.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias(rank), *columns)


def ntiles(df: DataFrame, metrics: dict[str, tuple[str, bool]], tiles: int, key: str,
           partitions: int | None = None) -> DataFrame:
    """Add one SQL ``NTILE(tiles)`` column per metric, with a single global ranking.

    ``metrics`` maps an output name to (numeric column, descending); every order
    breaks ties by ascending ``key``, which must be unique. The metrics are
    stacked into one table whose sort key is (metric, value, key), with the
    value as an exact DECIMAL(38,3) (negated when descending), so one range
    partitioning ranks all of them; each metric's rank is its global rank minus
    the rows of the metrics before it.
    """
    names = list(metrics)
    cells = [
        F.struct(F.lit(i).alias("_m"), ((-F.col(c)) if desc else F.col(c)).cast("decimal(38,3)").alias("_v"))
        for i, (c, desc) in enumerate(metrics[n] for n in names)
    ]
    stacked = df.select(F.col(key).alias("_key"), F.inline(F.array(*cells)))
    ranked = global_row_number(stacked, [F.asc("_m"), F.asc("_v"), F.asc("_key")], "_r", partitions, total="_all")
    per_metric = F.col("_all") / len(names)
    tile = ntile_of_rank(F.col("_r") - F.col("_m") * per_metric, per_metric, tiles)
    scores = ranked.groupBy("_key").agg(
        *[F.max(F.when(F.col("_m") == i, tile)).alias(n) for i, n in enumerate(names)]
    )
    return df.join(scores.withColumnRenamed("_key", key), key)
