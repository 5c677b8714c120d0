"""Minority oversampling (SMOTE; Chawla et al., JAIR 2002) as Spark jobs.

The minority label grows to the majority's count with synthetic rows
x + u x (y - x), where x is a minority row, y one of x's k nearest other
minority rows and 0 <= u < 1. Counts are exact: with n synthetic rows to add and
m minority rows, every minority row seeds n div m rows and the first n mod m
rows (in seeded-hash order) one more. Neighbour choice and u come from seeded
hashes of (row, draw), so the result does not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise import config
from churnwise.operators.neighbours import approximate_knn, certify_neighbours, exact_knn
from churnwise.operators.ranking import global_row_number

_TWO_53 = float(2**53)


def _uniform(*cols) -> F.Column:
    """A deterministic number in [0, 1) from a hash of the given columns."""
    h = F.xxhash64(*cols)
    return (F.abs(h % F.lit(2**53)).cast("double")) / _TWO_53


def smote(train: DataFrame, k: int = config.SMOTE_K, seed: int = config.SEED, approximate: bool = False,
          vector: str = "scaled", label: str = "label", key: str = "customer_id",
          approximate_bound: int = 20) -> DataFrame:
    """Training rows plus synthetic minority rows until both labels have the majority's count.

    With ``approximate`` the neighbours come from the bounded projection-rank
    search; each neighbour a draw uses is then checked to be among the row's
    ``approximate_bound`` nearest, and replaced by the exact neighbour of the
    same rank when it is not.

    Returns ``source`` ('original' or 'synthetic'), ``customer_id`` (NULL for
    synthetic rows), the vector, ``label`` and ``row_key`` (a unique id for every
    row, negative for synthetic rows).
    """
    counts = {r[0]: int(r[1]) for r in train.groupBy(label).count().collect()}
    original = train.select(
        F.lit("original").alias("source"), F.col(key).alias("customer_id"), F.col(vector).alias(vector),
        F.col(label).alias(label), F.col(key).cast("bigint").alias("row_key"),
    )
    if len(counts) < 2:
        if not counts:
            return original
        raise ValueError("oversampling needs both labels in the training rows")
    minority, majority = sorted(counts, key=lambda v: (counts[v], v))
    needed = counts[majority] - counts[minority]
    if needed == 0:
        return original
    m = counts[minority]
    minor = train.where(F.col(label) == minority).select(F.col(key).alias("id"), F.col(vector).alias("vector"))
    search = approximate_knn if approximate else exact_knn
    nn = search(minor, k, "id", "vector", seed=seed)
    k_eff = min(k, m - 1)
    if k_eff < 1:
        raise ValueError("oversampling needs at least two minority rows")

    per_row, extra = divmod(needed, m)
    ordered = global_row_number(minor.withColumn("_h", F.xxhash64(F.lit(seed), F.col("id"))),
                                [F.asc("_h"), F.asc("id")], "_pos")
    owed = F.lit(per_row) + F.when(F.col("_pos") <= extra, 1).otherwise(0)
    draws = ordered.withColumn("_owed", owed).where(F.col("_owed") > 0).select(
        "id", "vector", "_pos", F.explode(F.sequence(F.lit(1), F.col("_owed"))).alias("_draw"),
    )
    draws = draws.withColumn(
        "_nb_rank", (F.floor(_uniform(F.lit(seed), F.col("id"), F.col("_draw"), F.lit(1)) * k_eff) + 1).cast("int")
    ).withColumn("_u", _uniform(F.lit(seed), F.col("id"), F.col("_draw"), F.lit(2)))
    if approximate:
        used = draws.select("id", F.col("_nb_rank").alias("rank")).distinct()
        proposals = nn.join(used, ["id", "rank"])
        nn = certify_neighbours(minor, proposals, approximate_bound, k, "id", "vector")
    chosen = draws.join(nn.select("id", F.col("rank").alias("_nb_rank"), "neighbour_id"), ["id", "_nb_rank"])
    partner = minor.select(F.col("id").alias("neighbour_id"), F.col("vector").alias("_y"))
    synth = chosen.join(partner, "neighbour_id").select(
        F.lit("synthetic").alias("source"),
        F.lit(None).cast("bigint").alias("customer_id"),
        F.zip_with("vector", "_y", lambda x, y: x + F.col("_u") * (y - x)).alias(vector),
        F.lit(float(minority)).cast("double").alias(label),
        (-(F.col("_pos") * F.lit(per_row + 2) + F.col("_draw"))).cast("bigint").alias("row_key"),
    )
    return original.unionByName(synth)
