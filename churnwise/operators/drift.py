"""Feature drift between the rows a model was trained on and the customers it now scores.

The population stability index (PSI) compares, per feature, the shares of two
populations across bins cut at the reference population's deciles:
PSI = sum over bins of (current - reference) x ln(current / reference). Values
under 0.1 are usually read as stable, 0.1 to 0.25 as moderate drift and above
0.25 as significant drift that calls for retraining.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _binned(rows: DataFrame, vector: str, edges: DataFrame) -> DataFrame:
    """Per feature position and bin: rows and the sum of values. A value's bin is the number of edges below it."""
    values = rows.select(F.posexplode(vector).alias("_j", "_x")).join(F.broadcast(edges), "_j")
    place = F.size(F.filter("_edges", lambda edge: edge < F.col("_x")))
    return values.groupBy("_j", place.alias("_bin")).agg(F.count(F.lit(1)).alias("_n"), F.sum("_x").alias("_sum"))


def profile(rows: DataFrame, vector: str = "features", bins: int = 10, accuracy: int = 10000) -> list[dict]:
    """What to remember of a model's training rows: per feature its quantile edges, bin shares and mean.

    The result has one small entry per feature, however many rows there are.
    """
    fractions = [i / bins for i in range(1, bins)]
    values = rows.select(F.posexplode(vector).alias("_j", "_x"))
    edges = values.groupBy("_j").agg(F.percentile_approx("_x", fractions, accuracy).alias("_edges"))
    found = {r["_j"]: {"edges": list(r["_edges"]), "counts": [0] * bins, "sum": 0.0} for r in edges.collect()}
    known = rows.sparkSession.createDataFrame([(j, f["edges"]) for j, f in found.items()], "_j int, _edges array<double>")
    for r in _binned(rows, vector, known).collect():
        found[r["_j"]]["counts"][r["_bin"]] = r["_n"]
        found[r["_j"]]["sum"] += r["_sum"]
    total = {j: sum(f["counts"]) for j, f in found.items()}
    return [
        {"edges": f["edges"], "shares": [n / total[j] for n in f["counts"]], "mean": f["sum"] / total[j]}
        for j, f in sorted(found.items())
    ]


def population_stability(reference: list[dict], current: DataFrame, names: list[str], vector: str = "features",
                         floor: float = 1e-4) -> DataFrame:
    """Per feature: the means of both populations, the PSI and a drift level.

    ``reference`` is the ``profile`` of the training rows. Empty bins count as a
    share of ``floor`` so the logarithm stays finite.
    """
    known = current.sparkSession.createDataFrame(
        [(j, name, f["edges"], f["shares"], f["mean"]) for j, (name, f) in enumerate(zip(names, reference))],
        "_j int, feature string, _edges array<double>, _shares array<double>, reference_mean double",
    )
    now = _binned(current, vector, known.select("_j", "_edges")).groupBy("_j").agg(
        F.map_from_entries(F.collect_list(F.struct("_bin", "_n"))).alias("_counts"),
        F.sum("_n").alias("_total"), (F.sum("_sum") / F.sum("_n")).alias("current_mean"),
    )

    def change(share, i):
        p = F.greatest(share, F.lit(floor))
        q = F.greatest(F.coalesce(F.try_element_at("_counts", i), F.lit(0)) / F.col("_total"), F.lit(floor))
        return (q - p) * F.log(q / p)

    psi = F.aggregate(F.transform("_shares", change), F.lit(0.0), lambda total, x: total + x)
    level = F.when(F.col("psi") < 0.1, "stable").when(F.col("psi") < 0.25, "moderate").otherwise("significant")
    return now.join(F.broadcast(known), "_j").withColumn("psi", psi).select(
        "feature", "reference_mean", "current_mean", "psi", level.alias("drift")
    )
