"""How far figures from a limited number of customers could be luck.

The bootstrap draws the customers again and again with replacement. Here every customer gets a
Poisson-distributed number of copies in each resample, which needs one pass and no exchange of
customers between tasks; sums are then scaled to the number of customers drawn.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise import config
from churnwise.functions.rules import probability_decimal
from churnwise.operators import metrics

# Customers whose scores differ by less than this share are tied within the resamples.
_BINS = 2000
_FIELDS = ["copies", "churned", "value"]
# P(copies <= n) for n = 0, 1, ... at one copy on average.
_POISSON = np.cumsum(np.exp(-1) / np.cumprod([1.0, *range(1, 20)]))


def _copies(keys: np.ndarray, resamples: int) -> np.ndarray:
    """Copies of each customer (rows) in each resample (columns), the same on every run."""
    with np.errstate(over="ignore"):
        x = keys[:, None] + np.arange(1, resamples + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return np.searchsorted(_POISSON, (x >> np.uint64(11)) * 2.0**-53).astype(np.float64)


def _resampled(rows: DataFrame, resamples: int) -> np.ndarray:
    """Sums per resample, field and score bin, over (key, bin, churned, value) rows."""

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                key, bins, churned, value = (column.to_numpy() for column in batch.slice(at, 500).columns)
                copies = _copies(key.view(np.uint64), resamples)
                order = np.argsort(bins, kind="stable")
                found, first = np.unique(bins[order], return_index=True)
                fields = np.stack([copies, copies * churned[:, None], copies * value[:, None]], axis=1)[order]
                for name, part in zip(found.tolist(), np.add.reduceat(fields, first)):
                    sums[name] = sums.get(name, 0) + part
        yield pa.record_batch({
            "bin": pa.array(list(sums), pa.int32()), "sums": pa.array([x.tobytes() for x in sums.values()], pa.binary()),
        })

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x) for x in table.column("sums").to_pylist())
        return table.slice(0, 1).set_column(1, "sums", pa.array([total.tobytes()], pa.binary()))

    schema = "bin int, sums binary"
    found = np.zeros((_BINS + 1, len(_FIELDS), resamples))
    # One row per bin, whatever the number of customers.
    for row in rows.mapInArrow(draw, schema).groupBy("bin").applyInArrow(add, schema).collect():
        found[row["bin"]] = np.frombuffer(row["sums"]).reshape(len(_FIELDS), resamples)
    return found.transpose(2, 1, 0)


def holdout_uncertainty(
    scored: DataFrame, resamples: int = 1000, cost: float = config.CAMPAIGN_COST, success_rate: float = config.CAMPAIGN_SUCCESS_RATE,
    lowest: int = 10, highest: int = 90,
) -> DataFrame:
    """95% intervals of a model's ROC-AUC and of the campaign profit at each threshold.

    Reads customer_id, y_true, prob and monetary of the customers held out. Returns one row for
    ``roc_auc`` and one per threshold that selects anybody: item, customers, estimate, lower, upper and
    best_share, the share of resamples in which the threshold earns most (ties go to the smallest).
    Rows that share a customer_id are drawn together.
    """
    spark, p = scored.sparkSession, probability_decimal("prob")
    rows = scored.where("prob IS NOT NULL").select(
        F.xxhash64("customer_id").alias("key"), F.floor(p * _BINS).cast("int").alias("bin"), F.col("y_true").cast("double").alias("churned"),
        F.coalesce(F.col("monetary").cast("double") * F.col("prob"), F.lit(0.0)).alias("value"),
    )
    plain = np.zeros((len(_FIELDS), _BINS + 1))
    for row in rows.groupBy("bin").agg(F.count("*").alias("copies"), F.sum("churned").alias("churned"), F.sum("value").alias("value")).collect():
        plain[:, row["bin"]] = [row[name] for name in _FIELDS]
    drawn = _resampled(rows, resamples)

    def profits(sums: np.ndarray) -> np.ndarray:
        """Profit at each threshold, from sums by field and bin."""
        above = np.cumsum(sums[..., ::-1], axis=-1)[..., ::-1][..., [k * _BINS // 100 for k in range(lowest, highest + 1)]]
        return success_rate * above[..., 2, :] - cost * above[..., 0, :]

    n = int(plain[0].sum())
    size = drawn[:, 0].sum(axis=1)
    selected = np.array([int(plain[0, k * _BINS // 100 :].sum()) for k in range(lowest, highest + 1)])
    kept = np.flatnonzero(selected)
    resampled = profits(drawn)[:, kept] * (n / np.maximum(size, 1))[:, None]
    best = np.bincount(resampled.argmax(axis=1), minlength=len(kept)) / resamples if len(kept) else []

    churned, active = drawn[:, 1], drawn[:, 0] - drawn[:, 1]
    pairs = churned.sum(axis=1) * active.sum(axis=1)
    ranked = (churned * (np.cumsum(active, axis=1) - active / 2)).sum(axis=1)
    aucs = ranked[pairs > 0] / pairs[pairs > 0]
    auc = metrics.roc_auc(scored, "prob", "y_true").first()["roc_auc"]
    bounds = lambda values: [float(x) for x in np.quantile(values, [0.025, 0.975])]
    found = [("roc_auc", n, auc, *(bounds(aucs) if auc is not None and len(aucs) else [None, None]), None)]
    for i, k in enumerate(kept.tolist()):
        found.append((f"{(k + lowest) / 100:.2f}", int(selected[k]), float(profits(plain)[k]), *bounds(resampled[:, i]), float(best[i])))
    return spark.createDataFrame(
        found, "item string, customers long, estimate double, lower double, upper double, best_share double"
    )
