"""When customers buy again: waiting times between purchases, and what to expect from each customer.

A purchase is a calendar date on which a customer has a sale line, so repeated lines and further
invoices of a day don't matter.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwise.functions.rules import ts_literal

#: Purchases from this one on share a curve.
LAST_CURVE = 5


def repurchase_curves(sales: DataFrame) -> DataFrame:
    """The share of customers who still haven't bought again, by days since a purchase (Kaplan-Meier).

    Returns purchase_number (5 for the fifth and all later ones), days, at_risk (waits at least that
    long), returned (waits that ended then) and waiting_share. Waits that are still open count until
    the latest date of any line.
    """
    day = F.col("invoice_date").cast("date")
    purchases = sales.select("customer_id", day.alias("day")).distinct()
    last = F.broadcast(sales.agg(F.max(day).alias("last_day")))  # one row
    history = Window.partitionBy("customer_id").orderBy("day")
    waits = purchases.select(
        F.least(F.row_number().over(history), F.lit(LAST_CURVE)).alias("purchase_number"), "day",
        F.lead("day").over(history).alias("next_day"),
    ).join(last, how="left")
    lengths = waits.groupBy("purchase_number", F.datediff(F.coalesce("next_day", "last_day"), "day").alias("days")).agg(
        F.count("*").alias("waits"), F.count("next_day").alias("returned")
    )
    # From here on there is one row per curve and number of days.
    curve = Window.partitionBy("purchase_number")
    longer = curve.orderBy(F.desc("days")).rowsBetween(Window.unboundedPreceding, 0)
    shorter = curve.orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    return lengths.withColumn("at_risk", F.sum("waits").over(longer)).where("returned > 0").select(
        "purchase_number", "days", "at_risk", "returned",
        F.product(1 - F.col("returned") / F.col("at_risk")).over(shorter).alias("waiting_share"),
    )


def purchase_history(sales: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per customer: repeat_purchases, active_days, known_days (both up to ``as_of``) and purchase_value."""
    day = F.col("invoice_date").cast("date")
    days = sales.where(F.col("invoice_date") <= ts_literal(as_of)).groupBy("customer_id", day.alias("day")).agg(
        F.sum("revenue").alias("revenue")
    )
    return days.groupBy("customer_id").agg(
        (F.count("*") - 1).alias("repeat_purchases"),
        F.datediff(F.max("day"), F.min("day")).cast("bigint").alias("active_days"),
        F.datediff(F.lit(as_of.date()), F.min("day")).cast("bigint").alias("known_days"),
        (F.sum("revenue").cast("double") / F.count("*")).alias("purchase_value"),
    )


@dataclass(frozen=True)
class PurchaseModel:
    """The BG/NBD model: customers buy at random, each at a rate of their own, and may stop after any purchase.

    Rates follow a gamma distribution (r, alpha), the chance to stop a beta distribution (a, b).
    """

    r: float
    alpha: float
    a: float
    b: float

    def expected_purchases(self, repeats: np.ndarray, active: np.ndarray, known: np.ndarray, days: float) -> np.ndarray:
        """Purchases to expect in the ``days`` after the known time, by what each customer did in it."""
        r, alpha, a, b = self.r, self.alpha, self.a, self.b
        z, rate, stay = days / (alpha + known + days), r + repeats, b + repeats
        # The hypergeometric function of (rate, stay; a + stay - 1; z) as a series.
        series, term, n = np.ones(len(z)), np.ones(len(z)), 0
        while len(z) and np.abs(term).max() > 1e-13 * np.abs(series).max():
            term = term * (rate + n) * (stay + n) / ((a + stay - 1 + n) * (n + 1)) * z
            series, n = series + term, n + 1
        bought = (a + stay - 1) / (a - 1) * (1 - ((alpha + known) / (alpha + known + days)) ** rate * series)
        stopped = np.where(repeats > 0, a / np.maximum(stay - 1, 1e-300) * ((alpha + known) / (alpha + active)) ** rate, 0)
        return bought / (1 + stopped)


def log_likelihoods(points: np.ndarray, repeats: np.ndarray, active: np.ndarray, known: np.ndarray) -> np.ndarray:
    """The model's log-likelihood of each customer (columns) for parameters r, alpha, a, b (rows)."""
    r, alpha, a, b = (points[:, [i]] for i in range(4))
    # Ratios of gamma functions whose arguments differ by whole numbers are running products.
    steps = np.arange(repeats.max(initial=0))
    running = lambda x: np.hstack([np.zeros((len(points), 1)), np.cumsum(x, axis=1)])[:, repeats]
    ratios = running(np.log(r + steps) + np.log(b + steps) - np.log(a + b + steps))
    active_still = -(r + repeats) * np.log(alpha + known)
    stopped = np.log(a / np.maximum(b + repeats - 1, 1e-300)) - (r + repeats) * np.log(alpha + active)
    return ratios + r * np.log(alpha) + np.where(repeats > 0, np.logaddexp(active_still, stopped), active_still)


def fit_purchase_model(history: DataFrame) -> PurchaseModel:
    """The parameters that make the customers' purchase histories most likely.

    Customers with equal histories are evaluated once. Each Spark job tries a batch of parameters; the
    first batches give slope and curvature for Newton steps, which are damped as far as it helps.
    """
    key = ["repeat_purchases", "active_days", "known_days"]
    groups = history.groupBy(*key).agg(F.count("*").alias("n")).persist()

    def total(logs: np.ndarray) -> np.ndarray:
        points = np.exp(logs)

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros(len(points))
            for batch in batches:
                columns = [column.to_numpy() for column in batch.columns]
                for i in range(0, batch.num_rows, 10_000):
                    repeats, active, known, n = (column[i : i + 10_000] for column in columns)
                    sums += log_likelihoods(points, repeats, active, known) @ n
            yield pa.record_batch({"point": pa.array(range(len(points)), pa.int32()), "value": pa.array(sums)})

        rows = groups.mapInArrow(add, "point int, value double").groupBy("point").agg(F.sum("value").alias("value")).collect()
        found = dict(rows)
        return np.array([found.get(i, 0.0) for i in range(len(points))])

    step, unit = 1e-3, np.eye(4)
    pairs = [(i, j) for i in range(4) for j in range(i)]
    at = np.log([0.5, 30.0, 0.8, 2.5])
    for _ in range(60):
        around = [0 * unit[0], *unit, *-unit, *[unit[i] + unit[j] for i, j in pairs], *[-unit[i] - unit[j] for i, j in pairs]]
        values = total(at + step * np.array(around))
        up, down, both, neither = values[1:5], values[5:9], values[9:15], values[15:]
        slope = (up - down) / (2 * step)
        curvature = np.diag(up + down - 2 * values[0])
        for k, (i, j) in enumerate(pairs):
            curvature[i, j] = curvature[j, i] = (both[k] + neither[k] - up[i] - down[i] - up[j] - down[j] + 2 * values[0]) / 2
        level, axes = np.linalg.eigh(-curvature / step**2)
        level = np.maximum(np.abs(level), 1e-9)
        moves = np.array([axes @ ((axes.T @ slope) / (level + damping * level.max())) for damping in (0, *10.0 ** np.arange(-8, 3))])
        moves = np.clip(at + np.clip(moves, -2, 2), -12, 12)  # some histories have no best parameters
        values = np.append(values[0], total(moves))
        best = int(np.nanargmax(values))
        change = np.abs(moves[best - 1] - at).max() if best else 0.0
        at = moves[best - 1] if best else at
        if change < 1e-6:
            break
    groups.unpersist()
    return PurchaseModel(*np.exp(at).tolist())


def expected_customer_value(sales: DataFrame, as_of: dt.datetime, days: int = 92) -> DataFrame:
    """Purchases and revenue to expect from every customer in the ``days`` after ``as_of``.

    One row per customer with a sale until then: the purchase history, expected_purchases and
    expected_revenue (at the value of the customer's purchases so far).
    """
    history = purchase_history(sales, as_of)
    model = fit_purchase_model(history)

    @F.arrow_udf("double")
    def expected(repeats: pa.Array, active: pa.Array, known: pa.Array) -> pa.Array:
        return pa.array(model.expected_purchases(repeats.to_numpy(), active.to_numpy(), known.to_numpy(), days))

    found = history.withColumn("expected_purchases", expected("repeat_purchases", "active_days", "known_days"))
    return found.withColumn("expected_revenue", F.col("expected_purchases") * F.col("purchase_value"))
