"""Active customers over any period, from one small summary per day.

A day's summary is a HyperLogLog sketch of its customers. Sketches of several days, or of the
same day from several deliveries, can be united, so a customer counts once however often they
appear, and no line is read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.streaming.live import ChangeLog

#: Periods in days, each up to and including the day in question.
PERIODS = (1, 7, 30, 90)
# Sketches have 2 to this power of registers; the usual error is 0.8%.
_PRECISION = 14


class DailyActivity:
    """The daily summaries under a path, one set per delivery of lines."""

    def __init__(self, path: str):
        self.log = ChangeLog(path)

    def add(self, purchases: DataFrame, delivery: int) -> None:
        """Summarise purchases by the date of their invoice; adding a delivery again replaces it."""
        day = F.col("invoice_date").cast("date").alias("day")
        summaries = purchases.where("customer_id IS NOT NULL").groupBy(day).agg(
            F.hll_sketch_agg("customer_id", F.lit(_PRECISION)).alias("customers")
        )
        self.log.write(summaries, delivery)

    def active_customers(self, spark: SparkSession, periods: tuple[int, ...] = PERIODS) -> DataFrame:
        """Per day with a purchase, the customers active in each period that ends with it: day, active_<days>."""
        summaries = self.log.read(spark).select("day", "customers")
        back = F.explode(F.sequence(F.lit(0), F.lit(max(periods) - 1))).alias("back")
        later = summaries.select("day", "customers", back).select(F.date_add("day", F.col("back")).alias("day"), "customers", "back")
        count = lambda n: F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("back") < n, F.col("customers"))))
        found = later.groupBy("day").agg(*[count(n).alias(f"active_{n}") for n in periods])
        return found.join(summaries.select("day").distinct(), "day", "left_semi")
