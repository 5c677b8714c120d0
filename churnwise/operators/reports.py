"""Exploratory reports: revenue trend, cohorts, behaviour segments and class balance."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwise.functions.rules import behaviour_segment, month_index, month_label, month_start


def monthly_revenue(sales: DataFrame) -> DataFrame:
    """Revenue per calendar month with a sale; empty months are absent."""
    agg = sales.groupBy(month_start("invoice_date").alias("month")).agg(
        F.sum("revenue").cast("decimal(28,3)").alias("revenue")
    )
    return agg.select("month", month_label("month").alias("month_label"), "revenue")


def customer_months(sales: DataFrame) -> DataFrame:
    """Distinct (customer, month) pairs with the customer's first month as cohort.

    Lines collapse to pairs map-side first, so a customer with a huge share of
    lines sends only a handful of rows per task; the cohort window then runs
    over at most one row per customer and month.
    """
    pairs = sales.select("customer_id", month_start("invoice_date").alias("month")).distinct()
    cohort = F.min("month").over(Window.partitionBy("customer_id"))
    return pairs.select(
        "customer_id", cohort.alias("cohort_month"), "month"
    ).withColumn("age", month_index("cohort_month", "month"))


def cohort_counts(sales: DataFrame) -> DataFrame:
    """Distinct buying customers per cohort month and age in months."""
    return customer_months(sales).groupBy("cohort_month", "age").agg(F.count(F.lit(1)).alias("customers"))


def cohort_counts_approx(sales: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Cohort activity with HyperLogLog distinct counts (relative error about ``rsd``).

    A customer's first month comes from one aggregation; each (cohort, age) cell
    then counts customers with a sketch straight from the lines. Sketches combine
    map-side, so a cell's state stays a few kilobytes however many customers it
    holds and no cell's customers meet in one task.
    """
    months = sales.select("customer_id", month_start("invoice_date").alias("month"))
    first = months.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    # Hashing the customers spares sorting all their lines.
    aged = months.join(first.hint("shuffle_hash"), "customer_id").withColumn("age", month_index("cohort_month", "month"))
    agg = aged.groupBy("cohort_month", "age").agg(
        F.approx_count_distinct("customer_id", rsd).alias("customers")
    )
    return agg.select("cohort_month", "age", F.greatest(F.col("customers"), F.lit(1)).cast("bigint").alias("customers"))


def cohort_retention(counts: DataFrame) -> DataFrame:
    """Each cell's customers over its cohort's age-0 customers."""
    base = F.max(F.when(F.col("age") == 0, F.col("customers"))).over(Window.partitionBy("cohort_month"))
    return counts.select(
        "cohort_month", "age", "customers", (F.col("customers").cast("double") / base).alias("retention")
    )


def cohort_matrix(retention: DataFrame, periods: int = 12) -> DataFrame:
    """One row per cohort with retention at ages 0 to ``periods - 1``; missing cells are NULL."""
    wide = retention.where(F.col("age") < periods).groupBy("cohort_month").pivot("age", list(range(periods))).agg(
        F.first("retention")
    )
    return wide.select("cohort_month", *[F.col(str(a)).cast("double").alias(f"age_{a}") for a in range(periods)])


def behaviour_segments(features: DataFrame) -> DataFrame:
    """Behaviour segment of each featured customer from recency and frequency."""
    return features.select(
        "customer_id", "recency", "frequency", behaviour_segment("recency", "frequency").alias("segment")
    )


def churn_by_segment(features: DataFrame) -> DataFrame:
    """Churn rate per behaviour segment, ranked from the highest."""
    agg = features.groupBy(behaviour_segment("recency", "frequency").alias("segment")).agg(
        F.count(F.lit(1)).alias("customers"), F.avg(F.col("churned").cast("double")).alias("churn_rate")
    )
    # Six segments at most, so the ranking window is bounded.
    order = Window.orderBy(F.desc("churn_rate"), F.asc("segment"))
    return agg.select(F.row_number().over(order).cast("int").alias("rank"), "segment", "customers", "churn_rate")


def return_value_points(features: DataFrame) -> DataFrame:
    """Return rate against monetary value, tagged Active or Churned."""
    return features.select(
        "customer_id", "return_rate", "monetary",
        F.when(F.col("churned") == 1, "Churned").otherwise("Active").alias("status"),
    )


def class_balance(features: DataFrame, label: str = "churned") -> DataFrame:
    """Customers, churned and active counts, and the churn rate."""
    agg = features.agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col(label) == 1).alias("churned"),
        F.count_if(F.col(label) == 0).alias("active"),
    )
    return agg.select(
        "customers", "churned", "active",
        F.try_divide(F.col("churned").cast("double"), F.col("customers").cast("double")).alias("churn_rate"),
    )


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows of a table, unchanged."""
    return df.limit(n)
