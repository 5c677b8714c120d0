"""Split invoice lines into sales and returns, and stage sales for the warehouse.

Sales are lines with a positive quantity, a positive price and a known customer.
Returns are found by a negative quantity alone; their price may be zero or
negative. Repeated lines are kept: the source has no key, so two equal lines are
two purchases. Zero quantities are neither.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwise.functions.rules import elapsed_days, is_return, is_sale, line_revenue, return_value, ts_literal

LINE_COLUMNS = [
    "invoice_no", "stock_code", "description", "quantity",
    "invoice_date", "unit_price", "customer_id", "country",
]


def clean_sales(lines: DataFrame) -> DataFrame:
    """Valid sale lines with ``revenue`` = quantity x unit price, exact."""
    return lines.where(is_sale()).select(
        *LINE_COLUMNS, line_revenue("quantity", "unit_price").alias("revenue")
    )


def extract_returns(lines: DataFrame) -> DataFrame:
    """Customer return lines with ``return_value`` = |quantity| x unit price."""
    return lines.where(is_return()).select(
        *LINE_COLUMNS, return_value("quantity", "unit_price").alias("return_value")
    )


def match_returns(lines: DataFrame) -> DataFrame:
    """Each return line with the purchase behind it: the customer's latest one of the same product until then.

    Purchases at the same time go by the smaller invoice number. Sales and returns
    of a customer and product are laid out in time order, where every return looks
    back to the last sale; equal sales count once, so repeats add no work. Returns
    without a purchase, or without a product code, have NULLs.
    """
    key = ["customer_id", "stock_code"]
    sales = clean_sales(lines).groupBy(*key, "invoice_date").agg(F.min("invoice_no").alias("invoice_no"))
    bought = F.struct(F.col("invoice_no").alias("no"), F.col("invoice_date").alias("date"))
    events = extract_returns(lines).withColumn("is_return", F.lit(1)).unionByName(
        sales.where("stock_code is not null").select("*", bought.alias("bought"), F.lit(0).alias("is_return")),
        allowMissingColumns=True,
    )
    so_far = Window.partitionBy(*key).orderBy("invoice_date", "is_return").rowsBetween(Window.unboundedPreceding, 0)
    matched = events.withColumn("bought", F.last("bought", ignorenulls=True).over(so_far)).where("is_return = 1")
    return matched.select(
        "invoice_no", "customer_id", "stock_code", "quantity", "invoice_date", "return_value",
        F.col("bought.no").alias("purchase_invoice_no"), F.col("bought.date").alias("purchase_date"),
        elapsed_days("bought.date", "invoice_date").alias("days_to_return"),
    )


def stage_transactions(lines: DataFrame) -> DataFrame:
    """The warehouse staging view of sales.

    The price is stored at two places (half away from zero) while revenue keeps
    the unrounded price, so a 0.001 price stages as 0.00 with revenue 0.001.
    """
    return lines.where(is_sale()).select(
        "invoice_no", "stock_code", "description", "quantity", "invoice_date",
        F.round("unit_price", 2).cast("decimal(10,2)").alias("unit_price"),
        "customer_id", "country",
        line_revenue("quantity", "unit_price").alias("revenue"),
    )


def split_by_time(sales: DataFrame, cutoff: dt.datetime, label_start: dt.datetime,
                  label_end: dt.datetime, ts: str = "invoice_date") -> tuple[DataFrame, DataFrame]:
    """History (at or before ``cutoff``) and outcome (inside the closed label window)."""
    history = sales.where(F.col(ts) <= ts_literal(cutoff))
    outcome = sales.where(F.col(ts).between(ts_literal(label_start), ts_literal(label_end)))
    return history, outcome


def line_counts(lines: DataFrame) -> dict[str, int]:
    """Raw, sales and return line counts in one pass over the lines."""
    row = lines.agg(
        F.count(F.lit(1)).alias("raw"),
        F.count_if(is_sale()).alias("sales"),
        F.count_if(is_return()).alias("returns"),
    ).first()
    return {"raw": row["raw"], "sales": row["sales"], "returns": row["returns"]}
