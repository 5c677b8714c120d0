"""Which products customers buy together, and what to offer them next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwise.config import checkpoint_dir


def bought_together(sales: DataFrame, k: int = 5) -> DataFrame:
    """For each product, the ``k`` products that share most baskets with it.

    A basket is the set of products on one invoice. Ties go to the smaller product
    code. ``share`` is the part of the product's baskets that hold the companion, and
    ``lift`` compares this with the companion's part of all baskets. Products that are
    always bought alone give no row.

    Each pair is counted once, from its smaller to its larger code, and turned round
    only after counting. The joined rows grow with the square of a basket's distinct
    products, which the assortment bounds.
    """
    checkpoint_dir(sales.sparkSession)
    items = sales.select("invoice_no", "stock_code").distinct().checkpoint()
    n_baskets = items.agg(F.count_distinct("invoice_no")).first()[0]
    held = items.groupBy("stock_code").agg(F.count(F.lit(1)).alias("held"))

    pairs = items.join(items.withColumnRenamed("stock_code", "companion"), "invoice_no").where("stock_code < companion")
    counts = pairs.groupBy("stock_code", "companion").agg(F.count(F.lit(1)).alias("baskets"))
    both = counts.select("baskets", F.explode(F.array(
        F.struct("stock_code", "companion"),
        F.struct(F.col("companion").alias("stock_code"), F.col("stock_code").alias("companion")),
    )).alias("pair")).select("pair.*", "baskets")

    order = Window.partitionBy("stock_code").orderBy(F.desc("baskets"), "companion")
    best = both.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    best = best.join(held, "stock_code").join(held.toDF("companion", "companion_held"), "companion")
    share = F.col("baskets") / F.col("held")
    return best.select(
        "stock_code", "rank", "companion", "baskets", share.alias("share"),
        (share / (F.col("companion_held") / F.lit(n_baskets))).alias("lift"),
    )


def retention_offers(sales: DataFrame, companions: DataFrame, k: int = 3) -> DataFrame:
    """For each customer, up to ``k`` products they never bought that go with what they buy.

    ``companions`` is the result of ``bought_together``. Products that accompany most of a
    customer's own come first, then those that share more baskets with them, then the smaller
    code. Codes that don't start with a digit are postage, fees and the like, and are never
    offered. Customers for whom nothing is left give no row.
    """
    bought = sales.select("customer_id", "stock_code").distinct()
    offered = companions.where(F.col("companion").rlike("^[0-9]")).select("stock_code", "companion", "baskets")
    candidates = bought.join(offered, "stock_code").groupBy("customer_id", F.col("companion").alias("stock_code")).agg(
        F.count(F.lit(1)).alias("matches"), F.sum("baskets").alias("baskets")
    ).join(bought, ["customer_id", "stock_code"], "left_anti")
    order = Window.partitionBy("customer_id").orderBy(F.desc("matches"), F.desc("baskets"), "stock_code")
    return candidates.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "customer_id", "rank", "stock_code", "matches", "baskets"
    )
