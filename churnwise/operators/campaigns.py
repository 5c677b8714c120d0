"""Turn churn scores into retention decisions: KPIs, target lists, tiers and campaign profit.

Every operator takes a *scored* table: one row per customer with ``customer_id``,
``monetary``, ``recency``, ``frequency``, ``return_rate``, ``churn_probability``
and ``revenue_at_risk`` (see ``score_frame``). They accept any probability
column, so they work on forest scores and on any other score alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise import config
from churnwise.functions.formatting import format_count, format_money, format_percent
from churnwise.functions.rules import (
    campaign_segment,
    expected_revenue_at_risk,
    probability_decimal,
    risk_action,
    risk_tier,
)
from churnwise.operators.ranking import global_row_number, running_sums, top_k

P = "churn_probability"
RAR = "revenue_at_risk"


def score_frame(features: DataFrame, probability: Column | str) -> DataFrame:
    """Scored customers: key features, the probability, revenue at risk and campaign segment."""
    p = F.col(probability) if isinstance(probability, str) else probability
    return features.select(
        "customer_id", "monetary", "recency", "frequency", "return_rate",
        p.cast("double").alias(P),
    ).withColumn(RAR, expected_revenue_at_risk("monetary", P)).withColumn(
        "segment", campaign_segment("recency", "frequency")
    )


def high_risk(scored: DataFrame, threshold: float = config.HIGH_RISK) -> DataFrame:
    """Customers whose churn probability is strictly above ``threshold``."""
    return scored.where(F.col(P) > threshold).select("customer_id", "monetary", P, RAR)


def executive_summary(scored: DataFrame, threshold: float = config.HIGH_RISK) -> DataFrame:
    """One row: customers, high-risk count and share, total revenue at risk, mean probability."""
    agg = scored.agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col(P) > threshold).alias("high_risk"),
        F.sum(RAR).alias("revenue_at_risk"),
        F.avg(P).alias("mean_probability"),
    )
    return agg.select(
        "customers", "high_risk",
        F.try_divide(F.col("high_risk").cast("double"), F.col("customers").cast("double")).alias("high_risk_share"),
        "revenue_at_risk", "mean_probability",
    )


def high_risk_summary(scored: DataFrame, threshold: float = config.HIGH_RISK) -> DataFrame:
    """One row: total revenue at risk, and the high-risk group's size and revenue at risk."""
    high = F.col(P) > threshold
    return scored.agg(
        F.sum(RAR).alias("total_revenue_at_risk"),
        F.count_if(high).alias("high_risk_customers"),
        F.coalesce(F.sum(F.when(high, F.col(RAR))), F.lit(0.0)).alias("high_risk_revenue_at_risk"),
    )


def segment_risk(scored: DataFrame) -> DataFrame:
    """Per campaign segment: customers, mean probability, summed revenue at risk."""
    return scored.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg(P).alias("mean_probability"),
        F.sum(RAR).alias("revenue_at_risk"),
    )


def _probability_bin(bins: int) -> Column:
    return F.least(F.floor(probability_decimal(P) * bins) + 1, F.lit(bins)).cast("int")


def probability_histogram(scored: DataFrame, bins: int = 30) -> DataFrame:
    """Customers per equal-width probability bin on [0, 1]; p = 1 falls in the last bin."""
    counts = scored.where(F.col(P).isNotNull()).groupBy(_probability_bin(bins).alias("bin")).agg(F.count(F.lit(1)).alias("customers"))
    return counts.select(
        "bin",
        ((F.col("bin") - 1).cast("double") / bins).alias("lower"),
        (F.col("bin").cast("double") / bins).alias("upper"),
        "customers",
    )


def top_high_risk(scored: DataFrame, k: int = 10, threshold: float = config.HIGH_RISK) -> DataFrame:
    """The ``k`` high-risk customers with the most revenue at risk."""
    return top_k(
        scored.where(F.col(P) > threshold), [F.desc(RAR), F.asc("customer_id")], k,
        ["customer_id", "monetary", P, RAR],
    )


def priority_list(scored: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` customers with the most revenue at risk among all customers."""
    return top_k(
        scored, [F.desc(RAR), F.asc("customer_id")], k,
        ["customer_id", "monetary", P, RAR, "frequency", "recency", "return_rate"],
    )


def risk_tiers(scored: DataFrame) -> DataFrame:
    """Risk tier and recommended action per customer."""
    return scored.select("customer_id", P, risk_tier(P).alias("tier"), risk_action(P).alias("action"))


def retention_target_list(scored: DataFrame) -> DataFrame:
    """Every high- and moderate-risk customer, ranked by revenue at risk (exact global rank)."""
    targets = scored.select(
        "customer_id", "segment", risk_tier(P).alias("tier"), risk_action(P).alias("action"), P, RAR
    ).where(F.col("tier").isin("high", "moderate"))
    ranked = global_row_number(targets, [F.desc(RAR), F.asc("customer_id")], "rank")
    return ranked.select("rank", "customer_id", "segment", "tier", "action", P, RAR)


def call_list(scored: DataFrame, offers: DataFrame, cost: float = config.CAMPAIGN_COST,
              success_rate: float = config.CAMPAIGN_SUCCESS_RATE) -> DataFrame:
    """Every high- and moderate-risk customer for whom contact pays, most profitable first.

    ``offers`` holds ranked products per customer (customer_id, rank, stock_code); they become
    one list per customer, which is empty where there are none.
    """
    profit = F.lit(success_rate) * F.col(RAR) - F.lit(float(cost))
    targets = scored.select(
        "customer_id", "segment", risk_tier(P).alias("tier"), risk_action(P).alias("action"), P, RAR,
        profit.alias("expected_profit"),
    ).where(F.col("tier").isin("high", "moderate") & (F.col("expected_profit") > 0))
    ranked = global_row_number(targets, [F.desc("expected_profit"), F.asc("customer_id")], "rank")
    lists = offers.groupBy("customer_id").agg(F.array_sort(F.collect_list(F.struct("rank", "stock_code"))).alias("_offers"))
    return ranked.join(lists, "customer_id", "left").select(
        "rank", "customer_id", "segment", "tier", "action", P, RAR, "expected_profit",
        F.coalesce("_offers.stock_code", F.array().cast("array<string>")).alias("offer"),
    )


def campaign_roi(scored: DataFrame, scenarios: DataFrame, threshold: float = config.HIGH_RISK,
                 default_count: int = 100) -> DataFrame:
    """Revenue saved, spend, net and ROI of contacting the top-n customers, per scenario."""
    return campaign_outcomes(scored, scenarios, threshold, default_count).select(
        "scenario_id", "n", "revenue_saved", "spend", "net", "roi_pct"
    )


def campaign_outcomes(scored: DataFrame, scenarios: DataFrame, threshold: float = config.HIGH_RISK,
                      default_count: int = 100) -> DataFrame:
    """What ``campaign_roi`` returns, with the contacted customers' revenue at risk and mean probability.

    Customers are ranked by revenue at risk (ties by id) and their running sum of
    revenue at risk is computed once; each scenario then looks up the running sum
    at its rank ``n`` with an equi-join. ``n`` is the scenario's target count, or
    min(``default_count``, high-risk customers) when that is NULL, capped at the
    number of customers.
    """
    stats = scored.agg(
        F.count(F.lit(1)).alias("customers"), F.count_if(F.col(P) > threshold).alias("high")
    ).first()
    customers, high = int(stats["customers"]), int(stats["high"])
    n = F.least(F.coalesce(F.col("target_count"), F.lit(min(default_count, high))), F.lit(customers))
    plan = scenarios.select("scenario_id", "cost_per_customer", "success_rate", F.greatest(n, F.lit(0)).cast("bigint").alias("n"))
    ranked = running_sums(scored.select("customer_id", RAR, P), [F.desc(RAR), F.asc("customer_id")],
                          {"_cum": RAR, "_cum_p": P}, row_number="_rank")
    at_n = ranked.join(plan.select("scenario_id", "n"), F.col("_rank") == F.col("n")).select("scenario_id", "_cum", "_cum_p")
    out = plan.join(at_n, "scenario_id", "left")
    saved = F.col("success_rate") * F.coalesce(F.col("_cum"), F.lit(0.0))
    spend = F.col("n").cast("double") * F.col("cost_per_customer").cast("double")
    return out.select(
        "scenario_id", "n",
        saved.alias("revenue_saved"),
        spend.alias("spend"),
        (saved - spend).alias("net"),
        F.when(spend > 0, 100.0 * (saved - spend) / spend).otherwise(F.lit(0.0)).alias("roi_pct"),
        F.coalesce("_cum", F.lit(0.0)).alias(RAR),
        (F.col("_cum_p") / F.col("n")).alias("mean_probability"),
    )


def retention_report(scored: DataFrame, scenarios: DataFrame, threshold: float = config.HIGH_RISK,
                     bins: int = 30, k: int = 20) -> DataFrame:
    """Headline figures of a scored table, one row per group of customers.

    ``section`` and ``item`` name the group: 'total' (all, high risk), 'segment',
    'probability' (bins), 'priority' (the ``k`` customers with the most revenue
    at risk, one each) and 'scenario' (whom a campaign contacts, with what it
    returns). Columns that a section doesn't have are NULL.
    """
    figures = [
        F.count(F.lit(1)).alias("customers"), F.avg(P).alias("mean_probability"),
        F.coalesce(F.sum(RAR), F.lit(0.0)).alias(RAR),
    ]

    def section(name: str, item: Column | str, groups: DataFrame) -> DataFrame:
        item = F.col(item) if isinstance(item, str) else item
        return groups.withColumns({"section": F.lit(name), "item": item.cast("string")})

    first = priority_list(scored, k).withColumns({"customers": F.lit(1), "mean_probability": F.col(P)})
    binned = scored.where(F.col(P).isNotNull()).groupBy(_probability_bin(bins).alias("bin"))
    sections = [
        section("total", F.lit("all"), scored.agg(*figures)),
        section("total", F.lit("high risk"), scored.where(F.col(P) > threshold).agg(*figures)),
        section("segment", "segment", scored.groupBy("segment").agg(*figures)),
        section("probability", "bin", binned.agg(*figures)),
        section("priority", "rank", first),
        section("scenario", "scenario_id", campaign_outcomes(scored, scenarios, threshold).withColumnRenamed("n", "customers")),
    ]
    report = sections[0]
    for part in sections[1:]:
        report = report.unionByName(part, allowMissingColumns=True)
    everyone = scored.count()
    share = F.coalesce(F.try_divide(F.col("customers").cast("double"), F.lit(float(everyone))), F.lit(0.0))
    return report.select(
        "section", "item", F.col("customers").cast("bigint").alias("customers"), share.alias("customer_share"),
        "mean_probability", RAR, "customer_id", "monetary", "frequency", "recency", "return_rate",
        "revenue_saved", "spend", "net", "roi_pct",
    )


def threshold_profit(scored: DataFrame, cost: float = config.CAMPAIGN_COST,
                     success_rate: float = config.CAMPAIGN_SUCCESS_RATE,
                     lowest: int = 10, highest: int = 90) -> DataFrame:
    """Campaign profit for every threshold from ``lowest``/100 to ``highest``/100 in hundredths.

    A customer's expected saving is its revenue at risk (monetary x p). One pass
    buckets customers by the highest threshold they pass and sums count and
    revenue at risk per bucket (at most ``highest - lowest + 1`` rows);
    suffix sums over that small table then give every threshold at once.
    Thresholds that select nobody give no row.
    """
    p = probability_decimal(P)
    k = F.floor(p * 100).cast("int")
    buckets = scored.where(F.col(P).isNotNull() & (k >= lowest)).groupBy(
        F.least(k, F.lit(highest)).alias("k")
    ).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(RAR).alias("_value"),
    )
    spark = scored.sparkSession
    grid = spark.range(lowest, highest + 1).select(F.col("id").cast("int").alias("k"))
    # The grid and buckets both hold at most 81 rows, so one partition is fine.
    from_here = Window.orderBy(F.desc("k")).rowsBetween(Window.unboundedPreceding, 0)
    table = grid.join(F.broadcast(buckets), "k", "left").select(
        "k",
        F.sum(F.coalesce("_n", F.lit(0))).over(from_here).alias("customers"),
        F.sum(F.coalesce("_value", F.lit(0.0))).over(from_here).alias("_value"),
    )
    saved = F.lit(success_rate) * F.col("_value")
    spend = F.col("customers").cast("double") * F.lit(float(cost))
    return table.where(F.col("customers") > 0).select(
        (F.col("k").cast("double") / 100.0).alias("threshold"),
        F.col("customers").cast("bigint").alias("customers"),
        saved.alias("revenue_saved"),
        spend.alias("cost"),
        (saved - spend).alias("profit"),
    )


def best_thresholds(sweep: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` most profitable thresholds, ties to the lower threshold."""
    return top_k(sweep, [F.desc("profit"), F.asc("threshold")], k, ["threshold", "customers", "profit"])


def kpi_display(summary: DataFrame) -> DataFrame:
    """Display strings for the executive summary's headline numbers."""
    return summary.select(
        format_count("customers").alias("customers_text"),
        format_count("high_risk").alias("high_risk_text"),
        format_money("revenue_at_risk").alias("revenue_text"),
        format_percent("high_risk_share").alias("share_text"),
    )
