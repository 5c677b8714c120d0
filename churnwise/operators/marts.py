"""Warehouse marts: RFM quintile segments and the flat revenue-at-risk mart.

The segment mart aggregates staged sales over all history, scores recency,
frequency and monetary value in quintiles (5 is always best) and labels each
customer. Quintiles follow SQL ``NTILE(5)`` exactly, computed with distributed
global ranks rather than a window over one partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise import config
from churnwise.config import checkpoint_dir
from churnwise.functions.rules import (
    calendar_days,
    combined_score,
    flat_revenue_at_risk,
    quintile_segment,
)
from churnwise.operators.ranking import ntiles, top_k

SEGMENT_COLUMNS = [
    "customer_id", "last_purchase_date", "frequency", "monetary", "avg_order_value",
    "unique_products", "recency_days", "r_score", "f_score", "m_score",
    "combined_score", "segment_label",
]

RISK_MART_COLUMNS = [
    "customer_id", "segment_label", "monetary", "recency_days", "frequency",
    "return_rate", "churned", "estimated_revenue_at_risk",
]


def rfm_base(staged: DataFrame, as_of: dt.date) -> DataFrame:
    """Per customer over all history: last purchase, invoices, revenue, line mean,
    distinct products and calendar-day recency to ``as_of``."""
    agg = staged.groupBy("customer_id").agg(
        F.max("invoice_date").alias("last_purchase_date"),
        F.count_distinct("invoice_no").alias("frequency"),
        F.sum("revenue").alias("_monetary"),
        F.count(F.lit(1)).alias("_lines"),
        F.count_distinct("stock_code").alias("unique_products"),
    )
    return agg.select(
        "customer_id",
        "last_purchase_date",
        "frequency",
        F.col("_monetary").cast("decimal(18,3)").alias("monetary"),
        (F.col("_monetary").cast("double") / F.col("_lines")).alias("avg_order_value"),
        "unique_products",
        calendar_days("last_purchase_date", as_of).alias("recency_days"),
    )


def rfm_scores(rfm: DataFrame, tiles: int = 5, partitions: int | None = None) -> DataFrame:
    """Recency (descending), frequency and monetary (ascending) quintile scores.

    Ties go by ascending customer id, as a total order must.
    """
    metrics = {"r_score": ("recency_days", True), "f_score": ("frequency", False), "m_score": ("monetary", False)}
    return ntiles(rfm, metrics, tiles, "customer_id", partitions)


def label_segments(scored: DataFrame) -> DataFrame:
    """Add ``combined_score`` and ``segment_label`` from the quintile scores."""
    return scored.withColumn("combined_score", combined_score("r_score", "f_score", "m_score")).withColumn(
        "segment_label", quintile_segment("r_score", "f_score")
    )


def customer_segments(staged: DataFrame, as_of: dt.date = config.MART_AS_OF,
                      partitions: int | None = None) -> DataFrame:
    """The RFM segment mart: one row per staged customer."""
    return label_segments(rfm_scores(rfm_base(staged, as_of), 5, partitions)).select(*SEGMENT_COLUMNS)


def revenue_at_risk_mart(segments: DataFrame, features: DataFrame, rate: str = config.FLAT_RISK_RATE) -> DataFrame:
    """Segments with the customer's churn label and return rate, and a flat revenue at risk.

    Customers first seen after the feature cutoff keep NULL ``return_rate`` and
    ``churned``. The estimate is ``rate`` x monetary whatever the label.
    """
    labels = features.select("customer_id", "return_rate", "churned")
    return segments.join(labels, "customer_id", "left").select(
        "customer_id", "segment_label", "monetary", "recency_days", "frequency",
        "return_rate", "churned",
        flat_revenue_at_risk("monetary", rate).alias("estimated_revenue_at_risk"),
    )


def top_flat_risk(mart: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` customers with the largest flat revenue at risk, ranked from 1."""
    return top_k(
        mart, [F.desc("estimated_revenue_at_risk"), F.asc("customer_id")], k,
        ["customer_id", "segment_label", "monetary", "estimated_revenue_at_risk"],
    )


def segment_churn(mart: DataFrame) -> DataFrame:
    """Per warehouse segment: customers, labelled and churned counts, churn rate, flat risk."""
    agg = mart.groupBy("segment_label").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count("churned").alias("labelled"),
        F.count_if(F.col("churned") == 1).alias("churned"),
        F.sum("estimated_revenue_at_risk").cast("decimal(28,2)").alias("revenue_at_risk"),
    )
    return agg.select(
        "segment_label", "customers", "labelled", "churned",
        F.try_divide(F.col("churned").cast("double"), F.col("labelled").cast("double")).alias("churn_rate"),
        "revenue_at_risk",
    )


def _tile_ends(n: int, tiles: int) -> list[int]:
    """Last rank of each of the first ``tiles - 1`` NTILE buckets among ``n`` rows."""
    q, r = divmod(n, tiles)
    return [k * q + min(k, r) for k in range(1, tiles)]


def approximate_rfm_scores(rfm: DataFrame, tiles: int = 5, accuracy: int = 10000) -> DataFrame:
    """Quintile scores from approximate tile boundaries, for very large customer bases.

    No global sort: three aggregations over the customer table find, for each
    metric, the boundary at each tile end as a (metric value, customer id) pair.
    ``percentile_approx`` places a value boundary to within about n/accuracy
    ranks; exact counts below and at that value then say how many of its tied
    customers belong before the boundary, and a second ``percentile_approx``
    over those tied ids splits them. A customer's score is 1 plus the number of
    boundaries it lies after in the metric's order, so scores can differ from
    exact NTILE only for customers ranked within a few n/accuracy of a boundary.
    """
    metrics = {  # name -> (column, descending)
        "r_score": ("recency_days", True),
        "f_score": ("frequency", False),
        "m_score": ("monetary", False),
    }
    # Four small actions follow; materialise the customer table once instead of
    # recomputing it from the invoice lines for each of them.
    checkpoint_dir(rfm.sparkSession)
    rfm = rfm.checkpoint(eager=True)
    n = int(rfm.count())
    if n == 0:
        return rfm.select("*", *[F.lit(None).cast("int").alias(s) for s in metrics])
    ends = _tile_ends(n, tiles)

    def before(col, v, desc):
        return (col > v) if desc else (col < v)

    # 1. Value boundaries. Descending order ranks the largest values first.
    fracs = {s: [(e / n) if not desc else (1 - e / n) for e in ends] for s, (_, desc) in metrics.items()}
    row = rfm.agg(*[
        F.percentile_approx(F.col(c).cast("double"), fracs[s], accuracy).alias(s) for s, (c, _) in metrics.items()
    ]).first()
    values = {s: [float(v) for v in row[s]] for s in metrics}

    # 2. Exact counts strictly before and equal to each value boundary.
    counts = []
    for s, (c, desc) in metrics.items():
        for k, v in enumerate(values[s]):
            col = F.col(c).cast("double")
            counts += [F.count_if(before(col, F.lit(v), desc)).alias(f"{s}_lt_{k}"),
                       F.count_if(col == F.lit(v)).alias(f"{s}_eq_{k}")]
    crow = rfm.agg(*counts).first()

    # 3. Split each boundary's tied customers by id.
    split_aggs, plans = [], {}
    for s, (c, _) in metrics.items():
        for k, (v, e) in enumerate(zip(values[s], ends)):
            lt, eq = crow[f"{s}_lt_{k}"], crow[f"{s}_eq_{k}"]
            inside = e - lt
            if inside <= 0:
                plans[(s, k)] = None  # every tied customer lies after the boundary
            elif inside >= eq:
                plans[(s, k)] = float("inf")  # every tied customer lies before it
            else:
                plans[(s, k)] = f"{s}_id_{k}"
                tied_id = F.when(F.col(c).cast("double") == F.lit(v), F.col("customer_id").cast("double"))
                split_aggs.append(F.percentile_approx(tied_id, inside / eq, accuracy).alias(f"{s}_id_{k}"))
    srow = rfm.agg(*split_aggs).first() if split_aggs else None

    scored = rfm
    for s, (c, desc) in metrics.items():
        col = F.col(c).cast("double")
        after = []
        for k, v in enumerate(values[s]):
            plan = plans[(s, k)]
            past_value = (col < F.lit(v)) if desc else (col > F.lit(v))
            if plan is None:
                tie_after = F.lit(True)
            elif plan == float("inf"):
                tie_after = F.lit(False)
            else:
                tie_after = F.col("customer_id").cast("double") > F.lit(float(srow[plan]))
            after.append(F.when(past_value | ((col == F.lit(v)) & tie_after), 1).otherwise(0))
        scored = scored.withColumn(s, (F.lit(1) + sum(after[1:], after[0])).cast("int"))
    return scored


def segments_as_of(staged: DataFrame, as_of: dt.date, partitions: int | None = None) -> DataFrame:
    """The segment mart as it stood on ``as_of``: only lines dated on or before that day."""
    known = staged.where(F.to_date("invoice_date") <= F.lit(as_of))
    return customer_segments(known, as_of, partitions)


def segment_migration(staged: DataFrame, start: dt.date, end: dt.date, newcomer: str = "Not yet a customer") -> DataFrame:
    """Customers per (segment on ``start``, segment on ``end``) pair.

    Customers who had not bought by ``start`` come from ``newcomer``. Lines only
    accumulate, so everyone segmented on ``start`` is segmented on ``end``.
    """
    before = segments_as_of(staged, start).select("customer_id", F.col("segment_label").alias("from_segment"))
    after = segments_as_of(staged, end).select("customer_id", F.col("segment_label").alias("to_segment"))
    moves = after.join(before, "customer_id", "left").select(
        F.coalesce("from_segment", F.lit(newcomer)).alias("from_segment"), "to_segment"
    )
    return moves.groupBy("from_segment", "to_segment").agg(F.count(F.lit(1)).alias("customers"))
