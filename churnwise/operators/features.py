"""Per-customer features, return rates and the churn label.

The feature job aggregates each customer's sale and return lines: history
features use sales at or before the cutoff, return rates use all history (or
lines up to ``return_until``), and the label looks for a sale inside the label
window, all in one aggregation instead of separate return-rate and label jobs
joined together. Every aggregate combines map-side, so a customer holding a
large share of all lines does not overload one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise import config
from churnwise.config import checkpoint_dir
from churnwise.functions.rules import elapsed_days, is_return, is_sale, line_revenue, season, ts_literal

FEATURE_COLUMNS = [
    "customer_id", "recency", "frequency", "monetary", "avg_order_value",
    "unique_products", "total_items", "tenure", "country", "last_purchase_month",
    "season", "return_rate", "country_group", "churned",
]


def _return_rate(sold: Column, returned: Column) -> Column:
    """returned / (sold + returned), both as unit counts; 0 when nothing moved."""
    total = sold + returned
    return F.coalesce(F.try_divide(returned.cast("double"), total.cast("double")), F.lit(0.0))


def units_sold(sales: DataFrame) -> DataFrame:
    """Summed sale quantity per customer."""
    return sales.groupBy("customer_id").agg(F.sum("quantity").alias("units_sold"))


def units_returned(returns: DataFrame) -> DataFrame:
    """Absolute summed return quantity per customer."""
    return returns.groupBy("customer_id").agg(F.abs(F.sum("quantity")).alias("units_returned"))


def return_rates(lines: DataFrame, until: dt.datetime | None = None) -> DataFrame:
    """Units sold, units returned and return rate per customer with a sale.

    ``until`` keeps only lines at or before that time (the leak-free variant for
    training). Customers with only returns are absent. One aggregation computes
    both sides, instead of two aggregations and a join.
    """
    rows = lines.where(is_sale() | is_return())
    if until is not None:
        rows = rows.where(F.col("invoice_date") <= ts_literal(until))
    agg = rows.groupBy("customer_id").agg(
        F.sum(F.when(is_sale(), F.col("quantity"))).alias("units_sold"),
        F.abs(F.sum(F.when(is_return(), F.col("quantity")))).alias("units_returned"),
    )
    return agg.where(F.col("units_sold").isNotNull()).select(
        "customer_id",
        "units_sold",
        F.coalesce("units_returned", F.lit(0)).cast("bigint").alias("units_returned"),
        _return_rate(F.col("units_sold"), F.coalesce("units_returned", F.lit(0))).alias("return_rate"),
    )


def attach_return_rate(features: DataFrame, rates: DataFrame) -> DataFrame:
    """Add the customer's return rate, 0 when the customer has no rate."""
    return features.join(rates.select("customer_id", "return_rate"), "customer_id", "left").withColumn(
        "return_rate", F.coalesce("return_rate", F.lit(0.0))
    )


def top_categories(df: DataFrame, column: str, k: int = 5) -> DataFrame:
    """The ``k`` values of ``column`` held by the most rows, ties to the smaller value.

    Returns ``rank``, the value and ``customers``; at most ``k`` rows, so the
    result may always be broadcast.
    """
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("customers"))
    top = counts.orderBy(F.desc("customers"), F.asc(column)).limit(k)
    return top.select(
        # At most k rows: a single ordered window is bounded.
        F.row_number().over(Window.orderBy(F.desc("customers"), F.asc(column))).cast("int").alias("rank"),
        column,
        "customers",
    )


def bucket_categories(df: DataFrame, column: str, top: DataFrame, out: str, other: str = "Other") -> DataFrame:
    """``out`` = ``column`` when it is one of ``top``'s values, else ``other``.

    ``top`` is a bounded top-k table, broadcast into the join.
    """
    keep = top.select(F.col(column).alias("_top_value")).withColumn("_is_top", F.lit(True))
    joined = df.join(F.broadcast(keep), df[column] == keep["_top_value"], "left")
    return joined.withColumn(out, F.when(F.col("_is_top"), F.col(column)).otherwise(F.lit(other))).drop(
        "_top_value", "_is_top"
    )


CORE_COLUMNS = [c for c in FEATURE_COLUMNS if c != "country_group"]


def modal_value(df: DataFrame, key: str, column: str, out: str) -> DataFrame:
    """Per ``key``, the most frequent non-NULL ``column`` value; ties go to the smaller value.

    Counting (key, value) pairs first combines map-side, so the per-key step
    only sees one row per distinct value.
    """
    pairs = df.where(F.col(column).isNotNull()).groupBy(key, column).agg(F.count(F.lit(1)).alias("_n"))
    return pairs.groupBy(key).agg(F.min_by(column, F.struct(-F.col("_n"), F.col(column))).alias(out))


def _total_columns(
    cutoff: dt.datetime, label_start: dt.datetime, label_end: dt.datetime, return_until: dt.datetime | None,
    sale: Column, revenue: Column,
) -> list[Column]:
    """The aggregates of ``line_totals``."""
    date = F.col("invoice_date")
    hist = sale & (date <= ts_literal(cutoff))
    in_label = sale & date.between(ts_literal(label_start), ts_literal(label_end))
    in_rates = F.lit(True) if return_until is None else (date <= ts_literal(return_until))
    return [
        F.max(F.when(hist, date)).alias("last_sale"),
        F.min(F.when(hist, date)).alias("first_sale"),
        F.sum(F.when(hist, revenue)).alias("monetary"),
        F.count_if(hist).alias("sale_lines"),
        F.sum(F.when(hist, F.col("quantity"))).alias("total_items"),
        F.sum(F.when(sale & in_rates, F.col("quantity"))).alias("units_sold"),
        F.sum(F.when(is_return() & in_rates, F.col("quantity"))).alias("units_returned"),
        F.count_if(in_label).alias("label_lines"),
    ]


def line_totals(
    lines: DataFrame,
    cutoff: dt.datetime = config.CUTOFF,
    label_start: dt.datetime = config.LABEL_START,
    label_end: dt.datetime = config.LABEL_END,
    return_until: dt.datetime | None = None,
    sale: Column | None = None,
    revenue: Column | None = None,
) -> DataFrame:
    """Per customer, the sums and extremes that the features are made of.

    Totals of separate sets of lines can be merged (``merged_totals``).
    """
    sale = is_sale() if sale is None else sale
    revenue = line_revenue("quantity", "unit_price") if revenue is None else revenue
    return lines.where(sale | is_return()).groupBy("customer_id").agg(
        *_total_columns(cutoff, label_start, label_end, return_until, sale, revenue)
    )


def merged_totals(totals: DataFrame) -> DataFrame:
    """One row per customer from the totals of separate sets of lines."""
    extremes = {"last_sale": F.max, "first_sale": F.min}
    return totals.groupBy("customer_id").agg(
        *[extremes.get(c, F.sum)(c).alias(c) for c in totals.columns if c != "customer_id"]
    )


def feature_rows(totals: DataFrame, counts: DataFrame, cutoff: dt.datetime = config.CUTOFF) -> DataFrame:
    """The features of customers with a sale until ``cutoff``, but for the country group.

    ``counts`` has each customer's frequency, unique_products and country.
    """
    return feature_columns(totals.where(F.col("last_sale").isNotNull()).join(counts, "customer_id"), cutoff)


def feature_columns(known: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """``feature_rows`` of customers whose totals and counts are in one table."""
    cut, last_month = ts_literal(cutoff), F.month("last_sale")
    returned = F.abs(F.coalesce("units_returned", F.lit(0)))
    return known.where(F.col("last_sale").isNotNull()).select(
        "customer_id",
        elapsed_days(F.col("last_sale"), cut).alias("recency"),
        "frequency",
        F.col("monetary").cast("decimal(18,3)").alias("monetary"),
        (F.col("monetary").cast("double") / F.col("sale_lines")).alias("avg_order_value"),
        "unique_products",
        F.col("total_items").cast("bigint").alias("total_items"),
        elapsed_days("first_sale", "last_sale").alias("tenure"),
        "country",
        last_month.cast("int").alias("last_purchase_month"),
        season(last_month).alias("season"),
        _return_rate(F.coalesce("units_sold", F.lit(0)), returned).alias("return_rate"),
        F.when(F.col("label_lines") > 0, 0).otherwise(1).cast("int").alias("churned"),
    )


def customer_feature_core(
    lines: DataFrame,
    cutoff: dt.datetime = config.CUTOFF,
    label_start: dt.datetime = config.LABEL_START,
    label_end: dt.datetime = config.LABEL_END,
    return_until: dt.datetime | None = None,
    sale: Column | None = None,
    revenue: Column | None = None,
) -> DataFrame:
    """Every per-customer feature except the country group, which depends on all customers.

    ``sale`` tells which lines are sales and ``revenue`` what they earned, where lines
    don't follow the rules of invoice lines.

    Sums, extremes and counts come from one aggregation over sale and return
    lines; the two distinct counts and the modal country are separate
    aggregations over history sales, each combining map-side (the distinct
    counts shuffle on (customer, value) first, so no customer's lines meet in
    one task). All four results are partitioned by customer id, so they join
    without another shuffle; mixing the distinct counts and the mode in a
    single aggregation would instead force a slow sort-based plan.
    """
    totals = line_totals(lines, cutoff, label_start, label_end, return_until, sale, revenue)
    history = lines.where((is_sale() if sale is None else sale) & (F.col("invoice_date") <= ts_literal(cutoff)))
    invoices = history.groupBy("customer_id").agg(F.count_distinct("invoice_no").alias("frequency"))
    products = history.groupBy("customer_id").agg(F.count_distinct("stock_code").alias("unique_products"))
    country = modal_value(history, "customer_id", "country", "country")
    counts = invoices.join(products, "customer_id").join(country, "customer_id", "left")
    return feature_rows(totals, counts, cutoff)


def assign_country_groups(core: DataFrame, top: int = config.TOP_COUNTRIES) -> DataFrame:
    """Add ``country_group``: the country if among the ``top`` with most customers, else 'Other'."""
    top_countries = top_categories(core, "country", top)
    return bucket_categories(core, "country", top_countries, "country_group").select(*FEATURE_COLUMNS)


def customer_features(
    lines: DataFrame,
    cutoff: dt.datetime = config.CUTOFF,
    label_start: dt.datetime = config.LABEL_START,
    label_end: dt.datetime = config.LABEL_END,
    return_until: dt.datetime | None = None,
    top: int = config.TOP_COUNTRIES,
) -> DataFrame:
    """Labelled customer features from raw invoice lines.

    One row per customer with a sale at or before ``cutoff``:

    * ``recency`` - whole 24-hour periods from the last sale to the cutoff;
    * ``frequency`` - distinct invoices; ``monetary`` - summed revenue;
    * ``avg_order_value`` - monetary over the number of sale *lines* (a mean per
      line, as the project defines it);
    * ``unique_products``, ``total_items``, ``tenure`` (24-hour periods from the
      first to the last sale);
    * ``country`` - the country on most lines, ties to the smaller string;
    * ``last_purchase_month`` and its ``season``;
    * ``return_rate`` - over all history, or up to ``return_until`` when given;
    * ``country_group`` - the country if among the ``top`` countries with most
      customers here, else 'Other';
    * ``churned`` - 0 when the customer bought inside the label window, else 1.
    """
    checkpoint_dir(lines.sparkSession)
    # The country groups need all customers first, so the features are stored in between.
    core = customer_feature_core(lines, cutoff, label_start, label_end, return_until).checkpoint(eager=True)
    return assign_country_groups(core, top)


def customer_features_at(
    lines: DataFrame, windows: list[tuple[dt.datetime, dt.datetime, dt.datetime]], top: int = config.TOP_COUNTRIES
) -> list[DataFrame]:
    """``customer_features`` as known at several cutoffs, each with return rates until then.

    ``windows`` has the cutoff and the start and end of the label window of each table. The lines are read and
    exchanged as often as for a single cutoff: an invoice or product counts from its first sale on, and all else
    is summed up for every cutoff at once.
    """
    checkpoint_dir(lines.sparkSession)
    cutoffs = [ts_literal(cutoff) for cutoff, _, _ in windows]
    sales = lines.where(is_sale() & (F.col("invoice_date") <= ts_literal(max(cutoff for cutoff, _, _ in windows))))

    def distinct(column: str, out: str) -> DataFrame:
        """Per customer, the distinct values of ``column`` until each cutoff."""
        first = sales.where(F.col(column).isNotNull()).groupBy("customer_id", column).agg(F.min("invoice_date").alias("_first"))
        return first.groupBy("customer_id").agg(F.array(*[F.count_if(F.col("_first") <= c) for c in cutoffs]).alias(out))

    revenue = line_revenue("quantity", "unit_price")
    totals = lines.where(is_sale() | is_return()).groupBy("customer_id").agg(*[
        F.struct(*_total_columns(cutoff, start, end, cutoff, is_sale(), revenue)).alias(f"totals_{i}")
        for i, (cutoff, start, end) in enumerate(windows)
    ])
    pairs = sales.where("country IS NOT NULL").groupBy("customer_id", "country").agg(
        *[F.count_if(F.col("invoice_date") <= c).alias(f"_n{i}") for i, c in enumerate(cutoffs)]
    )
    country = pairs.groupBy("customer_id").agg(F.array(*[
        F.min_by("country", F.when(F.col(f"_n{i}") > 0, F.struct(-F.col(f"_n{i}"), F.col("country")))) for i in range(len(windows))
    ]).alias("country"))
    known = totals
    for counts in (distinct("invoice_no", "frequency"), distinct("stock_code", "unique_products"), country):
        known = known.join(counts, "customer_id", "left")
    known = known.checkpoint(eager=True)

    tables = []
    for i, (cutoff, _, _) in enumerate(windows):
        counts = [F.coalesce(F.col(c)[i], F.lit(0)).alias(c) for c in ("frequency", "unique_products")]
        at = known.select("customer_id", f"totals_{i}.*", *counts, F.col("country")[i].alias("country"))
        tables.append(assign_country_groups(feature_columns(at, cutoff), top))
    return tables


def label_churn(features: DataFrame, outcome: DataFrame) -> DataFrame:
    """``churned`` = 1 unless the customer has a sale in ``outcome``."""
    active = outcome.select("customer_id").distinct().withColumn("_active", F.lit(1))
    return features.join(active, "customer_id", "left").withColumn(
        "churned", F.when(F.col("_active").isNull(), 1).otherwise(0).cast("int")
    ).drop("_active")
