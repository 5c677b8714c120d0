"""Column expressions for the retention business rules.

Everything here returns a ``Column`` built from Spark SQL functions, so the
rules run inside whole-stage code generation with no Python in the hot path.
Rule chains stop at the first match.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ts_literal(value: dt.datetime) -> Column:
    """A zone-less timestamp literal."""
    return F.lit(value).cast("timestamp_ntz")


def line_revenue(quantity: ColumnOrName, unit_price: ColumnOrName) -> Column:
    """Quantity times unit price, exact, at three decimal places."""
    return (_col(quantity) * _col(unit_price)).cast("decimal(18,3)")


def return_value(quantity: ColumnOrName, unit_price: ColumnOrName) -> Column:
    """Absolute returned quantity times unit price, exact."""
    return (F.abs(_col(quantity)) * _col(unit_price)).cast("decimal(18,3)")


def is_sale(quantity: ColumnOrName = "quantity", unit_price: ColumnOrName = "unit_price",
            customer_id: ColumnOrName = "customer_id") -> Column:
    """A valid sale: positive quantity and price, known customer."""
    return (_col(quantity) > 0) & (_col(unit_price) > 0) & _col(customer_id).isNotNull()


def is_return(quantity: ColumnOrName = "quantity", customer_id: ColumnOrName = "customer_id") -> Column:
    """A customer return: negative quantity, whatever the price."""
    return (_col(quantity) < 0) & _col(customer_id).isNotNull()


def elapsed_days(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Whole 24-hour periods from ``start`` to ``end`` (zone-less timestamps).

    Subtracting zone-less timestamps gives an exact day-time interval, so the
    result never depends on the session time zone or daylight saving.
    """
    return F.extract(F.lit("DAY"), _col(end) - _col(start)).cast("bigint")


def calendar_days(ts: ColumnOrName, as_of: dt.date | Column) -> Column:
    """Calendar days from the date of ``ts`` to ``as_of``."""
    as_of_col = as_of if isinstance(as_of, Column) else F.lit(as_of)
    return F.datediff(as_of_col, F.to_date(_col(ts))).cast("int")


def season(month: ColumnOrName) -> Column:
    """Season of a month number: Dec-Feb 0, Mar-May 1, Jun-Aug 2, Sep-Nov 3."""
    return F.floor((_col(month) % 12) / 3).cast("int")


def month_start(ts: ColumnOrName) -> Column:
    """First day of the month, as a date."""
    return F.trunc(F.to_date(_col(ts)), "month")


def month_label(month: ColumnOrName) -> Column:
    """'yyyy-MM' label of a month."""
    return F.date_format(_col(month), "yyyy-MM")


def month_index(start_month: ColumnOrName, month: ColumnOrName) -> Column:
    """Whole calendar months between two first-of-month dates."""
    return F.months_between(_col(month), _col(start_month)).cast("int")


def ntile_of_rank(rank: ColumnOrName, total: ColumnOrName, tiles: int) -> Column:
    """The SQL ``NTILE(tiles)`` bucket of 1-based ``rank`` among ``total`` rows.

    The first ``total mod tiles`` buckets hold one row more than the others.
    """
    i = _col(rank).cast("bigint")
    n = _col(total).cast("bigint")
    q = F.floor(n / tiles).cast("bigint")
    r = (n % tiles).cast("bigint")
    big = r * (q + 1)
    return (
        F.when(i <= big, F.floor((i - 1) / (q + 1)) + 1)
        .otherwise(r + F.floor((i - 1 - big) / F.greatest(q, F.lit(1))) + 1)
        .cast("int")
    )


def combined_score(r: ColumnOrName, f: ColumnOrName, m: ColumnOrName) -> Column:
    """Sum of the three quintile scores over 15."""
    return (_col(r) + _col(f) + _col(m)).cast("double") / 15.0


def quintile_segment(r: ColumnOrName, f: ColumnOrName) -> Column:
    """Warehouse segment from recency and frequency quintile scores."""
    r, f = _col(r), _col(f)
    return (
        F.when((r >= 4) & (f >= 4), "Champion")
        .when((r >= 4) & (f >= 3), "Loyal Customer")
        .when(r >= 4, "New Customer")
        .when((r == 3) & (f >= 3), "Potential Loyalist")
        .when((r <= 2) & (f >= 3), "At Risk")
        .otherwise("Lost Customer")
    )


def behaviour_segment(recency: ColumnOrName, frequency: ColumnOrName) -> Column:
    """Behaviour segment from recency in days and order count."""
    r, f = _col(recency), _col(frequency)
    return (
        F.when((r <= 30) & (f >= 5), "Champion")
        .when((r <= 60) & (f >= 3), "Loyal")
        .when((r <= 30) & (f < 3), "New Customer")
        .when((r > 120) & (f >= 3), "At Risk")
        .when(r > 180, "Lost")
        .otherwise("Potential Loyalist")
    )


def campaign_segment(recency: ColumnOrName, frequency: ColumnOrName) -> Column:
    """Campaign segment attached to scored customers."""
    r, f = _col(recency), _col(frequency)
    return (
        F.when((r <= 30) & (f >= 5), "Champion")
        .when((r <= 60) & (f >= 3), "Loyal")
        .when(r > 120, "At Risk")
        .otherwise("Other")
    )


def flat_revenue_at_risk(monetary: ColumnOrName, rate: str = "0.35") -> Column:
    """Monetary value times a flat rate, rounded half away from zero to cents.

    The rate is a decimal literal, so 0.10 x 0.35 gives 0.04 and not the 0.03
    that floating point would give.
    """
    return F.round(_col(monetary) * F.lit(rate).cast("decimal(6,4)"), 2).cast("decimal(18,2)")


def expected_revenue_at_risk(monetary: ColumnOrName, probability: ColumnOrName) -> Column:
    """Monetary value times churn probability, as a double."""
    return _col(monetary).cast("double") * _col(probability).cast("double")


def risk_tier(probability: ColumnOrName, high: float = 0.7, moderate: float = 0.4) -> Column:
    """'high' above ``high``, 'moderate' above ``moderate``, else 'low' (strict)."""
    p = _col(probability)
    return F.when(p > high, "high").when(p > moderate, "moderate").when(p.isNotNull(), "low")


def risk_action(probability: ColumnOrName, high: float = 0.7, moderate: float = 0.4) -> Column:
    """Recommended action for each risk tier."""
    p = _col(probability)
    return (
        F.when(p > high, "retention offer")
        .when(p > moderate, "re-engagement email")
        .when(p.isNotNull(), "no action")
    )


def probability_decimal(probability: ColumnOrName) -> Column:
    """A probability carried as a double, read back as a 12-place decimal.

    Probabilities that were exact decimals before becoming doubles (0.7 stored
    as 0.69999999999999996) compare against exact bin edges and thresholds at
    their intended value.
    """
    return F.round(_col(probability).cast("decimal(30,18)"), 12)
