"""Display strings for headline KPIs.

Money is shown as pounds with thousands separators and no decimals; shares as
percentages with one decimal. Both round half to even on the exact value of the
double, the way Python's formatting does.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from churnwise.functions.rules import ColumnOrName, _col


def _half_even(value: Column, places: int) -> Column:
    # A double converts exactly to a decimal with enough places; bround then
    # rounds half to even on that exact value.
    return F.bround(value.cast("double").cast("decimal(38,20)"), places)


def format_count(value: ColumnOrName) -> Column:
    """An integer with comma thousands separators."""
    return F.format_number(_col(value).cast("bigint"), 0)


def format_money(value: ColumnOrName, symbol: str = "£") -> Column:
    """Currency symbol then the amount rounded to whole units, with separators."""
    return F.concat(F.lit(symbol), F.format_number(_half_even(_col(value), 0), 0))


def format_percent(share: ColumnOrName) -> Column:
    """100 x share (a double product) with one decimal and a percent sign.

    Up to 100%, the double is scaled by a power of two to a whole number, which loses
    nothing, and rounded half to even in whole numbers.
    """
    value = _col(share).cast("double") * 100.0
    scale = 1 << 56
    whole = F.abs(F.when(F.abs(value) <= 100, value) * float(scale)).cast("bigint")
    tenths = (whole % scale) * 10
    kept, rest = F.shiftright(tenths, 56), tenths % scale
    up = (rest > scale // 2) | ((rest == scale // 2) & (kept % 2 == 1))
    exact = (F.shiftright(whole, 56) * 10 + kept + up.cast("int")) * F.signum(value).cast("int")
    pct = F.coalesce((exact / 10).cast("decimal(38,1)"), _half_even(value, 1).cast("decimal(38,1)"))
    return F.concat(pct.cast("string"), F.lit("%"))
