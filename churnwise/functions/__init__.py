"""Column expressions: business rules, date arithmetic and display formats."""

from churnwise.functions.formatting import format_count, format_money, format_percent
from churnwise.functions.rules import (
    behaviour_segment,
    calendar_days,
    campaign_segment,
    combined_score,
    elapsed_days,
    expected_revenue_at_risk,
    flat_revenue_at_risk,
    is_return,
    is_sale,
    line_revenue,
    month_index,
    month_label,
    month_start,
    ntile_of_rank,
    probability_decimal,
    quintile_segment,
    return_value,
    risk_action,
    risk_tier,
    season,
    ts_literal,
)

__all__ = [
    "behaviour_segment",
    "calendar_days",
    "campaign_segment",
    "combined_score",
    "elapsed_days",
    "expected_revenue_at_risk",
    "flat_revenue_at_risk",
    "format_count",
    "format_money",
    "format_percent",
    "is_return",
    "is_sale",
    "line_revenue",
    "month_index",
    "month_label",
    "month_start",
    "ntile_of_rank",
    "probability_decimal",
    "quintile_segment",
    "return_value",
    "risk_action",
    "risk_tier",
    "season",
    "ts_literal",
]
