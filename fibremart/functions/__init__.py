"""Column expressions shared by the jobs: calendar, business days, ratios and business labels."""

from fibremart.functions.dates import (
    CALENDAR_START,
    add_business_days,
    business_day_index,
    business_days_between,
    calendar_end,
    calendar_parts,
    in_calendar,
    month_key,
    subtract_business_days,
    whole_months,
)
from fibremart.functions.rules import (
    amount_category,
    box_tier,
    geographic_zone,
    nps_category,
    pct,
    rating_category,
    simplified_payment_type,
    standardized_model,
    value_segment,
)

__all__ = [
    "CALENDAR_START",
    "add_business_days",
    "amount_category",
    "box_tier",
    "business_day_index",
    "business_days_between",
    "calendar_end",
    "calendar_parts",
    "geographic_zone",
    "in_calendar",
    "month_key",
    "nps_category",
    "pct",
    "rating_category",
    "simplified_payment_type",
    "standardized_model",
    "subtract_business_days",
    "value_segment",
    "whole_months",
]
