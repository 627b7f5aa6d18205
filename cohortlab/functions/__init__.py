"""Column expressions shared by the operators: dates, zones, money, flags, patterns."""

from cohortlab.functions.columns import (
    DOLLARS,
    after_any_flag,
    any_presence_flag,
    ascii_ilike,
    calendar_date,
    calendar_day_diff,
    cents_to_dollars,
    convert_zone,
    month_start,
    presence_flag,
    threshold_flag,
)

__all__ = [
    "DOLLARS",
    "after_any_flag",
    "any_presence_flag",
    "ascii_ilike",
    "calendar_date",
    "calendar_day_diff",
    "cents_to_dollars",
    "convert_zone",
    "month_start",
    "presence_flag",
    "threshold_flag",
]
