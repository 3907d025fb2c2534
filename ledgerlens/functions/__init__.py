"""Column expressions shared by the operators."""

from ledgerlens.functions.columns import (
    abs_key,
    col_of,
    day_gap,
    decimal_text,
    float_text,
    lower_label,
    month_start,
    ntz_micros,
    percent_change,
    portfolio_bucket,
    signed_usd_amount,
    to_utc_wallclock,
    utc_day,
)

__all__ = [
    "abs_key",
    "col_of",
    "day_gap",
    "decimal_text",
    "float_text",
    "lower_label",
    "month_start",
    "ntz_micros",
    "percent_change",
    "portfolio_bucket",
    "signed_usd_amount",
    "to_utc_wallclock",
    "utc_day",
]
