"""Column expressions shared by the bar jobs (all JVM-side, no Python UDFs)."""

from barlake.functions.parse import (
    clean_ticker,
    nan_to_null,
    parse_bar_date,
    parse_price_text,
    parse_volume_text,
    whole_double_to_long,
    utc_date,
    ticker_from_file_name,
)
from barlake.functions.returns import forward_log_return, deadzone_label

__all__ = [
    "clean_ticker",
    "nan_to_null",
    "parse_bar_date",
    "parse_price_text",
    "parse_volume_text",
    "whole_double_to_long",
    "utc_date",
    "ticker_from_file_name",
    "forward_log_return",
    "deadzone_label",
]
