"""Column expressions shared by the operators: parsing, text rules, labels and time."""

from spotcat.functions.text import (
    CURRENCY_MARKS,
    MAX_TEXT_BYTES,
    composite_key,
    fits_text_limit,
    is_price_text,
    parse_price_text,
    strip_currency,
    strip_parenthesised_suffix,
)
from spotcat.functions.time import (
    epoch_seconds,
    format_second,
    months_before,
    parse_iso_instant,
    parse_iso_instant_utc,
    utc_wall_clock,
    year_month,
)
from spotcat.functions.labels import aws_batch_label, azure_batch_label, unit_order_key

__all__ = [
    "CURRENCY_MARKS", "MAX_TEXT_BYTES", "composite_key", "fits_text_limit", "is_price_text",
    "parse_price_text", "strip_currency", "strip_parenthesised_suffix", "epoch_seconds",
    "format_second", "months_before", "parse_iso_instant", "parse_iso_instant_utc", "utc_wall_clock", "year_month",
    "aws_batch_label", "azure_batch_label", "unit_order_key",
]
