"""Text rules: byte limits, price text, currency marks and composite labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spotcat.schemas import PRICE

# Warehouse text columns hold at most this many UTF-8 bytes.
MAX_TEXT_BYTES = 100

# Currency marks that list prices may carry at either end; the number is USD whatever the mark.
CURRENCY_MARKS = "$€£¥₣₹"

# A price is plain digits, optionally a point and one to six decimals.
PRICE_TEXT_PATTERN = r"^[0-9]+(\.[0-9]{1,6})?\z"


def fits_text_limit(col: Column, limit: int = MAX_TEXT_BYTES) -> Column:
    """True when the text is at most ``limit`` UTF-8 bytes (NULL stays NULL)."""
    return F.octet_length(col) <= F.lit(limit)


def is_price_text(col: Column) -> Column:
    """True when the text is a plain decimal price with at most six decimals."""
    return col.rlike(PRICE_TEXT_PATTERN)


def parse_price_text(col: Column) -> Column:
    """Price text to DECIMAL(18,6); NULL unless :func:`is_price_text` holds and it fits."""
    return F.when(is_price_text(col), col.try_cast(PRICE))


def strip_currency(col: Column) -> Column:
    """Remove every leading and trailing currency mark."""
    return F.btrim(col, F.lit(CURRENCY_MARKS))


def strip_parenthesised_suffix(col: Column) -> Column:
    """Drop one trailing `` (...)`` suffix: 'Linux/UNIX (Isolated Net)' -> 'Linux/UNIX'."""
    return F.regexp_replace(col, r" \([^()]*\)$", "")


def composite_key(*cols: Column) -> Column:
    """Dash-joined label of the parts; NULL when any part is NULL (unlike concat_ws)."""
    parts = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit("-"))
        parts.append(c.cast("string"))
    return F.concat(*parts)
