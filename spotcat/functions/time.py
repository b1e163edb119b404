"""Time expressions that do not depend on the session time zone.

Instants are stored as zone-less TIMESTAMP_NTZ holding the UTC wall clock, so
every conversion here goes through epoch microseconds instead of the session
zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"

# ISO-8601 instant: date 'T' time, optional fraction, then 'Z' or an offset +HH:MM / -HH:MM.
ISO_INSTANT_PATTERN = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})T([0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)"
    r"(Z|([+-])([0-9]{2}):([0-9]{2}))\z"
)


def utc_wall_clock(ts: Column) -> Column:
    """TIMESTAMP (an instant) to TIMESTAMP_NTZ holding its UTC wall clock."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), F.expr(_EPOCH_NTZ))


def utc_date(ts: Column) -> Column:
    """The UTC date of an instant; much cheaper than going through its wall clock."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86_400).cast("int"))


def epoch_seconds(ts: Column) -> Column:
    """Whole epoch seconds of an instant, rounded down."""
    return F.unix_seconds(ts)


def _pad2(c: Column) -> Column:
    return F.lpad(c.cast("string"), 2, "0")


def year_month(ts: Column) -> Column:
    """'yyyy-MM' of a zone-less timestamp or date."""
    return F.concat(F.lpad(F.year(ts).cast("string"), 4, "0"), F.lit("-"), _pad2(F.month(ts)))


def format_second(ts: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss' text of a zone-less timestamp."""
    return F.concat(F.lpad(F.year(ts).cast("string"), 4, "0"), F.lit("-"), _pad2(F.month(ts)),
                    F.lit("-"), _pad2(F.dayofmonth(ts)), F.lit(" "), _pad2(F.hour(ts)),
                    F.lit(":"), _pad2(F.minute(ts)), F.lit(":"),
                    _pad2(F.floor(F.second(ts))))


def months_before(ts: Column, months: int) -> Column:
    """Calendar subtraction keeping the time of day, clamped to the month's last day."""
    return ts - F.make_ym_interval(F.lit(0), F.lit(months))


ZONE_SUFFIX_PATTERN = r"(Z|[+-][0-9]{2}:[0-9]{2})$"


def parse_iso_instant_utc(text: Column) -> Column:
    """ISO-8601 text with an offset to the instant's UTC wall clock; NULL when invalid.

    The pattern guard keeps the accepted forms strict; Spark's own timestamp
    cast then resolves the offset and rejects dates or times that do not exist.
    """
    instant = F.when(text.rlike(ISO_INSTANT_PATTERN), text.try_cast("timestamp"))
    return utc_wall_clock(instant)


def parse_iso_instant(text: Column) -> tuple[Column, Column, Column]:
    """Parse ISO-8601 text with an offset.

    Returns ``(utc, wall_clock, offset_minutes)``: the instant as a UTC wall
    clock, the written date and time with the offset dropped, and the offset.
    All three are NULL when the text does not match the pattern or names no
    real date or time. Fractions are kept to the microsecond.
    """
    utc = parse_iso_instant_utc(text)
    written = F.regexp_replace(text, ZONE_SUFFIX_PATTERN, "").try_cast("timestamp_ntz")
    wall = F.when(utc.isNotNull(), written)
    offset = F.timestamp_diff("MINUTE", utc, wall).cast("int")
    return utc, wall, offset
