"""Strict parsing of unvalidated date strings, independent of the session's time zone and parser."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, expr, length, lit, unix_micros, when

_COMPACT_DATE_PATTERN = r"\A(?!0000)[0-9]{8}\z"
_PARTIAL_DATE_PATTERN = r"\A(?!0000)[0-9]{4}(-[0-9]{2}){0,2}\z"


def parse_compact_date(text: Column) -> Column:
    """Parse a date in exactly ``yyyyMMdd`` format; return null for any other input."""
    iso_date = concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return when(text.rlike(_COMPACT_DATE_PATTERN), iso_date.try_cast("date"))


def parse_partial_date(text: Column) -> Column:
    """Parse ``yyyy``, ``yyyy-MM`` or ``yyyy-MM-dd`` to the period's first day; null if invalid."""
    return when(text.rlike(_PARTIAL_DATE_PATTERN), text.try_cast("date"))


def date_precision(text: Column) -> Column:
    """Classify a date string's precision as day, month, year, missing or invalid."""
    return (
        when(text.isNull(), "missing")
        .when(parse_partial_date(text).isNull(), "invalid")
        .when(length(text) == len("yyyy"), "year")
        .when(length(text) == len("yyyy-MM"), "month")
        .otherwise("day")
    )


def timestamp_ntz_literal(text: str | None) -> Column:
    """Build a TIMESTAMP_NTZ literal. A Python datetime would be read in the system time zone."""
    return lit(text).cast("timestamp_ntz")


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a timezone-aware timestamp to TIMESTAMP_NTZ in UTC, as stored in the lake."""
    since_epoch = expr("INTERVAL 1 MICROSECOND") * unix_micros(timestamp)
    return timestamp_ntz_literal("1970-01-01") + since_epoch


def utc_now() -> Column:
    """Return the current UTC time as a literal, so task retries and related writes share it."""
    return timestamp_ntz_literal(
        datetime.now(timezone.utc).replace(tzinfo=None).isoformat()
    )
