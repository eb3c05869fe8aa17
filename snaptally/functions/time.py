"""Date and time column expressions.

Stored timestamps are ``timestamp_ntz`` values holding UTC, so the UTC date of
a stamp is just its calendar date.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def processing_day(col: str | Column = "eventProcessingTime") -> Column:
    """UTC calendar day of an arrival stamp (not of the client's eventTime)."""
    return F.to_date(F.col(col) if isinstance(col, str) else col)


def utc_hour(col: str | Column) -> Column:
    """Start of the UTC hour holding the stamp, as timestamp_ntz."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_trunc("hour", c).cast("timestamp_ntz")


def iso_timestamp(col: str | Column) -> Column:
    """UTC ISO-8601 text with three fractional digits and ``Z``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")


def truncate_ms(col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.date_trunc("MILLISECOND", c).cast("timestamp_ntz")


def local_day(col: str | Column, tz: str = "UTC") -> Column:
    """Calendar date of a UTC stamp as seen in zone ``tz``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.to_date(F.convert_timezone(F.lit("UTC"), F.lit(tz), c))


def millis_between(later: str | Column, earlier: str | Column) -> Column:
    """Whole milliseconds from ``earlier`` to ``later`` (negative if reversed)."""
    a = F.col(later) if isinstance(later, str) else later
    b = F.col(earlier) if isinstance(earlier, str) else earlier
    return F.timestamp_diff("MILLISECOND", b, a)
