"""Strict parsing of business dates and times delivered as text.

Feeds deliver dates as ``YYYY-MM-DD`` and instants as ``YYYY-MM-DDTHH:MM:SSZ``
(UTC).  A value is valid only when it has exactly that shape (ASCII digits,
nothing around it) and names a real calendar date and time of day; anything
else parses to null instead of raising, so one bad cell never fails a job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shapes of valid text, anchored at the very end (\z) so that a trailing
# line feed does not slip through as Java's `$` would allow.
DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
UTC_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"

DATE_PATTERN = "yyyy-MM-dd"
# `X` reads the trailing `Z` as the UTC offset, so the instant does not
# depend on the session time zone.
UTC_TIME_PATTERN = "yyyy-MM-dd'T'HH:mm:ssX"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c: str | Column) -> Column:
    """Date of a ``YYYY-MM-DD`` text, or null when it is not a valid calendar date."""
    c = _col(c)
    return F.when(c.rlike(DATE_SHAPE), F.try_to_date(c, DATE_PATTERN))


def parse_utc_time(c: str | Column) -> Column:
    """Timestamp of a ``YYYY-MM-DDTHH:MM:SSZ`` text, or null when it is not a valid UTC instant."""
    c = _col(c)
    return F.when(c.rlike(UTC_TIME_SHAPE), F.try_to_timestamp(c, F.lit(UTC_TIME_PATTERN)))


def date_of_instant(ts: Column) -> Column:
    """UTC calendar date of a timestamp, computed from epoch seconds (independent of the session zone)."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86_400)).cast("int"))


def utc_date(c: str | Column) -> Column:
    """UTC calendar date of a valid instant text; null otherwise (the text is parsed once)."""
    return date_of_instant(parse_utc_time(c))


def utc_year(c: str | Column) -> Column:
    """Calendar year (UTC) of a valid instant text as int; null otherwise."""
    return F.year(utc_date(c)).cast("int")


def date_key(d: Column) -> Column:
    """``yyyymmdd`` integer key of a date column, -1 when the date is null."""
    return F.coalesce(
        (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int"), F.lit(-1).cast("int")
    )


def is_valid_date(c: str | Column) -> Column:
    """True for a valid ``YYYY-MM-DD`` calendar date text."""
    return parse_date(c).isNotNull()


def is_valid_utc_time(c: str | Column) -> Column:
    """True for a valid ``YYYY-MM-DDTHH:MM:SSZ`` instant text."""
    return parse_utc_time(c).isNotNull()
