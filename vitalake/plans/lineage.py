"""Lineage columns added at each layer, and the instants they are built from."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalake.functions.parsing import date_of_instant

INGESTED_AT = "ingested_at"
INGEST_DATE = "ingest_date"
LOADED_AT = "loaded_at"


def utc(at: dt.datetime | None) -> dt.datetime:
    """`at` as an aware UTC instant; now (to the second) when None, naive values read as UTC."""
    if at is None:
        return dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    return at.replace(tzinfo=dt.timezone.utc) if at.tzinfo is None else at.astimezone(dt.timezone.utc)


def epoch_micros(at: dt.datetime) -> int:
    """Microseconds since the Unix epoch of an instant (naive values read as UTC)."""
    return (utc(at) - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)


def instant(at: dt.datetime) -> Column:
    """A timestamp literal for an instant, independent of the session time zone."""
    return F.timestamp_micros(F.lit(epoch_micros(at)))


def utc_date_of(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return date_of_instant(ts)


def add_bronze_lineage(df: DataFrame, at: dt.datetime) -> DataFrame:
    """Add the load instant and its UTC date (the bronze partition column)."""
    a = utc(at)
    return df.withColumns({INGESTED_AT: instant(a), INGEST_DATE: F.lit(a.date())})


def stamp_load_time(df: DataFrame, at: dt.datetime | Column) -> DataFrame:
    """Add the silver load time ``loaded_at``."""
    return df.withColumn(LOADED_AT, at if isinstance(at, Column) else instant(at))
