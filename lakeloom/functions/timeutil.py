"""Time expressions that do not depend on the session time zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def utc_micros(text: str) -> int:
    """Microseconds since 1970-01-01 UTC of an ISO time such as '2024-04-01 00:00'."""
    moment = datetime.fromisoformat(text)
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=timezone.utc)
    delta = moment - datetime(1970, 1, 1, tzinfo=timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def utc_timestamp(text: str) -> Column:
    """A TIMESTAMP literal for an ISO time read as UTC."""
    return F.timestamp_micros(F.lit(utc_micros(text)))


def utc_day_number(ts: Column) -> Column:
    """Days since 1970-01-01 of the UTC date of a timestamp."""
    return F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int")


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(utc_day_number(ts))


def shift_days(ts: Column, days: float) -> Column:
    """A timestamp moved by an exact number of 24-hour days.

    Interval arithmetic on timestamps follows the session time zone's
    calendar (a day across a daylight-saving change lasts 23 or 25 hours);
    this does not.
    """
    return F.timestamp_micros(F.unix_micros(ts) + F.lit(int(round(days * MICROS_PER_DAY))))
