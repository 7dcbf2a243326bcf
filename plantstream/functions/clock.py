"""Clocks: event time from the payload, Seoul wall-clock text, calendar keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .json_fields import MAX_EPOCH_MS, MIN_EPOCH_MS

PLANT_TIME_ZONE = "Asia/Seoul"
WALL_CLOCK_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def event_time(has_utc: Column, utc_ms: Column, fallback: Column) -> Column:
    """Payload instant when the message carries one Spark can represent,
    otherwise the fallback clock (normally the arrival time)."""
    in_range = utc_ms.between(F.lit(MIN_EPOCH_MS), F.lit(MAX_EPOCH_MS))
    return F.when(has_utc & in_range, F.timestamp_millis(utc_ms)).otherwise(fallback)


def local_wall_clock(ts: Column, zone: str = PLANT_TIME_ZONE) -> Column:
    """Wall-clock text of instant ``ts`` in ``zone``, six fraction digits, no offset.

    Needs a UTC session time zone (see ``plantstream.session.configure``).
    """
    return F.date_format(F.from_utc_timestamp(ts, zone), WALL_CLOCK_FORMAT)


def local_date(ts: Column, zone: str = PLANT_TIME_ZONE) -> Column:
    """Calendar date of instant ``ts`` in ``zone`` (UTC session)."""
    return F.to_date(F.from_utc_timestamp(ts, zone))


def hour_start(ts: Column) -> Column:
    """Start of the UTC hour holding ``ts``."""
    return F.date_trunc("hour", ts)


def window_start(ts: Column, minutes: int = 60) -> Column:
    """Start of the window of so many minutes, counted from the epoch, that holds ``ts``."""
    length = minutes * 60_000_000
    return F.timestamp_micros(F.unix_micros(ts) - F.pmod(F.unix_micros(ts), F.lit(length)))


def minute_start(ts: Column) -> Column:
    return F.date_trunc("minute", ts)


def epoch_ms(ts: Column) -> Column:
    """Epoch milliseconds of ``ts``, truncated."""
    return F.unix_millis(ts)
