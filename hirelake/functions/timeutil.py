"""Instants and UTC calendar fields that do not depend on the session time
zone. TIMESTAMP values are instants; TIMESTAMP_NTZ values here always hold
UTC wall-clock time."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F



def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_MINUTE = 60_000_000


def instant_micros(ts: Column) -> Column:
    """Microseconds since the epoch of a TIMESTAMP."""
    return F.unix_micros(ts)


def utc_micros(ntz: Column) -> Column:
    """Microseconds since the epoch of a UTC wall-clock TIMESTAMP_NTZ."""
    return F.timestamp_diff("MICROSECOND", _epoch_ntz(), ntz)


def utc_wallclock(ts: Column) -> Column:
    """The UTC wall-clock time (TIMESTAMP_NTZ) of a TIMESTAMP."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), _epoch_ntz())


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a TIMESTAMP."""
    return F.to_date(utc_wallclock(ts))


def utc_month(ts: Column) -> Column:
    """First day of the UTC month of a TIMESTAMP, as a DATE."""
    return F.trunc(utc_date(ts), "month")


def utc_minute(ts: Column) -> Column:
    """A TIMESTAMP truncated to its UTC minute."""
    return F.timestamp_micros(
        F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_MINUTE)) * F.lit(MICROS_PER_MINUTE))
