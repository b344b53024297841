"""UTC calendar arithmetic that gives the same answer in every session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    month,
    pmod,
    rpad,
    timestamp_add,
    timestamp_diff,
    timestamp_micros,
    translate,
    unix_micros,
    when,
    year,
)

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# The UTC hour at which features are rebuilt and the model is retrained.
NIGHTLY_HOUR = 2

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def now() -> datetime:
    return datetime.now(timezone.utc)


def as_utc(moment: datetime) -> datetime:
    """The same moment in UTC; one without a zone is taken to be in UTC already."""
    if moment.tzinfo is None:
        return moment.replace(tzinfo=timezone.utc)
    return moment.astimezone(timezone.utc)


def to_micros(moment: datetime) -> int:
    return (as_utc(moment) - _EPOCH) // timedelta(microseconds=1)


def from_micros(micros: int) -> datetime:
    return _EPOCH + timedelta(microseconds=micros)


def timestamp_literal(moment: datetime) -> Column:
    """A timestamp literal."""
    return timestamp_micros(lit(to_micros(moment)))


def ntz_to_utc_timestamp(zoneless: Column | str) -> Column:
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_micros(timestamp_diff("MICROSECOND", epoch, zoneless))


def floor_div(number: Column, divisor: int) -> Column:
    """Integer division that rounds down and never passes through a double."""
    return call_function("div", number - pmod(number, divisor), lit(divisor))


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(
        floor_div(unix_micros(timestamp), MICROS_PER_DAY).cast("int")
    )


def utc_month(timestamp: Column | str) -> Column:
    """The month as the number YYYYMM."""
    day = utc_date(timestamp)
    return year(day) * 100 + month(day)


def utc_hour_start(timestamp: Column | str) -> Column:
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, MICROS_PER_HOUR))


def format_iso_timestamp(timestamp: Column | str) -> Column:
    """YYYY-MM-DDThh:mm:ss.ffffff in UTC, without the fraction when it is zero."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    wall_clock = timestamp_add("MICROSECOND", unix_micros(timestamp), epoch).cast(
        "string"
    )
    text = translate(wall_clock, " ", "T")
    has_fraction = pmod(unix_micros(timestamp), MICROS_PER_SECOND) != 0
    full_width = len("YYYY-MM-DDThh:mm:ss.ffffff")
    return when(has_fraction, rpad(text, full_width, "0")).otherwise(text)
