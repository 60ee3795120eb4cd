"""UTC time helpers based on epoch microseconds, so results never depend on the session or system time zone."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickwright.functions.numbers import floor_div

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
MICROSECOND = timedelta(microseconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# JSON and CSV writer options that preserve microsecond precision and mark timestamps as UTC.
ISO_TIMESTAMPS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}

_FIRST_MICROS, _LAST_MICROS = (
    (bound - datetime(1970, 1, 1)) // MICROSECOND
    for bound in (datetime.min, datetime.max)
)
_HOUR_AND_MINUTE = r"(?:[01]\d|2[0-3]):[0-5]\d"
_ISO_PATTERN = rf"\A(?!0000)\d{{4}}-\d\d-\d\d[T ]{_HOUR_AND_MINUTE}:[0-5]\d(?:\.\d++)?(?:Z|[+-]{_HOUR_AND_MINUTE})?\z"


def micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // MICROSECOND


def as_utc(instant: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC."""
    return (
        instant.astimezone(timezone.utc)
        if instant.tzinfo
        else instant.replace(tzinfo=timezone.utc)
    )


def epoch_micros(instant: datetime) -> int:
    """Convert a datetime to microseconds since the Unix epoch."""
    return micros(as_utc(instant) - EPOCH)


def from_epoch_micros(value: int | None) -> datetime | None:
    """Convert epoch microseconds to a UTC datetime, clamped to the supported datetime range."""
    return (
        None
        if value is None
        else EPOCH + min(max(value, _FIRST_MICROS), _LAST_MICROS) * MICROSECOND
    )


def add_clamped(instant: datetime, duration: timedelta) -> datetime:
    """Add `duration` to a datetime, clamping the result so sentinel dates such as 0001-01-01 cannot overflow."""
    return from_epoch_micros(epoch_micros(instant) + micros(duration))


def hour_start(epoch_hour: int) -> datetime:
    """Convert hours since the epoch to the UTC datetime at the start of that hour."""
    return from_epoch_micros(epoch_hour * micros(HOUR))


def now() -> datetime:
    """Return the current UTC time."""
    return datetime.now(timezone.utc)


def at(instant: datetime) -> Column:
    """Convert a datetime to a timestamp literal."""
    return F.timestamp_micros(F.lit(epoch_micros(instant)))


def shift_time(time: Column | str, duration: timedelta) -> Column:
    """Add `duration` to a timestamp column."""
    return F.timestamp_micros(F.unix_micros(time) + micros(duration))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return `end` minus `start` in microseconds."""
    return F.unix_micros(end) - F.unix_micros(start)


def floor_slot_number(time: Column | str, slot_width: timedelta) -> Column:
    """Return the epoch-based index of the fixed-width time slot containing `time`."""
    return floor_div(F.unix_micros(time), micros(slot_width))


def ceil_slot_number(time: Column | str, slot_width: timedelta) -> Column:
    """Return the index of the first time slot starting at or after `time`."""
    return floor_div(F.unix_micros(time) + (micros(slot_width) - 1), micros(slot_width))


def slot_start(slot_number: Column, slot_width: timedelta) -> Column:
    """Return the start timestamp of the given time slot."""
    return F.timestamp_micros(slot_number * micros(slot_width))


def floor_time(time: Column | str, slot_width: timedelta) -> Column:
    """Round `time` down to the start of its time slot."""
    time_micros = F.unix_micros(time)
    return F.timestamp_micros(
        time_micros - F.pmod(time_micros, F.lit(micros(slot_width)))
    )


def utc_date(time: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(floor_slot_number(time, DAY).cast("int"))


def utc_hour(time: Column | str) -> Column:
    """Format a timestamp's UTC hour as YYYY-MM-DD_HH."""
    hour = F.pmod(floor_slot_number(time, HOUR), DAY // HOUR)
    return F.concat(utc_date(time).cast("string"), F.lit("_"), F.lpad(hour, 2, "0"))


def month_label(date_col: Column, separator: str) -> Column:
    """Format a date as its zero-padded year and month, joined by `separator`."""
    return F.concat(
        F.lpad(F.year(date_col), 4, "0"),
        F.lit(separator),
        F.lpad(F.month(date_col), 2, "0"),
    )


def utc_month(time: Column | str) -> Column:
    """Format a timestamp's UTC month as YYYY_MM."""
    return month_label(utc_date(time), "_")


def parse_iso(text: Column) -> Column:
    """Parse a full ISO-8601 timestamp, truncated to microseconds. Return null for invalid input.

    Timestamps without an offset are treated as UTC, and the result must fall in the years 1 to 9999. A plain cast
    would accept a bare year, apply the session time zone and reject offsets beyond 18 hours.
    """
    offset_sign = F.substring(text, -6, 1)
    local_time = F.concat(F.left(text, F.length(text) - 6), F.lit("Z")).try_cast(
        "timestamp"
    )
    offset_minutes = F.substring(text, -5, 2).try_cast("bigint") * 60 + F.substring(
        text, -2, 2
    ).try_cast("bigint")
    utc_micros = F.unix_micros(local_time) - F.when(
        offset_sign == "-", -offset_minutes
    ).otherwise(offset_minutes) * micros(MINUTE)
    return (
        F.when(~text.rlike(_ISO_PATTERN), None)
        .when(text.endswith("Z"), text.try_cast("timestamp"))
        .when(
            offset_sign.isin("+", "-"),
            F.when(
                utc_micros.between(_FIRST_MICROS, _LAST_MICROS),
                F.timestamp_micros(utc_micros),
            ),
        )
        .otherwise(F.concat(text, F.lit("Z")).try_cast("timestamp"))
    )
