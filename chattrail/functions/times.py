"""Reading and showing times. Nothing here depends on the machine's or the session's time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    from_utc_timestamp,
    get,
    lit,
    overlay,
    pmod,
    regexp_extract,
    replace,
    rpad,
    split,
    substring,
    timestamp_add,
    timestamp_micros,
    unix_micros,
    when,
)

from chattrail.vocabulary import LOCAL_ZONE

HALF_HOUR = timedelta(minutes=30)

_DATETIME_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d"
_UTC_OFFSET_PATTERN = r"Z|[+-]\d\d(?::?\d\d)?"


def parse_timestamp(text: Column) -> Column:
    """An ISO 8601 date and time, in UTC unless it has an offset; null for anything else."""
    clock = rf"\A{_DATETIME_PATTERN}(?:\.\d+)?"
    has_zone = text.rlike(rf"{clock}(?:{_UTC_OFFSET_PATTERN})\z")
    lacks_zone = text.rlike(rf"{clock}\z")
    return (
        when(has_zone, text)
        .when(lacks_zone, concat(text, lit("Z")))
        .try_cast("timestamp")
    )


def parse_legacy_timestamp(text: Column) -> Column:
    """The older reading of a time: only 23 characters count, so an offset is lost and UTC assumed."""
    head = substring(replace(text, lit("Z")), 1, 23)
    readable = regexp_extract(head, rf"\A{_DATETIME_PATTERN}(?:\.\d+\z|(?=\.)|\z)", 0)
    return concat(readable, lit("Z")).try_cast("timestamp")


def _to_utc_ntz(instant: Column) -> Column:
    return timestamp_add(
        "MICROSECOND", unix_micros(instant), lit("1970-01-01").cast("timestamp_ntz")
    )


def utc_text(instant: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` in UTC, with a fraction only as long as it needs to be."""
    return _to_utc_ntz(instant).cast("string")


def utc_date(instant: Column) -> Column:
    return _to_utc_ntz(instant).cast("date")


def to_local_ntz(instant: Column, zone: str = LOCAL_ZONE) -> Column:
    """What a wall clock in ``zone`` shows, as a timestamp without time zone."""
    return _to_utc_ntz(from_utc_timestamp(instant, zone))


def local_day(instant: Column, zone: str = LOCAL_ZONE) -> Column:
    """The local date as ``yyyy-MM-dd``."""
    return to_local_ntz(instant, zone).cast("date").cast("string")


def format_local_timestamp(instant: Column, zone: str = LOCAL_ZONE) -> Column:
    """The local time as ``yyyy-MM-dd HH:mm:ss.SSS``, cut rather than rounded."""
    shortest = to_local_ntz(instant, zone).cast("string")
    return rpad(overlay(shortest, lit("."), 20), 23, "0")


def half_hour_label(instant: Column, zone: str = LOCAL_ZONE) -> Column:
    """The local half hour as ``HH:00`` or ``HH:30``."""
    labels = " ".join(
        f"{hour:02}:{minute:02}" for hour in range(24) for minute in (0, 30)
    )
    of_day = pmod(period_number(from_utc_timestamp(instant, zone), HALF_HOUR), lit(48))
    return get(split(lit(labels), " "), of_day.cast("int"))


def to_micros(length: timedelta) -> int:
    return length // timedelta(microseconds=1)


def floor_divide(number: Column, divisor: int) -> Column:
    """Integer division that rounds down, exact over the whole 64-bit range."""
    return call_function("div", number - pmod(number, lit(divisor)), lit(divisor))


def period_number(instant: Column, length: timedelta) -> Column:
    """Which period of the given length, counted from 1970, an instant lies in."""
    return floor_divide(unix_micros(instant), to_micros(length))


def period_start(number: Column, length: timedelta) -> Column:
    """The inverse of ``period_number``."""
    return timestamp_micros(number.cast("bigint") * to_micros(length))


def elapsed_micros(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)


def elapsed_ms(start: Column | str, end: Column | str) -> Column:
    """Milliseconds from ``start`` to ``end``, rounded down also when negative."""
    return floor_divide(elapsed_micros(start, end), 1000)
