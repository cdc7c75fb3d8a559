"""UTC date and timestamp expressions, all independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_from_unix_date,
    date_sub,
    expr,
    lit,
    pmod,
    substring_index,
    timestamp_add,
    timestamp_micros,
    translate,
    unix_micros,
    weekday,
)

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Components of an ISO 8601 timestamp.
_DATE_PATTERN = r"\A\d{4}-\d\d-\d\d"
_DATETIME_PATTERN = rf"{_DATE_PATTERN}[T ]\d\d:\d\d:\d\d(\.\d+)?"
_UTC_OFFSET_PATTERN = r"(Z|[+-]\d\d(:?\d\d)?)"
# Remaining datetime formats: no separators, a decimal comma, or hour or minute precision.
_ISO_TIMESTAMP_PATTERN = rf"\A(\d{{4}})-?(\d\d)-?(\d\d)[T ](\d\d)(?::?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?)?{_UTC_OFFSET_PATTERN}?\z"


def parse_iso_timestamp(column: str) -> Column:
    """Parse an ISO 8601 string as a timestamp, assuming UTC if it has no offset. Other input returns null.

    The format is validated first, because a plain cast also accepts ``"12:30"`` as a time on the current date.
    """
    trimmed = f"trim(`{column}`)"
    # For example, 20250309T02 becomes 2025-03-09T02::.0 and then 2025-03-09T02:00:00.0.
    with_separators = rf"regexp_replace({trimmed}, r'{_ISO_TIMESTAMP_PATTERN}', r'$1-$2-$3T$4:$5:$6.$7\0$8')"
    zero_filled = f"regexp_replace({with_separators}, ':(?=[:.])', ':00')"
    with_seconds_and_offset = rf"""
        CASE
            WHEN {trimmed} RLIKE r'{_DATETIME_PATTERN}{_UTC_OFFSET_PATTERN}\z' THEN {trimmed}
            WHEN {trimmed} RLIKE r'{_DATETIME_PATTERN}\z' THEN {trimmed} || 'Z'
            WHEN {trimmed} RLIKE r'{_ISO_TIMESTAMP_PATTERN}' THEN regexp_replace({zero_filled}, r'\.\d+\z', '$0Z')
            WHEN {trimmed} RLIKE r'{_DATE_PATTERN}\z' THEN {trimmed} || 'T00:00:00Z'
        END
    """
    return expr(with_seconds_and_offset).try_cast("timestamp")


def format_iso_seconds(timestamp_ntz: Column) -> Column:
    """Format a UTC ``timestamp_ntz`` as a string like ``1998-10-03T00:00:00+00:00``."""
    truncated = substring_index(timestamp_ntz.cast("string"), ".", 1)
    return concat(translate(truncated, " ", "T"), lit("+00:00"))


def to_utc_ntz(timestamp: Column | str) -> Column:
    """Convert a timestamp to a ``timestamp_ntz`` in UTC."""
    return timestamp_add(
        "MICROSECOND", unix_micros(timestamp), lit("1970-01-01").cast("timestamp_ntz")
    )


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)


def add_duration(timestamp: Column | str, duration: timedelta) -> Column:
    """Add a fixed duration to a timestamp, unaffected by daylight saving transitions."""
    return timestamp_micros(unix_micros(timestamp) + to_micros(duration))


def to_period_index(timestamp: Column | str, period: timedelta) -> Column:
    """Return the index of the fixed-length period containing the timestamp, counted from the Unix epoch."""
    epoch_micros = unix_micros(timestamp)
    period_micros = lit(to_micros(period)).cast("long")
    return call_function(
        "div", epoch_micros - pmod(epoch_micros, period_micros), period_micros
    )


def period_start(period_index: Column, period: timedelta) -> Column:
    return timestamp_micros(period_index * to_micros(period))


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(to_period_index(timestamp, DAY).cast("int"))


def utc_week_start(timestamp: Column | str) -> Column:
    """Return the Monday of the timestamp's week in UTC."""
    date = utc_date(timestamp)
    return date_sub(date, weekday(date))
