"""Epoch-based time arithmetic that is independent of the host and session time zones."""

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = 3600
DAY = 86400

# Supported range in epoch milliseconds: the start of year 1 through the end of year 9999.
EARLIEST_MS = -62_135_596_800_000
LATEST_MS = 253_402_300_799_999


def utc_midnight(day: date) -> datetime:
    """Return midnight UTC on the given date."""
    return datetime.combine(day, time.min, timezone.utc)


def epoch_seconds(day: date) -> int:
    """Return midnight UTC on the given date as epoch seconds."""
    return int(utc_midnight(day).timestamp())


def timestamp_literal(dt: datetime) -> Column:
    """Build a timestamp literal, treating a naive datetime as UTC."""
    return F.lit(_ensure_timezone(dt))


def epoch_millis(dt: datetime) -> int:
    """Convert a datetime to epoch milliseconds, rounding up."""
    return -(
        (utc_midnight(date(1970, 1, 1)) - _ensure_timezone(dt))
        // timedelta(milliseconds=1)
    )


def _ensure_timezone(dt: datetime) -> datetime:
    return dt if dt.tzinfo else dt.replace(tzinfo=timezone.utc)


def period_index(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the number of periods from the epoch to the timestamp, rounded down."""
    return F.floor(F.unix_seconds(timestamp) / period_seconds)


def period_start(timestamp: Column | str, period_seconds: int) -> Column:
    """Round a timestamp down to the start of its epoch-aligned period."""
    return F.timestamp_seconds(period_index(timestamp, period_seconds) * period_seconds)


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def hour_of_day(timestamp: Column | str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return F.pmod(period_index(timestamp, HOUR), 24).cast("int")


def day_start(day: Column | str) -> Column:
    """Convert a date column to a timestamp at midnight UTC."""
    return F.timestamp_seconds(F.unix_date(day).cast("long") * DAY)


def in_day_range(timestamp: str, start_day: date, num_days: int = 1) -> Column:
    """Build a range filter for `num_days` UTC days from `start_day` that supports pushdown."""
    start, end = (
        F.timestamp_seconds(F.lit(epoch_seconds(start_day) + n * DAY))
        for n in (0, num_days)
    )
    return (F.col(timestamp) >= start) & (F.col(timestamp) < end)


def is_valid_epoch_millis(time_ms: Column) -> Column:
    """Check whether epoch milliseconds fall within the years 1 to 9999."""
    return time_ms.between(EARLIEST_MS, LATEST_MS)


def truncate_to_seconds(time_ms: Column) -> Column:
    """Truncate epoch milliseconds toward zero to a whole-second timestamp; null if out of range."""
    seconds = F.call_function("div", time_ms, F.lit(1000))
    return F.when(is_valid_epoch_millis(time_ms), F.timestamp_seconds(seconds))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the whole seconds elapsed from `start` to `end`."""
    return F.unix_seconds(end) - F.unix_seconds(start)


def local_day(timestamp: Column | str, zone: str) -> Column:
    """Return the date of a timestamp in the given time zone."""
    return utc_day(F.from_utc_timestamp(timestamp, zone))


def format_with_offset(timestamp: Column | str, zone: str = "UTC") -> Column:
    """Format a timestamp like '2018-06-01 06:05:09-02:30', using 'Z' for a zero offset.

    Avoids `date_format`, which always uses the session time zone.
    """
    local_time = F.from_utc_timestamp(timestamp, zone)
    second_of_day = F.pmod(F.unix_seconds(local_time), DAY)
    offset = seconds_between(timestamp, local_time)
    sign = F.when(offset < 0, "-").otherwise("+")
    return F.concat(
        utc_day(local_time).cast("string"),
        F.lit(" "),
        _format_hours_and_minutes(second_of_day),
        F.lit(":"),
        _pad_two_digits(second_of_day % 60),
        F.when(offset == 0, "Z").otherwise(
            F.concat(sign, _format_hours_and_minutes(F.abs(offset)))
        ),
    )


def _format_hours_and_minutes(seconds: Column) -> Column:
    return F.concat(
        _pad_two_digits(seconds / HOUR),
        F.lit(":"),
        _pad_two_digits(seconds % HOUR / 60),
    )


def _pad_two_digits(number: Column) -> Column:
    return F.lpad(F.floor(number).cast("string"), 2, "0")


_DATETIME_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_UTC_OFFSET_PATTERN = r"(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))"


def parse_text_with_offset(text: Column) -> Column:
    """Parse the output of `format_with_offset`; null for other formats or invalid dates."""
    return F.when(
        text.rlike(rf"\A{_DATETIME_PATTERN}{_UTC_OFFSET_PATTERN}\z"),
        text.try_cast("timestamp"),
    )


def parse_utc_millis_text(text: Column) -> Column:
    """Epoch milliseconds of UTC text such as '2018-06-01 08:35:09.120'; null for anything else."""
    parsed = F.concat(text, F.lit("Z")).try_cast("timestamp")
    return F.when(
        text.rlike(rf"\A{_DATETIME_PATTERN}\.\d{{3}}\z"), F.unix_millis(parsed)
    )


def parse_timestamp(text: Column) -> Column:
    """Parse a timestamp string, assuming UTC if it has no zone. Raise on invalid non-null input."""
    is_naive = text.rlike(r"\A[\d-]+[ T][\d:.]+\z")
    parsed = (
        F.when(is_naive, F.concat(text, F.lit("Z")))
        .otherwise(text)
        .try_cast("timestamp")
    )
    parse_error = F.raise_error(F.concat(F.lit("not a time: "), text))
    return F.when(text.isNotNull(), F.coalesce(parsed, parse_error))


def parse_date_prefix(column: str) -> Column:
    """Parse the leading date of a timestamp string, ignoring its zone; null if there is none."""
    has_date_prefix = F.col(column).rlike(r"\A(?!0000)\d{4}-\d\d-\d\d([ T]|\z)")
    return F.when(has_date_prefix, F.substring(column, 1, 10).try_cast("date"))
