"""Parse, format and bucket timestamps in UTC, regardless of the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

QUARTER_HOUR = timedelta(minutes=15)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Date formats: "Sat Feb 29 08:05:00 +0530 2020" in feed files, "2020-02-29 02:35:00.000000" in messages.
_FEED_DATE_REGEX = (
    r"\A[A-Za-z]{3} [A-Z][a-z]{2} \d\d \d\d:\d\d:\d\d [+-]\d{4} (?!0000)\d{4}\z"
)
_FEED_DATE_FORMAT_NO_WEEKDAY = "MMM dd HH:mm:ss Z yyyy"
_MESSAGE_DATE_REGEX = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{6}\z"


def parse_feed_date(text: Column) -> Column:
    """Parse a feed date as a timestamp, applying its UTC offset and ignoring its weekday; null if invalid."""
    return F.when(
        text.rlike(_FEED_DATE_REGEX),
        F.try_to_timestamp(text.substr(5, 26), F.lit(_FEED_DATE_FORMAT_NO_WEEKDAY)),
    )


def parse_message_date(text: Column) -> Column:
    """Parse a message date as a UTC timestamp; null if invalid."""
    return F.when(
        text.rlike(_MESSAGE_DATE_REGEX),
        F.concat(text, F.lit("Z")).try_cast("timestamp"),
    )


def format_message_date(instant: Column | str) -> Column:
    """Format a timestamp as a UTC string in the message date format."""
    micros = F.pmod(F.unix_micros(instant), F.lit(1_000_000))
    utc_datetime = F.timestamp_add(
        "SECOND", F.unix_seconds(instant), F.lit("1970-01-01").cast("timestamp_ntz")
    )
    return F.concat(
        utc_datetime.cast("string"), F.lit("."), F.lpad(micros.cast("string"), 6, "0")
    )


def to_micros(length: timedelta) -> int:
    """Convert a duration to microseconds."""
    return length // timedelta(microseconds=1)


def to_interval_string(length: timedelta) -> str:
    """Format a duration as an interval string for Spark windows and watermarks."""
    return f"{to_micros(length)} microseconds"


def floor_div(value: Column, divisor: int) -> Column:
    """Divide using exact integer arithmetic, rounding towards negative infinity."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def period_number(instant: Column | str, length: timedelta) -> Column:
    """Return the number of whole periods of ``length`` from the epoch to a timestamp; negative before 1970."""
    return floor_div(F.unix_micros(instant), to_micros(length))


def start_of_period(period_index: Column, length: timedelta) -> Column:
    """Return the start timestamp of the period at ``period_index``, counted from the epoch."""
    return F.timestamp_micros(period_index.cast("bigint") * to_micros(length))


def floor_time(instant: Column | str, length: timedelta) -> Column:
    """Truncate a timestamp to the start of its epoch-aligned period of ``length``."""
    return start_of_period(period_number(instant, length), length)


def utc_day(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_number(instant, DAY).cast("int"))


def start_of_day(day: Column) -> Column:
    """Return the timestamp of UTC midnight at the start of a date."""
    return start_of_period(F.unix_date(day), DAY)


def period_of_day(instant: Column | str, length: timedelta) -> Column:
    """Return the zero-based index of a timestamp's period of ``length`` within its UTC day."""
    return F.pmod(period_number(instant, length), F.lit(DAY // length))
