"""Date, timestamp and duration helpers.

All calculations use epoch time, so results do not depend on the system or Spark session time zone, and a one-day
holdout is always 24 hours, even across a daylight saving time transition.
"""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    from_utc_timestamp,
    lit,
    lpad,
    pmod,
    sequence,
    timestamp_micros,
    transform,
    unix_date,
    unix_micros,
    unix_seconds,
    weekday,
)

MICROSECOND = timedelta(microseconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

# Regular trading hours: Monday to Friday, 09:30 through 16:00 in exchange local time.
EXCHANGE_ZONE = "America/New_York"
OPENING_MINUTE = 570
CLOSING_MINUTE = 960
FRIDAY = 4


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // MICROSECOND


def to_interval_string(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark time windows and watermarks."""
    return f"{to_micros(duration)} microseconds"


def from_epoch_micros(epoch_micros: int | None) -> datetime | None:
    """Convert a collected `unix_micros` value to a UTC datetime."""
    return None if epoch_micros is None else EPOCH + epoch_micros * MICROSECOND


def start_of_day(day: date) -> datetime:
    """Return midnight UTC at the start of the given date."""
    return datetime.combine(day, time(), UTC)


def shift_timestamp(ts: Column | str, offset: timedelta) -> Column:
    """Add `offset`, which may be negative, to a timestamp."""
    return timestamp_micros(unix_micros(ts) + to_micros(offset))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from `start` to `end`."""
    return unix_micros(end) - unix_micros(start)


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of minutes from `start` to `end`, rounded down."""
    return floor(micros_between(start, end) / to_micros(MINUTE)).cast("int")


def bucket_start(ts: Column | str, width: timedelta) -> Column:
    """Floor `ts` to the start of its time bucket of the given width. Buckets are aligned to midnight UTC."""
    epoch_micros = unix_micros(ts)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, lit(to_micros(width))))


def utc_date(ts: Column | str) -> Column:
    """Return the calendar date in UTC."""
    return date_from_unix_date(floor(unix_seconds(ts) / SECONDS_PER_DAY).cast("int"))


def format_utc_hour(ts: Column | str) -> Column:
    """Format a timestamp as its UTC date and hour, such as `2024-03-07-14h`."""
    hour = floor(pmod(unix_seconds(ts), lit(SECONDS_PER_DAY)) / SECONDS_PER_HOUR)
    return concat(
        utc_date(ts).cast("string"),
        lit("-"),
        lpad(hour.cast("string"), 2, "0"),
        lit("h"),
    )


def date_sequence(start_date: Column | str, end_date: Column | str) -> Column:
    """Return an array of all dates from `start_date` to `end_date`, inclusive."""
    return transform(
        sequence(unix_date(start_date), unix_date(end_date)),
        lambda day: date_from_unix_date(day),
    )


def local_date(ts: Column | str, zone: str = EXCHANGE_ZONE) -> Column:
    """Return the calendar date in the given time zone."""
    return utc_date(ts if zone == "UTC" else from_utc_timestamp(ts, zone))


def exchange_weekday(ts: Column | str) -> Column:
    """Return the day of the week in exchange local time, with Monday as 0."""
    return weekday(local_date(ts))


def exchange_minute(ts: Column | str) -> Column:
    """Return the minutes since midnight in exchange local time, ignoring seconds."""
    second_of_day = pmod(
        unix_seconds(from_utc_timestamp(ts, EXCHANGE_ZONE)), lit(SECONDS_PER_DAY)
    )
    return (second_of_day / 60).cast("int")


def in_regular_hours(ts: Column | str = "ts") -> Column:
    """Check whether a bar starts in regular trading hours, including the full closing minute. Holidays are not excluded."""
    return (exchange_weekday(ts) <= FRIDAY) & exchange_minute(ts).between(
        OPENING_MINUTE, CLOSING_MINUTE
    )
