"""Date and timestamp parsing and formatting.

The logs are in UTC. Jobs represent timestamps as epoch seconds and derive dates and labels
arithmetically, so results do not depend on the session time zone.
"""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_from_unix_date,
    floor,
    lit,
    lpad,
    pmod,
    regexp_replace,
    replace,
    to_unix_timestamp,
    unix_date,
    when,
)

MINUTE = 60
HOUR = 3600
DAY = 86400

_TIMESTAMP_PATTERN = r"\A(?!0000)\d\d\d\d-\d\d-\d\d \d\d?:\d\d:\d\d\z"
_DATE_PATTERN = r"\A(?!0000)([0-9]{4})(-?)([0-9]{2})\2([0-9]{2})\z"


def iso_to_epoch_seconds(iso_string: str) -> int:
    """Convert an ISO date or datetime to epoch seconds, assuming UTC if it has no offset."""
    parsed = datetime.fromisoformat(iso_string)
    return int(parsed.replace(tzinfo=parsed.tzinfo or UTC).timestamp())


def is_valid_timestamp(text: Column) -> Column:
    """Check whether `text` is a valid timestamp in the exact format `yyyy-MM-dd H:mm:ss`."""
    return text.rlike(_TIMESTAMP_PATTERN) & text.try_cast("timestamp_ntz").isNotNull()


def parse_timestamp_seconds(text: Column) -> Column:
    """Convert a string already validated by `is_valid_timestamp` to epoch seconds.

    Casting is lenient about the format, but many times faster than parsing with a pattern.
    """
    return to_unix_timestamp(text.try_cast("timestamp_ntz"))


def parse_clock(text: Column) -> Column:
    """Parse `yyyy-MM-dd H:mm:ss` into epoch seconds, returning null for invalid input."""
    return when(is_valid_timestamp(text), parse_timestamp_seconds(text))


def parse_day(text: Column) -> Column:
    """Parse `yyyy-MM-dd` or `yyyyMMdd` into a date, returning null for any other input."""
    iso_date = regexp_replace(text, _DATE_PATTERN, "$1-$3-$4")
    return when(text.rlike(_DATE_PATTERN), iso_date.try_cast("date"))


def is_partition_date(text: Column) -> Column:
    """Check whether `text` is usable as a date partition value: 8 to 10 digits or hyphens."""
    return text.rlike(r"\A[0-9-]{8,10}\z")


def is_before(first: Column, second: Column) -> Column:
    """Check whether `first` is strictly earlier than `second`; false if either is null."""
    return coalesce(first < second, lit(False))


def floor_to_multiple(value: Column, step: int) -> Column:
    """Round `value` down to a multiple of `step`."""
    return value - pmod(value, lit(step))


def epoch_to_date(second: Column) -> Column:
    """Convert epoch seconds to a UTC date."""
    return date_from_unix_date(floor(second / DAY).cast("int"))


def date_to_epoch(date: Column) -> Column:
    """Convert a date to epoch seconds at midnight UTC."""
    return unix_date(date).cast("long") * DAY


def format_date(second: Column) -> Column:
    """Format epoch seconds as `yyyy-MM-dd`."""
    return epoch_to_date(second).cast("string")


def date_key(date: Column) -> Column:
    """Format a date as `yyyyMMdd`."""
    return replace(date.cast("string"), lit("-"))


def epoch_hour(second: Column) -> Column:
    """Return the number of whole hours since the epoch."""
    return floor(second / HOUR)


def hour_of_day(second: Column) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return floor(pmod(second, lit(DAY)) / HOUR).cast("int")


def format_hour(second: Column) -> Column:
    """Format epoch seconds as `HH`."""
    return _pad_two_digits(hour_of_day(second))


def format_minute(second: Column) -> Column:
    """Format epoch seconds as `mm`."""
    return _pad_two_digits(floor(pmod(second, lit(HOUR)) / MINUTE))


def date_hour(second: Column) -> Column:
    """Format epoch seconds as `yyyy-MM-dd_HH`."""
    return concat(format_date(second), lit("_"), format_hour(second))


def minute_key(second: Column) -> Column:
    """Format epoch seconds as `yyyyMMddHHmm`."""
    return concat(
        date_key(epoch_to_date(second)), format_hour(second), format_minute(second)
    )


def _pad_two_digits(number: Column) -> Column:
    return lpad(number.cast("string"), 2, "0")
